"""Tests for sketch error bounds and the distribution of synthetic events."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from tests.building import NOON, noon_plus, rows
from tests.comparing import connect_duckdb
from tillstream.plans import estimates, landing, live_results
from tillstream.plans.inputs import VALID_FEED_SQL
from tillstream.session import scoped_settings
from tillstream.sources.datasets import read_table
from tillstream.sources.synthetic import synthetic_events


@pytest.fixture(params=["awkward", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def approx_count(count: int, relative_to: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (relative_to or count)))


def test_unique_users_per_period(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        """
        SELECT period, date_trunc(period, event_timestamp)::DATE, event_type, count(*), count(DISTINCT user_id)
        FROM user_events, unnest(['day', 'week', 'month']) periods(period) GROUP BY ALL
        """,
    )
    expected = [(*group, approx_count(users)) for *group, users in sorted(exact_counts)]
    assert sorted(rows(estimates.approx_unique_users(spark, data_dir))) == expected


def test_streaming_unique_users(spark, large_data):
    sql = f"SELECT event_type, event_timestamp::DATE, count(DISTINCT user_id) FROM {VALID_FEED_SQL} GROUP BY ALL"
    actual = rows(
        live_results.stream_event_summary(spark, large_data),
        "event_type",
        "event_date",
        "unique_users",
    )
    assert sorted(actual) == [
        (*group, approx_count(users))
        for *group, users in sorted(query_duckdb(large_data, sql))
    ]


def test_latency_quantiles(spark, data_dir):
    sql = """
        SELECT device_type, list_sort(list((epoch_us(inserted_at) - epoch_us(event_timestamp)) / 1e6))
        FROM user_events WHERE inserted_at IS NOT NULL GROUP BY ALL
    """
    latencies = dict(query_duckdb(data_dir, sql))
    actual = rows(estimates.approx_latency_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(
        (device, p) for device in latencies for p in (50, 90, 95, 99)
    )
    for device, percentile, count, estimate in actual:
        sorted_latencies = latencies[device]
        assert (
            count == len(sorted_latencies)
            and sorted_latencies[0] <= estimate <= sorted_latencies[-1]
        )
        assert (
            bisect_left(sorted_latencies, estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(sorted_latencies, estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_heavy_hitters(spark, data_dir):
    [(total,)] = query_duckdb(data_dir, "SELECT count(*) FROM user_events")
    sql = "SELECT (name, value), count(*) FROM (UNPIVOT user_events ON user_id, product_id, session_id) GROUP BY ALL"
    exact_counts = dict(query_duckdb(data_dir, sql))
    actual = {
        (field, value): count
        for field, value, count in rows(estimates.approx_heavy_hitters(spark, data_dir))
    }
    assert (
        set(actual)
        >= {key for key, count in exact_counts.items() if count > 0.01 * total}
        > set()
    )
    assert all(
        exact_counts[key] >= 0.008 * total
        and abs(count - exact_counts[key]) <= 0.002 * total
        for key, count in actual.items()
    )


def test_audience_overlap(spark, data_dir):
    sql = "SELECT product_category, list(user_id) FROM user_events WHERE product_category IS NOT NULL GROUP BY ALL"
    users = {
        category: set(audience) for category, audience in query_duckdb(data_dir, sql)
    }
    expected = [
        (
            a,
            b,
            approx_count(len(users[a] | users[b])),
            approx_count(len(users[a] & users[b]), len(users[a] | users[b])),
        )
        for a, b in combinations(sorted(users), 2)
    ]
    assert sorted(rows(estimates.approx_audience_overlap(spark, data_dir))) == expected


def test_synthetic_events_match_expected_distributions_and_catalog_prices(
    spark, data_dir
):
    events = landing.load_test_events(spark, data_dir).toArrow().to_pydict()
    [(total,)] = query_duckdb(data_dir, "SELECT count(*) FROM user_events")
    catalog = set(
        query_duckdb(
            data_dir,
            "SELECT product_category, slot, product_name, price FROM product_catalog",
        )
    )
    assert sorted(events["event_no"]) == list(range(total))
    assert (
        set(
            zip(
                events["product_category"],
                events["slot"],
                events["product_name"],
                events["price"],
            )
        )
        == catalog
    )

    categories = {entry[0] for entry in catalog}
    distributions = {
        "event_type": {"view": 0.85, "purchase": 0.15},
        "device_type": dict.fromkeys(["mobile", "desktop", "tablet"], 1 / 3),
        "product_category": dict.fromkeys(categories, 1 / len(categories)),
    }
    for column, distribution in distributions.items():
        expected = {
            value: probability * total for value, probability in distribution.items()
        }
        assert dict(Counter(events[column])) == pytest.approx(
            expected, abs=3 * math.sqrt(total)
        )
    for column, prefix, digits in (
        ("user_id", "user_", 4),
        ("product_id", "PROD_", 4),
        ("session_id", "session_", 6),
    ):
        assert all(
            10 ** (digits - 1) <= int(value.removeprefix(prefix)) < 10**digits
            for value in events[column]
        )


def test_synthetic_events_depend_on_seed_not_partitioning(spark, awkward):
    catalog = read_table(spark, awkward, "product_catalog")

    def generate_events(seed, partitions):
        with scoped_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": partitions}
        ):
            return (
                synthetic_events(catalog.repartition(partitions), 21, NOON, seed)
                .orderBy("event_no")
                .toArrow()
            )

    events = generate_events(seed=1, partitions=1)
    assert events == generate_events(
        seed=1, partitions=5
    ) and events != generate_events(seed=2, partitions=1)
    assert events["event_timestamp"].to_pylist() == [NOON] * 10 + [
        noon_plus(seconds=5)
    ] * 10 + [noon_plus(seconds=10)]
