"""Tests for report ordering, edge cases and query plans. ``test_plans`` checks the rows against reference SQL."""

from decimal import Decimal

import pytest

from tests.building import (
    NOON,
    noon_plus,
    make_event,
    get_query_plan,
    make_purchase,
    rows,
    make_stored_events,
    table,
)
from tillstream.operators import (
    catalog,
    latency,
    reports,
    revenue,
    sessions,
    throughput,
)
from tillstream.plans import quality
from tillstream.plans import reports as report_plans


def test_revenue_is_sorted_descending_with_nulls_first(spark):
    prices = [("b", 5), ("unpriced", None), (None, 5), ("", 1), ("a", 9), ("a", -1)]
    events = make_stored_events(
        spark,
        make_event(),
        *(make_purchase(product_category=name, price=price) for name, price in prices),
    )
    ranked = rows(revenue.revenue_by_category(events), "revenue", "revenue_rank")
    assert ranked == [(None, 1), (8, 2), (5, 3), (5, 3), (1, 5)]


def test_hours_sort_ascending_and_latest_inserts_descending(spark):
    events = make_stored_events(
        spark,
        *(
            make_event(event_timestamp=noon_plus(hours=-n, minutes=59))
            for n in range(7)
        ),
    )
    assert rows(reports.events_per_hour(events)) == [
        (noon_plus(hours=n), 1) for n in range(-6, 1)
    ]
    assert rows(reports.latest_inserts(events)) == [
        (event_id, NOON) for event_id in (7, 6, 5, 4, 3)
    ]


def test_empty_table_still_returns_totals(spark):
    assert rows(reports.event_count(make_stored_events(spark))) == [(0, 0)]
    assert rows(latency.latency_stats(make_stored_events(spark))) == [
        (scope, 0, None, None, None) for scope in ("all", "users")
    ]


def test_registered_views_are_queryable_with_sql(spark):
    reports.register_views(
        make_stored_events(
            spark,
            make_event(price=Decimal(1)),
            make_event(price=None),
            make_event(price=0),
            make_event(price=0),
        )
    )
    assert rows(spark.sql("SELECT * FROM event_summary")) == [
        ("view", 4, 1, 1 / 3, NOON.date())
    ]
    assert rows(
        spark.sql("SELECT count(*) FROM user_events WHERE user_id LIKE 'user_%'")
    ) == [(4,)]


def test_gap_of_exactly_thirty_minutes_is_not_an_outage(spark):
    resumed_at = noon_plus(minutes=60, microseconds=1)
    events = make_stored_events(
        spark,
        *(
            make_event(inserted_at=timestamp)
            for timestamp in (NOON, noon_plus(minutes=30), resumed_at, resumed_at, None)
        ),
    )
    assert rows(latency.ingest_outages(events)) == [
        (noon_plus(minutes=30), resumed_at, 1800.000001, 2, NOON)
    ]


def test_anomalies_flag_empty_hour_as_drop_and_high_traffic_as_spike(spark):
    days = [0, 1, 2, 3, 5, 5, 5, 5, 6, 6, 6]
    anomalies = reports.traffic_anomalies(
        make_stored_events(
            spark, *(make_event(event_timestamp=noon_plus(days=day)) for day in days)
        )
    )
    labels = [label for _, _, _, label in sorted(rows(anomalies))]
    assert labels == ["unknown"] * 4 + ["drop", "spike", "normal"]


def test_burst_can_cross_minute_boundary_but_must_be_under_sixty_seconds(spark):
    offsets_s = {"fast": [30, 30, 89.999999, 200, 201, 202], "slow": [30, 30, 90]}
    events = [
        make_event(session_id=session_id, event_timestamp=noon_plus(seconds=n))
        for session_id in offsets_s
        for n in offsets_s[session_id]
    ]
    assert rows(
        sessions.burst_sessions(make_stored_events(spark, *events), min_events=3)
    ) == [("fast", 3, noon_plus(seconds=89.999999), 6, 1)]


def test_attribution_includes_simultaneous_views_and_breaks_ties_by_highest_id(spark):
    events = make_stored_events(
        spark,
        make_purchase(),
        make_event(),
        make_event(device_type=None),
        make_event(event_timestamp=noon_plus(seconds=1)),
    )
    assert rows(sessions.attribute_purchases(events)) == [
        (1, "user_1", "P1", 3, None, 0.0)
    ]


def test_reverting_to_earlier_price_starts_new_period(spark):
    events = make_stored_events(
        spark, *(make_event(price=price) for price in (1, 1, None, 2, 1))
    )
    periods = rows(
        catalog.price_history(events).orderBy("period_no"),
        "price",
        "valid_to",
        "event_count",
    )
    assert periods == [(1, NOON, 2), (2, NOON, 1), (1, None, 1)]


def test_run_report_metrics_and_half_up_rate_rounding(spark):
    base_batch = {"run_id": 1, "record_count": 201}
    batches = [
        base_batch
        | {
            "batch_no": 5 + n,
            "started_at": noon_plus(seconds=10 * n),
            "processing_time_ms": ms,
        }
        for n, ms in enumerate([200_000, 100, 0, 300])
    ]
    timings = table(spark, "batch_timings", batches + batches[:2])
    rates = rows(
        throughput.batch_rates(timings).orderBy("batch_no"),
        "records_per_sec",
        "overran",
    )
    assert rates == [(1.01, True), (2010.0, False), (None, False), (670.0, False)]
    [report] = rows(throughput.run_report(timings))
    assert report == (
        1,
        NOON,
        804,
        4,
        30.0,
        26.8,
        0,
        200_000,
        50_100.0,
        200.0,
        7,
        5,
        1340.0,
    )


def test_revenue_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_query_plan(report_plans.revenue_by_category(spark, small_data))
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "ReadSchema: struct<event_type:string,product_category:string,price:decimal(10,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "plan", [report_plans.top_products_by_category, quality.batch_sample]
)
def test_window_group_limit_also_applies_before_shuffle(spark, small_data, plan):
    assert get_query_plan(plan(spark, small_data)).count(") WindowGroupLimit") == 2
