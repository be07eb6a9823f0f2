"""Tests that skew-resistant operators match the standard ones and spread hot keys across partitions."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import get_query_plan, rows
from tillstream.operators.quantiles import nearest_rank, values_at_ranks
from tillstream.operators.skew import explode_range, lookup_join, scan_in_order
from tillstream.session import scoped_settings

ROWS = 6000


@pytest.fixture(autouse=True)
def unmerged_tasks(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark, hot_key):
    """Build a DataFrame where half the rows share a key and time. ``value`` is sparse, and null for mid-range IDs."""
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id",
        f"if(id % 2 = 0, {hot_key}, id % 701) as key",
        "if(id % 2 = 0, 0, id % 3) as time",
        "if(id % 97 = 5 and id not between 1000 and 5000, id, null) as value",
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row[-1] for row in rows(df.withColumn("task", F.spark_partition_id()))
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, how, hot_key
):
    events = make_skewed_df(spark, hot_key)
    lookup = spark.range(600).selectExpr("id % 300 as key", "id as found")
    joined = lookup_join(events, lookup, ["key"], how=how)
    assert Counter(rows(joined)) == Counter(rows(events.join(lookup, "key", how)))
    assert max_partition_rows(joined) < ROWS / 2


@pytest.mark.parametrize(("input_tasks", "differing"), [(1, ["id"]), (8, [])])
def test_lookup_join_spreads_duplicates_across_partitions(
    spark, no_broadcast, input_tasks, differing
):
    duplicates = spark.range(0, ROWS, 1, input_tasks).selectExpr(
        "id div 1000000 as key", *differing
    )
    joined = lookup_join(duplicates, spark.range(5).toDF("key"), ["key"])
    assert joined.count() == ROWS and max_partition_rows(joined) < ROWS / 2


def test_hot_key_partitioning_is_deterministic(spark):
    def get_partition_assignments():
        scanned = scan_in_order(make_skewed_df(spark, "7"), ["key"], ["id"])
        return sorted(
            rows(
                scanned.withColumn("task", F.spark_partition_id()),
                "id",
                "position",
                "task",
            )
        )

    assert get_partition_assignments() == get_partition_assignments()


def test_small_table_is_broadcast_and_unskewed_keys_are_not_salted(spark):
    events = make_skewed_df(spark, "id")
    lookup = spark.range(600).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(events, lookup, ["key"]))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        plan = get_query_plan(lookup_join(events, lookup, ["key"]))
    assert "Broadcast" not in plan and "_piece" not in plan


@pytest.mark.parametrize(
    ("hot_key", "keys"), [("7", ["key"]), ("null", ["key"]), ("id", ["key"]), ("7", [])]
)
def test_scan_in_order_matches_window_functions(spark, hot_key, keys):
    events = make_skewed_df(spark, hot_key)
    order_by = ["time", -F.col("id")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    latest = F.last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = events.withColumns(
        {"position": F.row_number().over(window), "latest": latest}
    )
    scanned = scan_in_order(events, keys, order_by, latest=F.col("value"))
    assert sorted(rows(scanned)) == sorted(rows(expected))
    assert max_partition_rows(scanned) < ROWS / 2


def test_explode_range_spreads_large_range_across_partitions(spark):
    exploded = explode_range(
        spark.range(3).selectExpr("id * id * 250 as last"),
        F.col("last"),
        "number",
        step=7,
    )
    assert sorted(rows(exploded)) == [
        (last, number) for last in (250, 1000) for number in range(1, last + 1)
    ]
    assert max_partition_rows(exploded) < 500


def test_ranks_are_exact_across_bins_ties_and_signs(spark):
    rng, groups = random.Random(3), defaultdict(list)
    for _ in range(2000):
        groups[rng.choice([0, 0, 1, rng.randrange(400)])].append(
            rng.choice([5, -5, rng.randint(-(10**7), 10**7)])
        )
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value long"
    )
    percentiles = (1, 50, 95, 100)
    actual = values_at_ranks(
        df,
        "key",
        "value",
        {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles},
    )
    assert sorted(rows(actual)) == [
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(percentile * len(group) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, group in sorted(groups.items())
    ]
