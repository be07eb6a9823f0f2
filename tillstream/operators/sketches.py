"""Approximate aggregations using fixed-size sketches, for tables where exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import micros_to_seconds, event_date
from tillstream.operators.latency import with_latency
from tillstream.operators.skew import explode_range, lookup_join, scan_in_order
from tillstream.session import parallelism
from tillstream.workspace import materialize

# Distinct-user sketches have 2**14 buckets, which gives a standard error of about 0.8%.
SKETCH_BITS = 14


def user_sketch() -> Column:
    """Build a HyperLogLog sketch of a group's users. Ids are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a distinct-user sketch per date and event type."""
    by_date_type = events.groupBy(event_date(), "event_type")
    return by_date_type.agg(
        F.count("*").alias("event_count"), user_sketch().alias("users")
    )


def users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct users per day, week and month."""
    period_starts = {
        "day": F.col("event_date"),
        "week": F.trunc("event_date", "week"),
        "month": F.trunc("event_date", "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        )
    )


def latency_quantiles(
    events: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate latency percentiles per device, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "latency", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        with_latency(events)
        .groupBy("device_type")
        .agg(
            F.count("*").alias("measured_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile", "latency"))
        .select(
            "device_type",
            "percentile",
            "measured_rows",
            micros_to_seconds(F.col("latency")).alias("latency_s"),
        )
    )


def heavy_hitters(
    events: DataFrame,
    fields: tuple[str, ...] = ("user_id", "product_id", "session_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that account for more than ``min_share`` of all events, in one pass and bounded memory.

    The count error is below a tenth of that share. The threshold is lowered by as much to avoid false negatives.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(30 / min_share)
    sketches = [
        F.expr(f"approx_top_k(`{field}`, {top_k}, {max_items_tracked})")
        for field in fields
    ]
    return (
        # Coalesce to keep the number of sketches to merge independent of the table size.
        events.coalesce(4 * parallelism(events.sparkSession))
        .agg(
            F.count("*").alias("total"),
            F.map_from_arrays(F.lit(list(fields)), F.array(*sketches)).alias(
                "by_field"
            ),
        )
        .select("total", F.explode("by_field").alias("field", "leaders"))
        .select("total", "field", F.inline("leaders"))
        .filter(
            F.isnotnull("item") & (F.col("count") > F.col("total") * min_share * 0.9)
        )
        .select(
            "field",
            F.col("item").alias("field_value"),
            F.col("count").alias("estimated_count"),
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories.

    Events are aggregated into one theta sketch per category. Each pair then looks up its two sketches
    by row number, so the work after the scan is proportional to the output size.
    """
    sketches = materialize(
        events.filter(F.isnotnull("product_category"))
        .groupBy("product_category")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"))
    )
    numbered_sketches = scan_in_order(sketches, keys=[], order=["product_category"])
    pairs = explode_range(
        numbered_sketches.select(F.col("position").alias("b")), F.col("b") - 1, "a"
    )
    for side in ("a", "b"):
        audience = numbered_sketches.toDF(f"category_{side}", f"users_{side}", side)
        pairs = lookup_join(pairs, audience, [side])
    return pairs.select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate(F.theta_union("users_a", "users_b", SKETCH_BITS)).alias(
            "users_either"
        ),
        F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")).alias(
            "users_both"
        ),
    ).withColumn("users_both", F.least("users_both", "users_either"))
