"""Ingest latency metrics and outage detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    micros_to_seconds,
    floor_timestamp,
    to_micros,
    micros_between,
    seconds_between,
    utc_hour,
)
from tillstream.functions.events import is_real_user
from tillstream.operators.quantiles import nearest_rank, values_at_ranks


def with_latency(events: DataFrame) -> DataFrame:
    """Add ``latency`` in microseconds, dropping events with a null ``inserted_at``."""
    inserted_events = events.filter(F.isnotnull("inserted_at"))
    return inserted_events.withColumn(
        "latency", micros_between("event_timestamp", "inserted_at")
    )


def mean_seconds(microseconds: Column) -> Column:
    """Return the mean duration in seconds. Sums as decimals because a 64-bit sum overflows on a large table."""
    total = F.sum(microseconds.cast("decimal(20,0)")).cast("double")
    return micros_to_seconds(F.try_divide(total, F.count(microseconds)))


def latency_stats(events: DataFrame) -> DataFrame:
    """Return the min, max and mean latency, with one row for ``all`` events and one for real ``users``."""

    def summarize(scope: str, latency: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            F.count(latency).alias("measured_rows"),
            micros_to_seconds(F.min(latency)).alias("min_s"),
            micros_to_seconds(F.max(latency)).alias("max_s"),
            mean_seconds(latency).alias("avg_s"),
        )

    scopes = F.array(
        summarize("all", F.col("latency")),
        summarize("users", F.when(is_real_user(), F.col("latency"))),
    )
    return with_latency(events).agg(scopes.alias("scopes")).select(F.inline("scopes"))


def hourly_percentiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles and the maximum per insert hour, without interpolation."""
    ranks = {f"p{percent}_s": nearest_rank(percent) for percent in percentiles} | {
        "max_s": nearest_rank(100)
    }
    latencies = with_latency(events).withColumn("hour", utc_hour("inserted_at"))
    return values_at_ranks(latencies, "hour", "latency", ranks).select(
        "hour",
        F.col("group_size").alias("measured_rows"),
        *(micros_to_seconds(F.col(name)).alias(name) for name in ranks),
    )


def ingest_outages(
    events: DataFrame, longer_than: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps between inserts that exceed ``longer_than``, and the insert that ended each gap.

    Such a gap cannot fit inside a time bucket of that length, so it is enough to compare each bucket's first
    insert with the previous bucket's last. The unpartitioned window therefore sorts only one row per bucket.
    """
    inserts = (
        events.filter(F.isnotnull("inserted_at"))
        .groupBy(F.col("inserted_at").alias("resumed_at"))
        .agg(
            F.count("*").alias("catch_up_rows"),
            F.min("event_timestamp").alias("oldest_event_at"),
        )
    )
    buckets = inserts.groupBy(
        floor_timestamp("resumed_at", longer_than).alias("slot")
    ).agg(
        F.max("resumed_at").alias("last_insert"),
        *(F.min_by(name, "resumed_at").alias(name) for name in inserts.columns),
    )
    return (
        buckets.withColumn(
            "last_before", F.lag("last_insert").over(Window.orderBy("slot"))
        )
        .filter(micros_between("last_before", "resumed_at") > to_micros(longer_than))
        .withColumn("gap_s", seconds_between("last_before", "resumed_at"))
        .select(
            "last_before", "resumed_at", "gap_s", "catch_up_rows", "oldest_event_at"
        )
    )
