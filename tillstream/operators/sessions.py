"""Session analytics: summaries, conversion funnels, purchase attribution and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    floor_timestamp,
    micros_between,
    seconds_between,
    add_duration,
)
from tillstream.functions.events import is_purchase, is_view, sum_prices
from tillstream.operators.latency import mean_seconds
from tillstream.operators.skew import lookup_join, scan_in_order
from tillstream.workspace import materialize

EVENT_ORDER = ("event_timestamp", "event_id")


def filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("session_id"))


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, counts, revenue, and entry and exit products."""
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            sum_prices(is_purchase()).alias("revenue"),
            F.min_by("product_id", F.struct(*EVENT_ORDER)).alias("entry_product_id"),
            F.max_by("product_id", F.struct(*EVENT_ORDER)).alias("exit_product_id"),
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute the in-session view-to-purchase conversion rate and mean time to purchase per category and device.

    ``looks`` counts each session's first view of a product. That view converts with the first purchase at or after it.
    """
    view_keys = ["session_id", "product_id"]
    segment_cols = ["product_category", "device_type"]
    first_view = F.min(
        F.struct(F.col("event_timestamp").alias("viewed_at"), "event_id", *segment_cols)
    )
    first_views = materialize(
        filter_session_events(events)
        .filter(is_view() & F.isnotnull("product_id"))
        .groupBy(*view_keys)
        .agg(first_view.alias("view"))
        .select(*view_keys, "view.*")
    )
    purchases = (
        filter_session_events(events)
        .filter(is_purchase())
        .select(
            *view_keys,
            F.col("event_id").alias("purchase_id"),
            F.col("event_timestamp").alias("bought_at")
        )
    )
    conversions = (
        lookup_join(purchases, first_views, view_keys)
        .groupBy(*view_keys, *segment_cols)
        .agg(
            F.min(
                F.when(
                    F.expr("bought_at >= viewed_at"),
                    micros_between("viewed_at", "bought_at"),
                )
            ).alias("wait")
        )
    )
    return (
        first_views.select(*segment_cols, F.lit(True).alias("is_look"))
        .unionByName(
            conversions.select(*segment_cols, "wait"), allowMissingColumns=True
        )
        .groupBy(*segment_cols)
        .agg(
            F.count("is_look").alias("looks"),
            F.count("wait").alias("conversions"),
            (F.count("wait") / F.count("is_look")).alias("conversion_rate"),
            mean_seconds(F.col("wait")).alias("avg_seconds_to_buy"),
        )
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's latest view of the product at or before it, with no lookback limit."""
    history = scan_in_order(
        events.filter(is_view() | is_purchase()),
        keys=["user_id", "product_id"],
        # Sort views before purchases on timestamp ties, so a simultaneous view is eligible for attribution.
        order=["event_timestamp", is_purchase(), "event_id"],
        view=F.when(is_view(), F.struct("event_id", "device_type", "event_timestamp")),
    )
    return history.filter(is_purchase()).select(
        "event_id",
        "user_id",
        "product_id",
        F.col("view.event_id").alias("view_event_id"),
        F.col("view.device_type").alias("view_device_type"),
        seconds_between("view.event_timestamp", "event_timestamp").alias(
            "seconds_since_view"
        ),
    )


def burst_sessions(
    events: DataFrame, min_events: int = 30, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find crawler-like sessions with at least ``min_events`` in a sliding window of length ``within``.

    Time is divided into buckets of that length. Each bucket's running count starts with the previous bucket's
    events, then decreases as those expire and increases as new ones arrive. No task needs more than two
    buckets of a session, and events with the same timestamp are pre-aggregated into one row.
    """
    session_events = filter_session_events(events).select(
        "session_id", "event_id", "event_timestamp", "product_id"
    )
    session_counts = session_events.groupBy("session_id").agg(
        F.count("*").alias("event_count")
    )
    candidate_sessions = materialize(
        session_counts.filter(F.col("event_count") >= min_events)
    )
    session_events = lookup_join(session_events, candidate_sessions, ["session_id"])
    deltas = F.array(
        F.struct(F.col("event_timestamp").alias("at"), F.col("count").alias("change")),
        F.struct(
            add_duration("event_timestamp", within).alias("at"),
            (-F.col("count")).alias("change"),
        ),
    )
    bucket_window = Window.partitionBy("session_id", "slot")
    carryover = F.sum(F.greatest(-F.col("change"), F.lit(0))).over(bucket_window)
    peaks = (
        session_events.groupBy("session_id", "event_timestamp")
        .count()
        .select("session_id", F.inline(deltas))
        .withColumn("slot", floor_timestamp("at", within))
        .withColumn(
            "load", carryover + F.sum("change").over(bucket_window.orderBy("at"))
        )
        .filter(F.col("load") >= min_events)
        .groupBy("session_id")
        .agg(
            F.max("load").alias("peak_events"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )
    totals = session_events.groupBy("session_id", "event_count").agg(
        F.count_distinct("product_id").alias("products")
    )
    return peaks.join(totals, "session_id")
