"""Standard reports on the stored event table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    event_date,
    time_bucket_index,
    time_bucket_start,
    utc_hour,
)
from tillstream.functions.events import is_real_user, mean_price

SUMMARY_KEY = ("event_type", "event_date")
BASELINE_DAYS = 7


def event_count(events: DataFrame) -> DataFrame:
    """Return a single row with the total event count and the count from real users."""
    return events.agg(
        F.count("*").alias("event_count"),
        F.count_if(is_real_user()).alias("user_event_count"),
    )


def events_by_type(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("event_count"))


def event_type_share(events: DataFrame) -> DataFrame:
    """Return each event type's count and percentage of all events. The window covers only one row per type."""
    total = F.sum("event_count").over(Window.partitionBy())
    return events_by_type(events).withColumn(
        "pct", F.col("event_count") * 100.0 / total
    )


def events_per_hour(events: DataFrame) -> DataFrame:
    """Count events per UTC hour, in chronological order. Hours without events are omitted."""
    by_hour = events.groupBy(utc_hour("event_timestamp").alias("hour"))
    return by_hour.agg(F.count("*").alias("event_count")).orderBy("hour")


def event_summary(events: DataFrame) -> DataFrame:
    """Compute the event count, exact distinct user count and mean price per event type and date."""
    summary = events.groupBy("event_type", event_date()).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        mean_price().alias("avg_price"),
    )
    return summary.select(
        "event_type", "event_count", "unique_users", "avg_price", "event_date"
    )


def define_summary_view(
    events: DataFrame, view_name: str = "event_summary"
) -> DataFrame:
    """Register the daily summary of ``events`` as the temp view ``view_name``, and return that view."""
    event_summary(events).createOrReplaceTempView(view_name)
    return events.sparkSession.table(view_name)


def register_views(events: DataFrame, view_name: str = "user_events") -> None:
    """Register ``events`` as the temp view ``view_name``, and their daily summary as ``event_summary``."""
    events.createOrReplaceTempView(view_name)
    define_summary_view(events)


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the summary ``after`` an append, with each group's ``action``: inserted, updated or unchanged."""
    previous_counts = before.select(
        *SUMMARY_KEY, F.col("event_count").alias("earlier_count")
    )
    action = (
        F.when(F.isnull("earlier_count"), "inserted")
        .when(F.col("earlier_count") == F.col("event_count"), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_counts, list(SUMMARY_KEY), "left").select(
        *SUMMARY_KEY, "event_count", "unique_users", "avg_price", action.alias("action")
    )


def latest_inserts(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the insert timestamps of the ``count`` events with the highest ids, in descending id order."""
    return (
        events.select("event_id", "inserted_at")
        .orderBy(F.desc("event_id"))
        .limit(count)
    )


def traffic_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hour's event count with the median for the same hour over the previous seven days.

    Each hourly count is exploded to the seven later hours whose baseline it contributes to. This also produces
    rows for hours without any events, which are the most important drops to detect.
    """
    hourly_counts = events.groupBy(
        time_bucket_index("event_timestamp", HOUR).alias("hour_no")
    ).count()
    exploded = hourly_counts.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
    )
    is_same_day = F.col("days_on") == 0
    # Sort descending so that days without events, which count as 0, would fall at the end of the array.
    prior_counts = F.sort_array(
        F.collect_list(F.when(~is_same_day, F.col("count"))), asc=False
    )
    hourly = exploded.groupBy(
        time_bucket_start(F.col("hour_no") + 24 * F.col("days_on"), HOUR).alias("hour")
    ).agg(
        F.sum(F.when(is_same_day, F.col("count")).otherwise(0)).alias("event_count"),
        F.coalesce(F.get(prior_counts, BASELINE_DAYS // 2), F.lit(0)).alias("baseline"),
    )
    count = F.col("event_count")
    baseline = F.col("baseline")
    anomaly_label = (
        F.when(baseline == 0, "unknown")
        .when(count > factor * baseline, "spike")
        .when(factor * count < baseline, "drop")
        .otherwise("normal")
    )
    # An unpartitioned window is safe here: there is only one row per hour.
    last_hour = F.max(F.when(count > 0, F.col("hour"))).over(Window.partitionBy())
    return (
        hourly.withColumn("last_hour", last_hour)
        .filter((count + baseline > 0) & (F.col("hour") <= F.col("last_hour")))
        .select("hour", "event_count", "baseline", anomaly_label.alias("verdict"))
    )
