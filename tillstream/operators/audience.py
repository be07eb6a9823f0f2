"""Exact counts of returning and active users.

Events are first deduplicated to one row per user and day or week, so window partition sizes are bounded by
the date range, even when the data is heavily skewed towards one user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import event_date


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week. Weeks start on Monday."""
    return (
        events.select("user_id", F.trunc(event_date(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def rolling_active_users(
    events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each date with events, count its new users and the distinct users in trailing windows of ``spans`` days.

    A user is counted on their first active day in each window, identified by the gap since their previous
    activity. Users can therefore be pre-aggregated by date and gap, and only the counts are exploded across windows.
    """
    max_span = max(spans)
    gap_days = F.datediff(
        "event_date",
        F.lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date")),
    )
    user_counts = (
        events.select("user_id", event_date())
        .distinct()
        .select(
            "event_date",
            F.isnull(gap_days).alias("is_new"),
            F.least(gap_days, F.lit(max_span)).alias("pause"),
        )
        .groupBy("event_date", "is_new", "pause")
        .count()
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(max_span - 1))))
    )
    day_offset = F.col("days_on")

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def is_first_in_window(span: int) -> Column:
        return (day_offset < span) & (day_offset + F.col("pause") >= span)

    return (
        user_counts.groupBy(F.date_add("event_date", day_offset).alias("event_date"))
        .agg(
            F.bool_or(day_offset == 0).alias("has_events"),
            count_users((day_offset == 0) & F.col("is_new")).alias("new_users"),
            *(
                count_users(is_first_in_window(span)).alias(f"users_{span}d")
                for span in spans
            ),
        )
        .filter("has_events")
        .drop("has_events")
    )
