"""Week-ahead forecasts of hourly traffic per category, for capacity planning."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_hour,
)
from tillstream.operators.skew import lookup_join
from tillstream.workspace import materialize

HOURS_PER_WEEK = 168


def forecast_week(events: DataFrame, start: datetime) -> DataFrame:
    """Forecast hourly event counts per known category for the week from ``start``, which must be on the hour.

    The forecast is the overall weekly profile times the category's share of weekly traffic. Both use medians
    over past weeks with events, making them robust to spikes and outages. The profile is smoothed to a single
    daily curve scaled per weekday, which averages out most hourly noise.
    """
    first_hour = int(start.timestamp() // HOUR.total_seconds())
    hour_offset = time_bucket_index("event_timestamp", HOUR) - first_hour
    counts = materialize(
        events.filter(F.col("event_timestamp") < start)
        .groupBy(
            "product_category",
            F.floor(hour_offset / HOURS_PER_WEEK).alias("week"),
            F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)).alias("hour_of_week"),
        )
        .count()
    )
    week_totals = counts.groupBy("week").agg(F.sum("count").alias("week_total"))
    num_weeks = week_totals.count()

    category_totals = counts.groupBy("product_category", "week").agg(
        F.sum("count").alias("count")
    )
    shares = (
        lookup_join(category_totals, week_totals, ["week"])
        .groupBy("product_category")
        .agg(
            _median_over_weeks(F.col("count") / F.col("week_total"), num_weeks).alias(
                "share"
            )
        )
    )
    return shares.select(
        "*", F.posexplode(F.lit(_weekly_profile(counts, num_weeks)))
    ).select(
        "product_category",
        time_bucket_start(F.col("pos") + first_hour, HOUR).alias("hour"),
        (F.col("share") * F.col("col")).alias("forecast"),
    )


def with_actuals(forecast: DataFrame, events: DataFrame) -> DataFrame:
    """Join the actual event count for each category and hour to the forecast."""
    join_key = F.struct("product_category", "hour").alias("cell")
    actuals = (
        events.withColumn("hour", utc_hour("event_timestamp")).groupBy(join_key).count()
    )
    return (
        forecast.select(join_key, "forecast")
        .join(actuals, "cell", "left")
        .select("cell.*", F.coalesce("count", F.lit(0)).alias("actual"), "forecast")
    )


def _weekly_profile(counts: DataFrame, num_weeks: int) -> np.ndarray:
    medians = (
        counts.groupBy("week", "hour_of_week")
        .agg(F.sum("count").alias("count"))
        .groupBy("hour_of_week")
        .agg(_median_over_weeks(F.col("count"), num_weeks))
    )
    profile = np.zeros((7, 24))
    for hour_of_week, median in medians.collect():
        profile.flat[hour_of_week] = median
    return np.outer(profile.sum(axis=1), profile.sum(axis=0)).ravel() / (
        profile.sum() or 1.0
    )


def _median_over_weeks(value: Column, num_weeks: int) -> Column:
    """Compute the median over ``num_weeks``, treating missing weeks as 0. Expects at most one row per week."""
    sorted_desc = F.sort_array(F.collect_list(value), asc=False)
    upper, lower = (
        F.coalesce(F.get(sorted_desc, index), F.lit(0))
        for index in ((num_weeks - 1) // 2, num_weeks // 2)
    )
    return (upper + lower) / 2
