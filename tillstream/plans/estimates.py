"""Estimates and predictions. Results are approximate, so the tests check error bounds instead of exact values."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models.batch_time import fit_batch_times
from tillstream.models.categories import predict_categories
from tillstream.models.forecast import forecast_week, with_actuals
from tillstream.models.propensity import PropensityModel, label_views
from tillstream.models.recommendations import recommend_products
from tillstream.models.segments import segment_users
from tillstream.operators import sketches
from tillstream.plans.inputs import stored_events
from tillstream.sources.datasets import read_table
from tillstream.sources.tables import ParquetTable
from tillstream.workspace import create_scratch_dir

# Train/test cutoff: models are trained on events before this time and applied to events at or after it.
TRAINING_ENDS = datetime(2025, 4, 7, tzinfo=UTC)


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week and month from stored daily sketches."""
    daily_sketches = sketches.daily_user_sketches(stored_events(spark, data_dir))
    table = ParquetTable(spark, create_scratch_dir(spark, "user-sketches")).create(
        daily_sketches.schema
    )
    table.append(daily_sketches)
    return sketches.users_by_period(table.read())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ingest latency per device over the whole table."""
    return sketches.latency_quantiles(stored_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and sessions that account for more than 1% of all events."""
    return sketches.heavy_hitters(stored_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of product categories."""
    return sketches.audience_overlap(stored_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted purchase probability and actual outcome for each view in the holdout week."""
    events = stored_events(spark, data_dir)
    model = PropensityModel.fit(events.filter(F.col("event_timestamp") < TRAINING_ENDS))
    holdout_views = label_views(
        events.filter(F.col("event_timestamp") >= TRAINING_ENDS)
    )
    return model.score(holdout_views).select("event_id", "bought", "probability")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products to each user."""
    return recommend_products(
        stored_events(spark, data_dir).filter(F.col("event_timestamp") < TRAINING_ENDS)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and spending."""
    return segment_users(stored_events(spark, data_dir))


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product name's category from the other product names."""
    return predict_categories(stored_events(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly event counts per category and join the actual counts."""
    events = stored_events(spark, data_dir)
    holdout_events = events.filter(F.col("event_timestamp") >= TRAINING_ENDS)
    return with_actuals(forecast_week(events, TRAINING_ENDS), holdout_events)


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress batch duration on batch size and warm-up, and return the least-squares fit as one row."""
    model = asdict(fit_batch_times(read_table(spark, data_dir, "batch_timings")))
    return spark.range(1).select(
        F.lit(model.pop("batches")).cast("long").alias("batches"),
        *(F.lit(value).cast("double").alias(name) for name, value in model.items()),
    )
