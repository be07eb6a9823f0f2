"""User segmentation by activity and spending."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import event_date
from tillstream.functions.events import (
    is_purchase,
    is_view,
    coalesce_amount,
    sum_prices,
)
from tillstream.workspace import materialize

FEATURES = ("views", "purchases", "active_days", "spend")


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate views, purchases, active days and spend (excluding refunds) per user."""
    return events.groupBy("user_id").agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_distinct(event_date()).alias("active_days"),
        coalesce_amount(sum_prices(is_purchase() & (F.col("price") > 0))).alias(
            "spend"
        ),
    )


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` to ``aggregate_user_activity``, numbered from 0 for the least active.

    The features are heavy-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    users = materialize(aggregate_user_activity(events))
    log_features = [F.log1p(name) for name in FEATURES]
    stddevs = users.agg(
        *(F.when(F.max(col) > F.min(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        col / stddev for col, stddev in zip(log_features, stddevs) if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", F.lit(0))

    features = users.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features)
    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    segment_ids = np.argsort(np.argsort(activity_scores)).tolist()
    return model.transform(features).select(
        *users.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )
