"""Purchase propensity modelling for product views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import time_bucket_index
from tillstream.functions.events import is_purchase, is_view
from tillstream.operators.sessions import filter_session_events
from tillstream.operators.skew import lookup_join
from tillstream.workspace import materialize

CATEGORICAL_FEATURES = ("device_type", "product_category", "user_id")
NUMERIC_FEATURES = ("has_price", "price_level")

MAX_LOG_ODDS = 15.0


def label_views(events: DataFrame, extra_join_keys: Sequence[str] = ()) -> DataFrame:
    """Label session views as ``bought`` if the product is purchased in that session at or after the view.

    The purchase must also match the view on ``extra_join_keys``.
    """
    join_keys = ["session_id", "product_id", *extra_join_keys]
    purchases = filter_session_events(events).filter(is_purchase()).groupBy(*join_keys)
    last_purchases = purchases.agg(F.max("event_timestamp").alias("last_purchase"))
    views = filter_session_events(events).filter(is_view())
    bought = F.coalesce(
        F.col("last_purchase") >= F.col("event_timestamp"), F.lit(False)
    )
    labelled = lookup_join(views, last_purchases, join_keys, how="left")
    return labelled.select(*views.columns, bought.alias("bought"))


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression on a view's price, plus an offset for each known device, category and user.

    The number of offsets grows with the data, so they are stored as DataFrames instead of regression coefficients.
    """

    regression: RegressionCoefficients
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        period: timedelta = timedelta(weeks=1),
        shrinkage: float = 4.0,
    ) -> PropensityModel:
        """Fit the model to ``events``. Higher ``shrinkage`` pulls the offsets of rare values closer to zero.

        Labels are computed within time buckets as long as the scoring ``period``. Otherwise, long-running sessions
        would have far more time to convert in the training data, inflating the probabilities of their views.
        """
        history = events.withColumn(
            "period", time_bucket_index("event_timestamp", period)
        )
        labelled = label_views(history.drop("product_name", "inserted_at"), ["period"])
        label = F.col("bought").cast("double").alias("label")
        # Aggregate views with the same label and features into one weighted example.
        examples = materialize(
            _with_numeric_features(labelled)
            .groupBy(label, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
            .count()
        )
        model = cls(RegressionCoefficients.fit(examples), {})

        # Each offset is the log odds ratio of observed outcomes to those predicted by the current model.
        # Adding the same pseudo-counts to both shrinks rare values towards the average.
        label = F.col("label")
        probability = F.col("probability")
        weight = F.col("count")
        expected_rate = F.sum(weight * probability) / F.sum(weight)

        def log_ratio(
            observed: Column, expected: Column, pseudo_count: Column
        ) -> Column:
            return F.log(
                (F.sum(weight * observed) + pseudo_count)
                / (F.sum(weight * expected) + pseudo_count)
            )

        offset = log_ratio(label, probability, shrinkage / (1 - expected_rate))
        offset -= log_ratio(1 - label, 1 - probability, shrinkage / expected_rate)
        for name in CATEGORICAL_FEATURES:
            feature_offsets = (
                model._with_probability(examples)
                .groupBy(name)
                .agg(offset.alias(f"{name}_offset"))
            )
            model = cls(
                model.regression, model.offsets | {name: materialize(feature_offsets)}
            )
        return model

    def score(self, views: DataFrame) -> DataFrame:
        """Add a purchase ``probability`` column. Null and unseen values are treated as average."""
        return self._with_probability(_with_numeric_features(views)).select(
            *views.columns, "probability"
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = self.regression.log_odds()
        for name, offsets in self.offsets.items():
            df = lookup_join(df, offsets, [name], how="left")
            log_odds += F.coalesce(f"{name}_offset", F.lit(0.0))
        return df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


@dataclass(frozen=True)
class RegressionCoefficients:
    """Fitted coefficients stored as plain values, so that scoring is a native column expression."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> RegressionCoefficients:
        # Price levels are rounded, so training iterates over a few hundred rows regardless of the view count.
        training_data = materialize(
            examples.groupBy("label", *NUMERIC_FEATURES).agg(
                F.sum("count").alias("count")
            )
        )
        if training_data.isEmpty():
            return cls(0.0, {})
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=50, tol=1e-5
        )
        model = estimator.fit(
            training_data.withColumn(
                "features", array_to_vector(F.array(*NUMERIC_FEATURES))
            )
        )
        # Clip the intercept, which is infinite if the training data contains only one class.
        intercept = max(-MAX_LOG_ODDS, min(MAX_LOG_ODDS, model.intercept))
        return cls(
            intercept,
            dict(zip(NUMERIC_FEATURES, model.coefficients.toArray().tolist())),
        )

    def log_odds(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def _with_numeric_features(views: DataFrame) -> DataFrame:
    price_level = F.round(
        F.log1p(F.greatest(F.col("price").cast("double"), F.lit(0.0))), 1
    )
    return views.withColumns(
        {"has_price": F.isnotnull("price").cast("double"), "price_level": price_level}
    )
