"""Distribution drift detection for the values sent by producers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_date
from tillstream.operators.skew import lookup_join
from tillstream.workspace import materialize

MONITORED_FIELDS = ("event_type", "device_type", "product_category")


def distribution_drift(
    feed: DataFrame, fields: Sequence[str] = MONITORED_FIELDS, baseline_days: int = 7
) -> DataFrame:
    """Compare each field's distribution per arrival date with the preceding ``baseline_days``. Null counts as a value.

    ``distance`` is the total variation distance, from 0 to 1. Drift metrics are null if there is no baseline.
    The feed is scanned once, and each daily count is then exploded to the later dates whose baseline includes it.
    """
    group_keys = ["field", "arrival_date"]
    values = feed.select(utc_date("arrived_at").alias("date"), *fields).unpivot(
        "date", list(fields), "field", "value"
    )
    is_current = F.col("days_on") == 0
    counts = materialize(
        values.groupBy("field", "date", "value")
        .count()
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy("field", F.date_add("date", "days_on").alias("arrival_date"), "value")
        .agg(
            *(
                F.sum(F.col("count") * mask.cast("int")).alias(name)
                for name, mask in (("now", is_current), ("before", ~is_current))
            )
        )
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("now").alias("day_rows"), F.sum("before").alias("baseline_rows")
    )
    current_count = F.col("now")
    baseline_count = F.col("before")
    share_delta = current_count / F.col("day_rows") - F.try_divide(
        baseline_count, "baseline_rows"
    )
    metrics = {
        "distance": F.least(F.sum(F.abs(share_delta)) / 2, F.lit(1.0)),
        "new_values": F.count_if(baseline_count == 0),
        "new_value_rows": F.sum(
            F.when(baseline_count == 0, current_count).otherwise(0)
        ),
        "vanished_values": F.count_if(current_count == 0),
    }
    return (
        lookup_join(
            counts, materialize(totals.filter(F.col("day_rows") > 0)), group_keys
        )
        .groupBy(*group_keys, "day_rows", "baseline_rows")
        .agg(
            *(
                F.when(F.col("baseline_rows") > 0, metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
