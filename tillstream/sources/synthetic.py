"""Deterministic synthetic events for load tests."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import to_micros
from tillstream.operators.skew import lookup_join
from tillstream.schema import DEVICE_TYPES, EVENT_FIELDS

# Traffic profile: the percentage of view events, and the (prefix, min, max) for each ID column.
VIEW_PERCENT = 85
ID_RANGES = {
    "user_id": ("user_", 1000, 9999),
    "product_id": ("PROD_", 1000, 9999),
    "session_id": ("session_", 100000, 999999),
}


def synthetic_events(
    catalog: DataFrame,
    num_events: int,
    start: datetime,
    seed: int = 0,
    events_per_tick: int = 10,
    tick: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Generate ``num_events`` events, numbered by ``event_no``, each with its product's catalog ``slot``.

    A category is sampled uniformly, then a slot within it. Each sample is a hash of the seed, event number
    and field name, so the output is deterministic regardless of partitioning or task retries.
    """

    def sample_index(field: str, num_choices: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "event_no", F.lit(field)), F.lit(num_choices)
        )

    # Assign contiguous indexes to categories and slots, since the catalog may have gaps.
    categories = (
        catalog.groupBy("product_category")
        .agg(F.count("*").alias("slots"))
        .withColumn(
            "category_no",
            F.row_number().over(Window.orderBy("product_category")).cast("long") - 1,
        )
    )
    slot_no = (
        F.row_number()
        .over(Window.partitionBy("product_category").orderBy("slot"))
        .cast("long")
        - 1
    )
    num_categories = categories.count()
    if num_events and not num_categories:
        raise ValueError("The catalog is empty")

    events = catalog.sparkSession.range(num_events).toDF("event_no")
    events = events.withColumn(
        "category_no", sample_index("product_category", num_categories)
    )
    events = lookup_join(events, categories, ["category_no"])
    events = events.withColumn("slot_no", sample_index("slot", F.col("slots")))
    products = catalog.withColumn("slot_no", slot_no)
    events = lookup_join(events, products, ["product_category", "slot_no"])

    elapsed_micros = F.call_function(
        "div", F.col("event_no"), F.lit(events_per_tick)
    ) * to_micros(tick)
    generated_columns = {
        field: F.concat(
            F.lit(prefix),
            (min_id + sample_index(field, max_id - min_id + 1)).cast("string"),
        )
        for field, (prefix, min_id, max_id) in ID_RANGES.items()
    } | {
        "event_type": F.when(
            sample_index("event_type", 100) < VIEW_PERCENT, "view"
        ).otherwise("purchase"),
        "device_type": F.get(
            F.lit(list(DEVICE_TYPES)),
            sample_index("device_type", len(DEVICE_TYPES)).cast("int"),
        ),
        "event_timestamp": F.timestamp_micros(
            F.unix_micros(F.lit(start)) + elapsed_micros
        ),
    }
    return events.withColumns(generated_columns).select(
        "event_no", "slot", *EVENT_FIELDS
    )
