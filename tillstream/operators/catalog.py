"""Product catalog matching and price history reconstruction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.sessions import EVENT_ORDER
from tillstream.operators.skew import lookup_join, scan_in_order
from tillstream.workspace import materialize


def match_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each event's catalog slot and list price by category and name, using the lowest matching slot."""
    join_keys = ["product_category", "product_name"]
    catalog_entries = catalog.groupBy(*join_keys).agg(
        F.min("slot").alias("slot"), F.min_by("price", "slot").alias("list_price")
    )
    event_prices = events.select("event_id", "price", *join_keys)
    return lookup_join(event_prices, catalog_entries, join_keys, how="left").select(
        "event_id",
        "slot",
        "list_price",
        F.coalesce("price", "list_price").alias("filled_price"),
        (F.col("price") - F.col("list_price")).alias("price_gap"),
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per run of a product's consecutive events at the same price.

    The first scan numbers each product's events and detects price changes. Each period runs from one change
    to the next, and the last ends at a sentinel row placed after the product's final event.
    """
    event_prices = events.filter(F.isnotnull("price")).select(
        "product_id", "price", *EVENT_ORDER
    )
    changes = (
        scan_in_order(
            event_prices, ["product_id"], EVENT_ORDER, price_before=F.col("price")
        )
        .filter(~F.col("price").eqNullSafe(F.col("price_before")))
        .select(
            "product_id",
            F.col("position").alias("event_no"),
            "price",
            "event_timestamp",
        )
    )
    end_sentinels = event_prices.groupBy("product_id").agg(
        (F.count("*") + 1).alias("event_no")
    )
    boundaries = materialize(
        changes.unionByName(end_sentinels, allowMissingColumns=True)
    )
    period_start = F.struct("event_no", "price", "event_timestamp")
    return (
        scan_in_order(boundaries, ["product_id"], ["event_no"], opening=period_start)
        .filter(F.col("position") > 1)
        .select(
            "product_id",
            (F.col("position") - 1).alias("period_no"),
            "opening.price",
            F.col("opening.event_timestamp").alias("valid_from"),
            F.col("event_timestamp").alias("valid_to"),
            (F.col("event_no") - F.col("opening.event_no")).alias("event_count"),
        )
    )
