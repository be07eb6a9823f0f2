"""Event deduplication. Map-side aggregation combines any number of duplicates before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import fingerprint
from tillstream.operators.skew import lookup_join
from tillstream.schema import EVENT_FIELDS, FEED_ORDER, FEED_ROW
from tillstream.workspace import materialize


def first_per_key(feed: DataFrame) -> DataFrame:
    """Return the first row to arrive for each non-null ``event_key``, with the key's row count as ``copies``."""
    return _deduplicate_by_key(feed, F.min_by)


def last_per_key(feed: DataFrame) -> DataFrame:
    """Return the last row to arrive for each non-null ``event_key``, with the key's row count as ``copies``."""
    return _deduplicate_by_key(feed, F.max_by)


def _deduplicate_by_key(
    feed: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    row = F.struct(*FEED_ROW, "arrived_at", *EVENT_FIELDS)
    return (
        feed.filter(F.isnotnull("event_key"))
        .groupBy("event_key")
        .agg(
            agg_func(row, F.struct(*FEED_ORDER)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("event_key", "kept.*", "copies")
    )


def find_replay_duplicates(events: DataFrame) -> DataFrame:
    """Find stored rows that match a row with a lower ID on all nine event fields and ``inserted_at``.

    Return each duplicate's ``event_id`` and ``event_timestamp``, the original's ID as ``kept_event_id`` and the
    number of ``copies``, including the original. A first pass counts fingerprints, so that only rows with
    a repeated fingerprint are compared in full.
    """
    compare_cols = (*EVENT_FIELDS, "inserted_at")
    # Wrap the columns in a struct for null-safe comparison.
    rows = events.select(
        "event_id", fingerprint(compare_cols), F.struct(*compare_cols).alias("content")
    )
    duplicate_fingerprints = materialize(
        rows.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        lookup_join(rows, duplicate_fingerprints, ["fingerprint"], how="left_semi")
    )
    keys = ["fingerprint", "content"]
    groups = candidates.groupBy(*keys).agg(
        F.min("event_id").alias("kept_event_id"), F.count("*").alias("copies")
    )
    return (
        lookup_join(candidates, groups, keys)
        .filter(F.col("event_id") != F.col("kept_event_id"))
        .select("event_id", "content.event_timestamp", "kept_event_id", "copies")
    )


def get_existing_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Snapshot the distinct values of ``keys`` in ``table``, for use with ``exclude_existing_keys``."""
    return materialize(table.select(*keys).distinct())


def exclude_existing_keys(events: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Anti join ``events`` on all columns of ``existing_keys``, e.g. to skip files that are already loaded."""
    return lookup_join(events, existing_keys, existing_keys.columns, how="left_anti")
