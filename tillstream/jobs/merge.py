"""Merge a feed into an event table on the producer's ``event_key``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import event_date
from tillstream.functions.rules import DEFAULT_RULES
from tillstream.operators.dedup import first_per_key, last_per_key
from tillstream.operators.skew import lookup_join
from tillstream.operators.validation import with_inserted_at
from tillstream.schema import EVENT_FIELDS, FEED_ORDER, FEED_ROW
from tillstream.session import size_setting
from tillstream.sources.event_table import EventTable
from tillstream.sources.key_index import KeyIndex
from tillstream.sources.tables import MicroBatch, get_partition_values
from tillstream.workspace import materialize

BYTES_PER_BROADCAST_KEY = 16


def insert_new_keys(
    table: EventTable,
    valid_df: DataFrame,
    batch: MicroBatch | None = None,
    index: KeyIndex | None = None,
) -> int:
    """Insert the first row of ``valid_df`` for each key not yet in the table, and return the inserted row count.

    Without an ``index``, this scans the table's entire key column, which is suitable for a single large merge.
    """
    state = table.state()
    existing_df = index.candidates(valid_df, state) if index else table.read(state)
    if valid_df.count() * BYTES_PER_BROADCAST_KEY <= size_setting(
        table.spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        # Broadcast the key hashes of a small batch to avoid shuffling the existing keys.
        key_hash = F.xxhash64("event_key").alias("hashed")
        incoming_hashes = F.broadcast(valid_df.select(key_hash).distinct())
        existing_df = existing_df.select("event_key", key_hash).join(
            incoming_hashes, "hashed", "left_semi"
        )
    new_rows = first_per_key(valid_df).join(existing_df, "event_key", "left_anti")
    return table.append(with_inserted_at(new_rows, "arrived_at"), batch, based_on=state)


def classify_insert_outcomes(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Classify each distinct row of an unvalidated feed by its outcome in an ``insert_new_keys`` merge.

    ``outcome`` is the first match among invalid, no_key, already_stored, inserted and repeat.
    """
    rows = with_inserted_at(feed, "arrived_at").select(
        *FEED_ROW,
        "event_key",
        F.struct(*FEED_ORDER).alias("arrival"),
        DEFAULT_RULES.is_valid().alias("valid")
    )
    key_lookup = (
        rows.filter(F.col("valid") & F.isnotnull("event_key"))
        .groupBy("event_key")
        .agg(F.min("arrival").alias("first_arrival"))
        .join(
            existing_df.select("event_key", F.lit(True).alias("stored")),
            "event_key",
            "left",
        )
    )
    outcome = (
        F.when(~F.col("valid"), "invalid")
        .when(F.isnull("event_key"), "no_key")
        .when(F.col("stored"), "already_stored")
        .when(F.col("arrival") == F.col("first_arrival"), "inserted")
        .otherwise("repeat")
    )
    joined_df = lookup_join(rows.distinct(), key_lookup, ["event_key"], how="left")
    return joined_df.select(*FEED_ROW, "event_key", outcome.alias("outcome"))


def upsert_latest(table: EventTable, valid_df: DataFrame) -> DataFrame:
    """Atomically upsert the latest row of ``valid_df`` for each key into the table.

    An existing event is updated, keeping its id, if the new version differs and arrived after the event was
    inserted. Only date partitions that contained an updated event are rewritten. Returns the ``event_key`` and
    ``action`` (inserted or updated) of every change.
    """
    state = table.state()
    existing_df = table.read(state).select(
        "event_key",
        "event_id",
        "event_date",
        "inserted_at",
        F.struct(*EVENT_FIELDS).alias("stored_fields"),
    )
    is_newer = F.isnull("inserted_at") | (F.col("inserted_at") < F.col("arrived_at"))
    is_changed = F.struct(*EVENT_FIELDS) != F.col("stored_fields")
    action = F.when(F.isnull("event_id"), "inserted").when(
        is_newer & is_changed, "updated"
    )
    changes = materialize(
        last_per_key(valid_df)
        .join(existing_df, "event_key", "left")
        .withColumns({"action": action, "inserted_at": F.col("arrived_at")})
        .filter(F.isnotnull("action"))
        .select(
            "event_key",
            "event_id",
            "event_date",
            *EVENT_FIELDS,
            "inserted_at",
            "action"
        )
    )
    updates = changes.filter(F.col("action") == "updated")
    affected_dates = get_partition_values(updates)
    unchanged_rows = table.read(state, affected_dates).join(
        updates, "event_id", "left_anti"
    )
    table.replace(
        affected_dates,
        unchanged_rows.unionByName(changes, allowMissingColumns=True),
        based_on=state,
    )
    return changes.select("event_key", "action")
