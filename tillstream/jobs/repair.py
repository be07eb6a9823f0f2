"""Repair an event table from its source landing files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import fingerprint
from tillstream.functions.rules import DEFAULT_RULES, ValidationRules, is_overlong
from tillstream.operators.landing_audit import is_published
from tillstream.operators.skew import explode_range, lookup_join, scan_in_order
from tillstream.operators.validation import validate
from tillstream.schema import EVENT_FIELDS
from tillstream.sources.event_table import EventTable
from tillstream.sources.landing import LandingFolder
from tillstream.sources.tables import get_partition_values
from tillstream.workspace import materialize

COMPARISON_COLUMNS = ("file_name", *EVENT_FIELDS)


def repair(
    table: EventTable,
    landing: LandingFolder,
    clock: Column | str = "landed_at",
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the table so each event in each landing file appears as often as the ingest would have written it.

    Surplus rows are deleted, highest id first, and missing rows are inserted; a modified row counts as one of each.
    Correct rows keep their ids, and rows that reference no file in the folder are left unchanged. The repair is atomic
    and idempotent: an interrupted run changes nothing, and repeating a completed run is a no-op.

    Returns the ``restored_rows`` and ``removed_rows`` counts for each ``file_name`` that needed repair.
    """
    state = table.state()
    readable_files = landing.files().filter(is_published() & F.isnotnull("content"))
    actual_df = lookup_join(
        table.read(state),
        materialize(readable_files.select("file_name")),
        ["file_name"],
        "left_semi",
    )
    expected_df = validate(landing.read(), clock, rules).filter(~is_overlong())
    count_diff = F.col("wanted") - F.col("found")
    mismatches = materialize(
        expected_df.select(*COMPARISON_COLUMNS, "inserted_at")
        .unionByName(
            actual_df.select(*COMPARISON_COLUMNS, "event_id"), allowMissingColumns=True
        )
        .groupBy(*COMPARISON_COLUMNS)
        .agg(
            F.count("inserted_at").alias("wanted"),
            F.count("event_id").alias("found"),
            F.max("inserted_at").alias("inserted_at"),
        )
        .filter(count_diff != 0)
    )

    surplus_rows = _find_surplus_rows(
        table.read(state), mismatches.filter(count_diff < 0)
    )
    affected_dates = get_partition_values(surplus_rows)
    unchanged_rows = table.read(state, affected_dates).join(
        surplus_rows, "event_id", "left_anti"
    )
    missing_rows = explode_range(mismatches, count_diff, "copy").select(
        *COMPARISON_COLUMNS, "inserted_at"
    )
    table.replace(
        affected_dates,
        unchanged_rows.unionByName(missing_rows, allowMissingColumns=True),
        based_on=state,
    )
    return mismatches.groupBy("file_name").agg(
        F.sum(F.greatest(count_diff, F.lit(0))).alias("restored_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("removed_rows"),
    )


def _find_surplus_rows(stored_df: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return the ``event_id`` and ``event_date`` of rows in excess of each event's expected (``wanted``) count."""
    # Wrap the columns in a struct for null-safe equality in the join.
    key_exprs = (
        fingerprint(COMPARISON_COLUMNS),
        F.struct(*COMPARISON_COLUMNS).alias("content"),
    )
    join_keys = ["fingerprint", "content"]
    matched_df = lookup_join(
        stored_df.select("event_id", "event_date", *key_exprs),
        mismatches.select("wanted", *key_exprs),
        join_keys,
    )
    ranked_df = scan_in_order(materialize(matched_df), join_keys, ["event_id"])
    return materialize(
        ranked_df.filter(F.col("position") > F.col("wanted")).select(
            "event_id", "event_date"
        )
    )
