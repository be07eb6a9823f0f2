"""Batch backfill from a landing folder, with record count reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.rules import DEFAULT_RULES, ValidationRules, is_overlong
from tillstream.operators.dedup import get_existing_keys, exclude_existing_keys
from tillstream.operators.landing_audit import is_published
from tillstream.operators.validation import with_inserted_at
from tillstream.schema import FILE_NAME
from tillstream.sources.event_table import EventTable
from tillstream.sources.landing import LandingFolder
from tillstream.sources.tables import ParquetTable
from tillstream.workspace import materialize

OVERLONG_REASON = "overlong"


def backfill(
    landing: LandingFolder,
    table: EventTable,
    quarantine: ParquetTable,
    clock: Column | str = "landed_at",
    rules: ValidationRules = DEFAULT_RULES,
) -> None:
    """Load the records that the streaming ingest would accept, and quarantine the rest with a ``reason``.

    By default, events are validated as of their file's landing time, since wall-clock time would mark all
    historical data as stale. Each table skips files it has already loaded, so the job is idempotent and can
    be rerun after a crash between the two writes or after new files arrive.
    """
    reason = F.coalesce(
        F.get(rules.broken(), 0), F.when(is_overlong(), OVERLONG_REASON)
    )
    records = materialize(
        with_inserted_at(landing.read(), clock).withColumn("reason", reason)
    )
    quarantine.create(records.schema)
    table.create([FILE_NAME])
    for target, condition in (
        (quarantine, F.isnotnull("reason")),
        (table, F.isnull("reason")),
    ):
        state = target.state()
        loaded_files = get_existing_keys(target.read(state), ["file_name"])
        target.append(
            exclude_existing_keys(records.filter(condition), loaded_files),
            based_on=state,
        )


def reconcile_backfill(
    files: DataFrame, stored_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count total, stored, rejected and overlong records for each CSV file in ``files``, including empty files."""
    outcome = F.col("fate")
    outcomes = (
        stored_df.select("file_name", F.lit("stored").alias("fate"))
        .union(
            quarantined_df.select(
                "file_name",
                F.when(F.col("reason") == OVERLONG_REASON, OVERLONG_REASON).otherwise(
                    "rejected"
                ),
            )
        )
        .union(files.filter(is_published()).select("file_name", F.lit(None)))
    )
    return outcomes.groupBy("file_name").agg(
        F.count(outcome).alias("records"),
        *(
            F.count_if(outcome == name).alias(f"{name}_rows")
            for name in ("stored", "rejected", OVERLONG_REASON)
        ),
    )
