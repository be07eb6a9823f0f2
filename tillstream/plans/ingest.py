"""Streaming ingestion into a Parquet table: normal runs, restarts and failure recovery."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import sum_prices
from tillstream.operators.landing_audit import (
    is_published,
    reconcile,
    extract_record_lines,
)
from tillstream.operators.throughput import run_report
from tillstream.operators.validation import validate
from tillstream.plans.inputs import (
    FIELDS_SQL,
    IS_OVERLONG_SQL,
    LANDING_RECORDS_SQL,
    SCORE_SQL,
    VALID_FEED_SQL,
    VALID_RECORDS_SQL,
    read_archived_files,
    build_backlog_settings,
    create_empty_landing,
    create_empty_table,
    create_feed_stream,
    files_per_batch,
    ingest_with_injected_failure,
    create_keyed_table,
    read_recorded_feed,
    restore_landing,
)
from tillstream.schema import EVENT_FIELDS, FEED_ROW, FILE_NAME, STORED_FIELDS
from tillstream.sources.landing import parse_lines
from tillstream.sources.tables import MicroBatch, ParquetTable, MetadataTable
from tillstream.streaming import runner
from tillstream.streaming.feed_ingest import start_keyed_ingest
from tillstream.streaming.ingest import SCORE_COLUMNS, IngestJob, Overlong
from tillstream.streaming.load_test import summarize_ingest_latency, run_under_load
from tillstream.workspace import create_scratch_dir

CLEAN_STOP_AT = datetime(2025, 3, 24, tzinfo=UTC)
PROGRESS_LOST_AT = datetime(2025, 3, 31, tzinfo=UTC)
LIVE_DELIVERIES = 10

STREAM_INGEST_TO_TABLE_SQL = f"""
SELECT {FIELDS_SQL}, arrived_at AS inserted_at FROM {VALID_RECORDS_SQL} WHERE NOT {IS_OVERLONG_SQL}
"""


def stream_ingest_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ingest job: stream the CSV files into an empty event table and return its rows."""
    landing, file_count = restore_landing(spark, data_dir)
    table = create_empty_table(spark)
    IngestJob(landing, table, build_backlog_settings(spark, file_count)).run()
    return table.read().select(*STORED_FIELDS)


INGEST_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) AS expected_rows, count(*) AS stored_rows, 0::BIGINT AS missing_rows,
    0::BIGINT AS surplus_rows
FROM {VALID_RECORDS_SQL} GROUP BY file_name
"""


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, then check that each file's valid events were stored or quarantined exactly once."""
    landing, file_count = restore_landing(spark, data_dir)
    table = create_empty_table(spark, [FILE_NAME])
    job = IngestJob(landing, table, build_backlog_settings(spark, file_count))
    job.run()
    actual = table.read().unionByName(job.overlong.read(), allowMissingColumns=True)
    # Read the expected rows from the archive so that lines dropped by the landing reader are reported as missing.
    expected = parse_lines(extract_record_lines(read_archived_files(spark, data_dir)))
    return reconcile(validate(expected, clock="arrived_at"), actual)


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and summarize its metrics: throughput, batch durations and steady-state rate."""
    landing, file_count = restore_landing(spark, data_dir)
    job = IngestJob(
        landing, create_empty_table(spark), build_backlog_settings(spark, file_count)
    )
    job.run()
    return run_report(job.metrics.read())


def live_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver files while the ingest job runs, and measure throughput and latency from landing to being queryable.

    Delivery, triggers and latency use wall-clock time. Validation uses the recorded arrival time, as in all plans.
    """
    archive = read_archived_files(spark, data_dir).withColumn(
        "landed_at", F.lit(None).cast("timestamp")
    )
    landing = create_empty_landing(spark)
    file_count = archive.count()
    landing.announce(archive)
    overrides = {
        "trigger_interval": "250 milliseconds",
        "files_per_batch": files_per_batch(file_count, LIVE_DELIVERIES),
    }
    job = IngestJob(
        landing,
        create_empty_table(spark),
        replace(
            build_backlog_settings(spark, file_count, count_per_file=True), **overrides
        ),
    )

    arrival_s = F.unix_seconds("arrived_at")
    start_s, end_s = archive.agg(
        F.nvl(F.min(arrival_s), F.lit(0)), F.nvl(F.max(arrival_s), F.lit(0))
    ).first()
    delivery_no = F.floor(
        (arrival_s - start_s) * LIVE_DELIVERIES / (end_s - start_s + 1)
    )
    run_under_load(
        job,
        (archive.filter(delivery_no == i) for i in range(LIVE_DELIVERIES)),
        landing.restore,
    )
    return summarize_ingest_latency(landing.files(), job.file_metrics())


STREAM_BATCH_METRICS_SQL = f"""
SELECT file_name, count(*) AS record_count, count(*) FILTER (score = 0.8) AS score_08,
    count(*) FILTER (score = 0.9) AS score_09, count(*) FILTER (score = 1.0) AS score_10
FROM (SELECT file_name, {SCORE_SQL} AS score FROM {VALID_RECORDS_SQL}) GROUP BY ALL
"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return its metrics: counts and scores per file, duration and rate per batch."""
    landing, file_count = restore_landing(spark, data_dir)
    settings = build_backlog_settings(
        spark, file_count, overlong=Overlong.STORE, count_per_file=True
    )
    job = IngestJob(landing, create_empty_table(spark), settings)
    job.run()
    batch_columns = (
        F.col("batch_no").alias("micro_batch_id"),
        "processing_time_ms",
        "records_per_sec",
    )
    return job.file_metrics().select(
        "file_name", "record_count", *SCORE_COLUMNS, *batch_columns
    )


STREAM_PROGRESS_SQL = f"SELECT file_name, count(*) AS file_records FROM {LANDING_RECORDS_SQL} GROUP BY ALL"


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the files oldest first, a quarter per micro-batch, and join each to its batch's progress metrics."""
    landing, file_count = restore_landing(spark, data_dir)
    settings = build_backlog_settings(spark, file_count)
    records = landing.stream(settings.files_per_batch).select("file_name")

    def count_by_file(batch_df: DataFrame, batch_no: int) -> DataFrame:
        counts = batch_df.groupBy("file_name").agg(F.count("*").alias("file_records"))
        return counts.withColumn("batch_no", F.lit(batch_no).cast("long"))

    files_table = ParquetTable(spark, f"{settings.side_tables}/files").create(
        count_by_file(records, 0).schema
    )
    progress_table = MetadataTable(spark, f"{settings.side_tables}/progress")

    def write_file_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        files_table.append(count_by_file(batch_df, batch.batch_no), batch)

    with landing.folder.reading_many_files():
        runner.monitor_query(
            runner.start(records, write_file_counts, settings), progress_table
        )
    batch_columns = (
        F.col("batch_no").alias("micro_batch_id"),
        "input_rows",
        "processed_rows_per_sec",
    )
    return (
        files_table.read()
        .join(progress_table.read(), "batch_no")
        .select("file_name", "file_records", *batch_columns)
    )


STREAM_RESUME_AFTER_STOP_SQL = f"""
SELECT file_name, if(arrived_at < '{CLEAN_STOP_AT}', 1, 2) AS run_no, count(*) AS stored_rows,
    sum(price)::DECIMAL(20,2) AS price_total
FROM {VALID_RECORDS_SQL} GROUP BY ALL
"""


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest job, deliver more files and resume from the checkpoint. Report which run stored each file."""
    return _ingest_in_two_runs(spark, data_dir, CLEAN_STOP_AT, lose_progress=False)


STREAM_RESTART_LOST_PROGRESS_SQL = f"""
SELECT file_name, if(arrived_at < '{PROGRESS_LOST_AT}', 1, 2) AS run_no, count(*) AS stored_rows
FROM {VALID_RECORDS_SQL} GROUP BY ALL
"""


def stream_restart_without_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the ingest job without its checkpoint, skipping files that are already stored."""
    return _ingest_in_two_runs(
        spark, data_dir, PROGRESS_LOST_AT, lose_progress=True
    ).drop("price_total")


def _ingest_in_two_runs(
    spark: SparkSession, data_dir: str, stop_at: datetime, lose_progress: bool
) -> DataFrame:
    archive = read_archived_files(spark, data_dir)
    landing = create_empty_landing(spark)
    table = create_empty_table(spark, [FILE_NAME])
    settings = build_backlog_settings(
        spark, archive.filter(is_published()).count(), overlong=Overlong.STORE
    )

    landing.restore(archive.filter(F.col("arrived_at") < stop_at))
    IngestJob(landing, table, settings).run()
    run_no = F.when(F.col("load_no") <= table.state().load_no, 1).otherwise(2)

    landing.restore(archive.filter(F.col("arrived_at") >= stop_at))
    if lose_progress:
        settings = replace(
            settings,
            checkpoint=create_scratch_dir(spark, "checkpoint"),
            skip_stored_files=True,
        )
    IngestJob(landing, table, settings).run()
    grouped_by_file = table.read().groupBy("file_name")
    return grouped_by_file.agg(
        F.min(run_no).alias("run_no"),
        F.count("*").alias("stored_rows"),
        sum_prices().alias("price_total"),
    )


STREAM_FAILURE_REPLAY_SQL = f"""
SELECT event_timestamp::DATE AS event_date, event_type, count(*) AS stored_rows,
    sum(price)::DECIMAL(20,2) AS price_total
FROM {VALID_FEED_SQL} GROUP BY ALL
"""


def stream_failure_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one write failure, restart, and aggregate the stored rows to show that no data is lost."""
    table = create_empty_table(spark)
    ingest_with_injected_failure(spark, data_dir, table.append, after_writing=False)
    groups = table.read().groupBy("event_date", "event_type")
    return groups.agg(
        F.count("*").alias("stored_rows"), sum_prices().alias("price_total")
    )


STREAM_IDEMPOTENT_SINK_SQL = f"""
SELECT batch_id, row_no, {FIELDS_SQL}, arrived_at AS inserted_at FROM {VALID_FEED_SQL}
"""


def stream_idempotent_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail between a write and its checkpoint commit, restart, and return the table. The replay adds no duplicates."""
    table = create_empty_table(
        spark, read_recorded_feed(spark, data_dir).select(*FEED_ROW).schema.fields
    )
    ingest_with_injected_failure(spark, data_dir, table.append, after_writing=True)
    return table.read().select("event_id", *FEED_ROW, *EVENT_FIELDS, "inserted_at")


STREAM_KEYED_INGEST_SQL = f"""
SELECT event_key, {FIELDS_SQL}, inserted_at, false AS is_new FROM keyed_events
UNION ALL
SELECT event_key, {FIELDS_SQL}, arrived_at, true
FROM {VALID_FEED_SQL} ANTI JOIN keyed_events USING (event_key) WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY arrived_at, batch_id, row_no) = 1
"""


def stream_keyed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the keyed table, inserting only new keys, and return the table."""
    feed, settings = create_feed_stream(spark, data_dir)
    table = create_keyed_table(spark, data_dir)
    is_new = F.col("load_no") > table.state().load_no
    runner.monitor_query(start_keyed_ingest(feed, table, settings))
    return table.read().select("event_key", *STORED_FIELDS, is_new.alias("is_new"))
