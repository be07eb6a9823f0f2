"""Batch plans that parse, audit, load and export files in the landing directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.backfill import reconcile_backfill, backfill
from tillstream.operators import landing_audit
from tillstream.operators.revenue import revenue_by_category
from tillstream.operators.validation import validate
from tillstream.plans.inputs import (
    FIELDS_SQL,
    IS_OVERLONG_SQL,
    IS_VALID_SQL,
    LANDING_LINES_SQL,
    LANDING_RECORDS_SQL,
    VALID_RECORDS_SQL,
    read_archived_files,
    create_empty_table,
    restore_landing,
    stored_events,
)
from tillstream.schema import CSV_HEADER, EVENT_FIELDS
from tillstream.sources.datasets import read_table
from tillstream.sources.event_table import EventTable
from tillstream.sources.landing_export import publish_events, read_published
from tillstream.sources.synthetic import synthetic_events
from tillstream.sources.tables import ParquetTable
from tillstream.workspace import create_scratch_dir

LOAD_TEST_STARTS = datetime(2025, 3, 3, tzinfo=UTC)

TYPED_CSV_SCAN_SQL = (
    f"SELECT file_name, {FIELDS_SQL}, corrupt_record FROM {LANDING_RECORDS_SQL}"
)


def typed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV records into typed columns, keeping the raw line for malformed records."""
    landing, _ = restore_landing(spark, data_dir)
    return landing.read().select("file_name", *EVENT_FIELDS, "corrupt_record")


LANDING_TO_REVENUE_REPORT_SQL = f"""
SELECT product_category, count(*) AS purchases, sum(price)::DECIMAL(20,2) AS revenue,
    rank() OVER (ORDER BY sum(price) DESC NULLS FIRST)::INT AS revenue_rank
FROM {VALID_RECORDS_SQL} WHERE event_type = 'purchase' GROUP BY product_category
"""


def landing_to_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw CSV records, load them into an event table and report revenue per category."""
    landing, _ = restore_landing(spark, data_dir)
    table = create_empty_table(spark)
    table.append(validate(landing.read(), clock="arrived_at"))
    return revenue_by_category(table.read())


BACKFILL_WITH_QUARANTINE_SQL = f"""
SELECT file_name, count(ok) AS records, count(*) FILTER (ok AND NOT overlong) AS stored_rows,
    count(*) FILTER (NOT ok) AS rejected_rows, count(*) FILTER (ok AND overlong) AS overlong_rows
FROM landing_files LEFT JOIN (
    SELECT file_name, {IS_VALID_SQL} AS ok, {IS_OVERLONG_SQL} AS overlong FROM {LANDING_RECORDS_SQL}
) USING (file_name)
WHERE suffix(file_name, '.csv') GROUP BY ALL
"""


def backfill_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all landing files in one batch, quarantine rows that cannot be stored and reconcile counts per file."""
    landing, _ = restore_landing(spark, data_dir)
    table = EventTable(spark, create_scratch_dir(spark, "events"))
    quarantine = ParquetTable(spark, create_scratch_dir(spark, "quarantine"))
    backfill(landing, table, quarantine, clock="arrived_at")
    return reconcile_backfill(
        read_archived_files(spark, data_dir), table.read(), quarantine.read()
    )


LANDING_FILE_AUDIT_SQL = rf"""
SELECT file_name,
    CASE WHEN suffix(file_name, '.csv') THEN 'published' WHEN suffix(file_name, '.csv.tmp') THEN 'unfinished'
        ELSE 'foreign' END AS status,
    regexp_full_match(file_name, 'events_\d{{8}}_\d{{6}}_\d+\.csv') AS name_ok,
    coalesce(lines[1] = '{CSV_HEADER}', false) AS header_ok, greatest(len(lines) - 1, 0) AS records,
    CASE WHEN records > 0 THEN
        nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name)
    END AS copy_of
FROM {LANDING_LINES_SQL}
"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landing files for invalid names, invalid headers, incomplete writes and duplicate deliveries."""
    return landing_audit.audit_files(read_archived_files(spark, data_dir))


LANDING_BACKLOG_SQL = """
WITH files AS (
    SELECT date_trunc('hour', landed_at) AS landed, date_trunc('hour', arrived_at) AS taken,
        (epoch_us(arrived_at) - epoch_us(landed_at)) / 1e6 AS wait
    FROM landing_files WHERE suffix(file_name, '.csv')
)
SELECT hour, count(*) FILTER (landed = hour) AS files_landed, count(*) FILTER (taken = hour) AS files_read,
    count(*) FILTER (landed <= hour AND taken > hour) AS waiting_at_end,
    max(wait) FILTER (taken = hour) AS max_wait_s
FROM (SELECT landed AS hour FROM files UNION SELECT taken FROM files)
JOIN files ON hour BETWEEN least(landed, taken) AND greatest(landed, taken) GROUP BY ALL
"""


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files landed, read and still pending for each hour."""
    return landing_audit.hourly_backlog(read_archived_files(spark, data_dir))


CSV_LANDING_EXPORT_SQL = """
SELECT nullif(user_id, '') AS user_id, nullif(event_type, '') AS event_type,
    nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
    nullif(product_category, '') AS product_category, price,
    date_trunc('second', event_timestamp) AS event_timestamp, nullif(session_id, '') AS session_id,
    nullif(device_type, '') AS device_type
FROM user_events
"""


def csv_landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events as CSV files of up to 10,000 rows each, then read them back."""
    landing_dir = create_scratch_dir(spark, "landing")
    publish_events(stored_events(spark, data_dir), landing_dir, rows_per_file=10_000)
    return read_published(spark, landing_dir)


def load_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic events from catalog names and prices, matching the stored event count."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return synthetic_events(
        catalog, stored_events(spark, data_dir).count(), LOAD_TEST_STARTS
    )
