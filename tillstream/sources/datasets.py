"""Table schemas and a reader for a dataset directory, which holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import EVENT_SCHEMA


def _event_columns(without: str | None = None) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in EVENT_SCHEMA
        if field.name != without
    )


TABLE_COLUMNS = {
    # Archive of the landing directory. landed_at is when a file was written; arrived_at is when ingest picked it up.
    "landing_files": "file_name string, landed_at timestamp, arrived_at timestamp, content string",
    # Recorded feed before validation. Rows with the same batch_id and row_no are duplicates.
    "incoming_events": f"batch_id bigint, row_no int, arrived_at timestamp, event_key string, {_event_columns()}",
    # Stored events, plus a variant with the producer-assigned event_key as a unique key.
    "user_events": f"event_id bigint, {_event_columns()}, inserted_at timestamp",
    "keyed_events": f"event_key string, event_id bigint, {_event_columns()}, inserted_at timestamp",
    # Stored events with their source landing file. Rows may be missing, duplicated or altered.
    "loaded_events": f"event_id bigint, file_name string, {_event_columns()}, inserted_at timestamp",
    # Rows from manual INSERT statements.
    "direct_inserts": (
        f"statement_id bigint, row_no int, issued_at timestamp, {_event_columns(without='event_timestamp')}, "
        "sets_inserted_at boolean, inserted_at timestamp"
    ),
    # List prices. slot is the product's position within its category.
    "product_catalog": "product_category string, slot int, product_name string, price decimal(10,2)",
    # Micro-batch timings and log lines from past ingest runs.
    "batch_timings": (
        "run_id bigint, batch_no bigint, started_at timestamp, record_count bigint, processing_time_ms bigint"
    ),
    "job_log": "log_id bigint, line_no int, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table stored as either a single Parquet file or a directory of files."""
    return spark.read.schema(TABLE_COLUMNS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
