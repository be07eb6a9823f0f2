"""Helpers for building small test inputs and inspecting results. All values are synthetic."""

import csv
import io
import os
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import EVENT_FIELDS

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
PRICE = pa.decimal128(10, 2)
_EVENT_COLUMNS = dict.fromkeys(EVENT_FIELDS, TEXT) | {
    "price": PRICE,
    "event_timestamp": TIMESTAMP,
}
_EVENT_COLUMNS_WITHOUT_TIMESTAMP = {
    name: data_type
    for name, data_type in _EVENT_COLUMNS.items()
    if name != "event_timestamp"
}

TABLE_SCHEMAS = {
    "user_events": {"event_id": LONG, **_EVENT_COLUMNS, "inserted_at": TIMESTAMP},
    "keyed_events": {
        "event_key": TEXT,
        "event_id": LONG,
        **_EVENT_COLUMNS,
        "inserted_at": TIMESTAMP,
    },
    "loaded_events": {
        "event_id": LONG,
        "file_name": TEXT,
        **_EVENT_COLUMNS,
        "inserted_at": TIMESTAMP,
    },
    "incoming_events": {
        "batch_id": LONG,
        "row_no": INT,
        "arrived_at": TIMESTAMP,
        "event_key": TEXT,
        **_EVENT_COLUMNS,
    },
    "landing_files": {
        "file_name": TEXT,
        "landed_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
        "content": TEXT,
    },
    "direct_inserts": {
        "statement_id": LONG,
        "row_no": INT,
        "issued_at": TIMESTAMP,
        **_EVENT_COLUMNS_WITHOUT_TIMESTAMP,
        "sets_inserted_at": pa.bool_(),
        "inserted_at": TIMESTAMP,
    },
    "product_catalog": {
        "product_category": TEXT,
        "slot": INT,
        "product_name": TEXT,
        "price": PRICE,
    },
    "batch_timings": {
        "run_id": LONG,
        "batch_no": LONG,
        "started_at": TIMESTAMP,
        "record_count": LONG,
        "processing_time_ms": LONG,
    },
    "job_log": {"log_id": LONG, "line_no": INT, "line_text": TEXT},
}

# The test session's time zone switches to daylight saving time in the 24 hours before this timestamp.
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
CSV_HEADER = ",".join(EVENT_FIELDS)


def noon_plus(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_event(**overrides: object) -> dict:
    """Return a complete, valid view event at noon, with ``overrides`` applied."""
    return {
        "user_id": "user_1",
        "event_type": "view",
        "product_id": "P1",
        "product_name": "Lamp",
        "product_category": "Home",
        "price": Decimal("20.00"),
        "event_timestamp": NOON,
        "session_id": "s1",
        "device_type": "mobile",
    } | overrides


def make_purchase(**overrides: object) -> dict:
    return make_event(event_type="purchase", **overrides)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_stored_events(spark: SparkSession, *events: dict) -> DataFrame:
    """Build a DataFrame of stored events. By default, IDs start at 1 and ``inserted_at`` is noon."""
    rows = [
        {"event_id": event_id, "inserted_at": NOON} | event
        for event_id, event in enumerate(events, 1)
    ]
    return table(
        spark,
        "keyed_events" if events and "event_key" in events[0] else "user_events",
        rows,
    )


def feed(spark: SparkSession, *events: dict) -> DataFrame:
    """Build a DataFrame of incoming events. Defaults to one batch arriving at noon, with a unique key per row."""
    defaults = {"batch_id": 1, "arrived_at": NOON}
    rows = [
        defaults | {"row_no": row_no, "event_key": f"k{row_no}"} | event
        for row_no, event in enumerate(events, 1)
    ]
    return table(spark, "incoming_events", rows)


def csv_line(fields: dict) -> str:
    timestamp = fields["event_timestamp"]
    values = fields | {
        "event_timestamp": (
            f"{timestamp:%Y-%m-%d %H:%M:%S}"
            if isinstance(timestamp, datetime)
            else timestamp
        )
    }
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        values[name] for name in EVENT_FIELDS
    )
    return buffer.getvalue()


def write_landing_file(landing_dir: Path, file_name: str, *records: dict | str) -> None:
    """Write a CSV landing file. Modification times start at noon and increase by one second per file."""
    landing_dir.mkdir(exist_ok=True)
    mtime = NOON.timestamp() + len(list(landing_dir.iterdir()))
    lines = [
        record if isinstance(record, str) else csv_line(record) for record in records
    ]
    (landing_dir / file_name).write_bytes("\r\n".join([CSV_HEADER, *lines]).encode())
    os.utime(landing_dir / file_name, (mtime, mtime))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples, preserving row order, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column, with nulls last."""
    return sorted(
        (row[0] for row in rows(df, column)), key=lambda value: (value is None, value)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plan of each query Spark executes during it."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    previous_ids = {query.executionId() for query in list_executions()}
    action()
    return [
        query.physicalPlanDescription()
        for query in list_executions()
        if query.executionId() not in previous_ids
    ]
