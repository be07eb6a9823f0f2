import logging
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.building import make_event, rows, table
from tests.comparing import connect_duckdb
from tillstream.operators.throughput import run_report
from tillstream.plans.ingest import (
    STREAM_INGEST_TO_TABLE_SQL,
    ingest_run_report,
    live_ingest_latency,
    stream_progress,
)
from tillstream.plans.inputs import VALID_RECORDS_SQL, read_archived_files
from tillstream.schema import FILE_NAME
from tillstream.sources.event_table import EventTable

OVERLONG_EVENT = make_event(user_id="u" * 51)
INVALID_EVENT = make_event(event_type="click")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def events(spark, tmp_path):
    return EventTable(spark, tmp_path / "events").create([FILE_NAME])


def test_micro_batches_respect_file_limit_and_arrival_order(spark, awkward):
    files = read_archived_files(spark, awkward).filter(
        F.col("file_name").endswith(".csv")
    )
    batches = (
        stream_progress(spark, awkward)
        .join(files, "file_name")
        .groupBy("micro_batch_id", "input_rows")
        .agg(
            F.sum("file_records"), F.count("*"), F.min("landed_at"), F.max("landed_at")
        )
    )
    batch_ids, input_rows, record_counts, file_counts, first_arrivals, last_arrivals = (
        zip(*sorted(rows(batches)))
    )
    assert batch_ids == (0, 1, 2, 3) and input_rows == record_counts
    assert max(file_counts) <= -(-files.count() // 4)
    assert all(last <= first for last, first in zip(last_arrivals, first_arrivals[1:]))


def test_all_valid_events_become_queryable_during_live_ingest(spark, awkward):
    [report] = live_ingest_latency(spark, awkward).collect()
    assert (
        report.events
        == connect_duckdb(awkward)
        .sql(STREAM_INGEST_TO_TABLE_SQL)
        .to_arrow_table()
        .num_rows
    )
    assert report.micro_batches > 4
    assert report.events_per_s == pytest.approx(report.events / report.elapsed_s)
    assert (
        0
        < report.min_delay_s
        <= report.avg_delay_s
        <= report.max_delay_s
        <= report.elapsed_s
    )


def test_run_report_counts_all_valid_records(spark, awkward):
    [report] = ingest_run_report(spark, awkward).collect()
    assert [(report.events,)] == connect_duckdb(awkward).sql(
        f"SELECT count(*) FROM {VALID_RECORDS_SQL}"
    ).fetchall()
    assert report.batches == 4
    assert 0 < report.min_ms <= report.median_ms <= report.max_ms
