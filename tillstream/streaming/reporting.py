"""Logging for the ingest jobs. ``operators.logs`` parses these log lines into tables."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

from tillstream.sources.tables import MicroBatch

# Log line format and templates for the messages that contain metrics.
LINE_FORMAT = "%(asctime)s | %(levelname)-8s | %(name)s | %(message)s"
LINE_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
METRICS_MESSAGE = (
    "Batch %d | Records: %d | Processing Time: %dms | Throughput: %.2f records/sec"
)
PROGRESS_MESSAGE = (
    "Stream Progress | Batch: %d | Input Rows: %d | Processed Rows/Sec: %.2f"
)
FAILURE_MESSAGE = "Write of batch %d failed: %s"

log = logging.getLogger("ingest")


class BatchWriteError(RuntimeError):
    """Raised when writing a micro-batch to the sink fails."""


def line_formatter() -> logging.Formatter:
    """Return a log formatter that uses ``LINE_FORMAT`` with UTC timestamps."""
    formatter = logging.Formatter(LINE_FORMAT, LINE_TIME_FORMAT)
    formatter.converter = time.gmtime
    return formatter


def batch_rate(records: int, millis: int) -> float | None:
    """Return records per second, rounded half up to two decimals, or None if the duration is 0 ms."""
    return (
        float(
            (Decimal(records * 1000) / millis).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        if millis
        else None
    )


def report_success(batch: MicroBatch, records: int, millis: int) -> None:
    throughput = batch_rate(records, millis) or 0.0
    logging.getLogger("BatchMetrics").info(
        METRICS_MESSAGE, batch.batch_no, records, millis, throughput
    )


@contextmanager
def reporting_failure(batch: MicroBatch, records: int) -> Iterator[None]:
    """Log any exception from the block and re-raise it as ``BatchWriteError`` with the batch number and size."""
    try:
        yield
    except Exception as error:
        reason = str(error).strip().partition("\n")[0]
        log.error(FAILURE_MESSAGE, batch.batch_no, reason)
        log.error(
            "Batch %d had %d rows; a restart will redo it", batch.batch_no, records
        )
        raise BatchWriteError(
            f"Write of batch {batch.batch_no} with {records} rows failed: {reason}"
        ) from error
