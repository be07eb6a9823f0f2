"""Parse the ingest job's log lines (``log_id``, ``line_no``, ``line_text``) into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import parse_utc
from tillstream.operators.skew import scan_in_order
from tillstream.workspace import materialize

# Regex patterns for batch status and metrics lines. Log levels are padded to eight characters.
_TIME = r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"
_NUMBER = r"(\d{1,18})"
SUCCESS_LINE = rf"{_TIME} \| INFO     \| BatchMetrics \| Batch {_NUMBER} \|"
METRICS_LINE = (
    rf"{SUCCESS_LINE} Records: {_NUMBER} \| Processing Time: {_NUMBER}ms"
    r" \| Throughput: \d+\.\d\d records/sec\z"
)
PROGRESS_TEXT = rf"Stream Progress \| Batch: {_NUMBER} \| Input Rows: {_NUMBER} \|"
FAILURE_LINE = (
    rf"(?s){_TIME} \| ERROR    \| ingest \| Write of batch {_NUMBER} failed: (.*)"
)


def batch_metrics(log_lines: DataFrame) -> DataFrame:
    """Parse batch metrics, returning one row per complete metrics line.

    ``dropped_rows`` counts rows rejected by validation. It is null unless the next line reports that batch's
    input rows.
    """
    metrics = _filter_matching_lines(log_lines, METRICS_LINE).select(
        "log_id",
        "line_no",
        parse_utc(_extract_group(METRICS_LINE, 1)).alias("logged_at"),
        _number(METRICS_LINE, 2).alias("batch_no"),
        _number(METRICS_LINE, 3).alias("record_count"),
        _number(METRICS_LINE, 4).alias("processing_time_ms"),
    )
    progress = _filter_matching_lines(log_lines, PROGRESS_TEXT).select(
        "log_id",
        (F.col("line_no").cast("long") - 1).alias("line_no"),
        _number(PROGRESS_TEXT, 1).alias("batch_no"),
        _number(PROGRESS_TEXT, 2).alias("input_rows"),
    )
    return (
        metrics.filter(F.isnotnull("logged_at"))
        .distinct()
        .join(progress.distinct(), ["log_id", "line_no", "batch_no"], "left")
        .select(
            *metrics.columns,
            (F.col("input_rows") - F.col("record_count")).alias("dropped_rows"),
        )
    )


def failure_recovery(log_lines: DataFrame) -> DataFrame:
    """Return one row per failed write, with the time at which that batch next succeeded in the same log."""
    is_failure = F.col("line_text").rlike(FAILURE_LINE)

    def extract_field(index: int) -> Column:
        return F.when(is_failure, _extract_group(FAILURE_LINE, index)).otherwise(
            _extract_group(SUCCESS_LINE, index)
        )

    attempts = _filter_matching_lines(
        log_lines, f"{SUCCESS_LINE}|{FAILURE_LINE}"
    ).select(
        "log_id",
        "line_no",
        parse_utc(extract_field(1)).alias("logged_at"),
        extract_field(2).try_cast("long").alias("batch_no"),
        F.when(is_failure, _extract_group(FAILURE_LINE, 3)).alias("reason"),
    )
    attempts_with_recovery = scan_in_order(
        materialize(attempts.distinct()).filter(F.isnotnull("logged_at")),
        keys=["log_id", "batch_no"],
        order=[-F.col("line_no").cast("long")],
        recovered_at=F.when(F.isnull("reason"), F.col("logged_at")),
    )
    return attempts_with_recovery.filter(F.isnotnull("reason")).select(
        "log_id",
        "line_no",
        "batch_no",
        F.col("logged_at").alias("failed_at"),
        "reason",
        "recovered_at",
        (F.unix_seconds("recovered_at") - F.unix_seconds("logged_at")).alias(
            "downtime_s"
        ),
    )


def _filter_matching_lines(log_lines: DataFrame, pattern: str) -> DataFrame:
    return log_lines.filter(F.col("line_text").rlike(pattern))


def _extract_group(pattern: str, index: int) -> Column:
    return F.regexp_extract("line_text", pattern, index)


def _number(pattern: str, index: int) -> Column:
    return _extract_group(pattern, index).try_cast("long")
