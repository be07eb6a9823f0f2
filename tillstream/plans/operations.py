"""Operational metrics for past ingest runs, derived from batch timings and job logs."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import logs, throughput
from tillstream.sources.datasets import read_table

_BATCHES_SQL = "(SELECT DISTINCT * FROM batch_timings)"

BATCH_RATES_SQL = f"""
SELECT run_id, batch_no, record_count, processing_time_ms,
    ((record_count * 200000 + processing_time_ms) // nullif(2 * processing_time_ms, 0)) / 100 AS records_per_sec,
    processing_time_ms > 10000 AS overran
FROM {_BATCHES_SQL}
"""


def batch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's throughput and whether it overran the trigger interval."""
    return throughput.batch_rates(read_table(spark, data_dir, "batch_timings"))


RUN_THROUGHPUT_SQL = f"""
SELECT run_id, sum(record_count)::BIGINT AS events, count(*) AS batches,
    (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_s,
    sum(record_count) / nullif(elapsed_s, 0) AS events_per_s
FROM {_BATCHES_SQL} GROUP BY run_id
"""


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, batch count, elapsed time and overall throughput of each run."""
    return throughput.run_throughput(read_table(spark, data_dir, "batch_timings"))


BATCH_TIME_STATS_SQL = f"""
SELECT run_id, min(processing_time_ms) AS min_ms, max(processing_time_ms) AS max_ms,
    avg(processing_time_ms) AS avg_ms, median(processing_time_ms) AS median_ms,
    first(batch_no ORDER BY processing_time_ms, batch_no) AS fastest_batch,
    first(batch_no ORDER BY processing_time_ms DESC, batch_no) AS slowest_batch
FROM {_BATCHES_SQL} GROUP BY run_id
"""


def batch_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's min, max, mean and median batch duration, and its fastest and slowest batch."""
    return throughput.batch_time_stats(read_table(spark, data_dir, "batch_timings"))


STEADY_THROUGHPUT_SQL = f"""
SELECT run_id, count(*) AS batches, avg(record_count * 1000 / nullif(processing_time_ms, 0)) AS avg_rate,
    min(processing_time_ms) AS min_ms, max(processing_time_ms) AS max_ms
FROM (SELECT * FROM {_BATCHES_SQL} QUALIFY batch_no > min(batch_no) OVER (PARTITION BY run_id))
GROUP BY run_id
"""


def steady_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean throughput and min/max batch duration, excluding the warm-up batch."""
    return throughput.steady_throughput(read_table(spark, data_dir, "batch_timings"))


_LOG_LINES_SQL = r"""(
    SELECT DISTINCT log_id, line_no, line_text, line_text[20:] AS message,
        try_strptime(regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S')
            ::TIMESTAMPTZ AS logged_at,
        list_transform(regexp_extract_all(message, '\d+')[:3], lambda n: try_cast(n AS BIGINT)) AS numbers
    FROM job_log
)"""

_SUCCESS_SQL = r"' \| INFO     \| BatchMetrics \| Batch \d{1,18} \|'"

LOG_BATCH_METRICS_SQL = rf"""
WITH lines AS {_LOG_LINES_SQL}, progress AS (
    SELECT log_id, line_no, unnest(regexp_extract(
        line_text, 'Stream Progress \| Batch: (\d{{1,18}}) \| Input Rows: (\d{{1,18}}) \|', ['batch', 'input']
    ))
    FROM lines
)
SELECT m.log_id, m.line_no, logged_at, numbers[1] AS batch_no, numbers[2] AS record_count,
    numbers[3] AS processing_time_ms, try_cast(p.input AS BIGINT) - numbers[2] AS dropped_rows
FROM lines m LEFT JOIN progress p
    ON p.log_id = m.log_id AND p.line_no = m.line_no + 1 AND try_cast(p.batch AS BIGINT) = numbers[1]
WHERE logged_at IS NOT NULL AND regexp_full_match(message, {_SUCCESS_SQL}
    || ' Records: \d{{1,18}} \| Processing Time: \d{{1,18}}ms \| Throughput: \d+\.\d\d records/sec')
"""


def log_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batch metrics from the raw logs, including the number of rows dropped by validation."""
    return logs.batch_metrics(read_table(spark, data_dir, "job_log"))


LOG_FAILURE_RECOVERY_SQL = rf"""
WITH lines AS (SELECT *, numbers[1] AS batch_no FROM {_LOG_LINES_SQL} WHERE logged_at IS NOT NULL),
failures AS (
    FROM lines WHERE regexp_matches(message, '^ \| ERROR    \| ingest \| Write of batch \d{{1,18}} failed: ')
),
successes AS (FROM lines WHERE regexp_matches(message, '^' || {_SUCCESS_SQL}))
SELECT f.log_id, f.line_no, f.batch_no, f.logged_at AS failed_at,
    substr(f.message, instr(f.message, ' failed: ') + 9) AS reason, s.logged_at AS recovered_at,
    date_diff('second', f.logged_at, s.logged_at) AS downtime_s
FROM failures f ASOF LEFT JOIN successes s
    ON f.log_id = s.log_id AND f.batch_no = s.batch_no AND f.line_no < s.line_no
"""


def log_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged write failure and the downtime until that batch succeeded."""
    return logs.failure_recovery(read_table(spark, data_dir, "job_log"))
