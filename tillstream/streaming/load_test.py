"""Load testing helpers that measure an ingest job's throughput and end-to-end latency."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import seconds_between
from tillstream.streaming.ingest import IngestJob


def run_under_load(
    job: IngestJob,
    input_batches: Iterable[DataFrame],
    publish: Callable[[DataFrame], object],
) -> None:
    """Run ``job`` while publishing the input batches in sequence, and stop it once all input is processed."""
    with job.landing.folder.reading_many_files():
        query = job.start()
        try:
            for input_batch in input_batches:
                publish(input_batch)
            query.processAllAvailable()
            # The first call may return based on a directory listing that started before the last file landed.
            query.processAllAvailable()
        finally:
            query.stop()


def summarize_ingest_latency(files: DataFrame, file_metrics: DataFrame) -> DataFrame:
    """Return a one-row summary of sustained throughput and latency from file landing to write completion.

    ``files`` has each file's ``landed_at``; ``file_metrics`` comes from the ingest job. The mean is event-weighted.
    """
    written_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("processing_time_ms") * 1000
    )
    rows_written = F.col("record_count") - F.col("overlong_rows")
    latency = seconds_between("landed_at", written_at)
    elapsed = seconds_between(F.min("landed_at"), F.max(written_at))
    return (
        file_metrics.filter(rows_written > 0)
        .join(files.select("file_name", "landed_at"), "file_name")
        .agg(
            F.coalesce(F.sum(rows_written), F.lit(0)).alias("events"),
            F.count_distinct("batch_no").alias("micro_batches"),
            elapsed.alias("elapsed_s"),
            F.try_divide(F.sum(rows_written), elapsed).alias("events_per_s"),
            F.min(latency).alias("min_delay_s"),
            F.try_divide(F.sum(latency * rows_written), F.sum(rows_written)).alias(
                "avg_delay_s"
            ),
            F.max(latency).alias("max_delay_s"),
        )
    )
