"""Throughput and processing time reports for micro-batches.

The input has the columns ``run_id``, ``batch_no``, ``started_at``, ``record_count`` and
``processing_time_ms``. Duplicate batch records are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import seconds_between
from tillstream.operators.quantiles import values_at_ranks
from tillstream.operators.skew import lookup_join

TIMING_FIELDS = (
    "run_id",
    "batch_no",
    "started_at",
    "record_count",
    "processing_time_ms",
)


def records_per_second(record_count: Column, duration_ms: Column) -> Column:
    """Return the rate rounded half-up to two places, or null at 0 ms. Uses decimals, as doubles misround ties."""
    rate = F.try_divide(
        record_count.cast("decimal(19,0)") * 1000, duration_ms.cast("decimal(19,0)")
    )
    return F.round(rate, 2).cast("double")


def distinct_batches(timings: DataFrame) -> DataFrame:
    return timings.select(*TIMING_FIELDS).distinct()


def mark_warmup(timings: DataFrame) -> DataFrame:
    """Deduplicate batches and add ``is_warmup``, true for the lowest-numbered batch of each run."""
    first_batches = timings.groupBy("run_id").agg(
        F.min("batch_no").alias("first_batch")
    )
    joined = lookup_join(timings.select(*TIMING_FIELDS), first_batches, ["run_id"])
    is_warmup = F.col("batch_no") == F.col("first_batch")
    return joined.select(*TIMING_FIELDS, is_warmup.alias("is_warmup")).distinct()


def batch_rates(timings: DataFrame, trigger_interval_ms: int = 10_000) -> DataFrame:
    """Return each batch's processing rate and whether it exceeded the trigger interval."""
    duration_ms = F.col("processing_time_ms")
    return distinct_batches(timings).select(
        "run_id",
        "batch_no",
        "record_count",
        "processing_time_ms",
        records_per_second(F.col("record_count"), duration_ms).alias("records_per_sec"),
        (duration_ms > trigger_interval_ms).alias("overran"),
    )


def run_throughput(timings: DataFrame) -> DataFrame:
    """Return each run's event count, batch count and events per second, timed from first to last batch start."""
    return (
        distinct_batches(timings)
        .groupBy("run_id")
        .agg(
            F.sum("record_count").alias("events"),
            F.count("*").alias("batches"),
            seconds_between(F.min("started_at"), F.max("started_at")).alias(
                "elapsed_s"
            ),
        )
        .withColumn("events_per_s", F.try_divide("events", "elapsed_s"))
    )


def batch_time_stats(timings: DataFrame) -> DataFrame:
    """Return each run's min, max, mean and exact median batch duration, and its fastest and slowest batch."""
    batches = distinct_batches(timings)
    duration_ms = F.col("processing_time_ms")
    stats = batches.groupBy("run_id").agg(
        F.min(duration_ms).alias("min_ms"),
        F.max(duration_ms).alias("max_ms"),
        F.avg(duration_ms).alias("avg_ms"),
        F.min_by("batch_no", F.struct(duration_ms, "batch_no")).alias("fastest_batch"),
        F.min_by("batch_no", F.struct(-duration_ms, "batch_no")).alias("slowest_batch"),
    )
    middle_ranks = {
        "lower": lambda n: F.shiftright(n + 1, 1),
        "upper": lambda n: F.shiftright(n, 1) + 1,
    }
    middle_values = values_at_ranks(
        batches, "run_id", "processing_time_ms", middle_ranks
    )
    median = F.col("lower") / 2 + F.col("upper") / 2
    return stats.join(middle_values, "run_id").select(
        "run_id",
        "min_ms",
        "max_ms",
        "avg_ms",
        median.alias("median_ms"),
        "fastest_batch",
        "slowest_batch",
    )


def steady_throughput(timings: DataFrame) -> DataFrame:
    """Return each run's mean rate and min/max batch duration after warm-up. The mean excludes 0 ms batches."""
    return (
        mark_warmup(timings)
        .filter(~F.col("is_warmup"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("batches"),
            F.avg(
                F.try_divide(F.col("record_count") * 1000.0, "processing_time_ms")
            ).alias("avg_rate"),
            F.min("processing_time_ms").alias("min_ms"),
            F.max("processing_time_ms").alias("max_ms"),
        )
    )


def run_report(timings: DataFrame) -> DataFrame:
    """Summarize throughput, batch durations and steady-state rate in one row per run, oldest first."""
    steady_rates = steady_throughput(timings).select(
        "run_id", F.col("avg_rate").alias("steady_records_per_sec")
    )
    runs = timings.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    for metrics in (run_throughput(timings), batch_time_stats(timings), steady_rates):
        runs = runs.join(metrics, "run_id", "left")
    return runs.orderBy("started_at")
