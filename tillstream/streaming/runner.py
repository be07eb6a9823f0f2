"""Helpers to start, monitor and gracefully stop streaming queries."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillstream.session import scoped_settings
from tillstream.sources.files import Location
from tillstream.sources.tables import MicroBatch, MetadataTable
from tillstream.streaming.reporting import PROGRESS_MESSAGE

PROGRESS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("batch_no", LongType()),
        StructField("input_rows", LongType()),
        StructField("processed_rows_per_sec", DoubleType()),
    ]
)

# Spark retains the last 100 progress updates, far more than can occur between two polls.
POLL_SECONDS = 1

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        checkpoint: The checkpoint directory, where progress and state are saved.
        trigger_interval: How often to poll for new input. None processes all available input and then stops.
        state_partitions: The number of state store partitions. Defaults to the session's shuffle partitions.
            The first run fixes it for the lifetime of the checkpoint.
    """

    checkpoint: str
    trigger_interval: str | None = "10 seconds"
    state_partitions: int | None = None


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], object],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch. An error stops it; a restart retries the batch."""
    spark = stream.sparkSession
    stream_id: Future[str] = Future()
    trigger = (
        {"processingTime": settings.trigger_interval}
        if settings.trigger_interval
        else {"availableNow": True}
    )

    def process_batch(rows: DataFrame, batch_no: int) -> None:
        batch_handler(rows, MicroBatch(stream_id.result(), batch_no))

    # A query copies the session configuration at startup and keeps it for the rest of the run.
    with scoped_settings(spark, _build_spark_conf(spark, settings)):
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        query = writer.start(checkpointLocation=settings.checkpoint)
    stream_id.set_result(str(query.id))
    return query


def _build_spark_conf(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, object]:
    conf = {
        # RocksDB allows state to exceed executor memory.
        "streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
        "streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # Merge session windows before the shuffle to avoid skew from very active users.
        "streaming.sessionWindow.merge.sessions.in.local.partition": True,
        # Every micro-batch is replanned, and constraint propagation is slow on the large validation filter.
        "constraintPropagation.enabled": False,
        # Without these two settings, Spark clones the whole session to cache a micro-batch.
        "optimizer.canChangeCachedPlanOutputPartitioning": True,
        "sources.bucketing.autoBucketedScan.enabled": False,
    }
    if settings.state_partitions:
        conf["shuffle.partitions"] = settings.state_partitions
    if Location(spark, settings.checkpoint).mounted_path():
        # On a mounted path, the default manager does the same rename but first spawns several processes per file.
        manager = (
            f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        conf["streaming.checkpointFileManagerClass"] = manager
    return {f"spark.sql.{name}": value for name, value in conf.items()}


def monitor_query(
    query: StreamingQuery,
    table: MetadataTable | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Wait for the query to terminate, raising its error if it fails. Once ``stop`` is set, stop it between batches.

    Progress metrics for each micro-batch are logged and, if ``table`` is given, appended to it.
    """
    last_reported = -1
    try:
        if table:
            table.create(PROGRESS_SCHEMA)
        while not query.awaitTermination(POLL_SECONDS):
            last_reported = _report_progress(query, last_reported, table)
            if stop and stop.is_set():
                stop_between_batches(query)
    finally:
        query.stop()
        _report_progress(query, last_reported, table)


def stop_between_batches(query: StreamingQuery, timeout_s: float = 60.0) -> None:
    """Stop the query after the running micro-batch. If the wait times out, the next run reprocesses the batch."""
    deadline = time.monotonic() + timeout_s
    last_ts = _last_progress_timestamp(query)
    while (
        query.status["isTriggerActive"]
        and _last_progress_timestamp(query) == last_ts
        and time.monotonic() < deadline
    ):
        time.sleep(0.005)
    query.stop()


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    latest = query.lastProgress
    return latest.timestamp if latest else None


def _report_progress(
    query: StreamingQuery, last_reported: int, table: MetadataTable | None
) -> int:
    """Report the micro-batches completed after ``last_reported`` and return the latest reported batch number."""
    # An idle query also emits progress updates, using the ID of the batch it is waiting for.
    latest = query.lastProgress
    if latest is None or latest.batchId <= (
        last_reported if "addBatch" in latest.durationMs else last_reported + 1
    ):
        return last_reported
    completed = [
        p
        for p in query.recentProgress
        if p.batchId > last_reported and "addBatch" in p.durationMs
    ]
    metrics = list(map(_extract_progress_metrics, completed))
    for row in metrics:
        logging.getLogger("StreamProgress").info(PROGRESS_MESSAGE, *row)
    if table:
        table.record(
            [
                dict(zip(PROGRESS_SCHEMA.names, (str(query.runId), *row)))
                for row in metrics
            ]
        )
    return completed[-1].batchId if completed else last_reported


def _extract_progress_metrics(report: StreamingQueryProgress) -> tuple[int, int, float]:
    """Return the batch number, input row count and throughput. Sources that skip lines report their own count."""
    input_metrics = report.observedMetrics.get("input")
    row_count = input_metrics.records if input_metrics else report.numInputRows
    return (
        report.batchId,
        row_count,
        report.processedRowsPerSecond * row_count / max(report.numInputRows, 1),
    )


def read_checkpoint_state(
    spark: SparkSession, checkpoint: str, value_names: Sequence[str]
) -> DataFrame:
    """Read ``key`` and ``value`` from the state store of a single-aggregation query, as of its last batch.

    Spark names buffer fields after their aggregate functions, so names can repeat; ``value_names`` replaces them.
    """
    state = spark.read.format("statestore").load(checkpoint)
    fields = zip(value_names, state.schema["value"].dataType, strict=True)
    return state.select(
        "key",
        F.col("value").cast(
            StructType([StructField(name, f.dataType) for name, f in fields])
        ),
    )
