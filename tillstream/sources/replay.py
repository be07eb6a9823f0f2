"""Replay recorded input as live sources, so that jobs can be rerun on historical traffic."""

import math
import os
import time
import uuid
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.schema import FEED_ORDER
from tillstream.sources.feed import read_feed, stream_feed
from tillstream.sources.files import Location, call_concurrently
from tillstream.sources.landing import LandingFolder, unescape_name

# Replayed micro-batches are spread across the available cores, subject to these per-task row limits.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_ROWS_PER_BATCH = 100_000_000

# Limit the encoded name to leave room for the rest of the file name within the 255-byte file system limit.
MAX_ESCAPED_NAME = 200


class RestoredLanding(LandingFolder):
    """A landing directory restored from a file archive.

    The archive has the columns ``file_name``, ``content``, ``landed_at`` and ``arrived_at`` (the time ingestion
    picked up the file). The arrival time is encoded as a prefix of the on-disk name. Readers get it back as
    ``arrived_at``, along with the original name, and can use it as their clock without a join. Names that are
    too long are replaced by their hash and stored in a sidecar lookup table.
    """

    def restore(self, archive: DataFrame) -> int:
        """Write each archived file atomically and return the number of ``*.csv`` files.

        If ``landed_at`` is null, the file's modification time is the time of the write.
        """
        self.announce(archive)
        files = archive.select(
            F.concat_ws(
                "~",
                F.unix_micros("arrived_at"),
                F.coalesce(_fallback_file_name(), _escaped_name()),
            ).alias("name"),
            F.unix_millis("landed_at").alias("landed_ms"),
            "content",
        )
        directory = self.folder.mounted_path()
        written = (
            self._write_directly(files, directory)
            if directory
            else self._write_through_hadoop(files)
        )
        return written.filter(F.col("name").endswith(".csv")).count()

    def announce(self, archive: DataFrame) -> None:
        """Register the long names of upcoming files. A stream only sees names registered before it started."""
        self.folder.make_folder()
        long_names = (
            archive.select(_fallback_file_name(), "file_name")
            .toDF("file_name", "long_name")
            .dropna()
        )
        if not long_names.isEmpty():
            long_names.write.parquet(self._long_names.path, mode="append")

    def _write_directly(self, files: DataFrame, directory: str) -> DataFrame:
        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            temp_path = Path(directory, f".{uuid.uuid4().hex}.tmp")
            for batch in batches:
                for name, landed_ms, content in zip(*batch.columns):
                    temp_path.write_bytes(content.as_buffer())
                    if landed_ms.is_valid:
                        os.utime(temp_path, ns=(landed_ms.as_py() * 1_000_000,) * 2)
                    temp_path.replace(Path(directory, name.as_py()))
                yield batch.select(["name"])

        return files.mapInArrow(write_files, "name string")

    def _write_through_hadoop(self, files: DataFrame) -> DataFrame:
        """Write each file to its own staging partition, then move it into place. Spark adds a trailing newline."""
        files = files.withColumn("slot", F.sha2("name", 256))
        with self.folder.staging() as staging:
            files.select("slot", "content").write.partitionBy("slot").mode(
                "append"
            ).text(staging.path)

            def publish_file(slot: str, name: str, landed_ms: int | None) -> None:
                file = staging.last(f"slot={slot}/part-*")
                file.set_modified(
                    int(time.time() * 1000) if landed_ms is None else landed_ms
                )
                file.move_to(self.folder / name)

            call_concurrently(
                publish_file,
                files.select("slot", "name", "landed_ms").toLocalIterator(),
            )
        return files

    @property
    def _long_names(self) -> Location:
        return self.folder / "_names/long"

    def _identify(self, df: DataFrame) -> DataFrame:
        arrived_at = F.timestamp_micros(
            F.substring_index("file_name", "~", 1).cast("long")
        )
        name = unescape_name(F.substring_index("file_name", "~", -1))
        df = df.withColumns({"file_name": name, "arrived_at": arrived_at})
        if not self._long_names.exists():
            return df
        joined = df.join(
            self.spark.read.parquet(self._long_names.path).distinct(),
            "file_name",
            "left",
        )
        return joined.withColumn(
            "file_name", F.coalesce("long_name", "file_name")
        ).drop("long_name")


def _escaped_name() -> Column:
    """URL-encode ``file_name`` so that slashes cannot cause path traversal."""
    return F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))


def _fallback_file_name() -> Column:
    """Return a hashed file name that keeps any ``.csv`` suffix, or null if the encoded name is short enough."""
    suffix = F.when(F.col("file_name").endswith(".csv"), ".csv").otherwise("")
    return F.when(
        F.length(_escaped_name()) > MAX_ESCAPED_NAME,
        F.concat(F.sha2("file_name", 256), suffix),
    )


class FeedReplay:
    """Replays a recorded feed in arrival order as ``micro_batches`` equal-sized batches, or more for a large feed."""

    def __init__(self, feed: DataFrame, folder: str, micro_batches: int = 4):
        self.spark = feed.sparkSession
        row_count = feed.count()
        micro_batches = max(micro_batches, math.ceil(row_count / MAX_ROWS_PER_BATCH))
        rows_per_batch = row_count / micro_batches
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(rows_per_batch / MIN_ROWS_PER_TASK),
        )
        self.tasks_per_batch = max(
            2, parallelism, math.ceil(rows_per_batch / MAX_ROWS_PER_TASK)
        )

        pending_dir = Location(self.spark, folder) / "waiting"
        # Use the row's position in the input as a tiebreaker, so that many exact duplicates cannot skew a partition.
        with_row_id = feed.withColumn("place", F.monotonically_increasing_id())
        partitioned = with_row_id.repartitionByRange(
            self.tasks_per_batch * micro_batches, *FEED_ORDER, "place"
        )
        partitioned.drop("place").write.parquet(pending_dir.path)
        self._waiting = sorted(
            pending_dir.glob("part-*"), key=lambda file: int(file.name.split("-")[1])
        )
        self._inbox = Location(self.spark, folder) / "inbox"
        self._inbox.make_folder()
        self._clock_ms = count(int(time.time() * 1000), 1000)

    def deliver(self, micro_batches: int | None = None) -> None:
        """Move the next ``micro_batches`` (by default, all remaining) into the stream's input directory.

        Call this between stream runs: files are moved concurrently, so only their modification times preserve order.
        """

        def publish_file(file: Location, epoch_millis: int) -> None:
            file.set_modified(epoch_millis)
            file.move_to(self._inbox / file.name)

        num_files = (
            len(self._waiting)
            if micro_batches is None
            else micro_batches * self.tasks_per_batch
        )
        to_publish, self._waiting = self._waiting[:num_files], self._waiting[num_files:]
        call_concurrently(publish_file, zip(to_publish, self._clock_ms))

    def stream(self) -> DataFrame:
        return stream_feed(self.spark, self._inbox.path, self.tasks_per_batch)

    def spans_batches(self, filter_rows: Callable[[DataFrame], DataFrame]) -> bool:
        """Return whether the delivered rows that pass ``filter_rows`` are guaranteed to span multiple micro-batches."""
        delivered = read_feed(self.spark, self._inbox.path).withColumn(
            "part", F.col("_metadata.file_name")
        )
        return (
            filter_rows(delivered).select("part").distinct().count()
            > self.tasks_per_batch
        )
