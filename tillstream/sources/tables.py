"""Parquet tables with atomic, idempotent writes.

Spark writes each load to a hidden staging directory, which is committed with a single rename::

    <table>/load_no=0000000007/_state.json
    <table>/load_no=0000000007/event_date=2025-03-03/part-....parquet

The latest load's state file tracks the committed micro-batches and the directories that hold current rows, so
readers list only those. A rewrite supersedes files without deleting them, and a DataFrame from ``read`` stays valid
until they are removed. Like Spark's streaming checkpoints, this requires a file system with atomic renames.

A table supports one writer at a time. If two race, the later one fails with ``FileExistsError`` and commits nothing.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.session import estimated_bytes, scoped_settings, size_setting
from tillstream.sources.files import Location, call_concurrently

STATE_FILE = "_state.json"
_DATA_FILE = r"/load_no=(\d+)/(?:\w+=([^/]*)/)?[^/]+\z"

# The state file marks a completed load, so Hadoop's _SUCCESS marker is not needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Use at least MIN_WRITE_TASKS tasks per load, even if Spark would use fewer, as long as each gets MIN_TASK_BYTES.
MIN_WRITE_TASKS = 16
MIN_TASK_BYTES = 4 << 20

# Registered temp views: session -> view name -> (source table directory, callback that refreshes the view).
_VIEWS: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Callable[[], None]]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class MicroBatch:
    """Identifies one micro-batch of a stream. The stream ID comes from the checkpoint and survives restarts."""

    stream_id: str
    batch_no: int

    def is_replay(self, last_committed: int | None) -> bool:
        """Return whether this batch is already written, given the stream's last committed batch number."""
        if last_committed is not None and self.batch_no < last_committed:
            raise RuntimeError(
                f"Got batch {self.batch_no}, but batch {last_committed} of this stream is stored already. "
                "The checkpoint has lost progress; start again with a new checkpoint folder."
            )
        return self.batch_no == last_committed


@dataclass(frozen=True)
class TableState:
    """A snapshot of the table's metadata as of one load.

    ``loads`` maps each partition to the inclusive ranges of load numbers that hold its current rows.
    ``rewritten_by`` maps each partition to the load that last overwrote it.
    """

    schema_json: str
    load_no: int = 0
    last_id: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    overwritten_by: int = 0
    loads: dict[str, list[list[int]]] = field(default_factory=dict)
    rewritten_by: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.is_replay(
            self.last_batches.get(batch.stream_id)
        )

    def is_current(self, load_no: Column, partition: Column) -> Column:
        """Return a predicate that is false if the data ``load_no`` wrote to ``partition`` has been superseded."""
        rewritten_by = F.from_json(
            F.lit(json.dumps(self.rewritten_by)), "map<string,bigint>"
        )
        return load_no >= F.greatest(
            F.try_element_at(rewritten_by, partition), F.lit(self.overwritten_by)
        )

    def loads_of(self, partition: str, after: int = 0) -> list[int]:
        ranges = self.loads.get(partition, [])
        return [
            load_no
            for first, last in ranges
            for load_no in range(max(first, after + 1), last + 1)
        ]

    def after_load(
        self,
        batch: MicroBatch | None,
        written: Collection[str] = (),
        replaced: Collection[str] = (),
        **changes: object,
    ) -> TableState:
        """Return the state after a load that drops the ``replaced`` partitions and adds to the ``written`` ones."""
        load_no = self.load_no + 1
        loads = {
            partition: ranges
            for partition, ranges in self.loads.items()
            if partition not in replaced
        }
        for partition in written:
            ranges = loads.get(partition, [])
            contiguous = ranges and ranges[-1][1] == self.load_no
            loads[partition] = (
                [*ranges[:-1], [ranges[-1][0], load_no]]
                if contiguous
                else [*ranges, [load_no, load_no]]
            )
        return replace(
            self,
            load_no=load_no,
            last_batches=self.last_batches
            | ({batch.stream_id: batch.batch_no} if batch else {}),
            loads=loads,
            rewritten_by=self.rewritten_by | dict.fromkeys(replaced, load_no),
            **changes,
        )


class ParquetTable:
    """A Parquet table stored as a sequence of numbered loads."""

    partition_column: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self._state: TableState | None = None
        self._published: set[tuple[int, str | None]] = set()

    def create(self, schema: StructType) -> Self:
        """Create the table if it does not exist. An existing table keeps its rows and must have these columns."""
        if self._state is None and self.folder.last("load_no=*") is None:
            with self.folder.staging() as staging:
                self._publish(staging, TableState(schema.toNullable().json()))
        missing = set(schema.names) - set(self.state().schema.names)
        if missing:
            raise ValueError(
                f"The table at {self.folder.path} lacks the columns {sorted(missing)}"
            )
        return self

    def state(self) -> TableState:
        """Return the table state as of the latest load."""
        if self._state is None or self._folder_of(self._state.load_no + 1).exists():
            latest_dir = self.folder.last("load_no=*")
            if latest_dir is None:
                raise FileNotFoundError(f"There is no table at {self.folder.path}")
            self._state = TableState(
                **json.loads((latest_dir / STATE_FILE).read_bytes())
            )
        return self._state

    def read(self, state: TableState | None = None) -> DataFrame:
        """Read the table as of ``state`` (default: latest), including the ``load_no`` that wrote each row."""
        state = state or self.state()
        return self._scan(
            [
                self._path_of(load_no)
                for load_no in range(state.overwritten_by, state.load_no + 1)
            ],
            state,
        )

    def define_view(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Register the transformed table as a temp view, refreshed whenever this session writes to the table."""

        def refresh_view() -> None:
            transform(self.read()).createOrReplaceTempView(name)

        refresh_view()
        _VIEWS.setdefault(self.spark, {})[name] = (self.folder.uri_path(), refresh_view)

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` of each data file the latest state no longer references, for a retention policy."""
        state = self.state()
        with self.folder.reading_many_files():
            files = self.spark.read.load(
                self.folder.path, "binaryFile", recursiveFileLookup=True
            ).select("path")
        load_no, partition = (
            F.regexp_extract("path", _DATA_FILE, group) for group in (1, 2)
        )
        return files.where(~state.is_current(load_no.try_cast("long"), partition))

    def remove_superseded(self) -> int:
        """Delete the superseded data written by this instance and return the number of directories cleaned up.

        This invalidates DataFrames created before the rewrite. Data written by other runs is never deleted.
        """
        state = self.state()
        superseded = {
            (load_no, partition)
            for load_no, partition in self._published
            if load_no < max(state.overwritten_by, state.rewritten_by.get(partition, 0))
        }
        call_concurrently(self._remove_data, superseded)
        self._published -= superseded
        return len(superseded)

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        based_on: TableState | None = None,
    ) -> int:
        """Append ``rows``, projected to the table schema, and return the number of rows written.

        A replayed ``batch`` writes nothing. If the rows were derived from this table, pass the state
        that was read as ``based_on``; the write then fails if the table has changed since.
        """
        state = based_on or self.state()
        if state.holds(batch):
            # Evaluate the batch anyway: a stateful stream only commits its state when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return 0
        return self._write(self._arrange(rows, state), state, batch)

    def _arrange(self, rows: DataFrame, state: TableState) -> DataFrame:
        """Hook for partitioning and sorting ``rows`` before they are written."""
        return rows

    def _measures(self, state: TableState) -> dict[str, Column]:
        """Return the aggregates to observe during a load and store as fields of the next state."""
        return {}

    def _write_settings(self, rows: DataFrame) -> dict[str, object]:
        # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
        return {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

    def _write(
        self,
        rows: DataFrame,
        state: TableState,
        batch: MicroBatch | None = None,
        options: dict[str, str] | None = None,
        **changes: object,
    ) -> int:
        settings = self._write_settings(rows)
        observation = Observation()
        aggregates = {"rows": F.expr("count(*)"), **self._measures(state)}
        rows = rows.selectExpr(*(f"`{name}`" for name in state.schema.names)).to(
            state.schema
        )
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        with self.folder.staging() as staging:
            with scoped_settings(rows.sparkSession, settings):
                writer = rows.write.mode("append").options(
                    **WRITE_OPTIONS, **(options or {})
                )
                writer.parquet(staging.path, partitionBy=self.partition_column)
            metrics = observation.get
            row_count = metrics.pop("rows")
            if row_count or any(changes.values()):
                partitions = (
                    [name.partition("=")[2] for name in staging.names("*=*")]
                    if self.partition_column
                    else []
                )
                self._publish(
                    staging,
                    state.after_load(batch, partitions, **metrics, **changes),
                    partitions,
                )
        return row_count

    def _fold(self, load_threshold: int) -> None:
        """Compact the current rows into one load every ``load_threshold`` loads, to bound file listing on read."""
        state = self.state()
        if state.load_no - state.overwritten_by >= load_threshold:
            self._write(self.read(state), state, overwritten_by=state.load_no + 1)

    def _publish(
        self, staging: Location, state: TableState, partitions: Collection[str] = ()
    ) -> None:
        (staging / STATE_FILE).write_bytes(json.dumps(asdict(state)).encode())
        staging.move_to(self._folder_of(state.load_no))
        self._state = state
        self._published.update(
            (state.load_no, partition) for partition in partitions or [None]
        )
        for table_dir, refresh_view in list(_VIEWS.get(self.spark, {}).values()):
            if table_dir == self.folder.uri_path():
                refresh_view()

    def _remove_data(self, load_no: int, partition: str | None) -> None:
        """Delete data files, keeping the load directory and state file so the load number is never reused."""
        load_dir = self._folder_of(load_no)
        for name in (
            load_dir.names("*.parquet")
            if partition is None
            else [f"{self.partition_column}={partition}"]
        ):
            (load_dir / name).remove()

    def _folder_of(self, load_no: int) -> Location:
        return Location(self.spark, self._path_of(load_no))

    def _path_of(self, load_no: int) -> str:
        return f"{self.folder.path}/load_no={load_no:010d}"

    def _scan(self, paths: Sequence[str], state: TableState) -> DataFrame:
        """Read ``paths``. If there are none, fall back to load 0, the empty load that created the table."""
        reader = self.spark.read.schema(state.schema.add("load_no", "long")).option(
            "basePath", self.folder.path
        )
        with self.folder.reading_many_files():
            return reader.parquet(*paths or [self._path_of(0)])


class PartitionedTable(ParquetTable):
    """A table with per-partition overwrites. Partitions are identified by the string value of ``partition_column``."""

    def read(
        self,
        state: TableState | None = None,
        partitions: Collection[str] | None = None,
        after: int = 0,
    ) -> DataFrame:
        """Read ``partitions`` (default: all) from loads numbered above ``after``, listing only those directories."""
        state = state or self.state()
        paths = [
            f"{self._path_of(load_no)}/{self.partition_column}={partition}"
            for partition in (state.loads if partitions is None else partitions)
            for load_no in state.loads_of(partition, after)
        ]
        return self._scan(paths, state)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        based_on: TableState,
        batch: MicroBatch | None = None,
    ) -> int:
        """Atomically drop the existing data in ``partitions`` and add ``rows``, which may belong to any partition."""
        return self._write(
            self._arrange(rows, based_on), based_on, batch, replaced=set(partitions)
        )

    def _arrange(self, rows: DataFrame, state: TableState) -> DataFrame:
        # Unlike repartitioning, rebalancing splits a partition that is too large for one task.
        return rows.hint("rebalance", self.partition_column)

    def _write_settings(self, rows: DataFrame) -> dict[str, object]:
        advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        bytes_per_task = max(MIN_TASK_BYTES, estimated_bytes(rows) // MIN_WRITE_TASKS)
        return super()._write_settings(rows) | {
            advisory_size_key: min(
                bytes_per_task, size_setting(rows.sparkSession, advisory_size_key)
            ),
            # Opening a small file costs more than writing it, so write even tiny date partitions in parallel.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }


class DatedTable(PartitionedTable):
    """A table partitioned by ``event_date``."""

    partition_column = "event_date"


class UpsertTable(ParquetTable):
    """A merge-on-read table with one current row per key, for results updated by a stream.

    An upsert writes only the changed rows, and readers select the latest row per key. The table is compacted
    every ``fold_every`` loads, which bounds the amount of data merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_every: int = 50
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.fold_every = fold_every

    def read(self, state: TableState | None = None) -> DataFrame:
        """Return the latest row for each key."""
        state = state or self.state()
        values = F.struct(
            *(name for name in state.schema.names if name not in self.keys)
        )
        latest = (
            super()
            .read(state)
            .groupBy(*self.keys)
            .agg(F.max_by(values, "load_no").alias("newest"))
        )
        return latest.select(*self.keys, "newest.*")

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Upsert ``rows``, which must contain at most one row per key."""
        row_count = self.append(rows, batch)
        self._fold(self.fold_every)
        return row_count


class MetadataTable(ParquetTable):
    """A table for job metadata, written a few rows at a time."""

    fold_every = 500

    def record(self, rows: Sequence[dict], batch: MicroBatch | None = None) -> None:
        """Append ``rows`` directly from the driver. A Spark job would take longer than a small micro-batch."""
        state, buffer = self.state(), io.BytesIO()
        if rows and not state.holds(batch):
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(state.schema)), buffer
            )
            with self.folder.staging() as staging:
                (staging / "records.parquet").write_bytes(buffer.getvalue())
                self._publish(staging, state.after_load(batch))
            self._fold(self.fold_every)


def get_partition_values(rows: DataFrame, column: str = "event_date") -> list[str]:
    """Collect a partition column's distinct values as strings. The number of dates or buckets bounds the result."""
    return sorted(
        row[0] for row in rows.select(F.col(column).cast("string")).distinct().collect()
    )
