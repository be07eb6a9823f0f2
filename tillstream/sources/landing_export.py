"""Export events as CSV files to a landing directory."""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.rules import any_of
from tillstream.operators.skew import scan_in_order
from tillstream.schema import (
    CSV_HEADER,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    TEXT_LIMITS,
    TIME_FORMAT,
)
from tillstream.sources.files import Location, call_concurrently
from tillstream.workspace import materialize

log = logging.getLogger("export")

Result = TypeVar("Result")

# The producers' CSV dialect: quotes inside quoted fields are doubled, and timestamps are UTC.
FILE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_BYTES = len(f"{CSV_HEADER}\n")

# This many file names take about 1 MB, too little to be worth splitting across tasks.
MAX_NAMES_IN_ONE_TASK = 10_000


def publish_events(
    events: DataFrame,
    folder: str,
    rows_per_file: int = 10,
    attempts: int = 3,
    retry_delay_s: float = 1.0,
) -> int:
    """Write the nine fields of ``events`` as ``events_<date>_<time>_<n>.csv`` and return the number of files.

    Files are written to a hidden staging directory and then atomically renamed one by one, so readers never see
    a partial file. Both steps are retried on failure, and output from a failed write is never published.
    Timestamps are truncated to seconds, and empty strings read back as null. Embedded line breaks are preserved
    with a warning: ingestion treats each line as a record, so only ``read_published`` can read those events.
    """

    def run_with_retries(func: Callable[[], Result]) -> Result:
        for attempts_left in range(attempts - 1, 0, -1):
            try:
                return func()
            except Exception:
                log.exception(
                    "Export to %s failed; %d more attempts", folder, attempts_left
                )
                time.sleep(retry_delay_s)
        return func()

    landing = Location(events.sparkSession, folder)
    with landing.staging() as staging:
        staged_dir = run_with_retries(
            lambda: _write_files(events, staging, rows_per_file)
        )
        renames = _assign_file_names(staged_dir, landing)
        return run_with_retries(lambda: _move_files(renames, staged_dir, landing))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported events with their ``file_name``. Unlike ingestion, this supports multiline fields."""
    reader = spark.read.schema(EVENT_SCHEMA).options(
        **FILE_OPTIONS, multiLine=True, pathGlobFilter="*.csv"
    )
    return reader.csv(str(folder)).select("_metadata.file_name", *EVENT_FIELDS)


def _write_files(events: DataFrame, parent: Location, rows_per_file: int) -> Location:
    """Write CSV files to a subdirectory of ``parent`` that only appears once the whole write succeeds."""
    has_line_break = any_of(
        F.col(name).contains(char) for name in TEXT_LIMITS for char in "\r\n"
    )
    metrics = Observation()
    observed = events.select(*EVENT_FIELDS).observe(
        metrics, F.count_if(has_line_break).alias("with_breaks")
    )
    with parent.staging() as attempt_dir:
        observed.write.options(**FILE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
            attempt_dir.path, mode="append"
        )
        attempt_dir.move_to(parent / "written")
    if metrics.get["with_breaks"]:
        log.warning(
            "%(with_breaks)d exported events have line breaks, which the ingest cannot read",
            metrics.get,
        )
    return parent / "written"


def _assign_file_names(staged_dir: Location, landing: Location) -> DataFrame:
    """Map each staged ``file_name`` to its final ``name``, materialized up front so retries use the same names."""
    with staged_dir.reading_many_files():
        files = staged_dir.spark.read.format("binaryFile").load(staged_dir.path)
    data_files = files.filter(F.col("length") > _HEADER_BYTES).select(
        "_metadata.file_name"
    )
    # Spark has already cached the file listing, and only its length leaves the JVM.
    fits_one_task = len(files._jdf.inputFiles()) <= MAX_NAMES_IN_ONE_TASK
    if not fits_one_task:
        # Distributed row numbering takes several passes, so materialize to avoid rescanning every file.
        data_files = materialize(data_files.hint("rebalance"))
    numbered = scan_in_order(
        data_files, keys=[], order=["file_name"], fits_one_task=fits_one_task
    )
    name = F.concat(
        F.lit(f"{_unused_prefix(landing)}_"),
        F.col("position").cast("string"),
        F.lit(".csv"),
    )
    return materialize(numbered.select("file_name", name.alias("name")))


def _move_files(renames: DataFrame, staged_dir: Location, landing: Location) -> int:
    """Move staged files into ``landing``, skipping those already moved, and return the total file count."""
    source_dir = staged_dir.mounted_path()
    target_dir = landing.mounted_path()

    def move_file(source: str, target: str) -> None:
        if (staged_dir / source).exists():
            (staged_dir / source).move_to(landing / target)

    if not target_dir:
        # Python workers cannot access this file system. As in Spark's job commit, only names go through the driver.
        call_concurrently(move_file, renames.toLocalIterator(prefetchPartitions=True))
        return renames.count()

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                if not Path(target_dir, target).exists():
                    Path(source_dir, source).rename(Path(target_dir, target))
                elif Path(source_dir, source).exists():
                    raise FileExistsError(f"Another export has taken the name {target}")
            yield batch

    num_partitions = landing.spark.sparkContext.defaultParallelism
    return (
        renames.repartition(num_partitions, "name")
        .mapInArrow(rename_files, renames.schema)
        .count()
    )


def _unused_prefix(landing: Location) -> str:
    """Return a timestamped file name prefix, waiting for the next second if an earlier export already used it."""
    while True:
        prefix = f"events_{datetime.now(UTC):%Y%m%d_%H%M%S}"
        if not (landing / f"{prefix}_1.csv").exists():
            return prefix
        time.sleep(0.1)
