"""Scratch storage that is shared by all executors and survives executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.files import Location

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
PACKAGE_ARCHIVE = "tillstream-code.zip"


def shared_root(spark: SparkSession) -> str:
    """Return the directory configured for shared intermediate data.

    Falls back to the system temporary directory only in local mode.
    """
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared root that is deleted when the application exits."""
    scratch_dir = (
        Location(spark, shared_root(spark)) / f"tillstream-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.path


def temporary_dir(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[Location]:
    """Return a context manager for a new directory under the shared root that is deleted when the block exits."""
    return Location(spark, shared_root(spark)).staging(f"tillstream-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, ensures all downstream readers
    see the same rows, and gives the planner accurate size statistics.
    """
    return _read_materialized(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch files when the block exits."""
    with temporary_dir(rows.sparkSession, "rows") as scratch_dir:
        yield _read_materialized(rows, scratch_dir.path)


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it on nodes where it is not installed."""
    sc = spark.sparkContext
    if any(name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    target = Location(spark, create_scratch_dir(spark, "code")) / PACKAGE_ARCHIVE
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_aggregates(rows: DataFrame, *aggregates: Column) -> dict[str, object]:
    """Compute aliased ``aggregates`` over all ``rows`` in a single stage, where ``agg`` needs up to three."""
    observation = Observation()
    rows.observe(observation, *aggregates).write.format("noop").mode("append").save()
    return observation.get


def count_rows(rows: DataFrame) -> int:
    """Count rows with less overhead than ``DataFrame.count``, which matters for small micro-batches."""
    return compute_aggregates(rows, F.expr("count(*) as rows"))["rows"]
