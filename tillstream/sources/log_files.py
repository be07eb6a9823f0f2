"""Reader for log files written by ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.skew import scan_in_order
from tillstream.workspace import materialize


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into the ``operators.logs`` input schema, using the file path as ``log_id``.

    Large files are read and numbered in parallel. Lines are ordered by block offset,
    then by read order within each block.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("log_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_as"),
        F.col("value").alias("line_text"),
    )
    numbered = scan_in_order(
        materialize(lines), keys=["log_id"], order=["block", "read_as"]
    )
    return numbered.select("log_id", F.col("position").alias("line_no"), "line_text")
