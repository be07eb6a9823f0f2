"""Spark execution helpers for corpus operators: Arrow text kernels, row keys and settings for staged jobs."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.texts import BLOCK_BYTES, RaggedArray, iter_text_blocks
from tillstream.session import scoped_settings
from tillstream.workspace import ship_package

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

STAGED_JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def staged_job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply Spark settings for a job that materializes a sequence of intermediate tables.

    Skewed join keys are split across tasks, and each step's shuffle files are deleted once its table is written.
    """
    return scoped_settings(spark, STAGED_JOB_SETTINGS)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a content-based row key that is stable across task retries.

    It is a valid join key even when ``doc_id`` is null or duplicated. Rows share a key only if they have the same
    id and the same text.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return documents.select(row_key().alias("key"), text_or_empty().alias("text"))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, if unset, because text rows can be large."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "8m")


def annotate_documents(
    documents: DataFrame,
    kernel: Callable[[RaggedArray], dict[str, object]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``kernel`` to blocks of UTF-8 texts.

    Only the text is sent to the Python workers, and only the new columns are returned.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(kernel(block)).to_struct_array()
            for _, block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    field_names = apply_kernel.returnType.fieldNames()
    struct_df = documents.withColumn(
        field_names[0], apply_kernel.asNondeterministic()(text_or_empty())
    )
    return struct_df.withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def map_texts(
    documents: DataFrame,
    partition_fn: Callable[
        [Iterator[tuple[pa.Array, RaggedArray]]], Iterator[pa.RecordBatch]
    ],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's blocks of keys and UTF-8 texts. It may return any number of rows."""
    prepare_workers(documents.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partition_fn(
            (batch["key"][rows], texts)
            for batch in batches
            for rows, texts in iter_text_blocks(batch["text"], block_bytes)
        )

    return select_keyed_texts(documents).mapInArrow(process_partition, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive ``batches`` until they reach ``target_rows``, making map-side combines more effective."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffered_rows:
        yield pa.concat_batches(buffer)
