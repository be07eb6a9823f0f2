"""Utilities for document spans, each given as a row ``key`` and a half-open interval [``start``, ``end``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.execution import row_key, text_or_empty

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans within each document, evaluating ``agg_exprs`` for each merged span.

    Identical spans count once. They are deduplicated first so that a heavily duplicated row does not cause task skew.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans.distinct()
        .withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("run")
    )


def collect_spans_per_document(merged_spans: DataFrame) -> DataFrame:
    """Collect disjoint spans into one sorted ``spans`` array per ``key``."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).cast(SPANS_TYPE)
    return merged_spans.groupBy("key").agg(spans.alias("spans"))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(documents: DataFrame, document_spans: DataFrame) -> DataFrame:
    """Remove the byte ranges in ``document_spans`` (the output of ``collect_spans_per_document``) from each text.

    Returns each document's non-text columns as the struct ``row``, a ``was_null`` flag for null text, ``spans``,
    ``n_bytes``, ``n_removed`` and the remaining bytes as ``kept``.
    """
    content, spans = F.col("content"), F.col("spans")
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    keyed_documents = documents.select(
        F.struct(*passthrough_cols).alias("row"),
        row_key().alias("key"),
        F.isnull("text").alias("was_null"),
        text_or_empty().cast("binary").alias("content"),
    )
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
    gap_ends = F.concat(spans["start"], F.array(F.length(content)))
    # The casts only reinterpret the bytes, so slices need not align with character boundaries.
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return (
        keyed_documents.join(document_spans, "key", "left")
        .withColumn("spans", F.coalesce(spans, F.array().cast(SPANS_TYPE)))
        .select(
            "row",
            "was_null",
            "spans",
            F.length(content).cast("long").alias("n_bytes"),
            total_span_length(spans).alias("n_removed"),
            F.array_join(gaps, "").cast("binary").alias("kept"),
        )
    )
