"""Score texts with count-based language models that are too large to broadcast.

A model splits a text into *units*, such as words or bytes with their context, and stores their log probabilities in a
table. A bounded number of the most frequent units is broadcast, so most of each text is scored map-side. Only the
remaining units are joined with the full table, which also keeps hot keys out of the join.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import (
    annotate_documents,
    coalesce_batches,
    staged_job_settings,
    map_texts,
)
from tillstream.llm.hashing import xxh64
from tillstream.llm.texts import (
    RaggedArray,
    run_start_mask,
    spaced_words,
    iter_word_segments,
)
from tillstream.workspace import materialize, materialized

# Yields the units of a block of texts in one or more chunks, each with one row per text.
UnitExtractor = Callable[[RaggedArray], Iterator[RaggedArray]]

# Maximum number of units to broadcast per model, at 16 bytes each.
MAX_BROADCAST_UNITS = 750_000

_COUNTING_BLOCK_BYTES = 2**21
_COUNTING_BATCH_ROWS = 2**21
_PARTIAL_SCORE_TYPE = "struct<n_units: long, n_known: long, log10: double, rest: array<struct<unit: long, times: int>>>"


@dataclass(frozen=True)
class CountModel(ABC):
    """Base model. ``table`` holds the ``count`` and ``log10`` probability of each training ``unit`` from ``units``."""

    units: UnitExtractor
    table: DataFrame

    @abstractmethod
    def score_unseen(self, units: DataFrame) -> DataFrame:
        """Add a ``log10`` column to distinct rows whose ``unit`` is not in the model table."""


@dataclass(frozen=True)
class WordModel(CountModel):
    """Unigram model with additive smoothing, used as the baseline for other models."""

    tokens: int
    unseen_log10: float

    @classmethod
    def fit(cls, documents: DataFrame, smoothing: float = 0.5) -> WordModel:
        """Count all words plus one end-of-text token per text. Unseen words share one extra vocabulary entry."""
        with staged_job_settings(documents.sparkSession):
            counts = materialize(count_units(documents, word_units))
        num_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        smoothed_total = num_tokens + smoothing * (vocab_size + 1)
        table = counts.withColumn(
            "log10", F.log10((F.col("count") + smoothing) / smoothed_total)
        )
        return cls(
            word_units, table, num_tokens, math.log10(smoothing / smoothed_total)
        )

    def score_unseen(self, units: DataFrame) -> DataFrame:
        return units.withColumn("log10", F.lit(self.unseen_log10))


def word_units(texts: RaggedArray) -> Iterator[RaggedArray]:
    """Yield the 64-bit hashes of each text's words, followed by 0 as the end-of-text token."""
    for _, words in iter_word_segments(texts, spaced_words):
        yield RaggedArray(
            xxh64(words.symbols, *words.bounds(np.arange(len(words)))).view(np.int64),
            words.offsets,
        )
    yield RaggedArray(np.zeros(len(texts), np.int64), np.arange(len(texts) + 1))


def count_units(documents: DataFrame, extract_units: UnitExtractor) -> DataFrame:
    """Return each ``unit``'s corpus ``count``, pre-aggregating in Python because there may be one unit per byte."""

    def count_partition(
        blocks: Iterator[tuple[pa.Array, RaggedArray]],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for _, texts in blocks for chunk in extract_units(texts))
        count_batches = (
            pa.record_batch(np.unique_counts(chunk.values)._asdict())
            for chunk in chunks
        )
        for batch in coalesce_batches(count_batches, _COUNTING_BATCH_ROWS):
            order = np.argsort(batch["values"].to_numpy())
            unit_ids, counts = (column.to_numpy()[order] for column in batch.columns)
            run_starts = np.flatnonzero(run_start_mask(unit_ids))
            yield pa.record_batch(
                {
                    "unit": unit_ids[run_starts],
                    "count": np.add.reduceat(counts, run_starts),
                }
            )

    partial_counts = map_texts(
        documents, count_partition, "unit bigint, count bigint", _COUNTING_BLOCK_BYTES
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def score(
    documents: DataFrame,
    models: dict[str, CountModel],
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Score each full text with all ``models`` in one pass. ``broadcast_units`` affects only the execution plan.

    Returns each row's ``doc_id`` and one struct named after each model, containing ``n_units``, ``n_known`` (units
    seen in training) and the text's ``log10`` probability. Null texts are treated as empty. Duplicate rows and
    rows with null ids are scored normally.
    """
    spark = documents.sparkSession
    lookups = {
        name: (model.units, *_collect_most_frequent(model.table, broadcast_units))
        for name, model in models.items()
    }
    broadcast_lookups = spark.sparkContext.broadcast(lookups)

    def score_frequent_units(texts: RaggedArray) -> dict[str, object]:
        return {
            name: _partial_scores(extract_units(texts), *lookup)
            for name, (extract_units, *lookup) in broadcast_lookups.value.items()
        }

    schema = ", ".join(f"`{name}` {_PARTIAL_SCORE_TYPE}" for name in models)
    scored = annotate_documents(
        documents.select("doc_id", "text"), score_frequent_units, schema
    )
    with staged_job_settings(spark):
        # Materialize the generated row ids so they stay stable across task retries.
        partial_scores = materialize(
            scored.select(
                "doc_id", F.monotonically_increasing_id().alias("_row"), *models
            )
        )
        infrequent_scores = [
            _score_infrequent_units(partial_scores, name, model)
            for name, model in models.items()
        ]
    joined = reduce(
        lambda left, right: left.join(right, "_row", "left"),
        infrequent_scores,
        partial_scores,
    )
    return joined.select(
        "doc_id",
        *(
            _combine_scores(F.col(name), F.col(f"_{name}")).alias(name)
            for name in models
        ),
    )


def _combine_scores(partial_score: Column, infrequent_score: Column) -> Column:
    sums = (
        (partial_score[field] + F.nvl(infrequent_score[field], F.lit(0))).alias(field)
        for field in ("n_known", "log10")
    )
    return F.struct(partial_score["n_units"].alias("n_units"), *sums)


def _collect_most_frequent(table: DataFrame, limit: int) -> tuple[pd.Index, np.ndarray]:
    """Collect up to ``limit`` most frequent units and their log probabilities. A count histogram avoids a full sort."""
    bucket = F.floor(4 * F.log2("count"))
    min_bucket, cumulative_size = math.inf, 0
    for bucket_id, size in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_size += size
        min_bucket = bucket_id if cumulative_size <= limit else min_bucket
    units = (
        table.where(bucket >= min_bucket)
        .select("unit", "log10", "count")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return pd.Index(units["unit"].to_numpy()), units["log10"].to_numpy()


def _partial_scores(
    chunks: Iterator[RaggedArray], frequent_units: pd.Index, log_probs: np.ndarray
) -> pa.Array:
    """Score each text's frequent units and return the remaining units, with their counts, in ``rest``."""
    lengths, sums, missing = zip(
        *(_look_up_frequent_units(units, frequent_units, log_probs) for units in chunks)
    )
    n_units = sum(lengths)
    missing = np.hstack(missing)
    unit_ids, text_idx = missing[:, np.lexsort(missing)]
    run_starts = np.flatnonzero(run_start_mask(text_idx, unit_ids))
    infrequent_counts = pa.record_batch(
        {
            "unit": unit_ids[run_starts],
            "times": np.diff(run_starts, append=len(unit_ids)).astype(np.int32),
        }
    )
    scores = {
        "n_units": n_units,
        "n_known": n_units - np.bincount(text_idx, minlength=len(n_units)),
        "log10": sum(sums),
        "rest": RaggedArray.of_owned(
            infrequent_counts.to_struct_array(), text_idx[run_starts], len(n_units)
        ).to_arrow(),
    }
    return pa.record_batch(scores).to_struct_array()


def _look_up_frequent_units(
    units: RaggedArray, frequent_units: pd.Index, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text unit counts, frequent-unit log probability sums, and a 2 x N array of misses (unit, text index)."""
    lookup_idx = frequent_units.get_indexer(units.values)
    missing = np.flatnonzero(lookup_idx < 0)
    unit_scores = (
        log_probs.take(lookup_idx) if len(log_probs) else np.empty(len(lookup_idx))
    )
    unit_scores[missing] = 0
    sums = np.zeros(len(units))
    non_empty = np.flatnonzero(units.lengths)
    sums[non_empty] = np.add.reduceat(unit_scores, units.offsets[non_empty])
    return (
        units.lengths,
        sums,
        np.stack(
            [
                units.values[missing],
                np.searchsorted(units.offsets, missing, "right") - 1,
            ]
        ),
    )


def _score_infrequent_units(
    partial_scores: DataFrame, name: str, model: CountModel
) -> DataFrame:
    """Compute each row's score contribution from the units that were not broadcast."""
    infrequent_units = partial_scores.select("_row", F.inline(F.col(name)["rest"]))
    with materialized(
        infrequent_units.join(model.table.select("unit", "log10"), "unit", "left")
    ) as joined:
        known = joined.where(F.isnotnull("log10")).withColumn("known", F.col("times"))
        unseen = model.score_unseen(
            joined.where(F.isnull("log10")).drop("log10")
        ).withColumn("known", F.lit(0))
        sums = F.struct(
            F.sum("known").alias("n_known"),
            F.sum(F.col("times") * F.col("log10")).alias("log10"),
        )
        return materialize(
            known.unionByName(unseen).groupBy("_row").agg(sums.alias(f"_{name}"))
        )
