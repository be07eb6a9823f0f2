"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

A byte is coded in its longest context if it was seen there. Otherwise the model codes an escape, whose count is the
number of distinct bytes in that context, and backs off to the next shorter context, excluding the bytes already
ruled out. After the empty context, it falls back to a uniform distribution over the remaining bytes.

The context trie is stored as a table. Each node is encoded as a big-endian integer: a leading 1 followed by its
bytes. Its parent (the context of its last byte) is therefore ``node >> 8``, and the root is 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.execution import staged_job_settings
from tillstream.llm.scoring import CountModel, count_units
from tillstream.llm.texts import RaggedArray, iter_byte_segments
from tillstream.workspace import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6

# Never occurs in valid UTF-8. Pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY = b"\xff"


@dataclass(frozen=True)
class PpmModel(CountModel):
    """PPM model. ``trie`` holds each ``node``'s conditional ``log10`` probability and ``escapes`` the backoff weights."""

    order: int
    trie: DataFrame
    escapes: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 4) -> PpmModel:
        """Count all contexts of up to ``order`` bytes in the ASCII-lowercased texts, without pruning.

        Null texts are treated as empty, and rows are not deduplicated. An empty corpus gives a uniform distribution.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
        extract_units = partial(context_units, order=order)
        context_window = Window.partitionBy(F.shiftright("node", 8))
        with staged_job_settings(documents.sparkSession):
            nodes = _explode_suffixes(count_units(documents, extract_units), order)
            trie = materialize(
                nodes.groupBy("node", "length")
                .agg(F.sum("count").alias("count"))
                .withColumn("mass", F.sum(F.col("count") + 1).over(context_window))
                .withColumn("log10", F.log10(F.col("count") / F.col("mass")))
            )
            escapes = materialize(_compute_escape_probabilities(trie))
        leaves = trie.filter(F.col("length") == order + 1).withColumnRenamed(
            "node", "unit"
        )
        return cls(extract_units, leaves, order, trie, escapes)

    def score_unseen(self, units: DataFrame) -> DataFrame:
        """Score each unseen unit by backing off to the longest context in which its byte was seen."""
        escape_log_prob = F.sum(F.when(F.isnull("log10"), F.nvl("escape", F.lit(0.0))))
        symbol_log_prob = F.max(
            F.when(F.isnotnull("log10"), F.struct("length", "log10"))
        )["log10"]
        return (
            _explode_suffixes(units, self.order)
            .join(self.trie.select("node", "log10"), "node", "left")
            .withColumn("context", F.shiftright("node", 8))
            .join(self.escapes, "context", "left")
            .groupBy(*units.columns)
            .agg(
                (
                    escape_log_prob
                    + F.nvl(symbol_log_prob, F.lit(-math.log10(ALPHABET_SIZE)))
                ).alias("log10")
            )
        )


def context_units(texts: RaggedArray, order: int) -> Iterator[RaggedArray]:
    """Encode every byte and end-of-text symbol, together with its ``order`` preceding bytes, as a trie node."""
    for offset, segment in iter_byte_segments(texts, order):
        nodes = _encode_nodes(segment, order)
        if segment is not texts:
            # The overlap only provides context, and only the last segment emits the end-of-text symbol.
            is_last_segment = offset + len(segment.values) == len(texts.values)
            nodes = RaggedArray.of_one(
                nodes.values[
                    order if offset else 0 : len(segment.values) + is_last_segment
                ]
            )
        yield nodes


def _encode_nodes(texts: RaggedArray, order: int) -> RaggedArray:
    content = texts.values.tobytes().lower()
    offsets = texts.offsets.tolist()
    padded = b"".join(
        BOUNDARY * order + content[start:end] + BOUNDARY
        for start, end in zip(offsets, offsets[1:])
    )
    num_bits = 8 * (order + 1)
    nodes = (
        np.ndarray(len(padded), ">u8", padded + bytes(8), strides=(1,)) >> 64 - num_bits
        | 1 << num_bits
    )
    run_lengths = np.column_stack(
        [texts.lengths + 1, np.full(len(texts), order)]
    ).ravel()
    within_text = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return RaggedArray(
        nodes[within_text].view(np.int64), texts.offsets + np.arange(len(texts) + 1)
    )


def _suffix_node(node_col: str, length: Column) -> Column:
    """Return the node that encodes the last ``length`` bytes of ``node_col``."""
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return F.col(node_col) % leading_bit + leading_bit


def _explode_suffixes(units: DataFrame, order: int) -> DataFrame:
    """Explode each ``unit`` into one row per suffix, adding the suffix's ``node`` and ``length``."""
    exploded = units.withColumn("length", F.explode(F.lit(list(range(1, order + 2)))))
    return exploded.withColumn("node", _suffix_node("unit", F.col("length")))


def _compute_escape_probabilities(trie: DataFrame) -> DataFrame:
    """Compute each ``context``'s log10 ``escape`` probability, adjusted for exclusion in the next shorter context.

    Every byte seen in a context is also seen in its shorter contexts. The excluded bytes are therefore exactly those
    of the last escaped context, and excluding them renormalizes the shorter context by a known factor.
    """
    suffix_counts = trie.select("node", "count", "mass").toDF(
        "suffix", "count_below", "below"
    )
    backoff_mass = F.nvl(F.max("below"), F.lit(ALPHABET_SIZE))
    excluded_mass = F.sum(F.nvl("count_below", F.lit(1)))
    return (
        trie.withColumn("suffix", _suffix_node("node", F.col("length") - 1))
        .join(suffix_counts, "suffix", "left")
        .groupBy(F.shiftright("node", 8).alias("context"))
        .agg(
            F.log10(
                F.count("*")
                / F.max("mass")
                * F.try_divide(backoff_mass, backoff_mass - excluded_mass)
            ).alias("escape")
        )
    )
