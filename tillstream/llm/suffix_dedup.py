"""Exact substring deduplication: remove every long byte string that is repeated in a corpus (Lee et al., 2022).

The suffix index locates long matches. This module finds their exact boundaries without pairwise comparison of
the occurrences of a passage.

A *region* represents consecutive windows that share a common substring, its core. It stores a digest of the
``core`` and the bytes ``before`` and ``after`` it. If a region is duplicated, so are all its windows. If its core
is unique, so are all its windows. Any other region is recursively split into narrower regions with longer cores,
down to single windows.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import KEY_TYPE, staged_job_settings, select_keyed_texts
from tillstream.llm.hashing import xxh64
from tillstream.llm.spans import remove_spans, merge_spans, collect_spans_per_document
from tillstream.llm.suffix_index import SuffixSampling, SuffixIndex
from tillstream.llm.texts import (
    BLOCK_BYTES,
    RaggedArray,
    iter_text_blocks,
    byte_slices,
    run_start_mask,
)
from tillstream.workspace import materialize, materialized


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first and any that overlap. Matches never cross document
    boundaries. Null text is treated as empty, and a duplicate row counts as another occurrence of its text.
    The corpus is indexed in ``batches``, which bounds the largest shuffle and does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    spark = documents.sparkSession
    sampling = SuffixSampling(min_bytes)
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with SuffixIndex(spark, sampling) as index:
        matches = reduce(
            DataFrame.union,
            [index.add(documents.filter(batch_id == i)) for i in range(batches)],
        )
    with staged_job_settings(spark):
        widths = sorted(
            {sampling.choices, math.isqrt(sampling.choices), 1}, reverse=True
        )
        spans = _find_duplicate_spans(
            _extract_match_regions(matches, documents, sampling), widths, min_bytes
        )
        spans_per_document = materialize(collect_spans_per_document(merge_spans(spans)))
    return remove_spans(documents.select("doc_id", "text"), spans_per_document).select(
        "row.doc_id", "n_bytes", "n_removed", "spans", "kept"
    )


def _extract_match_regions(
    matches: DataFrame, documents: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """For each matched suffix, return the region of windows that sampled it."""

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
                yield _build_region_batch(
                    batch["key"][rows], texts, batch["offsets"][rows], sampling
                )

    offsets = materialize(
        matches.groupBy("key").agg(F.collect_set("offset").alias("offsets"))
    )
    schema = f"key {KEY_TYPE}, start int, end int, copies bigint, core binary, before binary, after binary"
    return (
        select_keyed_texts(documents)
        .join(offsets, "key")
        .mapInArrow(extract_regions, schema)
        .withColumn("core", _digest("core"))
    )


def _build_region_batch(
    keys: pa.Array, texts: RaggedArray, offsets: pa.ListArray, sampling: SuffixSampling
) -> pa.RecordBatch:
    """Build a record batch of the regions around the matched suffixes.

    Identical overlapping regions, as in periodic text, are merged into one row with their count in ``copies``.
    """
    samples, hashes = sampling.pick(texts)
    match_positions = (
        np.repeat(texts.offsets[:-1], offsets.value_lengths())
        + offsets.flatten().to_numpy()
    )
    samples = samples.take(
        np.isin(hashes, hashes[np.searchsorted(samples.position, match_positions)])
    )
    content_hashes = xxh64(texts.values, samples.first, samples.last + sampling.window)
    order = np.lexsort((content_hashes, samples.text))
    samples, ends = samples.take(order), samples.last[order] + sampling.window
    is_run_start = run_start_mask(
        samples.text, content_hashes[order], samples.position - samples.first
    )
    is_run_start[1:] |= samples.first[1:] > ends[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(ends))
    text_indices, core_starts, starts, _ = samples.take(run_starts)
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "start": (starts - texts.offsets[text_indices]).astype(np.int32),
            "end": (
                ends[run_starts + run_lengths - 1] - texts.offsets[text_indices]
            ).astype(np.int32),
            "copies": run_lengths,
            "core": byte_slices(
                texts.values, core_starts, core_starts + sampling.depth
            ),
            "before": byte_slices(texts.values, starts, core_starts),
            "after": byte_slices(
                texts.values, core_starts + sampling.depth, ends[run_starts]
            ),
        }
    )


def _find_duplicate_spans(
    regions: DataFrame, widths: list[int], window_bytes: int
) -> DataFrame:
    """Return the spans of duplicate windows in ``regions``, each of which covers up to ``widths[0]`` windows."""
    width, *remaining_widths = widths
    with (
        materialized(
            regions.withColumn("variant", F.xxhash64("before", "after"))
        ) as hashed_regions,
        materialized(
            hashed_regions.groupBy("core", "variant").agg(
                F.sum("copies").alias("total")
            )
        ) as variant_counts,
    ):
        duplicates = hashed_regions.join(
            variant_counts.filter("total > 1"), ["core", "variant"], "left_semi"
        )
        spans = materialize(duplicates.select("key", "start", "end"))
        if not remaining_widths:
            return spans
        cores = variant_counts.groupBy("core").agg(
            ((F.count("*") > 1) & (F.min("total") == 1)).alias("in_doubt")
        )
        unresolved = materialize(
            variant_counts.join(
                materialize(cores.filter("in_doubt")), "core", "left_semi"
            )
        )
        # Keep one representative of each duplicated variant, since it may share a window with another variant.
        # The bytes are shuffled once, by variant, which reduces skew from hot cores; the join reuses that shuffle.
        representative = F.min(F.struct("key", "start", "before", "after")).alias(
            "copy"
        )
        candidates = (
            hashed_regions.groupBy("core", "variant")
            .agg(representative)
            .join(unresolved, ["core", "variant"])
        )
        regions_to_split = materialize(
            candidates.select("core", "copy.*", F.col("total").alias("copies"))
        )
    return spans.union(
        _find_duplicate_spans(
            _split_regions(regions_to_split, width, remaining_widths[0], window_bytes),
            remaining_widths,
            window_bytes,
        )
    )


def _split_regions(
    regions: DataFrame, width: int, next_width: int, window_bytes: int
) -> DataFrame:
    """Split each region into parts of up to ``next_width`` windows.

    Part ``p`` holds the windows whose start is at least ``p * next_width`` and less than ``(p + 1) * next_width``
    bytes before the core. Identical windows have the same offset from their cores, so they get the same part.
    """
    part = F.col("part")
    before = F.col("before")
    after = F.col("after")
    parts = F.sequence(
        F.floor((width - 1 - F.length(after)) / next_width),
        F.floor(F.length(before) / next_width),
    )
    core_start = F.length(before) - part * next_width
    core_end = width - (part + 1) * next_width
    start = F.greatest(core_start - next_width + 1, F.lit(0))
    end = F.least(core_end + next_width - 1, F.length(after))
    core_extensions = (
        _slice_content(before, core_start, F.length(before)),
        _slice_content(after, F.lit(0), core_end),
    )
    return regions.withColumn("part", F.explode(parts.cast("array<int>"))).select(
        "key",
        (F.col("start") + start).alias("start"),
        (F.col("start") + F.length(before) + window_bytes - width + 1 + end).alias(
            "end"
        ),
        "copies",
        _digest("core", *core_extensions, part.cast("string").cast("binary")).alias(
            "core"
        ),
        _slice_content(before, start, core_start).alias("before"),
        _slice_content(after, core_end, end).alias("after"),
    )


def _slice_content(content: Column, start: Column, end: Column) -> Column:
    return content.substr(start + 1, end - start)


def _digest(*parts: Column | str) -> Column:
    """Return the MD5 digest of the concatenated ``parts``; 128 bits make accidental collisions negligible."""
    return F.unhex(F.md5(F.concat(*parts)))
