"""Near-duplicate detection using SimHash (Charikar, 2002) and a pivot distance table (Micó et al., 1994).

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
distance. Pairs are pruned if any such bound is too large, and only the remaining candidates are verified.

Pivot filtering alone would still visit every pair, so the table is partitioned into *cells*: the bits are split into
blocks, and a cell holds the rows that match on all but ``max_distance`` blocks. Every near-duplicate pair shares a
cell. Oversized cells are recursively split on their free bits, which keeps cells small without missing any pair.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import (
    annotate_documents,
    staged_job_settings,
    select_keyed_texts,
    prepare_workers,
)
from tillstream.llm.hashing import avalanche_mix, xxh64
from tillstream.llm.texts import (
    RaggedArray,
    ragged_ranges,
    run_start_mask,
    spaced_words,
    iter_word_segments,
)
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import lookup_join
from tillstream.workspace import materialize

PIVOTS = avalanche_mix(np.arange(1, 33, dtype=np.uint64))
MAX_CELL_ROWS = 1024

_ALL_BITS = -1

# Unpacks a byte into eight one-byte counters, so a single addition counts eight bit positions.
_BIT_UNPACK_TABLE = np.unpackbits(
    np.arange(256, dtype=np.uint8), bitorder="little"
).view("<u8")


def fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each full text, without a shuffle.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, including duplicates. Texts are
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is a single
    shingle. Null texts and texts with no words have fingerprint 0.
    """
    return annotate_documents(
        documents,
        lambda texts: {"fingerprint": compute_simhashes(texts, shingle_words)},
        "fingerprint bigint",
    )


def compute_simhashes(texts: RaggedArray, shingle_words: int) -> np.ndarray:
    """Compute the fingerprint of each text in a block by bitwise majority vote over its shingle hashes."""
    votes = np.zeros((len(texts), 64), np.int64)
    for _, words in iter_word_segments(texts, spaced_words, shingle_words - 1):
        shingle_sizes = np.minimum(words.counts, shingle_words)
        shingles = ragged_ranges(
            words.offsets[:-1], words.counts - shingle_sizes + (shingle_sizes > 0)
        )
        hashes = xxh64(
            words.symbols,
            *words.bounds(shingles.values, shingle_sizes[shingles.owners()])
        )
        votes += (
            2 * _bit_counts(RaggedArray(hashes, shingles.offsets))
            - shingles.lengths[:, None]
        )
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def _bit_counts(hashes: RaggedArray) -> np.ndarray:
    """Count set bits by position in each row's hashes. Sums at most 255 at a time to avoid overflowing a byte."""
    chunk_starts = np.union1d(hashes.offsets, np.arange(0, len(hashes.values), 255))
    unpacked = _BIT_UNPACK_TABLE.take(hashes.values.view(np.uint8)).reshape(-1, 8)
    prefix_sums = np.zeros((len(chunk_starts), 64), np.int64)
    np.cumsum(
        np.add.reduceat(unpacked, chunk_starts[:-1]).view(np.uint8),
        axis=0,
        dtype=np.int64,
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[np.searchsorted(chunk_starts, hashes.offsets)], axis=0)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, row ``key``, ``fingerprint``, ``component_id`` (the smallest ``doc_id`` in its
    group) and ``leads`` (whether it is the group's representative). Empty and null texts are grouped normally, and
    null ids sort last. If rows share the smallest id, one text is chosen and all its rows with that id are flagged.
    """
    with staged_job_settings(documents.sparkSession):
        fingerprinted = materialize(
            fingerprint(select_keyed_texts(documents), shingle_words).drop("text")
        )
        min_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
            "first"
        )
        # Deduplicate fingerprints so that any number of copies becomes a single graph node.
        nodes = materialize(
            fingerprinted.groupBy("fingerprint").agg(
                min_key, F.count("*").alias("rows")
            )
        )
        edges = link_fingerprints(nodes, max_distance, max_cell_rows)
        roots = connected_components(edges).toDF("fingerprint", "root")
        members = roots.union(roots.select("root", "root").distinct())
        grouped = nodes.join(members, "fingerprint", "left").filter(
            F.isnotnull("root") | (F.col("rows") > 1)
        )
        grouped = materialize(
            grouped.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = materialize(
            grouped.groupBy("root").agg(F.min("first")["key"].alias("leader"))
        )
        representative_lookup = materialize(
            grouped.join(representatives, "root").select("fingerprint", "leader")
        )
    representative_key = F.coalesce("leader", "key")
    return lookup_join(
        fingerprinted, representative_lookup, ["fingerprint"], "left"
    ).select(
        "key.doc_id",
        "key",
        "fingerprint",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("key")).alias("leads"),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (``high`` > ``low``) that span each near-duplicate component of the distinct fingerprints."""
    prepare_workers(fingerprints.sparkSession)
    rows_to_split = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("free")
    )
    masks, edges = [_ALL_BITS], []
    while masks:
        cells = _subdivide_cells(rows_to_split, masks, max_distance)
        cell_sizes = (
            cells.filter(F.bit_count("free") > max_distance)
            .groupBy("free", "cell")
            .count()
        )
        oversized_cells = materialize(cell_sizes.filter(F.col("count") > max_cell_rows))
        edges.append(
            _search_cells(
                cells.join(oversized_cells, ["free", "cell"], "left_anti"), max_distance
            )
        )
        rows_to_split = (
            cells.join(oversized_cells, ["free", "cell"], "left_semi")
            .select("fingerprint", "free")
            .distinct()
        )
        # Safe to collect: there are few distinct masks regardless of corpus size.
        masks = [
            row.free for row in oversized_cells.select("free").distinct().collect()
        ]
    return reduce(DataFrame.union, edges)


def _subdivide_cells(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Explode each row's ``free`` mask, which must be in ``masks``, into submasks and compute the ``cell`` for each."""
    submasks_json = json.dumps(
        {mask: _subdivide_mask(mask, max_distance) for mask in masks}
    )
    submasks = F.from_json(F.lit(submasks_json), "map<string,array<bigint>>")[
        F.col("free").cast("string")
    ]
    exploded = df.select("fingerprint", F.explode(submasks).alias("free"))
    return exploded.withColumn(
        "cell", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    )


def _subdivide_mask(free_mask: int, max_distance: int) -> list[int]:
    """Split ``free_mask`` into submasks such that any ``max_distance`` of its bits fall within a single submask."""
    bits = np.array([1 << bit for bit in range(64) if free_mask >> bit & 1], np.uint64)
    blocks = [
        block.sum() for block in np.array_split(bits, min(len(bits), max_distance + 2))
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, max_distance)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _search_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_cell_start = np.flatnonzero(run_start_mask(*rows[:2]))[-1]
            complete_cells = rows[:, :last_cell_start]
            pending_rows = rows[:, last_cell_start:]
            yield _link_within_cells(
                run_start_mask(*complete_cells[:2]).cumsum(),
                complete_cells[2],
                max_distance,
            )
        yield _link_within_cells(
            np.zeros_like(pending_rows[2]), pending_rows[2], max_distance
        )

    partitioned = cells.select("free", "cell", "fingerprint").repartition(
        "free", "cell"
    )
    return partitioned.sortWithinPartitions("cell", "free").mapInArrow(
        search_partition, "high bigint, low bigint"
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def _link_within_cells(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Scan each cell by distance to the first pivot and return an edge from each non-root row to its component root."""
    pivot_distances = compute_pivot_distances(fingerprints)
    order = np.lexsort((pivot_distances[:, 0], cell_ids))
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    sort_key = cell_ids[order] * 256 + pivot_distances[:, 0]
    window_sizes = (
        np.searchsorted(sort_key, sort_key + max_distance, "right")
        - np.arange(len(order))
        - 1
    )

    roots = np.arange(len(order))
    active_rows = np.flatnonzero(window_sizes)
    offset = 1
    while len(active_rows):
        unmerged = active_rows[roots[active_rows] != roots[active_rows + offset]]
        candidates = unmerged[
            np.abs(pivot_distances[unmerged] - pivot_distances[unmerged + offset]).max(
                axis=1
            )
            <= max_distance
        ]
        distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[distances <= max_distance]
        roots = _union_roots(roots, matches, matches + offset)
        active_rows = active_rows[window_sizes[active_rows] > offset]
        offset = offset + 1

    endpoints = np.stack([fingerprints, fingerprints[roots]])[
        :, roots != np.arange(len(roots))
    ]
    return pa.record_batch(
        {"high": endpoints.max(axis=0), "low": endpoints.min(axis=0)}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each ``left``/``right`` pair using union-find with full path compression."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
