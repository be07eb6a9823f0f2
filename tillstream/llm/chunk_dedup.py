"""Removing repeated passages by content-defined chunking with a gear hash (Xia et al., 2014).

Where a text is cut depends only on the bytes near the cut. A passage therefore falls into the same chunks wherever
it stands, and an insertion disturbs only the chunks around it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.execution import coalesce_batches, staged_job_settings, map_texts
from tillstream.llm.hashing import avalanche_mix, winnow, xxh64
from tillstream.llm.spans import remove_spans, merge_spans, collect_spans_per_document
from tillstream.llm.texts import SPACE, RaggedArray, iter_byte_segments, run_start_mask
from tillstream.workspace import materialize

# Each byte shifts the hash by one bit, so a 16-bit hash covers a 16-byte window.
GEAR_WINDOW_BYTES = 16
GEAR_TABLE = avalanche_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# A chunk ends after a word whose masked hash bits are zero, and never exceeds MAX_CHUNK_WORDS words.
BOUNDARY_MASK = 0xE000
MAX_CHUNK_WORDS = 8

# In text without spaces, a word ends at any character boundary where the masked hash bits are zero.
UNSPACED_BOUNDARY_MASK = 0x0700
UNSPACED_AFTER_BYTES = 32

# Shorter chunks are hashed together with the preceding bytes, so common words are not flagged as duplicates.
MIN_DIGEST_BYTES = 24

# Batch size for the map-side combine. Each digest is shuffled at most once per batch, which limits skew.
COMBINE_BATCH_ROWS = 2**19


class Chunks(NamedTuple):
    """Per-chunk arrays: the ``text`` index, ``start`` and ``end`` offsets in the block, and number of ``words``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray


def remove_repeated_passages(documents: DataFrame, min_words: int = 30) -> DataFrame:
    """Remove every span of at least ``min_words`` words that consists entirely of duplicate chunks.

    The first occurrence is kept, ordered by ``doc_id`` (nulls first) and then by offset in the text. Detection
    misses at most one chunk plus 24 bytes at each end of a duplicate, so the default catches every passage of over
    50 typical words while keeping short boilerplate. Removal never splits a character.

    Returns every row with its deduplicated ``text``, the removed byte ``spans`` and the byte count ``n_removed``.
    Null texts stay null. Rows with the same id and text are treated as one document and get the same result.
    """
    with staged_job_settings(documents.sparkSession):
        duplicate_spans_df = merge_spans(
            _find_duplicate_chunks(documents), F.sum("words").alias("words")
        )
        doc_spans_df = materialize(
            collect_spans_per_document(
                duplicate_spans_df.filter(F.col("words") >= min_words)
            )
        )
    result_columns = {"text": F.when(~F.col("was_null"), F.col("kept").cast("string"))}
    result_columns |= {name: F.col(name) for name in ("spans", "n_removed")}
    columns = {name: F.col("row")[name] for name in documents.columns} | result_columns
    return remove_spans(documents, doc_spans_df).select(
        [column.alias(name) for name, column in columns.items()]
    )


def _find_duplicate_chunks(documents: DataFrame) -> DataFrame:
    """Return the span and word count of every chunk except the first occurrence of each digest."""
    schema = "digest bigint, doc_id bigint, text_hash bigint, start int, end int, words tinyint"
    chunks_df = map_texts(documents, _digest_chunks, schema)
    # A null digest marks a duplicate found map-side. These rows just pass through, partitioned by document.
    partition_key = F.coalesce("digest", F.xxhash64("doc_id", "text_hash")).alias(
        "group"
    )
    order_columns = ("doc_id", "text_hash", "start")
    return (
        chunks_df.select(
            partition_key,
            F.isnull("digest").alias("known"),
            *order_columns,
            "end",
            "words"
        )
        .withColumn(
            "occurrence",
            F.rank().over(Window.partitionBy("group").orderBy(*order_columns)),
        )
        .filter(F.col("known") | (F.col("occurrence") > 1))
        .select(F.struct("doc_id", "text_hash").alias("key"), "start", "end", "words")
        .repartition("key")
    )


def _digest_chunks(
    blocks: Iterator[tuple[pa.Array, RaggedArray]],
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(
        (_build_chunk_batch(keys, texts) for keys, texts in blocks), COMBINE_BATCH_ROWS
    ):
        batch = batch.sort_by(
            [(name, "ascending") for name in batch.schema.names[:4]],
            null_placement="at_start",
        )
        digest = batch["digest"].to_numpy()
        doc_id = batch["doc_id"]
        location_columns = (
            doc_id.is_null(),
            doc_id.fill_null(0),
            batch["text_hash"],
            batch["start"],
        )
        is_distinct = run_start_mask(
            digest,
            *(column.to_numpy(zero_copy_only=False) for column in location_columns)
        )
        yield batch.set_column(
            0, "digest", pa.array(digest, mask=~run_start_mask(digest))
        ).filter(is_distinct)


def _build_chunk_batch(keys: pa.Array, texts: RaggedArray) -> pa.RecordBatch:
    text_idx, start, end, word_counts = chunks_of(texts)
    text_start = texts.offsets[text_idx]
    doc_keys = keys.take(text_idx)
    digest_start = np.clip(end - MIN_DIGEST_BYTES, text_start, start)
    return pa.record_batch(
        {
            "digest": xxh64(texts.values, digest_start, end).view(np.int64),
            "doc_id": doc_keys.field("doc_id"),
            "text_hash": doc_keys.field("text_hash"),
            "start": (start - text_start).astype(np.int32),
            "end": (end - text_start).astype(np.int32),
            "words": word_counts.astype(np.int8),
        }
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunks_of(texts: RaggedArray) -> Chunks:
    """Split each text into content-defined chunks at word boundaries.

    If the mask yields no boundary within the maximum chunk length, split after the word with the smallest hash.
    Unlike a fixed-length split, this boundary does not depend on where the chunk starts.
    """
    ends, hashes = _word_ends(texts)
    word_offsets = np.searchsorted(ends, texts.offsets, "right")
    is_boundary = hashes & BOUNDARY_MASK == 0
    is_boundary[
        winnow(
            hashes.astype(np.uint64) << 48,
            MAX_CHUNK_WORDS,
            MAX_CHUNK_WORDS,
            word_offsets,
        ).position
    ] = True
    is_boundary[word_offsets[word_offsets > 0] - 1] = True
    last_word_idx = np.flatnonzero(is_boundary)
    bounds = np.append(0, ends[last_word_idx])
    text_idx = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    return Chunks(text_idx, bounds[:-1], bounds[1:], np.diff(last_word_idx, prepend=-1))


def _word_ends(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's end offset, including trailing whitespace, and the gear hash at that offset."""
    context_bytes = max(GEAR_WINDOW_BYTES, UNSPACED_AFTER_BYTES)
    parts = []
    for segment_offset, segment in iter_byte_segments(texts, context_bytes):
        ends, hashes = _piece_word_ends(segment)
        # A word end is valid only if the segment contains both its preceding context and the next byte.
        is_last_segment = segment_offset + len(segment.values) == len(texts.values)
        is_valid = (ends >= (context_bytes if segment_offset else 0)) & (
            ends < len(segment.values) + is_last_segment
        )
        parts.append((segment_offset + ends[is_valid], hashes[is_valid]))
    return tuple(map(np.concatenate, zip(*parts)))


def _piece_word_ends(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    # Left-pad each text with spaces so the previous text in the block does not affect its hashes.
    run_lengths = np.column_stack(
        [np.full(len(texts), GEAR_WINDOW_BYTES), texts.lengths]
    ).ravel()
    is_text = np.repeat(np.tile([False, True], len(texts)), run_lengths)
    padded = np.full(len(is_text), SPACE, np.uint8)
    padded[is_text] = texts.values
    hashes = gear_hashes(padded)
    is_space = padded <= SPACE

    near_space, window_size = is_space.copy(), 1
    while window_size < UNSPACED_AFTER_BYTES:
        near_space[window_size:] |= near_space[:-window_size]
        window_size *= 2
    is_word_end = is_space | ~near_space & (hashes & UNSPACED_BOUNDARY_MASK == 0)
    is_word_end[:-1] &= ~is_space[1:] & (padded[1:] & 0xC0 != 0x80)
    is_word_end = is_word_end[is_text]
    is_word_end[texts.offsets[texts.offsets > 0] - 1] = True
    last_byte_idx = np.flatnonzero(is_word_end)
    return last_byte_idx + 1, hashes[is_text][last_byte_idx]
