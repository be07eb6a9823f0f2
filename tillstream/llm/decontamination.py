"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

Each window of words is fingerprinted by its minimum k-gram hash. Identical windows have the same fingerprint, so
joining corpus and benchmark on fingerprints produces no false negatives. Each candidate match is then expanded to
its surrounding windows, which are verified by exact comparison.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import (
    annotate_documents,
    staged_job_settings,
    select_keyed_texts,
)
from tillstream.llm.hashing import Picks, RollingHash, avalanche_mix, winnow
from tillstream.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    collect_spans_per_document,
    total_span_length,
)
from tillstream.llm.texts import (
    RaggedArray,
    Words,
    byte_folding,
    byte_slices,
    iter_word_segments,
)
from tillstream.workspace import materialize, materialized

# All non-alphanumeric ASCII characters.
SEPARATORS = rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# A bitmap of benchmark fingerprints (2**FILTER_BITS bits) is broadcast to prefilter the corpus before the shuffle.
FILTER_BITS = 26

_FINGERPRINTS_SCHEMA = "n_words bigint, fingerprints array<struct<fingerprint: bigint, size: int, start: int, phrase: binary>>"

# The window size, the positions selected for that size, and the hashes of all k-grams.
SelectedFingerprints = tuple[int, Picks, np.ndarray]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    Texts are split on ASCII punctuation and whitespace, and A to Z are lowercased. A shorter item counts as one
    window, and null or empty texts have no words. Items with a null id contribute spans but are not in ``items``.

    Returns each row's ``doc_id``, ``key`` and ``n_words``, the matched word ``spans``, the matched word count
    ``n_hit``, and the distinct matching ``items`` in ascending order. Duplicate rows get the same result.
    """
    spark = documents.sparkSession

    def select_item_fingerprints(words: Words) -> Iterator[SelectedFingerprints]:
        sizes = np.minimum(words.counts, window_words)
        for size, selected, kgram_hashes in _winnow_words(
            words, np.unique(sizes[sizes > 0]).tolist()
        ):
            yield size, selected.take(sizes[selected.text] == size), kgram_hashes

    def select_doc_fingerprints(words: Words) -> Iterator[SelectedFingerprints]:
        for size, selected, kgram_hashes in _winnow_words(words, window_sizes):
            bit_idx = kgram_hashes[selected.position] & 2**FILTER_BITS - 1
            yield size, selected.take(
                bitmap.value[bit_idx >> 6] >> (bit_idx & 63) & 1 == 1
            ), kgram_hashes

    items_df = _compute_fingerprints(
        benchmark.select("item_id", "text"), select_item_fingerprints, window_words
    )
    with staged_job_settings(spark), materialized(
        items_df.select("item_id", F.inline("fingerprints"))
    ) as item_fingerprints_df:
        window_sizes = item_fingerprints_df.agg(F.collect_set("size")).first()[0]
        bitmap = spark.sparkContext.broadcast(_build_bitmap(item_fingerprints_df))
        corpus_df = materialize(
            _compute_fingerprints(
                select_keyed_texts(documents), select_doc_fingerprints, window_words
            )
        )
        candidates_df = corpus_df.select("key", F.inline("fingerprints")).join(
            item_fingerprints_df, "fingerprint", "left_semi"
        )
        # Aggregate to one row per window so the join cannot fan out when several items share a window.
        item_windows_df = materialize(
            _expand_to_windows(item_fingerprints_df)
            .groupBy("window")
            .agg(F.collect_set("item_id").alias("items"))
        )
        matches_df = _expand_to_windows(candidates_df).join(
            item_windows_df.select("window"), "window", "left_semi"
        )
        with materialized(matches_df) as occurrences_df:
            spans = collect_spans_per_document(
                merge_spans(occurrences_df.drop("window"))
            )
            window_items_df = (
                occurrences_df.select("key", "window")
                .distinct()
                .join(item_windows_df, "window")
            )
            doc_item_pairs_df = window_items_df.select(
                "key", F.explode("items").alias("item")
            )
            doc_items_df = doc_item_pairs_df.groupBy("key").agg(
                F.sort_array(F.collect_set("item")).alias("items")
            )
            contaminated_df = materialize(spans.join(doc_items_df, "key", "left"))
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return corpus_df.join(contaminated_df, "key", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        F.coalesce(
            "items", F.array().cast(contaminated_df.schema["items"].dataType)
        ).alias("items"),
    )


def _compute_fingerprints(
    df: DataFrame,
    selector: Callable[[Words], Iterable[SelectedFingerprints]],
    window_words: int,
) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and the ``fingerprints`` chosen by ``selector``."""

    def fingerprint_texts(texts: RaggedArray) -> dict[str, object]:
        batches = []
        for segment_offset, words in iter_word_segments(
            texts, _split_words, window_words - 1, SEPARATORS
        ):
            batches.append(
                _build_fingerprint_batch(words, selector(words), segment_offset)
            )
        combined = pa.concat_batches(batches)
        fingerprints = RaggedArray.of_owned(
            combined.drop_columns("text").to_struct_array(),
            combined["text"].to_numpy(),
            len(texts),
        )
        return {
            "n_words": segment_offset + words.counts,
            "fingerprints": fingerprints.to_arrow(),
        }

    return annotate_documents(df, fingerprint_texts, _FINGERPRINTS_SCHEMA).drop("text")


def _split_words(texts: RaggedArray) -> Words:
    return Words.split(texts, byte_folding(SEPARATORS))


def _winnow_words(
    words: Words, window_sizes: Iterable[int]
) -> Iterator[SelectedFingerprints]:
    """Yield the selected fingerprints for each window size, using k-grams of half the window size."""
    rolling_hash = RollingHash(words.symbols)
    for size in window_sizes:
        k = (size + 1) // 2
        kgram_hashes = avalanche_mix(
            rolling_hash.of(words.starts[:-k], words.starts[k:])
        )
        yield size, winnow(
            kgram_hashes, size - k + 1, size, words.offsets
        ), kgram_hashes


def _build_fingerprint_batch(
    words: Words, selections: Iterable[SelectedFingerprints], segment_offset: int
) -> pa.RecordBatch:
    """Return fingerprints sorted by ``text`` index, each with the ``phrase`` its windows cover and its word offset."""
    column_groups = [
        [
            *selected,
            np.full_like(selected.text, size),
            kgram_hashes[selected.position].view(np.int64),
        ]
        for size, selected, kgram_hashes in selections
    ]
    columns = np.hstack([np.empty((6, 0), np.int64), *column_groups])
    text_idx, _, first_start, last_start, size, fingerprint = columns[
        :, np.argsort(columns[0], kind="stable")
    ]
    return pa.record_batch(
        {
            "text": text_idx,
            "fingerprint": fingerprint,
            "size": size.astype(np.int32),
            "start": (segment_offset + first_start - words.offsets[text_idx]).astype(
                np.int32
            ),
            "phrase": byte_slices(
                words.symbols,
                *words.bounds(first_start, last_start - first_start + size)
            ),
        }
    )


def _build_bitmap(fingerprints_df: DataFrame) -> np.ndarray:
    bits_df = fingerprints_df.select(
        F.pmod("fingerprint", F.lit(2**FILTER_BITS)).cast("int").alias("bit")
    )
    bitmasks = (
        bits_df.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap.view(np.uint64)


def _expand_to_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per ``window`` that selected it, with start and end word offsets."""
    words = F.col("words")
    size = F.col("size")
    shift = F.col("shift")
    return (
        fingerprints_df.withColumn(
            "words", F.split(F.col("phrase").cast("string"), " ")
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.size(words) - size)))
        .withColumns(
            {
                "window": F.array_join(F.slice(words, shift + 1, size), " "),
                "start": F.col("start") + shift,
            }
        )
        .withColumn("end", F.col("start") + size)
        .drop("fingerprint", "size", "phrase", "words", "shift")
    )
