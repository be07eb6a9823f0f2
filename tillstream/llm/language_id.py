"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import annotate_documents
from tillstream.llm.hashing import RollingHash
from tillstream.llm.sampling import sample_per_label
from tillstream.llm.texts import (
    RaggedArray,
    Words,
    iter_letter_segments,
    lengths_to_offsets,
    ragged_ranges,
    run_start_mask,
)
from tillstream.workspace import materialized

UNDETERMINED = "und"
SAMPLE_BYTES = 2**24

# Default log10 frequency for a word or n-gram that was seen only in other languages.
UNSEEN_LOG_FREQUENCY = -7.0


@dataclass(frozen=True)
class NgramProfile:
    """Maps words, or n-grams of one order, to their per-language log-frequency gain over ``UNSEEN_LOG_FREQUENCY``."""

    units: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, frequencies: pa.Table, languages: list[str]) -> NgramProfile:
        units = frequencies["unit"].to_pylist()
        bounds = lengths_to_offsets([len(unit) for unit in units])
        hashes = RollingHash(
            np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        ).of(bounds[:-1], bounds[1:])
        sort_idx = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes[sort_idx]))
        lang_idx = pc.index_in(
            frequencies["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = frequencies["n"].to_numpy()
        gain = np.maximum(
            np.log10(counts / np.bincount(lang_idx, counts)[lang_idx])
            - UNSEEN_LOG_FREQUENCY,
            0,
        )
        return cls(
            pd.Index(hashes[sort_idx[run_starts]]),
            np.append(run_starts, len(sort_idx)),
            lang_idx[sort_idx],
            gain[sort_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Backoff model in which ``profiles[0]`` holds whole words and ``profiles[n]`` holds character n-grams."""

    languages: list[str]
    profiles: list[NgramProfile]

    def mean_gains(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean word score per language, and its word count."""
        totals = counts = 0
        for words in iter_letter_segments(texts):
            totals = totals + self._total_gains(words)
            counts = counts + words.counts
        return totals / np.maximum(counts, 1)[:, None], counts

    def _total_gains(self, words: Words) -> np.ndarray:
        """Sum word scores per text and language. Unseen words back off to the mean of their longest known n-grams."""
        rolling_hash = RollingHash(words.symbols)
        word_to_text = words.owners()
        totals = np.zeros(len(words.counts) * len(self.languages))
        unscored = np.arange(len(words))
        for order in (0, *range(len(self.profiles) - 1, 0, -1)):
            starts, ends = words.bounds(unscored)
            word_idx = np.arange(len(unscored))
            if order:
                padding = int(order > 1)
                ngrams = ragged_ranges(
                    starts - padding,
                    np.maximum(ends - starts + 2 * padding - order + 1, 0),
                )
                starts = ngrams.values
                ends = ngrams.values + order
                word_idx = ngrams.owners()

            profile = self.profiles[order]
            unit_idx = profile.units.get_indexer(rolling_hash.of(starts, ends))
            unit_idx, word_idx = unit_idx[unit_idx >= 0], word_idx[unit_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            entries = ragged_ranges(
                profile.offsets[unit_idx],
                profile.offsets[unit_idx + 1] - profile.offsets[unit_idx],
            )
            word_idx = word_idx[entries.owners()]
            flat_idx = (
                word_to_text[unscored[word_idx]] * len(self.languages)
                + profile.language[entries.values]
            )
            totals += np.bincount(
                flat_idx,
                profile.gain[entries.values] / match_counts[word_idx],
                len(totals),
            )
            unscored = unscored[match_counts == 0]
        return totals.reshape(len(words.counts), len(self.languages))

    def predict(self, texts: RaggedArray) -> dict[str, object]:
        gains, word_counts = self.mean_gains(texts)
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            max_gain = gains.max(axis=1)
            lang_idx = np.where(word_counts > 0, gains.argmax(axis=1), lang_idx)
            score = (max_gain > 0) / (10 ** (gains - max_gain[:, None])).sum(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            "score": score,
        }


def fit_language_model(
    documents: DataFrame, max_order: int = 4, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Learn word and n-gram frequencies from the ``text`` of rows with a ``lang`` label.

    Training uses a sample of whole texts capped at roughly ``sample_bytes``, which also bounds the model size.
    """

    def normalise(texts: RaggedArray) -> dict[str, object]:
        return {
            "words": [
                "".join(parts)
                for parts in zip(*map(_join_words, iter_letter_segments(texts)))
            ]
        }

    labelled_df = documents.select(F.col("lang").cast("string"), "text")
    sample_df = sample_per_label(labelled_df, "lang", sample_bytes)
    tokens_df = annotate_documents(sample_df, normalise, "words string").select(
        "lang", F.explode(F.split("words", " ")).alias("word")
    )
    with materialized(
        tokens_df.where(F.col("word") != "").groupBy("lang", "word").count()
    ) as word_counts_df:
        counts_df = (
            _with_character_ngrams(word_counts_df, max_order)
            .groupBy("lang", "order", "unit")
            .agg(F.sum("count").alias("n"))
        )
        frequencies = counts_df.toArrow()
    languages = sorted(pc.unique(frequencies["lang"]).to_pylist())
    profiles = [
        NgramProfile.of(frequencies.filter(pc.field("order") == order), languages)
        for order in range(max_order + 1)
    ]
    return LanguageModel(languages, profiles)


def _join_words(words: Words) -> list[str]:
    """Join the words of each text into one string, with a space after every word."""
    joined = words.symbols.tobytes().decode("utf-32-le")
    starts = words.starts[words.offsets].tolist()
    return [joined[start:end] for start, end in zip(starts, starts[1:])]


def _with_character_ngrams(word_counts_df: DataFrame, max_order: int) -> DataFrame:
    """Emit a ``unit`` row for each word (``order`` 0) and each of its n-grams. Words are space-padded for n >= 2."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams = [
        F.regexp_extract_all(
            padded if order > 1 else "word", F.lit(rf"\G(?=(.{{{order}}})).")
        )
        for order in range(1, max_order + 1)
    ]
    by_order_df = word_counts_df.select(
        "lang",
        "count",
        F.posexplode(F.array(F.array("word"), *ngrams)).alias("order", "unit"),
    )
    return by_order_df.withColumn("unit", F.explode("unit"))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, each text's most likely language, and a confidence ``score`` from 0 to 1, without a shuffle.

    The score is that language's normalised per-word likelihood, so mixed-language texts score low regardless of
    length. Ties are broken by language name. The prediction is ``und`` for null texts, texts with no letters, and
    all texts if the model has no languages. These score 0, as do texts containing only unseen letters.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate_documents(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
