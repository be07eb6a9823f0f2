"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980).

A text's latent score is the sum of the weights of its words and word stems. All grades share these weights and
differ only in their threshold: ``P(grade > k) = sigmoid(score - thresholds[k])``. Weights are non-negative, so
padding a text with benign words cannot lower its score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import annotate_documents, staged_job_settings
from tillstream.llm.hashing import RollingHash
from tillstream.llm.sampling import sample_per_label
from tillstream.llm.texts import (
    RaggedArray,
    Words,
    iter_letter_segments,
    ragged_ranges,
    run_start_mask,
)
from tillstream.workspace import materialize, materialized

SAMPLE_ROWS = 100_000
SAMPLE_BYTES = 2**25

# Stems are word prefixes in this length range. A stem is counted once per distinct word, capped at WORDS_PER_STEM.
MIN_STEM_LETTERS, MAX_STEM_LETTERS = 3, 8
WORDS_PER_STEM = 3

# Feature selection z-score: texts with the feature must be toxic more often than the rest by this many sigmas.
MIN_SIGNIFICANCE = 2.0

# Adaptive L1 (on w) and L2 (on w**2 / 2) penalties at MIN_SIGNIFICANCE. Both scale with 1 / z**2 (Zou, 2006).
LINEAR_PENALTY, SQUARE_PENALTY = 1.0, 3.0

# A feature is a toxicity marker if it occurs in at least this many sampled texts, with at least this fraction flagged.
MARKER_TEXTS, MARKER_SHARE = 3, 0.9


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with ascending ``grades``, where ``thresholds[k]`` separates ``grades[k]`` from the next."""

    features: pd.Index
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: RaggedArray) -> dict[str, object]:
        feature_indices = _to_feature_indices(
            extract_text_features(texts, self.features), self.features
        )
        scores = np.bincount(
            feature_indices.owners(), self.weights[feature_indices.values], len(texts)
        )
        exceedance_probs = _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        grade_probs = exceedance_probs[:, :-1] - exceedance_probs[:, 1:]
        return {
            "severity": grade_probs @ self.grades,
            "grade": self.grades[(exceedance_probs[:, 1:] > 0.5).sum(axis=1)].astype(
                np.int32
            ),
            "toxic_probability": grade_probs[:, self.grades > 0].sum(axis=1),
        }


@dataclass(frozen=True)
class _TrainingSample:
    """Features with their ``significance``, and texts encoded as feature indices with a ``label`` and ``weight``."""

    features: pd.Index
    significance: np.ndarray
    texts: RaggedArray
    label: np.ndarray
    weight: np.ndarray


def join_sampled_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Join document ``text`` to at most ``sample_rows`` distinct ``labels`` rows, sampled by a hash of ``doc_id``.

    The limit allows a broadcast join, which avoids shuffling the corpus. Labels with no matching document are dropped.
    """
    sample = (
        labels.select("doc_id", label_col)
        .distinct()
        .orderBy(F.xxhash64("doc_id"), label_col)
        .limit(sample_rows)
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(materialize(sample)), "doc_id"
    )


def fit_severity(
    labeled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> SeverityModel:
    """Fit a severity model on rows with a ``text`` and an integer ``grade`` (0 is non-toxic, higher is more severe).

    Trains on a sample of whole texts of up to roughly ``sample_bytes``, weighted to represent all rows. Rows missing a
    text or grade are skipped, and duplicates count once. With empty input, the model scores every text as non-toxic.
    """
    sample = _build_training_sample(
        labeled_df.select("text", F.col("grade").cast("int").alias("label")),
        sample_bytes,
    )
    return _fit_ordinal_model(sample, sample.label)


def fit_severity_to_flags(
    labeled_df: DataFrame, n_grades: int = 3, sample_bytes: int = SAMPLE_BYTES
) -> SeverityModel:
    """Like ``fit_severity``, but for rows with only a binary ``toxic`` label.

    Toxic rows are bucketed into up to ``n_grades`` quantile bins by their number of distinct toxicity markers.
    """
    sample = _build_training_sample(
        labeled_df.select(
            "text", F.col("toxic").cast("boolean").cast("int").alias("label")
        ),
        sample_bytes,
    )
    distinct_features = _cap_occurrences(sample.texts, 1)
    is_toxic = sample.label > 0
    text_indices = distinct_features.owners()
    feature_indices = distinct_features.values
    doc_freq, toxic_doc_freq = (
        np.bincount(feature_indices, weights, len(sample.features))
        for weights in (None, is_toxic[text_indices])
    )
    is_marker = (doc_freq >= MARKER_TEXTS) & (toxic_doc_freq >= MARKER_SHARE * doc_freq)
    marker_counts = np.bincount(text_indices, is_marker[feature_indices], len(is_toxic))
    bin_edges = (
        np.quantile(
            marker_counts[is_toxic], np.arange(1, n_grades) / n_grades, method="lower"
        )
        if is_toxic.any()
        else []
    )
    return _fit_ordinal_model(
        sample, is_toxic * (1 + np.searchsorted(np.unique(bin_edges), marker_counts))
    )


def predict_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, median ``grade`` and ``toxic_probability`` of each full text.

    Does not shuffle. Texts with no weighted features, including null and empty texts, get the model's minimum values.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "severity double, grade int, toxic_probability double"
    return annotate_documents(
        documents, lambda texts: broadcast_model.value.predict(texts), schema
    )


def extract_text_features(
    texts: RaggedArray, vocabulary: pd.Index | None = None
) -> RaggedArray:
    """Return the word and stem hashes of each text, optionally restricted to ``vocabulary``.

    Each hash appears once per distinct word that produces it, up to ``WORDS_PER_STEM`` times.
    """
    segments = map(_extract_word_features, iter_letter_segments(texts))
    entries = np.hstack(
        [
            (
                segment
                if vocabulary is None
                else segment[:, vocabulary.get_indexer(segment[1]) >= 0]
            )
            for segment in segments
        ]
    )
    entries = entries[:, np.lexsort(entries)]
    _, feature_hashes, text_indices = entries[:, run_start_mask(*entries)]
    return _cap_occurrences(
        RaggedArray.of_owned(feature_hashes, text_indices, len(texts)), WORDS_PER_STEM
    )


def _extract_word_features(words: Words) -> np.ndarray:
    """Return a 3-row array of word hashes, feature hashes and text indices. Stem features match inflected forms."""
    hasher = RollingHash(words.symbols)
    text_indices = words.owners()
    word_hashes = hasher.of(words.starts[:-1], words.starts[1:])
    order = np.lexsort((word_hashes, text_indices))
    distinct_indices = order[run_start_mask(text_indices, word_hashes[order])]
    starts, ends = words.bounds(distinct_indices)
    stem_counts = np.maximum(
        np.minimum(ends - starts, MAX_STEM_LETTERS) - MIN_STEM_LETTERS + 1, 0
    )
    feature_ends = ragged_ranges(starts + MIN_STEM_LETTERS, stem_counts + 1)
    # The last feature is the full word. Its trailing space distinguishes it from a stem with the same letters.
    feature_ends.values[feature_ends.offsets[1:] - 1] = ends + 1
    word_indices = distinct_indices[feature_ends.owners()]
    feature_hashes = hasher.of(words.starts[word_indices], feature_ends.values)
    return np.stack(
        [
            word_hashes[word_indices].view(np.int64),
            feature_hashes.view(np.int64),
            text_indices[word_indices],
        ]
    )


def _cap_occurrences(rows: RaggedArray, max_count: int) -> RaggedArray:
    """Sort each row and keep at most ``max_count`` occurrences of each value in it."""
    row_indices = rows.owners()
    values = rows.values[np.lexsort((rows.values, row_indices))]
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_count:] = (row_indices[max_count:] != row_indices[:-max_count]) | (
        values[max_count:] != values[:-max_count]
    )
    return RaggedArray.of_owned(values[keep_mask], row_indices[keep_mask], len(rows))


def _to_feature_indices(rows: RaggedArray, features: pd.Index) -> RaggedArray:
    """Map each row's values to their indices in ``features``, dropping out-of-vocabulary values."""
    indices = features.get_indexer(rows.values)
    known_positions = np.flatnonzero(indices >= 0)
    return RaggedArray(
        indices[known_positions], np.searchsorted(known_positions, rows.offsets)
    )


def _build_training_sample(labeled_df: DataFrame, sample_bytes: int) -> _TrainingSample:
    """Sample the texts and select the features significantly associated with labels above the lowest one."""

    def featurize(texts: RaggedArray) -> dict[str, object]:
        return {"features": extract_text_features(texts).to_arrow()}

    sample = sample_per_label(labeled_df, "label", sample_bytes).withColumn(
        "hash", F.xxhash64("text")
    )
    featurized_df = annotate_documents(sample, featurize, "features array<bigint>")
    with staged_job_settings(labeled_df.sparkSession), materialized(
        featurized_df.drop("text")
    ) as training_df:
        label_counts = dict(training_df.groupBy("label").count().collect()) or {0: 1}
        is_toxic = F.col("label") > min(label_counts)
        base_rate = 1 - label_counts[min(label_counts)] / sum(label_counts.values())
        lift = (F.count_if(is_toxic) - base_rate * F.count("*")) / F.sqrt(F.count("*"))
        exploded_df = training_df.select(
            "label", F.explode(F.array_distinct("features")).alias("feature")
        )
        lift_df = exploded_df.groupBy("feature").agg(lift.alias("lift"))
        stddev = math.sqrt(base_rate * (1 - base_rate))
        significant = (
            lift_df.where(F.col("lift") > MIN_SIGNIFICANCE * stddev)
            .toArrow()
            .sort_by("feature")
        )
        features = pd.Index(significant["feature"].to_numpy())
        z_scores = significant["lift"].to_numpy() / stddev

        @F.arrow_udf("array<int>")
        def index_features(hash_lists: pa.Array) -> pa.Array:
            return (
                _to_feature_indices(RaggedArray.of_lists(hash_lists), features)
                .to_arrow()
                .cast(pa.list_(pa.int32()))
            )

        table = training_df.withColumn("features", index_features("features")).toArrow()
    table = table.sort_by([("hash", "ascending"), ("label", "ascending")])
    texts = RaggedArray.of_lists(table["features"].combine_chunks())
    return _TrainingSample(
        features, z_scores, texts, table["label"].to_numpy(), table["weight"].to_numpy()
    )


def _fit_ordinal_model(
    sample: _TrainingSample, labels: np.ndarray, n_steps: int = 400
) -> SeverityModel:
    """Fit the model by maximizing the penalized log-likelihood with projected Adam."""
    grades, grade_indices = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            sample.features[:0],
            np.zeros(0),
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
        )

    n_features = len(sample.features)
    text_indices = sample.texts.owners()
    feature_indices = sample.texts.values
    sample_weight = sample.weight / sample.weight.mean()
    penalty_scale = (MIN_SIGNIFICANCE / sample.significance) ** 2
    cumulative_probs = np.cumsum(np.bincount(grade_indices, sample_weight))[:-1] / len(
        grade_indices
    )
    parameters = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(n_steps):
        scores = np.bincount(text_indices, weights[feature_indices], len(grade_indices))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[grade_indices]
        upper = bounds[grade_indices + 1]
        # The likelihood is sigmoid(scores - lower) * sigmoid(upper - scores) * (1 - exp(lower - upper)).
        prob_below, prob_above, grad_gap = (
            _sigmoid(lower - scores),
            _sigmoid(scores - upper),
            1 / np.expm1(upper - lower),
        )
        grad_penalty = penalty_scale * (LINEAR_PENALTY + SQUARE_PENALTY * weights)
        grad_weights = (
            np.bincount(
                feature_indices,
                (sample_weight * (prob_below - prob_above))[text_indices],
                n_features,
            )
            - grad_penalty
        )
        grad_upper, neg_grad_lower = (
            np.bincount(grade_indices, sample_weight * (prob + grad_gap))
            for prob in (prob_above, prob_below)
        )
        gradient = np.concatenate([grad_weights, grad_upper[:-1] - neg_grad_lower[1:]])

        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.95 * variance + 0.05 * gradient**2
        parameters += (
            0.3
            * min((step + 1) / 40, 1 - step / n_steps)
            * mean
            / (np.sqrt(variance) + 1e-9)
        )
        weights[:] = np.maximum(weights, 0)
        spacing = 0.01 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return SeverityModel(
        sample.features[weights > 0], weights[weights > 0], grades, thresholds
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
