import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillstream.llm import plans
from tillstream.llm.language_id import (
    UNSEEN_LOG_FREQUENCY,
    fit_language_model,
    identify_language,
)
from tillstream.llm.sampling import sample_per_label

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu pe ra si to vu we", "bb": "zhé dry bjö fax qøg ka"}
TRAINING_ROWS = [
    (lang, generate_text(seed, 40, SYLLABLES[lang]).title())
    for lang in SYLLABLES
    for seed in range(5)
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def words_of(text):
    return [
        "".join(letter.lower()[0] for letter in word)
        for word in regex.findall(r"\p{L}+", text or "")
    ]


def extract_ngrams(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predictions(texts):
    orders = (0, 4, 3, 2, 1)
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in orders}
    for lang, text in TRAINING_ROWS:
        for order in orders:
            counts[lang, order].update(
                ngram
                for word in words_of(text)
                for ngram in extract_ngrams(word, order)
            )
    totals = {key: count.total() for key, count in counts.items()}

    def score_word(word, lang):
        for order in orders:
            known_ngrams = [
                ngram
                for ngram in extract_ngrams(word, order)
                if any(counts[label, order][ngram] for label in SYLLABLES)
            ]
            if known_ngrams:
                frequencies = [
                    counts[lang, order][ngram] / totals[lang, order]
                    for ngram in known_ngrams
                ]
                return sum(
                    math.log10(freq) if freq else UNSEEN_LOG_FREQUENCY
                    for freq in frequencies
                ) / len(known_ngrams)
        return UNSEEN_LOG_FREQUENCY

    for words in map(words_of, texts):
        scores = {
            lang: sum(score_word(word, lang) for word in words) / len(words)
            for lang in SYLLABLES
            if words
        }
        best_lang = max(scores, key=scores.get, default="und")
        has_evidence = scores and scores[best_lang] > UNSEEN_LOG_FREQUENCY
        yield best_lang, (
            10 ** scores[best_lang] / sum(10**score for score in scores.values())
            if has_evidence
            else 0
        )


def test_scores_match_per_word_backoff_reference(spark):
    unseen_texts = [
        generate_text(50, 30, SYLLABLES["bb"]),
        "kalomi zhédry",
        "xq",
        "y",
        "日本語",
        "12 + 3",
        "KALOKALOKALO!",
    ]
    texts = [*unseen_texts, *(text for _, text in edge_case_rows())]
    model = fit_language_model(
        make_labelled_df(
            spark,
            [
                *TRAINING_ROWS,
                *TRAINING_ROWS[:2],
                (None, "ignored"),
                ("cc", None),
                ("dd", "42"),
            ],
        )
    )
    predictions = (
        identify_language(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (lang, pytest.approx(score)) for lang, score in reference_predictions(texts)
    ]
    assert [(row.lang_pred, row.score) for row in predictions] == expected
    assert [row.lang_pred for row in predictions[:6]] == [
        "bb",
        "bb",
        "bb",
        "bb",
        "aa",
        "und",
    ]


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    predictions = identify_language(
        make_documents(spark, [(None, "words"), (None, "words")]), model
    )
    assert [(row.lang_pred, row.score) for row in predictions.collect()] == [
        ("und", 0)
    ] * 2
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_sample_respects_byte_limit_and_keeps_rare_labels(spark):
    common_df = spark.range(5000).selectExpr(
        "'common' as lang", "sha2(string(id), 256) as text"
    )
    labelled_df = common_df.union(spark.createDataFrame([("rare", "just one")] * 50))
    sample_df = sample_per_label(labelled_df, "lang", max_bytes=20_000)
    totals_df = sample_df.groupBy("lang").agg(F.sum(F.length("text")), F.sum("weight"))
    totals_by_lang = {lang: totals for lang, *totals in totals_df.collect()}
    assert totals_by_lang["rare"] == [8, 1]
    assert 7000 < totals_by_lang["common"][0] <= 10_000
    assert totals_by_lang["common"][1] == pytest.approx(5000)


def test_held_out_accuracy_exceeds_95_percent(spark, small_data):
    true_labels = dict(read_parquet_rows(small_data, "documents", "doc_id", "lang"))
    predictions = plans.detect_document_languages(spark, small_data).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels)
    assert 0.2 < len(is_correct) / len(predictions) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.95
