import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tillstream.llm import plans
from tillstream.llm.ppm import PpmModel
from tillstream.llm.scoring import WordModel, score


class ReferencePpm:
    """Reference PPM model using escape method C, with symbol exclusion at each backoff step."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for start in range(order + 1):
                self.counts[ngram[start:-1]][ngram[-1]] += count
        self.probability = cache(self.probability)

    def grams(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            padded[start : start + self.order + 1]
            for start in range(len(padded) - self.order)
        ]

    def probability(self, ngram):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (self.counts.get(ngram[start:-1]) for start in range(self.order + 1))
        ):
            denominator = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return escape_prob * symbol_counts[ngram[-1]] / denominator
            escape_prob, excluded = escape_prob * len(
                symbol_counts
            ) / denominator, excluded | set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def log10(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def reference_word_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        log10 = sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            log10
        )


def assert_matches_reference(spark, train_texts, rows, order, **options):
    train_df = make_documents(spark, [(None, text) for text in train_texts])
    models = {"words": WordModel.fit(train_df), "bytes": PpmModel.fit(train_df, order)}
    actual = score(make_documents(spark, rows), models, **options).collect()
    reference = ReferencePpm(train_texts, order)
    rows = sorted(rows, key=lambda row: (str(row[0]), reference.log10(row[1])))
    actual.sort(key=lambda row: (str(row.doc_id), row.bytes.log10))
    assert [row.bytes.log10 for row in actual] == pytest.approx(
        [reference.log10(text) for _, text in rows]
    )
    assert [tuple(row.words) for row in actual] == list(
        reference_word_scores(train_texts, [text for _, text in rows])
    )


@pytest.mark.parametrize(("order", "broadcast_units"), [(0, 10**6), (3, 0), (6, 100)])
def test_scores_are_independent_of_broadcast_size(
    spark, no_broadcast, order, broadcast_units
):
    train_texts = [
        generate_text(0, 400),
        generate_text(1, 300).upper(),
        "abracadabra",
        "abracadabra",
        None,
        "",
    ]
    rows = [*edge_case_rows(), (1, train_texts[0]), (2, "Abrakadabra"), (3, "z" * 5000)]
    assert_matches_reference(
        spark, train_texts, rows, order, broadcast_units=broadcast_units
    )


def test_probabilities_sum_to_one_with_exclusion():
    reference = ReferencePpm(["abracadabra", generate_text(0, 50)], 2)
    for context in (b"ab", b"ra", b"za", b"zz"):
        assert sum(
            reference.probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


def test_fit_and_score_handle_empty_input(spark):
    assert_matches_reference(spark, [], [(1, "any text"), (2, None)], 2)
    assert_matches_reference(spark, [], [], 2)


def test_plan_fits_on_training_split_only(spark, small_data):
    ids, texts = zip(
        *sorted(read_parquet_rows(small_data, "documents", "doc_id", "text"))
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    actual = sorted(plans.language_model_scores(spark, small_data).collect())
    reference = ReferencePpm(train_texts, 4)
    assert [(row.doc_id, row.held_out) for row in actual] == list(zip(ids, held_out))
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == list(
        reference_word_scores(train_texts, texts)
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference.log10, texts))
    )
