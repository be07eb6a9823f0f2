import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    as_multiset,
    make_text_block,
    make_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tillstream.llm import plans, token_counts
from tillstream.llm.datasets import SENTENCEPIECE_MODEL_FILE
from tillstream.llm.token_counts import count_block_tokens, count_tokens
from tillstream.llm.transducer import PieceVocabulary, Transducer
from tillstream.llm.vocabularies import get_vocabulary_path

MODEL_PATH = get_vocabulary_path(SENTENCEPIECE_MODEL_FILE)
FRAGMENTS = [
    "a",
    "ab",
    "the",
    " ",
    "▁",
    "\r",
    "\n",
    "-",
    "=",
    "*",
    "0",
    "é",
    "日",
    "🙂",
    "\x00",
    "<s>",
    "\U0010ffff",
]
RUNS = st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 70)), max_size=8)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def machine():
    return Transducer(PieceVocabulary(Path(MODEL_PATH).read_bytes()))


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(RUNS, min_size=1, max_size=4),
    chunk_bytes=st.sampled_from([1, 5, 32]),
)
def test_periodic_text_counts_are_independent_of_chunk_boundaries(
    machine, library, texts, chunk_bytes
):
    texts = [
        "".join(fragment * repeats for fragment, repeats in runs) for runs in texts
    ]
    assert count_block_tokens(
        machine, make_text_block(texts), chunk_bytes
    ).tolist() == list(map(len, library.encode(texts)))


def test_counts_match_sentencepiece_for_concatenated_random_pieces(machine, library):
    rng = random.Random(0)
    texts = [
        "".join(library.id_to_piece(rng.sample(range(32_000), 10))) for _ in range(200)
    ]
    assert count_block_tokens(machine, make_text_block(texts), 16).tolist() == list(
        map(len, library.encode(texts))
    )


def test_transducer_reset_at_state_limit_preserves_counts(machine, monkeypatch):
    texts = make_text_block(["a first text", "and a second"])
    expected = count_block_tokens(machine, texts, 8).tolist()
    monkeypatch.setattr(token_counts, "MAX_STATES", 1)
    assert count_block_tokens(machine, texts, 8).tolist() == expected
    assert len(machine) < 100


def test_counts_tokens_in_edge_case_rows(spark, library):
    rows = [*edge_case_rows(), (1, "x" + "-" * 100_001)]
    counts_df = count_tokens(make_documents(spark, rows), MODEL_PATH).select(
        "doc_id", "n_bytes", "n_tokens", "key"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")), "extra")
        for doc_id, text in rows
    ]
    assert as_multiset(counts_df.collect()) == as_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents(spark, []), MODEL_PATH).collect() == []


def test_plan_counts_match_sentencepiece(spark, small_data, library):
    rows = read_parquet_rows(small_data, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in rows
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert as_multiset(plans.token_counts(spark, small_data).collect()) == as_multiset(
        expected
    )
