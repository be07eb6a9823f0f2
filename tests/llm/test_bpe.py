import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    as_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tillstream.llm import bpe, plans
from tillstream.llm.datasets import BYTE_BPE_FILE
from tillstream.llm.vocabularies import get_vocabulary_path

VOCABULARY = get_vocabulary_path(BYTE_BPE_FILE)
FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "s",
    "'re",
    "!",
    "0",
    "é",
    "日",
    "🙂",
    "-",
    " ",
    "<|endoftext|>",
    "<|",
]
RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 67, 501])),
    max_size=60,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(Path(VOCABULARY).read_bytes())


@settings(max_examples=150, deadline=None)
@given(runs=RUNS, leaf_bytes=st.sampled_from([17, 100, 700]))
def test_concatenated_leaves_match_full_text_encoding(codec, library, runs, leaf_bytes):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    leaves = [
        codec.encode(leaf) for leaf in bpe.split_into_leaves(text.encode(), leaf_bytes)
    ]
    assert (
        codec.concatenate(leaves).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_concatenate_repairs_token_boundaries_at_any_split_point(codec, library):
    prefix = generate_text(1, 90)
    middle = " it's!'s  \n<|endoftext|>'ll 日本 12345 "
    suffix = generate_text(2, 90)
    expected = library.encode(prefix + middle + suffix).ids
    for split_at in range(len(middle) + 1):
        leaves = [
            codec.encode((prefix + middle[:split_at]).encode()),
            codec.encode((middle[split_at:] + suffix).encode()),
        ]
        assert codec.concatenate(leaves).tolist() == expected


def test_encodes_very_long_whitespace_run(codec, library):
    text = "\n" * 1_100_001 + "a"
    assert codec.encode(text.encode()).tolist() == library.encode(text).ids


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *edge_case_rows(),
        (1, "a" * 20_001),
        (None, generate_text(1, 500)),
        *[(2, generate_text(2, 500))] * 3,
        (2, generate_text(3, 500)),
    ]
    result = bpe.decode(
        bpe.encode(make_documents(spark, rows), VOCABULARY, leaf_bytes=1000), VOCABULARY
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_decode_handles_malformed_token_ids(spark, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    token_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    assert [row.text for row in bpe.decode(token_ids_df, VOCABULARY).collect()] == [
        "",
        "ab",
        library.decode(partial_char_ids),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), get_vocabulary_path("word_bpe_49k.json"))


def test_plan_digests_match_reference_tokenizer(spark, small_data, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    expected = [
        build_expected_row(*row)
        for row in read_parquet_rows(small_data, "documents", "doc_id", "text")
    ]
    assert as_multiset(
        plans.bpe_round_trip(spark, small_data).collect()
    ) == as_multiset(expected)
