"""Check that processing long texts in segments bounds memory usage without changing the results."""

import re
import sys
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_text_block, generate_text
from tillstream.llm.chunk_dedup import chunks_of
from tillstream.llm.language_id import LanguageModel, NgramProfile
from tillstream.llm.ppm import context_units
from tillstream.llm.scoring import word_units
from tillstream.llm.simhash import compute_simhashes
from tillstream.llm.suffix_index import SuffixSampling
from tillstream.llm.texts import (
    LETTER_SEPARATORS,
    byte_slices,
    spaced_words,
    iter_word_segments,
)
from tillstream.llm.toxicity import extract_text_features

FRAGMENTS = st.sampled_from(
    ["a", "Kalo", "é", "日本語のテキストです。続き", " ", "  ", "\n", "-", "々，Ａ—"]
)
TEXTS = (st.lists(FRAGMENTS) | st.lists(FRAGMENTS, min_size=40)).map("".join)
PIECE_BYTES = st.integers(1, 50)

LANGUAGE_MODEL = LanguageModel(
    ["aa", "bb"],
    [
        NgramProfile.of(
            pa.table({"lang": ["aa", "bb"], "unit": ngrams, "n": [1, 1]}), ["aa", "bb"]
        )
        for ngrams in (["kalo", "a"], ["k", "é"])
    ],
)

KERNELS = {
    "chunks": chunks_of,
    "contexts": lambda block: [part.values for part in context_units(block, 4)],
    "features": lambda block: [extract_text_features(block).values],
    "fingerprint": lambda block: [compute_simhashes(block, 3)],
    "languages": lambda block: [
        part.round(9) for part in LANGUAGE_MODEL.mean_gains(block)
    ],
    "suffixes": lambda block: SuffixSampling(40).pick(block),
    "words": lambda block: [part.values for part in word_units(block)],
}


def patch_block_bytes(block_bytes):
    return patch("tillstream.llm.texts.BLOCK_BYTES", block_bytes)


@pytest.mark.parametrize("kernel", KERNELS)
@given(TEXTS, PIECE_BYTES)
@settings(deadline=None, derandomize=True)
def test_segmented_result_matches_full_text_result(kernel, text, segment_bytes):
    def run_kernel():
        return [
            value
            for part in KERNELS[kernel](make_text_block([text]))
            for value in np.ravel(part).tolist()
        ]

    expected = run_kernel()
    with patch_block_bytes(segment_bytes):
        assert run_kernel() == expected


@given(TEXTS, PIECE_BYTES, st.integers(1, 5))
def test_each_word_window_appears_in_exactly_one_segment(
    text, segment_bytes, window_size
):
    actual = []
    expected_words = text.encode().lower().split()
    with patch_block_bytes(segment_bytes):
        for word_offset, words in iter_word_segments(
            make_text_block([text]), spaced_words, window_size - 1
        ):
            windows = byte_slices(
                words.symbols,
                *words.bounds(np.arange(len(words) - window_size + 1), window_size)
            )
            actual += enumerate(windows.to_pylist(), word_offset)
    assert actual == [
        (start, b" ".join(expected_words[start : start + window_size]))
        for start in range(len(expected_words) - window_size + 1)
    ]
    assert word_offset + len(words) == len(expected_words)


def test_letter_separators_never_match_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert not re.search(LETTER_SEPARATORS, letters.encode())


@pytest.mark.parametrize(
    ("kernel", "separator"),
    [*((kernel, " ") for kernel in KERNELS), ("features", ","), ("languages", "。")],
)
def test_peak_memory_is_bounded_relative_to_text_size(kernel, separator):
    block = make_text_block([generate_text(0, 1000).replace(" ", separator) * 1500])
    KERNELS[kernel](make_text_block(["fills the lookup tables"]))
    tracemalloc.start()
    try:
        KERNELS[kernel](block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * len(block.values)
