import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_text_block
from tillstream.llm.hashing import RollingHash, winnow, xxh64
from tillstream.llm.texts import (
    iter_text_blocks,
    byte_slices,
    lengths_to_offsets,
    spaced_words,
)


def test_xxh64_matches_reference_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    starts = np.arange(80) % 7
    ends = np.arange(80) % 7 + np.arange(80)
    expected = [
        xxhash.xxh64_intdigest(data[start:end].tobytes(), 42)
        for start, end in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends).tolist() == expected


def test_rolling_hashes_depend_on_content_not_position():
    text = b"abcabdabcab\x00abc"
    hashes = RollingHash(np.frombuffer(text, np.uint8)).sliding(3).tolist()
    ngrams = [text[start : start + 3] for start in range(len(text) - 2)]
    assert [hashes.index(value) for value in hashes] == [
        ngrams.index(ngram) for ngram in ngrams
    ]


@given(
    st.lists(st.lists(st.integers(0, 4), max_size=14), max_size=4),
    st.integers(1, 5),
    st.integers(0, 3),
)
def test_winnow_selects_leftmost_minimum_per_window(texts, num_candidates, extra_width):
    values = [value for text in texts for value in text]
    offsets = lengths_to_offsets([len(text) for text in texts])
    minimizers = winnow(
        np.array(values, np.uint64) << 32,
        num_candidates,
        num_candidates + extra_width,
        offsets,
    )
    actual = [
        (text_index, start, position)
        for text_index, position, first, last in zip(*minimizers)
        for start in range(first, last + 1)
    ]
    assert actual == [
        (text_index, start, start + np.argmin(values[start : start + num_candidates]))
        for text_index in range(len(texts))
        for start in range(
            offsets[text_index],
            offsets[text_index + 1] - num_candidates - extra_width + 1,
        )
    ]


@given(st.lists(st.text("aBé \n\x0b\x1c", max_size=9), max_size=5))
def test_spaced_words_match_whitespace_split(texts):
    words = spaced_words(make_text_block(texts))
    word_bytes = byte_slices(
        words.symbols, *words.bounds(np.arange(len(words)))
    ).to_pylist()
    assert [
        word_bytes[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [text.encode().lower().split() for text in texts]


def test_blocks_group_texts_by_size_without_splitting_them():
    texts = pa.array(["skipped", "ab", "", "cd", "a long one", "e"])[1:]
    assert [
        (row_slice, block.values.tobytes())
        for row_slice, block in iter_text_blocks(texts, 4)
    ] == [
        (slice(0, 3), b"abcd"),
        (slice(3, 4), b"a long one"),
        (slice(4, 5), b"e"),
    ]
