"""Text blocks stored as flat NumPy arrays, so that kernels can be vectorized over documents, words and bytes."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# A kernel's working memory is a few dozen times this size. Longer texts are processed in segments.
BLOCK_BYTES = 2**18

SPACE = 0x20
WHITE_SPACE = rb"[\x20\x09-\x0D]"

# UTF-8 patterns for ASCII non-letters, followed by general, ideographic and full-width punctuation.
LETTER_SEPARATORS = (
    rb"[\x00-\x40\x5B-\x60\x7B-\x7F]|\xE2\x80|\xE3\x80[\x80-\x83]|\xEF\xBC[\x81-\xA0]"
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of an Arrow string array. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow array of numeric lists. The array must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths())
        )

    @classmethod
    def of_owned(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group ``values`` by ``row_indices``, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def of_one(cls, values: np.ndarray) -> RaggedArray:
        return cls(values, np.array([0, len(values)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int
) -> Iterator[tuple[slice, RaggedArray]]:
    """Group whole ``texts`` into blocks of at most ``block_bytes``. An oversized text gets its own block."""
    all_texts, start = RaggedArray.of_texts(texts), 0
    while start < len(all_texts):
        end = max(
            start + 1,
            np.searchsorted(
                all_texts.offsets, all_texts.offsets[start] + block_bytes, "right"
            )
            - 1,
        )
        offsets = all_texts.offsets[start : end + 1]
        yield slice(start, end), RaggedArray(
            all_texts.values[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        start = end


def iter_byte_segments(
    texts: RaggedArray, overlap: int
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield ``(byte offset, segment)`` pairs. A single long text is split; any other block is yielded whole.

    Consecutive segments share ``overlap`` bytes, so each window of ``overlap + 1`` bytes is in exactly one segment.
    """
    if not _is_single_long_text(texts):
        yield 0, texts
        return
    for start in range(0, max(len(texts.values) - overlap, 1), BLOCK_BYTES):
        yield start, RaggedArray.of_one(
            texts.values[start : start + BLOCK_BYTES + overlap]
        )


def _is_single_long_text(texts: RaggedArray) -> bool:
    return len(texts) == 1 and len(texts.values) > BLOCK_BYTES


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` is ``range(starts[i], starts[i] + counts[i])``."""
    offsets = lengths_to_offsets(counts)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1]), offsets
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given byte ranges of ``data`` as an Arrow binary array."""
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, with exactly one space before and after each.

    Word ``i`` is ``symbols[starts[i]:starts[i + 1] - 1]``, and text ``t`` contains the words from ``offsets[t]``
    to ``offsets[t + 1]`` (exclusive).
    """

    symbols: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: RaggedArray, folding_table: np.ndarray) -> Words:
        """Split bytes or code points into words. ``folding_table`` normalizes them and maps separators to spaces."""
        normalized = np.insert(folding_table.take(texts.values), texts.offsets, SPACE)
        in_word = normalized != SPACE
        keep_mask = in_word.copy()
        keep_mask[0] = True
        keep_mask[1:] |= in_word[:-1]
        symbols = normalized[keep_mask]
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        offsets = np.searchsorted(
            word_starts, texts.offsets + np.arange(len(texts.offsets))
        )
        return cls(symbols, np.flatnonzero(symbols == SPACE) + 1, offsets)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def bounds(
        self, word_indices: np.ndarray, n_words: np.ndarray | int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``symbols`` of the n-grams of ``n_words`` words at ``word_indices``."""
        return self.starts[word_indices], self.starts[word_indices + n_words] - 1


def iter_word_segments(
    texts: RaggedArray,
    tokenizer: Callable[[RaggedArray], Words],
    overlap: int = 0,
    separators: bytes = WHITE_SPACE,
) -> Iterator[tuple[int, Words]]:
    """Like ``iter_byte_segments``, but for words from ``tokenizer``. A long text is split only before ``separators``.

    Each segment has more than ``overlap`` words, unless it covers the entire text.
    """
    if not _is_single_long_text(texts):
        yield 0, tokenizer(texts)
        return
    start = 0
    word_offset = 0
    carryover = np.array([SPACE], np.uint8)
    while start < len(texts.values):
        separator = re.compile(separators).search(
            texts.values.data, start + BLOCK_BYTES
        )
        end = separator.start() if separator else len(texts.values)
        symbols = np.append(
            carryover,
            tokenizer(RaggedArray.of_one(texts.values[start:end])).symbols[1:],
        )
        starts = np.flatnonzero(symbols == SPACE) + 1
        words = Words(symbols, starts, np.array([0, len(starts) - 1]))
        n_consumed = max(len(words) - overlap, 0)
        if n_consumed:
            yield word_offset, words
        start = end
        word_offset = word_offset + n_consumed
        carryover = symbols[starts[n_consumed] - 1 :]
    if not word_offset:
        yield 0, words


@cache
def byte_folding(separators: bytes) -> np.ndarray:
    """Build a lookup table that lowercases A-Z and maps bytes in the character class ``separators`` to spaces."""
    return np.frombuffer(re.sub(separators, b" ", bytes(range(256)).lower()), np.uint8)


def spaced_words(texts: RaggedArray) -> Words:
    """Split texts on ASCII whitespace and return the words as bytes, with A-Z lowercased."""
    return Words.split(texts, byte_folding(WHITE_SPACE))


def letter_words(texts: RaggedArray) -> Words:
    """Split texts into runs of Unicode letters and return them as lowercase code points."""
    content = texts.values.tobytes()
    offsets = texts.offsets.tolist()
    decoded = [
        content[start:end].decode(errors="replace")
        for start, end in zip(offsets, offsets[1:])
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return Words.split(
        RaggedArray(code_points, lengths_to_offsets([len(text) for text in decoded])),
        _letter_folding_table(),
    )


def iter_letter_segments(texts: RaggedArray) -> Iterator[Words]:
    """Yield the ``letter_words`` of a block. A long text is segmented even if its script does not use spaces."""
    return (
        words
        for _, words in iter_word_segments(
            texts, letter_words, separators=LETTER_SEPARATORS
        )
    )


@cache
def _letter_folding_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
