"""Vectorized hashing of array slices, and fingerprint selection by winnowing."""

from typing import NamedTuple

import numpy as np
import xxhash

from tillstream.llm.texts import run_start_mask

# The seed used by Spark's xxhash64, and the five primes from the XXH64 specification.
XXH_SEED = 42
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_XXH_STRIPE = 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute XXH64 for each byte range of ``data``. Short ranges are grouped by length for vectorized hashing."""
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.minimum(ends - starts, _XXH_STRIPE).astype(np.uint8)
    length_counts = np.bincount(lengths, minlength=_XXH_STRIPE + 1)
    *rows_by_length, long_rows = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(length_counts)[:-1]
    )

    hashes = np.empty(len(starts), np.uint64)
    for length, rows in enumerate(rows_by_length):
        if len(rows):
            hashes[rows] = _short_xxh64(lanes, starts[rows], length)
    bounds = zip(starts[long_rows].tolist(), ends[long_rows].tolist())
    hashes[long_rows] = np.array(
        [xxhash.xxh64_intdigest(padded[start:end], XXH_SEED) for start, end in bounds],
        np.uint64,
    )
    return hashes


def _short_xxh64(lanes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    state = np.full(len(starts), _P5 + np.uint64(XXH_SEED + length))
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(lanes[offset:][starts] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        state = (
            _rotate_left(state ^ (lanes[length & ~7 :][starts] & 0xFFFFFFFF) * _P1, 23)
            * _P2
            + _P3
        )
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ (lanes[offset:][starts] & 0xFF) * _P5, 11) * _P1
    return avalanche_mix(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def avalanche_mix(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijective 64-bit mix in which every input bit affects every output bit."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


class RollingHash:
    """Polynomial hash of any slice of ``symbols`` in constant time. Only the high bits are well mixed."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(_powers(_BASE, count + 2)[2:] * symbols, out=self._sums[1:])
        self._unwind = _powers(_INVERSE_BASE, count + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unwind[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` symbols."""
        return self.of(slice(None, -length), slice(length, None))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class Picks(NamedTuple):
    """Each selected ``position``, its ``text`` index, and starts of the ``first`` and ``last`` window selecting it."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, rows: np.ndarray) -> "Picks":
        return Picks(*(column[rows] for column in self))


def winnow(
    hashes: np.ndarray, n_candidates: int, window_size: int, offsets: np.ndarray
) -> Picks:
    """Select the minimum hash among the first ``n_candidates`` positions of each sliding window in a text.

    Ties resolve to the leftmost position, so identical windows always select the same relative position.
    """
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step

    is_run_start = run_start_mask(min_keys)
    is_run_start[offsets[offsets < len(min_keys)]] = True
    first = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(
        first + np.diff(first, append=len(min_keys)) - 1,
        offsets[text_idx + 1] - window_size,
    )
    return Picks(
        text_idx, (min_keys[first] & 0xFFFFFFFF).astype(np.int64), first, last
    ).take(first <= last)
