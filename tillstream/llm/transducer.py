"""Compiles a SentencePiece BPE model into a deterministic transducer that counts tokens.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text
(Berglund et al., 2024). The last token of a prefix is therefore the unique piece that ends at that position and can
follow the last token of the preceding prefix. A state tracks the partially matched pieces; a transition consumes
one byte and emits the change in token count.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# This byte never occurs in UTF-8 and leaves the state unchanged, so it is safe for padding chunks.
PADDING = 0xFF

# Sentinel merge ranks: single characters exist before any merge, and a complete piece is never merged further.
_ALWAYS, _NEVER = -1, 2**30


class PrefixCandidates(NamedTuple):
    """Candidate pieces that start with ``prefix`` and are valid at its start position.

    Bit ``i`` of the ``allowed`` mask represents piece ``first + i``. ``surplus`` is the number of tokens before
    the prefix minus the number emitted so far.
    """

    prefix: str
    first: int
    allowed: int
    surplus: int


class PieceVocabulary:
    """A model's pieces in lexicographic order, with the rules for which pieces can be adjacent."""

    def __init__(self, model_file: bytes):
        ranks = _merge_ranks(SentencePieceProcessor(model_proto=model_file))
        edges = {
            piece: trace
            for piece in sorted(ranks)
            if (trace := _trace_boundary_merges(piece, ranks))
        }
        self.spellings = list(edges)
        piece_ids = {piece: index for index, piece in enumerate(self.spellings)}
        self._born = np.array(
            [ranks[piece] if len(piece) > 1 else _ALWAYS for piece in self.spellings],
            np.int32,
        )

        def build_edge_table(side: int) -> np.ndarray:
            rows = [
                (piece_ids[piece], piece_ids[part], rank)
                for piece in edges
                for part, rank in edges[piece][side]
            ]
            return np.array(rows, np.int32).T.copy()

        self._left_edges = build_edge_table(0)
        self._right_edges = build_edge_table(1)
        merges = defaultdict(list)
        for piece in self.spellings:
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merges[piece_ids[piece[:split]]].append(
                        (piece_ids[piece[split:]], ranks[piece])
                    )
        self._merges = {
            left: np.array(rows, np.int32).T for left, rows in merges.items()
        }

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can follow ``piece_id`` without a merge across their boundary."""
        min_merge_ranks = np.full(len(self.spellings), _NEVER + 1, np.int32)
        low, high = np.searchsorted(
            self._right_edges[0], np.int32([piece_id, piece_id + 1])
        )
        for _, part, end_rank in self._right_edges[:, low:high].T.tolist():
            if part in self._merges:
                right_ids, ranks = self._merges[part]
                can_merge = np.maximum(ranks, self._born[right_ids]) < end_rank
                np.minimum.at(
                    min_merge_ranks,
                    right_ids[can_merge],
                    np.maximum(ranks[can_merge], self._born[part]),
                )
        parent_ids, part, end_rank = self._left_edges
        allowed = np.ones(len(self.spellings), bool)
        # Merges of equal rank are applied left to right, hence < above and <= here.
        allowed[parent_ids[min_merge_ranks.take(part) <= end_rank]] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def anything(self) -> tuple[PrefixCandidates, ...]:
        return (PrefixCandidates("", 0, (1 << len(self.spellings)) - 1, 0),)

    def advance(
        self, candidates: tuple[PrefixCandidates, ...], character: str
    ) -> tuple[list[PrefixCandidates], int | None, int]:
        """Consume ``character`` and return the remaining candidates, any completed piece and the token count delta."""
        remaining, completed_id, emitted = [], None, len(character.encode())
        for prefix, first, allowed, surplus in candidates:
            prefix += character
            low = bisect_left(
                self.spellings, prefix, first, first + allowed.bit_length()
            )
            high = bisect_left(
                self.spellings,
                prefix + chr(sys.maxunicode),
                low,
                first + allowed.bit_length(),
            )
            allowed = allowed >> low - first & (1 << high - low) - 1
            if allowed & 1 and self.spellings[low] == prefix:
                completed_id, emitted, allowed = low, surplus + 1, allowed - 1
            if allowed:
                remaining.append((prefix, low, allowed, surplus))
        return (
            [
                PrefixCandidates(*fields, surplus - emitted)
                for *fields, surplus in remaining
            ],
            completed_id,
            emitted,
        )


def _merge_ranks(model: SentencePieceProcessor) -> dict[str, int]:
    ids = range(model.get_piece_size())
    probe = "  Aﬁ\t２ "
    if sum(map(model.is_byte, ids)) != 256 or model.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            "Expected a SentencePiece model with byte fallback, a leading space and no normalisation."
        )
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    scores = {
        model.id_to_piece(id_): model.get_score(id_)
        for id_ in ids
        if not any(check(id_) for check in special)
    }
    rank_by_score = {
        score: index
        for index, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: rank_by_score[score] for piece, score in scores.items()}


def _trace_boundary_merges(
    piece: str, ranks: dict[str, int]
) -> tuple[list, list] | None:
    """Return the successive leftmost and rightmost parts of ``piece``, each with the merge rank that consumes it.

    Return None if no sequence of BPE merges produces the piece.
    """
    parts = list(piece)
    left = []
    right = []
    previous_rank = _ALWAYS
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], _NEVER), pos)
            for pos in range(len(parts) - 1)
        )
        if rank == _NEVER:
            return None
        if rank < previous_rank:
            raise ValueError(
                f"Expected a BPE model, but {piece!r} ranks before one of its parts."
            )
        if pos == 0:
            left.append((parts[0], rank))
        if pos == len(parts) - 2:
            right.append((parts[-1], rank))
        parts[pos : pos + 2], previous_rank = [parts[pos] + parts[pos + 1]], rank
    return [*left, (piece, _NEVER)], [*right, (piece, _NEVER)]


class Transducer:
    """Transition tables that map each state and byte to a target state and a token count delta.

    The full state machine is too large to precompute, so transitions are compiled lazily on first use.
    State 0 marks transitions that have not been compiled yet.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self._pieces = vocabulary
        self.clear()

    def clear(self) -> None:
        """Discard all compiled transitions, invalidating existing state IDs."""
        self._states, self._numbers, self._followers = [None], {}, {}
        self._target, self._emitted = np.zeros((1024, 256), np.int32), np.zeros(
            (1024, 256), np.int8
        )
        self.neutral = self._number((self._pieces.anything(), b""))

    def __len__(self) -> int:
        return len(self._states)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the rows of ``chunks`` in lockstep from ``states``. Return the final states and token counts."""
        token_counts = np.zeros(len(states), np.int32)
        for column in np.ascontiguousarray(chunks.T):
            transitions = states.astype(np.intp) << 8 | column
            states = self._target.take(transitions)
            if not states.all():
                for transition in np.unique(transitions[states == 0]).tolist():
                    self._compile(*divmod(transition, 256))
                states = self._target.take(transitions)
            token_counts += self._emitted.take(transitions)
        return states, token_counts

    def _compile(self, state_id: int, byte: int) -> None:
        (candidates, pending), emitted = self._states[state_id], 0
        if byte & 0xC0 == 0x80:
            pending = pending and pending + bytes([byte])
        elif byte != PADDING:
            pending = bytes([byte])
        if pending and len(pending) == 1 + sum(
            pending[0] >= lead for lead in (0xC0, 0xE0, 0xF0)
        ):
            character = pending.decode(errors="replace")[0].replace(" ", SPACE_MARK)
            remaining, piece_id, emitted = self._pieces.advance(candidates, character)
            candidates, pending = (
                self._pieces.anything()
                if piece_id is None
                else (*remaining, self._after(piece_id))
            ), b""
        target = self._number((candidates, pending))
        self._target[state_id, byte], self._emitted[state_id, byte] = target, emitted

    def _after(self, piece_id: int) -> PrefixCandidates:
        if piece_id not in self._followers:
            self._followers[piece_id] = PrefixCandidates(
                "", 0, self._pieces.followers(piece_id), 0
            )
        return self._followers[piece_id]

    def _number(self, state: tuple[tuple[PrefixCandidates, ...], bytes]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        if state_id == len(self._target):
            pad_width = ((0, state_id // 2), (0, 0))
            self._target, self._emitted = np.pad(self._target, pad_width), np.pad(
                self._emitted, pad_width
            )
        return state_id
