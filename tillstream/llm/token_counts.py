"""Exact token counting without materializing tokens, using a compiled transducer vectorized over a block's chunks.

A chunk's entry state depends on the previous chunk and is not known in advance. Each chunk therefore produces a map
from possible entry states to exit state and token count, and a prefix scan composes the maps (Mytkowicz et al., 2014).
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tillstream.llm.execution import annotate_documents
from tillstream.llm.texts import SPACE, RaggedArray, lengths_to_offsets
from tillstream.llm.transducer import PADDING, PieceVocabulary, Transducer
from tillstream.llm.vocabularies import read_vocabulary

CHUNK_BYTES = 256
BLOCK_BYTES = 2**22

# Number of preceding bytes used to predict a chunk's entry state. Mispredictions are rare.
LOOKBEHIND_BYTES = 24

# A worker resets its transition tables once they exceed this many states (about 2 kB each).
MAX_STATES = 80_000


def count_tokens(
    documents: DataFrame, model_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text using a SentencePiece BPE model. Does not shuffle.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. Null and empty
    texts have zero bytes and zero tokens. Every row is counted independently, including duplicates.
    """
    spark = documents.sparkSession
    broadcast_transducer = spark.sparkContext.broadcast(
        Transducer(_pieces(read_vocabulary(spark, model_path)))
    )

    def compute_counts(texts: RaggedArray) -> dict[str, object]:
        return {
            "n_bytes": texts.lengths,
            "n_tokens": count_block_tokens(
                broadcast_transducer.value, texts, chunk_bytes
            ),
        }

    return annotate_documents(
        documents, compute_counts, "n_bytes bigint, n_tokens bigint", BLOCK_BYTES
    )


@lru_cache(maxsize=2)
def _pieces(model_file: bytes) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def count_block_tokens(
    transducer: Transducer, texts: RaggedArray, chunk_bytes: int
) -> np.ndarray:
    """Return the token count of each text in the block."""
    if len(transducer) > MAX_STATES:
        transducer.clear()
    padding = -texts.lengths % chunk_bytes
    is_text = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([texts.lengths, padding]).ravel(),
    )
    padded = np.full(len(is_text), PADDING, np.uint8)
    padded[is_text] = texts.values
    chunks = padded.reshape(-1, chunk_bytes)
    chunk_offsets = lengths_to_offsets((texts.lengths + padding) // chunk_bytes)

    # The model prepends a space to every non-empty text.
    [start_state], [start_tokens] = transducer.run(
        np.array([transducer.neutral]), np.array([[SPACE]], np.uint8)
    )
    is_text_start = np.isin(np.arange(len(chunks) + 1), chunk_offsets)
    predicted_states, _ = transducer.run(
        np.full(len(chunks), transducer.neutral),
        np.roll(chunks[:, -LOOKBEHIND_BYTES:], 1, axis=0),
    )
    predicted_states[is_text_start[:-1]] = start_state

    cumulative_counts = np.append(
        0,
        _prefix_scan(
            *_build_state_maps(transducer, chunks, predicted_states, is_text_start[1:])
        ),
    )
    return np.diff(cumulative_counts[chunk_offsets]) + start_tokens * (
        texts.lengths > 0
    )


def _build_state_maps(
    transducer: Transducer,
    chunks: np.ndarray,
    predicted_states: np.ndarray,
    is_text_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each (chunk, entry state) pair to the next chunk's entry state and this chunk's token count.

    Entry states are indexed per chunk, with the predicted state at 0. An unpredicted exit state becomes an entry state
    of the next chunk and of all chunks with the same prediction, so that periodic text converges in a few passes.
    """
    unique_states, group_ids = np.unique(predicted_states, return_inverse=True)
    state_slots = [{state: 0} for state in unique_states.tolist()]
    n_processed = np.zeros(len(unique_states), np.intp)
    state_maps = np.zeros((2, len(chunks), 1), np.int64)
    while (
        pending_states := np.array(
            [
                [*states, 0][slot]
                for states, slot in zip(state_slots, n_processed.tolist())
            ]
        )
    ).any():
        rows = np.flatnonzero(pending_states[group_ids])
        exit_states, token_counts = transducer.run(
            pending_states[group_ids[rows]], chunks[rows]
        )
        transitions = np.zeros(len(rows), np.int64)
        for i in np.flatnonzero(
            ~is_text_end[rows]
            & (exit_states != predicted_states.take(rows + 1, mode="clip"))
        ).tolist():
            states = state_slots[group_ids[rows[i] + 1]]
            transitions[i] = states.setdefault(int(exit_states[i]), len(states))
        state_maps = np.pad(
            state_maps,
            ((0, 0), (0, 0), (0, max(map(len, state_slots)) - state_maps.shape[2])),
        )
        state_maps[:, rows, n_processed[group_ids[rows]]] = transitions, token_counts
        n_processed += pending_states > 0
    return state_maps[0], state_maps[1]


def _prefix_scan(transitions: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk. Each step doubles the number of chunks a map spans."""
    stride = 1
    while stride < len(token_counts):
        intermediate_states = transitions[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], intermediate_states, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], intermediate_states, axis=1
        )
        stride *= 2
    return token_counts[:, 0]
