"""Byte-level BPE encoding and decoding, with long texts encoded in parallel and merged by tree reduction.

A long text is recursively split in half into small leaves, ignoring word and token boundaries. Spark encodes the
leaves in separate tasks. The results are merged pairwise, re-encoding a window around each boundary to correct it.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.execution import KEY_TYPE, select_keyed_texts, prepare_workers
from tillstream.llm.texts import (
    BLOCK_BYTES,
    RaggedArray,
    iter_text_blocks,
    lengths_to_offsets,
)
from tillstream.llm.vocabularies import read_vocabulary

LEAF_BYTES = 2**15

# The pre-tokenizer looks at most four characters back and two ahead. Half a window always covers more than that.
FIRST_WINDOW_TOKENS = 64
WINDOW_GROWTH = 4

# The byte-level pre-tokenization regex. The atomic group does not change the matches: it limits the regex engine's
# stack usage on long runs of whitespace.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{128})*\s+(?!\S)|\s+"

# Vocabulary files store these bytes as is and map all others to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeCodec:
    """Byte-level BPE encoder and decoder, loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        to_latin1 = dict(enumerate(non_printable_bytes, 0x100))
        vocabulary = config["model"]["vocab"].items()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = {
            token.translate(to_latin1).encode("latin-1"): id_
            for token, id_ in vocabulary
            if token not in self._special
        }
        id_to_bytes = {id_: token for token, id_ in self._ranks.items()}
        id_to_bytes |= {id_: token.encode() for token, id_ in self._special.items()}
        self._spellings = [
            id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        vocab_kwargs = {"mergeable_ranks": self._ranks, "special_tokens": self._special}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, **vocab_kwargs)

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self._spellings, pa.binary())

    def encode(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            text.decode(errors="replace"), allowed_special="all"
        ).astype(np.int32)

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive ``leaves`` into the token ids of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two sequences, re-encoding a growing window at the boundary until its outer tokens are unchanged.

        A sequence is a valid BPE encoding if and only if every pair of adjacent tokens is. Once both ends match,
        every adjacent pair comes from one of three valid encodings: ``left``, ``right`` or the window.
        """
        lookback = lookahead = FIRST_WINDOW_TOKENS
        while True:
            start = max(len(left) - lookback, 0)
            end = min(lookahead, len(right))
            while start > 0 and _is_continuation_byte(self._spellings[left[start]][0]):
                start -= 1
            while end < len(right) and _is_continuation_byte(
                self._spellings[right[end]][0]
            ):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(
                b"".join(self._spellings[id_] for id_ in old_ids.tolist())
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[: lookback // 2], old_ids[: lookback // 2]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-lookahead // 2 :], old_ids[-lookahead // 2 :]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            lookback *= 1 if left_matches else WINDOW_GROWTH
            lookahead *= 1 if right_matches else WINDOW_GROWTH

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spelling_table.take(
            pc.if_else(in_vocab, flat_ids, None)
        ).fill_null(b"")
        texts = pc.binary_join(
            RaggedArray(
                token_bytes, lengths_to_offsets(ids.value_lengths().fill_null(0))
            ).to_arrow(),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    merged_ids = (
        [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
        if is_supported
        else []
    )
    if not is_supported or merged_ids != sorted(merged_ids):
        raise ValueError(
            "Expected a byte-level BPE tokenizer without normalisation, whose ids follow its merge order."
        )


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively halve ``text`` at character boundaries until each leaf fits ``leaf_bytes`` or is one character."""
    middle = len(text) // 2
    while middle < len(text) and _is_continuation_byte(text[middle]):
        middle += 1
    if len(text) <= leaf_bytes or middle in (0, len(text)):
        return [text]
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


@lru_cache(maxsize=2)
def _load_codec(definition: bytes) -> BpeCodec:
    return BpeCodec(definition)


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    prepare_workers(spark)
    definition = read_vocabulary(spark, path)
    _validate_byte_level_config(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    ).to_arrow()


def encode(
    documents: DataFrame,
    vocabulary_path: str,
    leaf_bytes: int = LEAF_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, identical to encoding each text without splitting it.

    Special tokens are not added, but any that appear in a text are mapped to their ids. Null and empty texts yield
    no tokens. Duplicate rows and null ids are encoded normally. Only texts over ``leaf_bytes`` are shuffled.

    ``round_trip`` adds the ``text`` that ``decode`` would return, without needing a second Python worker per task.
    """
    definition = _broadcast_vocabulary(documents.sparkSession, vocabulary_path)
    result_schema = (
        "token_ids array<int>, text string" if round_trip else "token_ids array<int>"
    )

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return list(
            map(
                _load_codec(definition.value).encode,
                texts.cast(pa.large_binary()).to_pylist(),
            )
        )

    def to_result_array(rows: list[np.ndarray]) -> pa.Array:
        ids = _to_list_array(rows)
        decoded = (
            {"text": _load_codec(definition.value).decode(ids)} if round_trip else {}
        )
        return pa.record_batch({"token_ids": ids, **decoded}).to_struct_array()

    @F.arrow_udf(result_schema)
    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_result_array(encode_batch(texts[rows]))
                for rows, _ in iter_text_blocks(texts, BLOCK_BYTES)
            ]
        )

    @F.arrow_udf("array<int>")
    def encode_leaves(leaves: pa.Array) -> pa.Array:
        return _to_list_array(encode_batch(leaves))

    @F.arrow_udf(result_schema)
    def merge_leaves(leaves_by_doc: pa.Array) -> pa.Array:
        codec = _load_codec(definition.value)
        return to_result_array(
            [
                codec.concatenate([leaf.values.to_numpy() for leaf in doc.values])
                for doc in leaves_by_doc
            ]
        )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(
                [
                    split_into_leaves(text, leaf_bytes)
                    for text in batch["text"].cast(pa.large_binary()).to_pylist()
                ]
            )
            row_idx = leaves.value_parent_indices().to_numpy()
            leaf_idx = np.arange(len(row_idx)) - leaves.offsets.to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "number": leaf_idx,
                    "leaf": leaves.flatten(),
                }
            )

    texts_df = select_keyed_texts(documents)
    is_long = F.octet_length("text") > leaf_bytes
    short_docs_df = texts_df.filter(~is_long).select(
        "key.doc_id", encode_short_texts("text").alias("result")
    )
    # The groupBy distributes a text's leaves across tasks. It also collapses duplicate rows, which are restored below.
    leaves_df = texts_df.filter(is_long).mapInArrow(
        split_texts, f"key {KEY_TYPE}, number bigint, leaf binary"
    )
    encoded_leaves_df = (
        leaves_df.groupBy("key", "number", "leaf")
        .count()
        .withColumn("ids", encode_leaves("leaf"))
    )
    long_docs_df = (
        encoded_leaves_df.groupBy("key", "count")
        .agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("leaves"))
        .select("key.doc_id", merge_leaves("leaves.ids").alias("result"), "count")
        .withColumn("count", F.explode(F.sequence(F.lit(1), "count")))
        .drop("count")
    )
    return short_docs_df.union(long_docs_df).select("doc_id", "result.*")


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add or replace ``text`` with the decoded ``token_ids``, including special tokens.

    Null ids, unknown ids and null lists decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_vocabulary(encoded_df.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decode_tokens(ids: pa.Array) -> pa.Array:
        return _load_codec(definition.value).decode(ids)

    return encoded_df.withColumn("text", decode_tokens("token_ids"))
