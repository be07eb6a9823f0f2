import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    as_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tillstream.llm import plans
from tillstream.llm.suffix_dedup import remove_duplicate_substrings
from tillstream.llm.suffix_index import (
    SuffixSampling,
    SuffixIndex,
    _merge_join_suffixes,
)


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), len(text) - len(deduplicated), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def test_removes_injected_duplicates_at_exact_byte_offsets(spark):
    source = generate_text(0, 2000)
    rng = random.Random(0)
    spans = [
        (start := rng.randrange(6000), start + rng.choice([399, 400, 401, 450, 900]))
        for _ in range(40)
    ]
    texts = [
        f"{generate_text(start, 30)}é{source[start:end]}ê{generate_text(end, 30)}"
        for start, end in spans
    ]
    texts += [
        source[9000:9400],
        source[9000:9400],
        source[10_000:10_399],
        source[10_000:10_399],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "c" * 50_000,
        "ha " * 5000,
        ("-" * 120 + "\n") * 40,
        generate_text(1, 90) * 2,
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        *[(None, generate_text(2, 99))] * 2,
        (7, generate_text(3, 99)),
    ]
    result = remove_duplicate_substrings(make_documents(spark, rows), batches=4)
    assert as_multiset(result.collect()) == as_multiset(brute_force_dedup(rows, 400))


@pytest.mark.parametrize("length", [1, 13])
def test_finds_all_duplicates_in_random_small_alphabet_text(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))) + chr(99 + doc_id))
        for doc_id in range(50)
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), min_bytes=length, batches=2
    )
    assert as_multiset(result.collect()) == as_multiset(brute_force_dedup(rows, length))


def test_equal_size_levels_are_compacted_and_joins_avoid_shuffle(spark):
    initial_tables = set(spark.catalog.listTables())
    with SuffixIndex(spark, SuffixSampling(400), shards=2) as index:
        level_sizes, matched_ids = [], []
        for doc_id, seed in enumerate([0, 1, 2, 3, 0]):
            matches = index.add(
                make_documents(
                    spark, [(doc_id, generate_text(seed, 200))], partitions=1
                )
            )
            matched_ids.append({row.key.doc_id for row in matches.collect()})
            level_sizes.append([level.batches for level in index.levels])
        assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
        assert matched_ids == [set(), set(), set(), set(), {0, 4}]
        assert (
            "Exchange"
            not in _merge_join_suffixes(*index.levels)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert set(spark.catalog.listTables()) == initial_tables


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, small_data):
    rows = brute_force_dedup(
        read_parquet_rows(small_data, "documents", "doc_id", "text"), 400
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *fields, spans, deduplicated in rows
    ]
    assert as_multiset(
        plans.deduplicate_substrings(spark, small_data).collect()
    ) == as_multiset(expected)
