import random

import numpy as np

from tests.llm.corpus import (
    as_multiset,
    make_text_block,
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tillstream.llm import plans
from tillstream.llm.chunk_dedup import (
    GEAR_TABLE,
    MAX_CHUNK_WORDS,
    MIN_DIGEST_BYTES,
    chunks_of,
    gear_hashes,
    remove_repeated_passages,
)


def reference_chunk_dedup(texts, min_words=30):
    seen = set()
    for text in texts:
        content = text.encode()
        output = b""
        duplicate_run = b""
        run_words = 0
        for _, start, end, num_words in zip(*chunks_of(make_text_block([text]))):
            chunk = content[max(0, min(start, end - MIN_DIGEST_BYTES)) : end]
            if chunk in seen:
                duplicate_run = duplicate_run + content[start:end]
                run_words = run_words + num_words
            else:
                output = (
                    output
                    + duplicate_run * int(run_words < min_words)
                    + content[start:end]
                )
                duplicate_run = b""
                run_words = 0
            seen.add(chunk)
        yield (output + duplicate_run * int(run_words < min_words)).decode()


def test_gear_hash_matches_recurrence():
    data = np.frombuffer(generate_text(0, 30).encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = (state << 1) + int(GEAR_TABLE[byte]) & 0xFFFF
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2000)
    block = make_text_block([text, f"new {text[:5000]} inserted words {text[5000:]}"])
    chunks, chunk_texts = chunks_of(block), [[], []]
    for text_index, start, end, _ in zip(*chunks):
        chunk_texts[text_index].append(block.values[start:end].tobytes().decode())
    assert "".join(chunk_texts[0]) == text
    assert chunks.words.max() <= MAX_CHUNK_WORDS
    assert len(set(chunk_texts[0]) - set(chunk_texts[1])) <= 8


def test_removes_duplicate_passages_over_fifty_words_and_keeps_short_boilerplate(spark):
    passages = [generate_text(seed, 51) for seed in range(200)]
    originals = [
        f"{generate_text(1000 + seed, 40)} {passage} {generate_text(2000 + seed, 40)}"
        for seed, passage in enumerate(passages)
    ]
    duplicates = [
        f"{generate_text(3000 + seed, 40)}\n{passage}\n{generate_text(4000 + seed, 40)}"
        for seed, passage in enumerate(passages)
    ]
    boilerplate_texts = [
        f"{generate_text(9000, 20)}\n{generate_text(5000 + seed, 100)}"
        for seed in range(50)
    ]
    result = remove_repeated_passages(
        make_documents(spark, enumerate([*boilerplate_texts, *originals, *duplicates]))
    ).orderBy("doc_id")
    texts = [row.text for row in result.collect()]
    assert texts[:250] == [*boilerplate_texts, *originals]
    for seed, text in enumerate(texts[250:]):
        assert text.startswith(generate_text(3000 + seed, 40))
        assert text.endswith(generate_text(4000 + seed, 40))
        assert len(text.split()) <= 40 + 21 + 40


def test_text_without_spaces_is_split_on_character_boundaries(spark):
    passage = "".join(
        random.Random(0).choices([chr(code) for code in range(0x4E00, 0x5200)], k=1000)
    )
    result = remove_repeated_passages(
        make_documents(spark, [(1, passage), (2, f"新しい{passage}終わり")])
    )
    first, second = (row.text for row in result.orderBy("doc_id").collect())
    assert first == passage
    assert (second[:3], second[-3:]) == ("新しい", "終わり")
    assert len(second) < 200


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *[(1, generate_text(1, 80))] * 2,
        (None, generate_text(2, 80)),
        (3, generate_text(3, 20)),
        *[(4, generate_text(3, 20))] * 6,
    ]
    duplicates = [
        (2, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (0, generate_text(2, 80)),
    ]
    result = remove_repeated_passages(
        make_documents(spark, [*rows, *duplicates])
    ).select("doc_id", "text", "n_removed", "key")
    expected = [(*row, 0, "extra") for row in rows] + [
        (doc_id, "", len(text), "extra") for doc_id, text in duplicates
    ]
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_empty_input_and_null_text_are_unchanged(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
    assert [
        row.text
        for row in remove_repeated_passages(
            make_documents(spark, [(1, None)])
        ).collect()
    ] == [None]


def test_plan_matches_sequential_reference(spark, small_data):
    ids, texts = zip(
        *sorted(read_parquet_rows(small_data, "documents", "doc_id", "text"))
    )
    result = plans.deduplicate_passages(spark, small_data).select("doc_id", "text")
    assert as_multiset(result.collect()) == as_multiset(
        zip(ids, reference_chunk_dedup(texts))
    )
