import hashlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    as_multiset,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillstream.llm import stages
from tillstream.llm.datasets import BYTE_BPE_FILE, DOCUMENT_COLUMNS
from tillstream.llm.vocabularies import get_vocabulary_path
from tillstream.sources.files import Location

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 200)

NULL_TEXT = (1, None, "aa", "s", None)
EMPTY_TEXT = (2, "", "aa", "s", 0)
DIGITS = (3, "12 34", None, None, 5)
NO_ID = (None, generate_text(3, 60), "aa", "s", 1)
UNLABELLED = (4, generate_text(4, 60), None, None, None)
REPEATED = (5, PASSAGE, "aa", "s", 2)
ITS_COPY = (6, PASSAGE, "aa", "t", 3)
LEAK = (7, f"{generate_text(7, 40)} {ITEM}", "aa", "s", 4)
LONG = (7, generate_text(8, 50_000), "aa", "s", 5)
ROWS = [
    NULL_TEXT,
    EMPTY_TEXT,
    DIGITS,
    NO_ID,
    UNLABELLED,
    REPEATED,
    REPEATED,
    ITS_COPY,
    LEAK,
    LONG,
]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (stages.keep_identified_languages, [NULL_TEXT, EMPTY_TEXT, DIGITS]),
        (stages.drop_near_duplicates, [EMPTY_TEXT, REPEATED, ITS_COPY]),
        (stages.cut_repeated_passages, [ITS_COPY]),
        (stages.drop_contaminated, [LEAK]),
    ],
)
def test_stage_drops_only_expected_rows(spark, data_dir, stage, dropped):
    result = stage(
        spark, with_conflicting_columns(spark.createDataFrame(ROWS, SCHEMA)), data_dir
    )
    assert result.columns == DOCUMENT_COLUMNS
    assert as_multiset(result.collect()) == as_multiset(ROWS) - as_multiset(dropped)


def test_unlabelled_corpus_keeps_texts_containing_letters(spark, data_dir):
    result = stages.keep_identified_languages(
        spark, spark.createDataFrame([DIGITS, UNLABELLED], SCHEMA), data_dir
    )
    assert as_multiset(result.collect()) == as_multiset([UNLABELLED])


def test_every_row_is_tokenized(spark, data_dir):
    result = stages.tokenize(
        spark, with_conflicting_columns(spark.createDataFrame(ROWS, SCHEMA)), data_dir
    )
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *_ in ROWS
    ]
    assert as_multiset(
        result.select("doc_id", "decoded_sha256").collect()
    ) == as_multiset(expected)


def test_tokenized_output_reflects_all_stages(spark, data_dir):
    partial_duplicate = (
        8,
        f"{generate_text(9, 300)} {PASSAGE} {generate_text(10, 300)}",
        "aa",
        "s",
        6,
    )
    spark.createDataFrame([*ROWS, partial_duplicate], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    actual = [
        (row.doc_id, tokenizer.decode(row.token_ids))
        for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    deduplicated_text = dict(actual)[8]
    unchanged_rows = [row[:2] for row in (NO_ID, UNLABELLED, REPEATED, LONG)]
    assert as_multiset(actual) == as_multiset([*unchanged_rows, (8, deduplicated_text)])
    assert deduplicated_text.startswith(generate_text(9, 300))
    assert deduplicated_text.endswith(generate_text(10, 300))
    assert len(deduplicated_text.split()) < 625


def test_intermediate_outputs_are_deleted(spark, data_dir, monkeypatch):
    inputs = []

    def record_input(spark, documents, data_dir):
        inputs.append(Location(spark, documents.inputFiles()[0]))
        assert not any(file.exists() for file in inputs[1:-1])
        return documents

    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", record_input)] * 4)
    assert corpus_pipeline.run(spark, data_dir).count() == len(ROWS)
    assert [file.exists() for file in inputs] == [True, False, False, False]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_pipeline_retains_most_documents_without_duplicates(spark, small_data):
    result = corpus_pipeline.run(spark, small_data).select("decoded_sha256")
    assert (
        0.8 * len(read_parquet_rows(small_data, "documents", "doc_id"))
        < result.count()
        == result.distinct().count()
    )
