import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import as_multiset, read_parquet_rows
from tillstream.llm import __main__ as command_line


def test_writes_output_and_fails_if_path_exists(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    arguments = [
        "token_counts",
        "--data-dir",
        small_data,
        "--output",
        f"{tmp_path}/counts.parquet",
    ]
    command_line.main(arguments)
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_parquet_rows(small_data, "documents", "doc_id", "text")
    ]
    assert as_multiset(
        read_parquet_rows(tmp_path, "counts", "doc_id", "n_bytes")
    ) == as_multiset(expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command_line.main(arguments)


def test_rejects_unknown_plan_name(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["read_table", "--data-dir", "in", "--output", "out"])
    assert "simhash_groups" in capsys.readouterr().err
