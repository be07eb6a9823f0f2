"""Results must not change when a task fails after emitting its rows and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import as_multiset, make_documents, generate_text
from tillstream.llm import bpe
from tillstream.llm.chunk_dedup import remove_repeated_passages
from tillstream.llm.datasets import BYTE_BPE_FILE
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.scoring import WordModel, score
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.suffix_dedup import remove_duplicate_substrings
from tillstream.llm.vocabularies import get_vocabulary_path

PASSAGE = generate_text(0, 100)
ROWS = [
    (1, PASSAGE),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, f"{generate_text(3, 80)} {PASSAGE}"),
    (4, generate_text(4, 100)),
    (None, None),
]


def word_scores(rows):
    scored_df = score(rows, {"words": WordModel.fit(rows)}, broadcast_units=0)
    return scored_df.select("doc_id", "words.n_known", F.round("words.log10", 6))


OPERATORS = {
    "contamination": lambda rows: find_contamination(
        rows, rows.filter("doc_id = 1").toDF("item_id", "text")
    ),
    "encoding": lambda rows: bpe.encode(
        rows, get_vocabulary_path(BYTE_BPE_FILE), leaf_bytes=200
    ),
    "near duplicates": near_duplicate_groups,
    "repeated bytes": lambda rows: remove_duplicate_substrings(rows, batches=2),
    "repeated passages": remove_repeated_passages,
    "scores": word_scores,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_input_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    baseline_df = make_documents(spark, ROWS, partitions=2).select("doc_id", "text")
    flaky_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
    assert as_multiset(OPERATORS[operator](flaky_df).collect()) == as_multiset(
        OPERATORS[operator](baseline_df).collect()
    )
