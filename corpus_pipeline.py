"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize raw documents."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import stages
from tillstream.llm.datasets import read_table
from tillstream.llm.execution import staged_job_settings
from tillstream.workspace import materialize, materialized

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``.

    Each stage's output is materialized as Parquet. Intermediate output is deleted as soon as the next stage's
    output has been written.
    """
    documents = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with staged_job_settings(spark), ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all():
                documents = cleanup_stack.enter_context(
                    materialized(stage(spark, documents, sf_dir))
                )
        return materialize(final_stage(spark, documents, sf_dir))
