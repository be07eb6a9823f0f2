"""Corpus tables in a dataset directory, and the vocabulary files used by its plans.

``documents`` has the columns below. ``embeddings`` has ``vec_id`` and ``embedding``, ``benchmark`` has ``item_id``
and ``text``, and ``labels`` has ``doc_id`` and ``toxic`` for a subset of the documents.
"""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
