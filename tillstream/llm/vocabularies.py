"""Helpers for locating and reading tokenizer files."""

import os

from pyspark.sql import SparkSession

from tillstream.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_vocabulary_path(file_name: str) -> str:
    """Return the path to ``file_name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a driver-local file or any URI that Spark supports. Executors do not need a copy of the file."""
    return Location(
        spark, f"file:{os.path.abspath(path)}" if os.path.exists(path) else path
    ).read_bytes()
