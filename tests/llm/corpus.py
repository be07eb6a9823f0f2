"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.texts import RaggedArray

Document = tuple[int | None, str | None]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "_row",
    "score",
    "count",
    "spans",
    "start",
    "end",
    "fingerprint",
    "n_tokens",
    "n_bytes",
    "kept",
    "hash",
    "weight",
    "label",
    "lang_pred",
    "token_ids",
    "leads",
    "content",
    "a.dotted name",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate random pseudo-words. Texts from different seeds are unlikely to share a long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[Document]:
    """Return rows covering nulls, empty and blank text, duplicate rows and IDs, non-Latin scripts and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (None, generate_text(900, 12)),
        (None, None),
        (903, generate_text(903, 9)),
        (903, generate_text(903, 9)),
        (903, generate_text(904, 9)),
        (-5, "Ünï 日本語のテキスト 🙂🙂 İß\x00x y"),
        (2**62, generate_text(905, 60_000)),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and every column in ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    table = pa.table({"doc_id": pa.array([row[0] for row in rows], pa.int64())})
    table = table.append_column("text", pa.array([row[1] for row in rows], pa.string()))
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_text_block(texts: Iterable[str]) -> RaggedArray:
    return RaggedArray.of_texts(pa.array(list(texts), pa.string()))


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def as_multiset(rows: Iterable[Iterable]) -> Counter:
    """Count rows for order-insensitive comparison, converting nested lists and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))
