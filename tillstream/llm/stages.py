"""Pipeline stages that turn a raw corpus into token IDs. Each stage takes ``(spark, documents, data_dir)``.

Every stage except the last returns the documents table schema; extra input columns are ignored. A null ``doc_id``,
``lang``, ``source`` or ``n_chars`` never causes a row to be dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.chunk_dedup import remove_repeated_passages
from tillstream.llm.datasets import BYTE_BPE_FILE, DOCUMENT_COLUMNS, read_table
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.execution import row_key
from tillstream.llm.language_id import fit_language_model, identify_language
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.vocabularies import get_vocabulary_path
from tillstream.workspace import materialize

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents with a low language ID score, using a model trained on the corpus's own ``lang`` labels.

    Texts without letters, including null and empty texts, are always dropped. If no row has a language label,
    only those texts are dropped.
    """
    documents = documents.select(DOCUMENT_COLUMNS)
    model = fit_language_model(documents)
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_language(documents, model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash group, breaking ties by the remaining columns.

    Null and empty texts form one group.
    """
    keyed_df = documents.select(row_key().alias("key"), *DOCUMENT_COLUMNS)
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=2)
    # Most rows are their group's representative and have a unique key. Pass those through and deduplicate the rest.
    duplicate_keys = materialize(
        groups.groupBy("key", "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_df = keyed_df.join(duplicate_keys, "key", "left_anti").select(
        DOCUMENT_COLUMNS
    )
    tied_df = keyed_df.join(
        materialize(duplicate_keys.filter("leads")), "key", "left_semi"
    )
    return unique_df.union(
        tied_df.groupBy("key")
        .agg(F.min(F.struct(DOCUMENT_COLUMNS)).alias("row"))
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence of each, and update ``n_chars``.

    Documents left with only whitespace after removal are dropped. Texts that were already null or empty are kept.
    """
    deduped_df = remove_repeated_passages(documents.select(DOCUMENT_COLUMNS))
    is_modified = F.col("n_removed") > 0
    return (
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with the dataset's benchmark. Null and empty texts are kept."""
    report = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    contaminated_keys = materialize(
        report.filter(F.col("n_hit") > 0).select("key").distinct()
    )
    keyed_df = documents.select(row_key().alias("key"), *DOCUMENT_COLUMNS)
    return keyed_df.join(contaminated_keys, "key", "left_anti").select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row with an encode/decode round trip, treating null text as empty.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, plus SHA-256 checksums of the comma-separated IDs and of
    the decoded text so that consumers can verify both.
    """
    return bpe.encode(
        documents, get_vocabulary_path(BYTE_BPE_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )
