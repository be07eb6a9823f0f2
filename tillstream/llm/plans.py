"""Query plans that apply each corpus operator to a full dataset table. Every plan takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import stages
from tillstream.llm.chunk_dedup import remove_repeated_passages
from tillstream.llm.datasets import SENTENCEPIECE_MODEL_FILE, read_table
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.language_id import fit_language_model, identify_language
from tillstream.llm.nearest_neighbours import build_index, search
from tillstream.llm.ppm import PpmModel
from tillstream.llm.scoring import WordModel, score
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.suffix_dedup import remove_duplicate_substrings
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.toxicity import (
    fit_severity_to_flags,
    predict_severity,
    join_sampled_labels,
)
from tillstream.llm.vocabularies import get_vocabulary_path

CONTEXT_TOKENS = 4096


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return stages.tokenize(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).drop("token_ids")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes, returning removal counts and a digest of each remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and unigram models trained on an 80% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    train_df = documents.filter(~held_out)
    word_model = WordModel.fit(train_df)
    return score(
        documents, {"words": word_model, "bytes": PpmModel.fit(train_df)}
    ).select(
        "doc_id",
        held_out,
        F.col("words.n_units").alias("n_tokens"),
        "words.n_known",
        F.lit(word_model.tokens).cast("long").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("bytes.log10").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and summarize the matched items."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, returning each remaining text and its removal counts."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_removed", F.size("spans").cast("long").alias("n_spans"), "text"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity severity (0 to 3) with a model trained on the labelled documents."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity_to_flags(join_sampled_labels(documents, labels, "toxic"))
    return predict_severity(documents, model).select(
        "doc_id",
        (F.col("grade") > 0).alias("toxic"),
        "toxic_probability",
        "grade",
        "severity",
    )
