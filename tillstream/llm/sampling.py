"""Size-limited stratified sampling of classifier training data."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.execution import text_or_empty
from tillstream.workspace import materialize

TIERS_PER_HALVING = 8


def sample_per_label(df: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts, splitting the ``max_bytes`` budget equally across labels.

    A label that fits its budget is kept in full, and every label keeps its first text regardless of size. Sampling
    depends only on text content, not on ids, row order or duplicates. Rows without a label or text are dropped.
    Returns the label column, ``text`` and ``weight``, the number of distinct texts each sampled text represents.
    """
    texts = df.select(label_col, text_or_empty().alias("text")).filter(
        F.isnotnull(label_col) & (F.col("text") != "")
    )
    # Tier sizes shrink geometrically, so a few hundred tiers can approximate any sampling rate.
    tier = F.floor(
        F.log2(F.shiftrightunsigned("hash", 2) + 1) * TIERS_PER_HALVING
    ).alias("tier")
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select(
        label_col, "hash", F.octet_length("text").alias("size")
    ).distinct()
    tier_stats = sorted(
        sizes.groupBy(label_col, tier).agg(F.sum("size"), F.count("*")).collect()
    )

    label_budget = max_bytes / max(1, len({label for label, *_ in tier_stats}))
    last_tier = {}
    cumulative_bytes = Counter()
    sampled_counts = Counter()
    total_counts = Counter()
    for label, tier_id, size, count in tier_stats:
        cumulative_bytes[label] += size
        total_counts[label] += count
        if cumulative_bytes[label] <= label_budget or label not in last_tier:
            last_tier[label] = tier_id
            sampled_counts[label] += count

    schema = (
        texts.select(label_col).schema.add("last_tier", "long").add("weight", "double")
    )
    weights = [total_counts[label] / sampled_counts[label] for label in last_tier]
    thresholds = pa.table(
        [list(last_tier), list(last_tier.values()), weights], schema.names
    )
    joined = hashed.join(
        F.broadcast(df.sparkSession.createDataFrame(thresholds, schema)), label_col
    )
    return materialize(
        joined.filter(tier <= F.col("last_tier"))
        .select(label_col, "text", "weight")
        .distinct()
    )
