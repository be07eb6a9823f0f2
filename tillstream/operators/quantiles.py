"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each histogram bin spans 2**20 consecutive integers, or about a second for microsecond values.
BIN_BITS = 20

Rank = Callable[[Column], Column]


def nearest_rank(percent: int) -> Rank:
    """Return a function that maps a group size n to the percentile's rank, ``ceil(percent * n / 100)``."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def values_at_ranks(
    df: DataFrame, key_col: str, value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return ``group_size`` and the integer ``value_col`` at each of ``ranks``, grouped by ``key_col``.

    A rank maps the group size to a 1-based position in ascending order. No group is fully sorted or held in
    memory: a histogram locates the bin containing each rank, and only those bins' distinct values are sorted.
    """
    value_counts = (
        df.filter(F.isnotnull(key_col) & F.isnotnull(value_col))
        .groupBy(key_col, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("bin", F.shiftright(value_col, BIN_BITS))
    )

    def contains_rank(rank: Rank) -> Column:
        return rank(F.col("group_size")).between(
            F.col("before") + 1, F.col("before") + F.col("copies")
        )

    group_window = Window.partitionBy(key_col)
    target_bins = (
        value_counts.groupBy(key_col, "bin")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("group_size", F.sum("copies").over(group_window))
        .withColumn(
            "before",
            F.sum("copies").over(group_window.orderBy("bin")) - F.col("copies"),
        )
        .filter(F.array_contains(F.array(*map(contains_rank, ranks.values())), True))
        .drop("copies")
    )
    bin_window = Window.partitionBy(key_col, "bin").orderBy(value_col)
    return (
        value_counts.join(target_bins, [key_col, "bin"])
        .withColumn(
            "before",
            F.col("before") + F.sum("copies").over(bin_window) - F.col("copies"),
        )
        .groupBy(key_col, "group_size")
        .agg(
            *(
                F.max(F.when(contains_rank(rank), F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
