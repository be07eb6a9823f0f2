"""Market basket analysis of products viewed or purchased in the same sessions."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_purchase, is_view
from tillstream.operators.sessions import filter_session_events
from tillstream.operators.skew import lookup_join
from tillstream.session import estimated_bytes, parallelism
from tillstream.workspace import materialize

# Baskets with more items than this are considered large and split into blocks of roughly this size.
BLOCK_ITEMS = 256


def viewed_together(events: DataFrame, block_size: int = BLOCK_ITEMS) -> DataFrame:
    """Return product pairs viewed together in at least two sessions, with their lift."""
    basket_items = _build_basket_items(events, is_view())
    num_sessions = basket_items.select("basket").distinct().count()
    frequent_items = _get_frequent_items(basket_items, 2)
    pairs = materialize(
        candidate_pairs(
            _filter_to_frequent_items(basket_items, frequent_items), block_size
        )
        .groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
        .agg(F.count("*").alias("sessions_both"))
        .filter(F.col("sessions_both") >= 2)
    )
    for side in ("a", "b"):
        counts = frequent_items.toDF(f"product_{side}", f"sessions_{side}")
        pairs = lookup_join(pairs, counts, [f"product_{side}"])
    lift = (
        F.col("sessions_both")
        * float(num_sessions)
        / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "sessions_both",
        "sessions_a",
        "sessions_b",
        lift.alias("lift"),
    )


def frequent_baskets(
    events: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 5000,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find all itemsets purchased in at least ``min_baskets`` sessions with support >= ``1 / support_divisor``.

    Uses level-wise Apriori candidate generation (Agrawal and Srikant, 1994): within a basket, two frequent
    k-itemsets that differ only in their last item form a (k+1)-itemset. Baskets are never collected into arrays.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    basket_items = _build_basket_items(events, is_purchase())
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets / support_divisor))

    basket_items = basket_items.withColumn("item", F.array("item"))
    levels = [_get_frequent_items(basket_items, min_count)]
    # A frequent (k+1)-itemset requires at least k+1 frequent k-itemsets.
    while levels[-1].count() > len(levels):
        prefix = F.slice("item", 1, len(levels) - 1)
        by_prefix = _filter_to_frequent_items(basket_items, levels[-1]).withColumn(
            "basket", F.struct("basket", prefix.alias("stem"))
        )
        candidates = candidate_pairs(by_prefix, block_size).select(
            "basket.basket", F.array_union("a", "b").alias("item")
        )
        basket_items = materialize(candidates)
        levels.append(_get_frequent_items(basket_items, min_count))
    return reduce(DataFrame.union, levels).select(
        F.col("item").alias("products"),
        F.size("item").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(num_baskets)).alias("support"),
    )


def candidate_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return one row per ``basket`` and item pair ``a`` < ``b``. Pairs that share only one basket may be omitted.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows. A crawler session would generate a quadratic
    number of pairs that occur nowhere else, so each item is pruned from its largest basket (the prefix filter of
    Chaudhuri, Ganti and Kaushik, 2006). This drops at most one basket per pair, the smaller of the two items'
    largest baskets. For pairs found elsewhere, a semi join recovers that occurrence.
    """
    # The self-join fans out, so use more partitions than Spark would choose based on the input size.
    spark = basket_items.sparkSession
    num_partitions = min(
        parallelism(spark),
        max(spark.sparkContext.defaultParallelism, estimated_bytes(basket_items) >> 20),
    )
    large_baskets = (
        basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    if large_baskets.isEmpty():
        by_basket = basket_items.repartition(num_partitions, "basket")
        return _join_item_pairs(by_basket, by_basket, ["basket"])

    with_sizes = lookup_join(
        basket_items, materialize(large_baskets), ["basket"], how="left"
    )
    large_basket_items = materialize(with_sizes.filter(F.isnotnull("count")))
    largest = materialize(
        large_basket_items.groupBy("item").agg(
            F.max(F.struct("count", "basket")).alias("longest")
        )
    )
    filtered_items = with_sizes.join(
        largest.select("item", "longest.basket"), ["item", "basket"], "left_anti"
    )

    # Split each large basket's pairs into a grid of blocks, with a separate join key per cell to limit skew.
    filtered_items = materialize(filtered_items.drop("count"))
    block_counts = filtered_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    filtered_items = lookup_join(filtered_items, block_counts, ["basket"])
    block = F.pmod(F.xxhash64("item"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = ["basket", "row", "column"]

    def assign_cells(row: Column, column: Column) -> DataFrame:
        cell_items = filtered_items.select(
            "basket", row.alias("row"), column.alias("column"), "item"
        )
        return cell_items.repartition(num_partitions, *join_keys)

    matches = materialize(
        _join_item_pairs(
            assign_cells(block, all_blocks), assign_cells(all_blocks, block), join_keys
        )
    )
    pairs = matches.select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, largest.toDF(side, f"longest_{side}"), [side])
    pruned_candidates = pairs.select(
        F.least("longest_a", "longest_b").getField("basket").alias("basket"),
        F.when(F.col("longest_a") < F.col("longest_b"), F.col("b"))
        .otherwise(F.col("a"))
        .alias("item"),
        "a",
        "b",
    )
    return matches.unionByName(
        pruned_candidates.join(
            large_basket_items, ["basket", "item"], "left_semi"
        ).drop("item")
    )


def _join_item_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    items_a = left.withColumnRenamed("item", "a")
    items_b = right.withColumnRenamed("item", "b")
    return (
        items_a.join(items_b.hint("shuffle_hash"), keys)
        .filter(F.col("a") < F.col("b"))
        .select("basket", "a", "b")
    )


def _build_basket_items(events: DataFrame, condition: Column) -> DataFrame:
    basket_items = (
        filter_session_events(events)
        .filter(condition)
        .select("session_id", "product_id")
        .distinct()
    )
    return materialize(basket_items.toDF("basket", "item"))


def _get_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return materialize(counts.filter(F.col("baskets") >= min_count))


def _filter_to_frequent_items(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    return lookup_join(
        basket_items, frequent_items.select("item"), ["item"], how="left_semi"
    )
