"""Recommendations of products that a user has not yet viewed or purchased."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import is_purchase, is_view
from tillstream.operators.skew import explode_range, lookup_join, scan_in_order
from tillstream.workspace import materialize

WHOLE_SHOP = "shop"


def recommend_products(
    history: DataFrame, places: int = 10, smoothing: float = 15.0
) -> DataFrame:
    """Return the top ``places`` unseen products for each user with views or purchases.

    Scores combine the user's category affinity with the product's popularity in that category. To handle
    sparse histories, global popularity is added with a pseudo-count of ``smoothing`` interactions.

    Within a category, scores increase with popularity. Candidates are therefore limited to the top of the
    global ranking and of the user's categories, to a depth of ``places`` plus the number of products the user
    has seen in each. This gives the same results as scoring every user-product pair.
    """
    history = history.filter(is_view() | is_purchase())
    interactions = materialize(history.select("user_id", "product_id").distinct())
    products = _summarize_products(history, interactions)
    ranking_scope = F.explode(F.array("category", F.lit(WHOLE_SHOP))).alias("shelf")

    category_totals = products.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    scoped_products = lookup_join(products, category_totals, ["category"]).select(
        "*", ranking_scope
    )
    category_share = F.when(
        F.col("shelf") != WHOLE_SHOP, F.col("users") / F.col("category_users")
    ).otherwise(0.0)
    ranking = materialize(
        scan_in_order(
            scoped_products, ["shelf"], [-F.col("users"), "product_id"]
        ).select(
            "shelf",
            "position",
            "product_id",
            F.try_divide(F.col("users") * smoothing, F.lit(interactions.count())).alias(
                "base"
            ),
            category_share.alias("per_pick"),
        )
    )
    affinities = (
        lookup_join(interactions, products, ["product_id"])
        .select("user_id", ranking_scope)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("picks"))
    )
    candidate_positions = explode_range(
        materialize(affinities), F.col("picks") + places, "position"
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        lookup_join(candidate_positions, ranking, ["shelf", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("base") + F.col("picks") * F.col("per_pick")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= places)
    )


def _summarize_products(history: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each product's count of distinct ``users`` and the ranking key of its most frequent ``category``."""
    top_category = F.max_by(
        "product_category",
        F.struct(F.isnotnull("product_category"), "count", "product_category"),
    )
    categories = (
        history.groupBy("product_id", "product_category")
        .count()
        .groupBy("product_id")
        .agg(F.concat_ws(":", F.lit("category"), top_category).alias("category"))
    )
    return materialize(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(categories, "product_id")
    )
