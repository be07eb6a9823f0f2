"""Category prediction from product names, for attributing uncategorized revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import lookup_join
from tillstream.workspace import materialize

# Sentinel word added to every name. Tokenization never produces it, so its counts are the category sizes.
ANY_NAME = ""


def get_majority_categories(events: DataFrame) -> DataFrame:
    """Return the most frequent non-null category and the uncategorized event count for each product name."""
    category = F.col("product_category")
    count = F.col("count")
    return (
        events.filter(F.isnotnull("product_name"))
        .groupBy("product_name", category)
        .count()
        .groupBy("product_name")
        .agg(
            F.min_by(
                category, F.when(category.isNotNull(), F.struct(-count, category))
            ).alias("known_category"),
            F.sum(F.when(category.isNull(), count).otherwise(0)).alias(
                "uncategorized_events"
            ),
        )
    )


def predict_categories(events: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Add ``predicted_category`` to ``get_majority_categories``, using naive Bayes on the words in each name.

    Predictions are leave-one-out, so they also indicate accuracy: subtracting a name's own contribution from
    the counts gives exactly the model trained on all other names. Each word's category distribution is
    smoothed towards the category priors with a pseudo-count of ``smoothing`` names.

    Each name is scored against the categories it shares a word with, plus the two largest. Other categories
    would score on their prior alone, and one of those two is still the largest once the name is held out.
    """
    names = materialize(get_majority_categories(events))
    name_words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[^\s\p{Punct}]+"), 0
    )
    words = names.select(
        "product_name",
        "known_category",
        F.explode(F.array_append(F.array_distinct(name_words), ANY_NAME)).alias("word"),
    )
    has_label = F.isnotnull("known_category")
    model = materialize(
        words.filter(has_label)
        .groupBy("word", F.col("known_category").alias("category"))
        .count()
    )
    category_sizes = model.filter(F.col("word") == ANY_NAME).select(
        "category", F.col("count").alias("size")
    )
    top_categories = [
        row.category
        for row in category_sizes.orderBy(F.desc("size"), "category").take(2)
    ]
    model = model.filter(
        (F.col("word") != ANY_NAME) | F.col("category").isin(top_categories)
    )
    model = materialize(lookup_join(model, category_sizes, ["category"]))

    held_out_count = F.col("category").eqNullSafe(F.col("known_category")).cast("long")
    count = F.col("count") - held_out_count
    prior = (F.col("size") - held_out_count) / (
        names.filter(has_label).count() - has_label.cast("long")
    )
    log_likelihood = F.when(F.col("word") == ANY_NAME, 0.0).otherwise(
        F.log1p(count / (smoothing * prior))
    )
    predictions = (
        lookup_join(words, model, ["word"])
        .filter(count > 0)
        .groupBy("product_name", "category")
        # Decimal sums are order-independent, so ties do not depend on partitioning.
        .agg(
            (
                F.max(F.log(prior).cast("decimal(18,9)"))
                + F.sum(log_likelihood.cast("decimal(18,9)"))
            ).alias("score")
        )
        .groupBy("product_name")
        .agg(
            F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                "predicted_category"
            )
        )
    )
    return names.join(predictions, "product_name", "left")
