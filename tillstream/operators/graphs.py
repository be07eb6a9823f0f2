"""Graph algorithms on events: accounts linked by shared sessions, and transitions between products."""

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.sessions import EVENT_ORDER, filter_session_events
from tillstream.operators.skew import lookup_join, scan_in_order
from tillstream.session import parallelism, scoped_settings
from tillstream.workspace import materialize, persisted

ITERATIONS_PER_JOB = 25
EDGES_PER_TASK = 50_000

# Every iteration has the same plan: preserve its partitioning and compile its generated code only once.
ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users that are transitively linked by shared sessions, using the smallest user id as the group id."""
    session_users = materialize(events.select("session_id", "user_id").distinct())
    shared_sessions = (
        filter_session_events(session_users)
        .groupBy("session_id")
        .agg(F.min("user_id").alias("low"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    # Linking a session's users to its smallest user id connects them all without generating every pair.
    edges = lookup_join(
        filter_session_events(session_users), shared_sessions, ["session_id"]
    )
    roots = connected_components(
        edges.select(F.col("user_id").alias("high"), "low").filter("high > low")
    )
    members = (
        session_users.select("user_id")
        .distinct()
        .join(roots.toDF("user_id", "root"), "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).count()
    return lookup_join(members, non_root_counts, ["group_id"], how="left").select(
        "user_id", "group_id", (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``high`` > ``low``. Alternates the large-star and small-star steps of Kiveris et al. (2014).
    The number of edges never grows, and each pass halves a chain instead of shortening it by one edge.
    """

    def with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
        min_neighbors = edges.groupBy(F.col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )
        return lookup_join(edges, min_neighbors, [join_key], how="left")

    def large_star(edges: DataFrame) -> DataFrame:
        return with_min_neighbor(edges, "low").select(
            "high", F.coalesce("lowest", "low"), F.isnotnull("lowest")
        )

    def small_star(edges: DataFrame) -> DataFrame:
        is_rewired = F.col("low") != F.col("lowest")
        high = F.when(is_rewired, F.col("low")).otherwise(F.col("high"))
        return with_min_neighbor(edges, "high").select(high, "lowest", is_rewired)

    edges = materialize(edges.select("high", "low").distinct())
    steps = cycle((large_star, small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = next(steps)(edges).toDF("high", "low", "moved")
        rewired = materialize(
            rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        )
        unchanged_steps = (
            unchanged_steps + 1 if rewired.filter("moved").isEmpty() else 0
        )
        edges = rewired.drop("moved")
    return edges.toDF("node", "root")


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count direct in-session transitions (``moves``) from a ``source`` product to a different ``target``."""
    visits = filter_session_events(events).select(
        "session_id", F.col("product_id").alias("target"), *EVENT_ORDER
    )
    return (
        scan_in_order(visits, ["session_id"], EVENT_ORDER, source=F.col("target"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )


def product_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank over the product transition graph, with an L1 error below ``tolerance``.

    Transitions are aggregated first, so even a product with most of the traffic has one edge per neighbor.
    """
    transitions = materialize(count_product_transitions(events))
    zero = F.lit(0)
    products = materialize(
        events.select("product_id", zero.alias("moves_in"), zero.alias("moves_out"))
        .union(transitions.select("target", "moves", zero))
        .union(transitions.select("source", zero, "moves"))
        .groupBy("product_id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    outgoing_totals = products.select(F.col("product_id").alias("source"), "moves_out")
    edges = lookup_join(transitions, outgoing_totals, ["source"]).select(
        "source", "target", (F.col("moves") / F.col("moves_out")).alias("share")
    )
    scores = page_rank(
        products.select(F.col("product_id").alias("node")), edges, damping, tolerance
    )
    return products.join(scores.withColumnRenamed("node", "product_id"), "product_id")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``source``-to-``target`` edges weighted by ``share``.

    ``share`` is the transition probability. Dangling nodes teleport uniformly, like all other nodes. This only
    scales the result, so the iteration ignores them and the scores are normalized at the end.

    Edges are partitioned by source once and the scores stay co-partitioned, so an iteration costs one shuffle
    of partial sums. A hub's edges are salted into splits of about ``EDGES_PER_TASK``; if there are any hubs,
    a second shuffle replicates the scores to those splits.
    """
    spark = nodes.sparkSession
    # Add zero-weight self-loops to retain nodes that have no incoming edges.
    edges = materialize(
        nodes.select(
            "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
        ).union(edges)
    )
    num_partitions = min(
        parallelism(spark), 1 + math.ceil(edges.count() / EDGES_PER_TASK)
    )
    new_score = (
        damping * F.sum(F.col("share") * F.col("score")) + (1 - damping)
    ).alias("score")
    contraction = damping**ITERATIONS_PER_JOB

    split_counts = materialize(
        edges.groupBy("node").agg(F.ceil(F.count("*") / EDGES_PER_TASK).alias("pieces"))
    )
    has_hubs = not split_counts.filter(F.col("pieces") > 1).isEmpty()
    join_keys = ["node", "piece"] if has_hubs else ["node"]
    edges = lookup_join(edges, split_counts, ["node"]).withColumn(
        "piece", F.pmod(F.xxhash64("target"), "pieces")
    )
    # Attach the target's split count to each edge, so the updated scores carry it without another join.
    edges = lookup_join(
        edges.drop("pieces"), split_counts.toDF("target", "pieces"), ["target"]
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        if has_hubs:
            scores = scores.withColumn(
                "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
            )
        contributions = (
            scores.select(*join_keys, "score")
            .hint("shuffle_hash")
            .join(edges_by_source, join_keys)
        )
        return contributions.groupBy(F.col("target").alias("node")).agg(
            new_score, F.max("pieces").alias("pieces")
        )

    scores = split_counts.withColumn("score", F.lit(1.0))
    settings = ITERATION_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
    with scoped_settings(spark, settings), persisted(
        edges.repartition(num_partitions, *join_keys)
    ) as edges_by_source:
        while True:
            old_scores = scores.withColumnRenamed("score", "before")
            for _ in range(ITERATIONS_PER_JOB):
                scores = update_scores(scores)
            scores = materialize(scores)
            total, delta = (
                scores.join(old_scores, "node")
                .selectExpr("sum(score)", "sum(abs(score - before))")
                .first()
            )
            # The remaining deltas are bounded by a geometric series, and normalizing can double their sum.
            if (
                not total
                or 2 * delta / total * contraction / (1 - contraction) < tolerance
            ):
                return scores.select(
                    "node", (F.col("score") / F.lit(total)).alias("score")
                )
