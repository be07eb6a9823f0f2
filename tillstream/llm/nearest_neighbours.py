"""Cosine nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Cosine similarity gives the same ranking as Euclidean distance between unit vectors, which satisfies the triangle
inequality. Each tree is stored in pre-order: a subtree starts with its vantage point, followed by the half of the
remaining rows inside its ``radius`` and then the half outside it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.execution import prepare_workers
from tillstream.workspace import materialize, materialized

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
LEAF_ROWS = 64

# Allow for floating-point error in distances so that pruning never drops a tie.
_DISTANCE_TOLERANCE = 1e-6


def build_index(embeddings: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hash-partition vectors into shards of about ``shard_rows`` rows and build a tree for each shard.

    Rows are dropped if ``vec_id`` is null, or if ``embedding`` is null, all zeros, or has a null or non-finite
    component. Duplicate ids keep their lexicographically smallest vector. The index is a regular DataFrame that
    can be saved and searched later.
    """
    prepare_workers(embeddings.sparkSession)
    with materialized(_clean_embeddings(embeddings)) as vectors:
        sharded = vectors.withColumn(
            "shard", _hash_bucket(math.ceil(vectors.count() / shard_rows))
        )
        schema = sharded.withColumns(
            {"place": F.lit(0).cast("long"), "radius": F.lit(0.0)}
        ).schema.toNullable()
        return materialize(
            sharded.groupBy("dimensions", "shard").applyInArrow(_build_tree, schema)
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 3.0,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query, excluding self-matches.

    Returns ``query_id``, ``rank``, ``vec_id`` and the cosine similarity as ``score``.

    A subtree is pruned when ``relaxation`` times its distance lower bound exceeds the current k-th best distance.
    A value of 1 gives an exact search; otherwise each result is within that factor of the true neighbour's distance.
    Ties are broken by the smaller ``vec_id``. Queries are cleaned as in ``build_index`` and compared only with vectors
    of the same dimension. Each task holds one shard and one block of about ``block_rows`` queries.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("k and relaxation must be at least 1.")
    prepare_workers(index.sparkSession)
    queries = materialize(_clean_embeddings(queries))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    max_shard = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        return _TreeSearch(tree.sort_by("place"), query_block, k, relaxation).run()

    def explode_range(max_value: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_value)))

    group_keys = ("dimensions", "shard", "block")
    query_groups = (
        queries.withColumn("block", _hash_bucket(num_blocks))
        .withColumn("shard", explode_range(max_shard))
        .groupBy(*group_keys)
    )
    tree_groups = index.withColumn("block", explode_range(num_blocks - 1)).groupBy(
        *group_keys
    )
    candidates = tree_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        vectors.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists("embedding", lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_buckets, 1)))


def _scaled_vectors_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Scaling by a power of two avoids overflow and preserves cosines."""
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _midpoint(low: int, high: int) -> int:
    return (low + high + 1) // 2


def _build_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, norms = _scaled_vectors_and_norms(shard)
    unit_vectors = vectors / norms[:, None]
    order = np.random.default_rng(0).permutation(len(shard))
    radius = np.zeros(len(shard))
    subtrees = [(0, len(shard))]
    while subtrees:
        low, high = subtrees.pop()
        if high - low > LEAF_ROWS:
            descendants = order[low + 1 : high]
            mid = _midpoint(low, high)
            distances = _cosine_to_distance(
                unit_vectors[descendants] @ unit_vectors[order[low]]
            )
            distance_order = np.argsort(distances, kind="stable")
            radius[low] = distances[distance_order[mid - low - 1]]
            # Put the farthest point of each half first, since boundary points make the best vantage points.
            inside, outside = np.split(descendants[distance_order], [mid - low - 1])
            order[low + 1 : high] = np.concatenate([inside[::-1], outside[::-1]])
            subtrees += [(low + 1, mid), (mid, high)]
    return (
        shard.take(order)
        .append_column("place", [np.arange(len(shard))])
        .append_column("radius", [radius])
    )


class _TreeSearch:
    """Vectorized search of one tree for a block of queries, tracking the top ``k`` results per query."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        self.ids = tree["vec_id"].to_numpy()
        self.query_ids = queries["vec_id"].to_numpy()
        self.radius = tree["radius"].to_numpy()
        self.relaxation = relaxation
        self.best_scores = np.full((len(queries), k), -np.inf)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        if len(tree) and len(queries):
            (self.vectors, self.lengths), (self.queries, self.query_lengths) = (
                _scaled_vectors_and_norms(tree),
                _scaled_vectors_and_norms(queries),
            )

    def run(self) -> pa.Table:
        all_queries = np.arange(len(self.query_ids) if len(self.ids) else 0)
        # A greedy descent to each query's leaf sets the initial pruning bound for the backtracking pass.
        for backtrack in (False, True):
            self._visit(0, len(self.ids), all_queries, backtrack)
        has_result = np.isfinite(self.best_scores)
        query_ids = self.query_ids[np.nonzero(has_result)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.best_ids[has_result],
                "score": self.best_scores[has_result],
            }
        )

    def _visit(
        self, low: int, high: int, active_queries: np.ndarray, backtrack: bool
    ) -> None:
        if not len(active_queries):
            return
        if high - low <= LEAF_ROWS:
            self._offer(low, high, active_queries)
            return
        signed_distance = (
            _cosine_to_distance(self._offer(low, low + 1, active_queries)[:, 0])
            - self.radius[low]
        )
        mid = _midpoint(low, high)
        for start, end, lower_bound in (
            (low + 1, mid, signed_distance),
            (mid, high, -signed_distance),
        ):
            search_radius = (
                _cosine_to_distance(self.best_scores[active_queries, -1])
                / self.relaxation
                + _DISTANCE_TOLERANCE
                if backtrack
                else 0
            )
            self._visit(
                start, end, active_queries[lower_bound < search_radius], backtrack
            )

    def _offer(self, low: int, high: int, active_queries: np.ndarray) -> np.ndarray:
        """Update each active query's top k with rows ``low:high`` and return the full cosine similarity matrix."""
        cosines = self.queries[active_queries] @ self.vectors[low:high].T
        cosines /= self.query_lengths[active_queries, None] * self.lengths[low:high]
        query_idx, row_idx = np.nonzero(
            cosines >= self.best_scores[active_queries, -1:] - _DISTANCE_TOLERANCE
        )
        query_idx = active_queries[query_idx]
        row_idx = row_idx + low
        in_top_k = (self.best_ids[query_idx] == self.ids[row_idx, None]) & np.isfinite(
            self.best_scores[query_idx]
        )
        is_new = (self.ids[row_idx] != self.query_ids[query_idx]) & ~in_top_k.any(
            axis=1
        )
        query_idx = query_idx[is_new]
        row_idx = row_idx[is_new]
        # Rounding in a matrix product varies by position. Recompute row by row so identical vectors tie exactly.
        exact_scores = (self.queries[query_idx] * self.vectors[row_idx]).sum(axis=1) / (
            self.query_lengths[query_idx] * self.lengths[row_idx]
        )

        updated_queries = np.unique(query_idx)
        k = self.best_ids.shape[1]
        candidate_queries = np.concatenate([np.repeat(updated_queries, k), query_idx])
        scores = np.concatenate(
            [self.best_scores[updated_queries].ravel(), exact_scores]
        )
        ids = np.concatenate(
            [self.best_ids[updated_queries].ravel(), self.ids[row_idx]]
        )
        order = np.lexsort((ids, -scores, candidate_queries))
        top_k = order[
            np.searchsorted(candidate_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.best_scores[updated_queries], self.best_ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
        return cosines
