import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tillstream.llm import nearest_neighbours, plans
from tillstream.llm.nearest_neighbours import build_index, compute_recall, search


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(rows, query_ids, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_index in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        nearest_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_index
        ][:k]
        yield from (
            (ids[query_index], rank, ids[i], pytest.approx(scores[i]))
            for rank, i in enumerate(nearest_indices, 1)
        )


def test_search_without_relaxation_is_exact_with_many_ties(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings(spark, rows)
    index = build_index(embeddings_df, shard_rows=600)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = search(index, queries_df, relaxation=1, block_rows=30)
    assert sorted(map(tuple, exact_df.collect())) == list(
        brute_force_neighbours(rows, range(0, 1500, 20))
    )
    assert compute_recall(search(index, queries_df, relaxation=1000), exact_df) < 1
    assert compute_recall(search(index, queries_df), exact_df) >= 0.9


def test_higher_relaxation_compares_fewer_vectors(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(4000, 6))
    shard = pa.table({"vec_id": range(4000), "embedding": vectors.tolist()})
    tree = nearest_neighbours._build_tree(shard)
    original_offer = nearest_neighbours._TreeSearch._offer
    comparison_counts = []

    def count_comparisons(self, low, high, query_indices):
        comparison_counts[-1] += (high - low) * len(query_indices)
        return original_offer(self, low, high, query_indices)

    monkeypatch.setattr(nearest_neighbours._TreeSearch, "_offer", count_comparisons)
    for relaxation in (1, 3):
        comparison_counts.append(0)
        nearest_neighbours._TreeSearch(tree, shard[:100], 5, relaxation).run()
    assert comparison_counts[1] < comparison_counts[0] < 0.5 * 4000 * 100


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    actual = sorted(
        map(tuple, search(build_index(embeddings_df), embeddings_df).collect())
    )
    cos_45 = math.sqrt(0.5)
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [cos_45, -1, cos_45, -cos_45, -cos_45, -1]
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_embeddings(spark, [])
    assert search(build_index(empty_df), empty_df).collect() == []


def test_plan_recall_is_at_least_90_percent(spark, large_data):
    rows = read_parquet_rows(large_data, "embeddings", "vec_id", "embedding")
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            rows, range(0, len(rows), 50)
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in plans.find_nearest_embeddings(spark, large_data).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get(pair) == score for pair, score in expected.items()
    ) >= 0.9 * len(expected)
