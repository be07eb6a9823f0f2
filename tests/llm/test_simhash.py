import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    as_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tillstream.llm import plans
from tillstream.llm.simhash import (
    link_fingerprints,
    near_duplicate_groups,
    compute_pivot_distances,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    unique_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        unique_fingerprints, brute_force_edges(unique_fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize(
    ("max_distance", "max_cell_rows"), [(0, 1024), (1, 4), (2, 1024), (2, 12), (3, 100)]
)
def test_cell_partitioning_preserves_connected_components(
    spark, no_broadcast, max_distance, max_cell_rows
):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for bit_positions in (range(9), range(64)):
            masks = (
                sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4)))
                for _ in range(120)
            )
            fingerprints |= {
                ((centre ^ mask) + 2**63) % 2**64 - 2**63 for mask in masks
            }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, max_cell_rows).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, max_distance)
    )


def test_pivots_lower_bound_hamming_distance_and_prune_unrelated_pairs():
    left, right = np.random.default_rng(0).integers(0, 2**32, (2, 1000))
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()
    assert (lower_bound > 2).all()


def test_groups_match_brute_force_for_duplicates_and_edge_cases(spark, no_broadcast):
    original = generate_text(0, 1500)
    near_duplicates = [
        f"{original} {generate_text(seed, seed % 9)}" for seed in range(40)
    ]
    exact_duplicates = [generate_text(1, 20).upper()] * 150
    rows = [
        *enumerate([*near_duplicates, *exact_duplicates, "one", "Two  words"], 1000),
        *edge_case_rows(),
        (None, original),
    ]
    actual = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert as_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == as_multiset(brute_force_clusters(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 1000}) > 5
    assert all(row.doc_id == row.component_id for row in actual if row.leads)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, small_data):
    rows = brute_force_clusters(
        read_parquet_rows(small_data, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in rows
    ]
    assert as_multiset(
        plans.simhash_groups(spark, small_data).collect()
    ) == as_multiset(expected)
