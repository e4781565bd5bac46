"""Tests for collision-counting nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from metricrank.llm.neighbours import (
    CollisionIndex,
    CollisionSearchConfig,
    nearest_neighbours,
)
from metricrank.runtime import create_small_df
from tests.helpers import sorted_rows


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def recall(results, vectors, k):
    """Return recall@k for ``results``, also asserting that their scores and order are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_hits = 0
    for start in range(0, len(results), k):
        queries, ranks, ids, scores = map(list, zip(*results[start : start + k]))
        cosines = unit_vectors @ unit_vectors[queries[0]]
        cosines[queries[0]] = -2
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        np.testing.assert_allclose(scores, cosines[ids], atol=1e-14)
        n_hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return n_hits / len(results)


@pytest.mark.parametrize(
    "search", [CollisionSearchConfig(), CollisionSearchConfig(64, 0.03, 400, 30)]
)
def test_recall_on_random_vectors(spark, search):
    vectors = np.random.default_rng(1).normal(size=(2000, 48))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    results = sorted_rows(
        nearest_neighbours(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, search)
    )
    assert len(results) == 500 and recall(results, vectors, 5) >= 0.93


def test_verifies_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(250, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    index = CollisionIndex(np.arange(5000), vectors, CollisionSearchConfig())
    for query in range(0, 5000, 100):
        assert set(index.nearest(vectors[query], 5, query)[0] // 20) == {query // 20}
    assert index.n_verified < 50 * 50


@pytest.mark.parametrize("n_vectors", [1, 7, 255, 256, 1000])
def test_incremental_collision_counts_match_full_scan(n_vectors):
    vectors = np.random.default_rng(3).normal(size=(n_vectors, 8))
    search = CollisionSearchConfig()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    projected = (
        unit_vectors @ np.random.default_rng(search.seed).standard_normal((128, 8)).T
    )
    for query in range(min(n_vectors, 20)):
        index = CollisionIndex(np.arange(n_vectors), vectors, search)
        for radius, ids, _ in index.widen(vectors[query], 5, None):
            collides = np.abs(projected - projected[query]) <= 1.15 * radius
            candidates = np.flatnonzero(
                (collides.sum(axis=1) >= search.min_collisions) | (radius == 2)
            )
            assert (
                ids.tolist()
                == candidates[
                    np.argsort(-unit_vectors[candidates] @ unit_vectors[query])[:5]
                ].tolist()
            )
            assert index.n_verified == len(candidates)
            assert index.n_read == collides.sum() or radius == 2


def test_approximate_results_are_independent_of_shard_size(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    unsharded, sharded = (
        sorted_rows(
            nearest_neighbours(
                vectors_df.filter("vec_id % 15 = 0"), vectors_df, 5, search
            )
        )
        for search in (
            CollisionSearchConfig(16, 0.4),
            CollisionSearchConfig(16, 0.4, 90, 30),
        )
    )
    assert unsharded == sharded and recall(unsharded, vectors, 5) < 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(1, [1, 0]), (3, [1e300, 0]), (2, [1e-300, 0]), (2, [0, 1])] + [
        (4, [-2, 0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 0, 0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS score")
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), vectors_df, 5
    )
    assert sorted_rows(result_df) == [(1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 4, -1)]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.3, 0.1, n % 3 * 0.7]) for n in range(900)]
    )
    search = CollisionSearchConfig(shard_vectors=100)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 3"), vectors_df, 3, search
    )
    assert [row[2] for row in sorted_rows(result_df)] == [0, 6, 9]
