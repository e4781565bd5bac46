"""Tests for embedding operators against hand-computed results."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from metricrank.operators import embeddings
from metricrank.runtime import create_small_df
from tests.helpers import make_factors, make_pairs_df

VECTORS = [[3.0, 4.0], [2.0, 0.0], [0.0, 0.0]]


def make_vectors_df(spark, vectors):
    return create_small_df(
        spark, list(enumerate(vectors)), "id BIGINT, features ARRAY<DOUBLE>"
    )


def collect_column(df, column="features"):
    return [row[column] for row in sorted(df.collect())]


def test_norms(spark):
    norms_df = embeddings.embedding_norms(make_vectors_df(spark, VECTORS), 2)
    assert collect_column(norms_df, "sq_norm") == [25, 4, 0]
    assert collect_column(norms_df, "norm") == [5, 2, 0]


def test_direction_is_preserved_at_extreme_magnitudes(spark):
    vectors_df = make_vectors_df(spark, [[3e200, -4e200], [3e-200, 4e-200]])
    normalized = collect_column(embeddings.normalize_embeddings(vectors_df, 2))
    np.testing.assert_allclose(normalized, [[0.6, -0.8], [0.6, 0.8]])
    clipped = collect_column(embeddings.clip_embeddings(vectors_df, 2, 4))
    np.testing.assert_allclose(clipped, [[1.2, -1.6], [3e-200, 4e-200]])


def test_normalize_leaves_zero_vector_unchanged(spark):
    normalized_df = embeddings.normalize_embeddings(make_vectors_df(spark, VECTORS), 2)
    assert collect_column(normalized_df) == [[0.6, 0.8], [1, 0], [0, 0]]


def test_clipping_bounds_squared_norm_and_is_idempotent(spark):
    clipped_df = embeddings.clip_embeddings(
        make_vectors_df(spark, VECTORS), 2, max_sq_norm=4
    )
    assert collect_column(clipped_df, "clipped") == [True, False, False]
    for df in (
        clipped_df,
        embeddings.clip_embeddings(clipped_df.drop("clipped"), 2, max_sq_norm=4),
    ):
        np.testing.assert_allclose(collect_column(df), [[1.2, 1.6], [2, 0], [0, 0]])


def test_weighted_sums_and_scaling(spark):
    left_df = make_vectors_df(spark, VECTORS)
    right_df = make_vectors_df(spark, [[2.0, 0.0]])
    combined_df = embeddings.combine_embeddings(left_df, right_df, "id", 2, mix=(2, -1))
    assert collect_column(combined_df, "mix") == [[4, 8]]
    assert collect_column(embeddings.scale_embeddings(left_df, 2, -0.5)) == [
        [-1.5, -2],
        [-1, 0],
        [0, 0],
    ]


def test_centroid_includes_zero_vectors(spark):
    centroid = embeddings.embedding_centroids(
        make_vectors_df(spark, VECTORS), [], 2
    ).first()
    assert tuple(centroid) == ([5 / 3, 4 / 3], 3)


@pytest.mark.parametrize(("rate", "expected"), [(0, VECTORS), (1, [[0, 0]] * 3)])
def test_dropout_at_boundary_rates(spark, rate, expected):
    masked_df = embeddings.dropout_embeddings(
        make_vectors_df(spark, VECTORS), "id", 2, rate, seed=1
    )
    assert collect_column(masked_df) == expected


@pytest.mark.parametrize(
    "job",
    [
        lambda pairs, model: embeddings.pair_distances(pairs, model),
        lambda pairs, model: embeddings.embedding_norms(model.users, 2),
        lambda pairs, model: embeddings.embedding_centroids(model.users, [], 2),
        lambda pairs, model: embeddings.scale_embeddings(model.users, 2, 1),
    ],
)
def test_dimension_mismatch_fails_the_job(spark, job):
    model = make_factors(spark, {1: [1, 2, 3]}, {10: [0, 0]})
    with pytest.raises(PySparkException, match="expected a vector of 2 coordinates"):
        job(make_pairs_df(spark, [(1, 10)]), model).collect()
