"""Verify that segments form a k-means solution by recomputing centroids from their members."""

import numpy as np
import pytest

from metricrank import Factors
from metricrank.segments import Segmentation, segment_users
from tests.helpers import read_state, split_state_by_side


def assert_valid_segments(rows, data_dir):
    """Validate every column, and return the segment count and fraction of unexplained variance."""
    users, items = split_state_by_side(read_state(data_dir))
    user_ids, labels, sizes, distances, item_ids = map(np.array, zip(*rows))
    assert user_ids.tolist() == sorted(users)
    vectors = np.array([users[key] for key in user_ids])
    unique_labels = np.unique(labels)
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in unique_labels]
    )
    centroid_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assignments = np.searchsorted(unique_labels, labels)
    np.testing.assert_allclose(
        distances,
        centroid_distances[np.arange(len(assignments)), assignments],
        atol=1e-12,
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        sizes.tolist() == np.bincount(labels)[labels].tolist()
        and unique_labels.max() < 16
    )
    nearest_items = [
        min(
            (round(np.square(vector - centroid).sum(), 12), key)
            for key, vector in items.items()
        )[1]
        for centroid in centroids
    ]
    assert item_ids.tolist() == [nearest_items[i] for i in assignments]
    return (
        len(unique_labels),
        distances.sum() / np.square(vectors - vectors.mean(axis=0)).sum(),
    )


def test_full_passes_refine_centroids_fitted_on_sample(spark, folder):
    users_df = spark.range(20_000).selectExpr(
        "id AS user_id", "array(id / 20000) AS features"
    )
    empty_items_df = users_df.selectExpr("user_id AS item_id", "features").limit(0)
    segmentation = segment_users(
        Factors(users_df, empty_items_df, 1), folder, n_segments=2, tolerance=0.002
    )
    centroids = sorted(
        row.centre[0] for row in segmentation.segments.collect() if row.item_id is None
    )
    assert centroids == pytest.approx([0.25, 0.75], abs=0.003)
