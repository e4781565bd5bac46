"""In-memory k-means on a bounded number of vectors, stored with one matrix row per coordinate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.functions.draws import keyed_hash
from metricrank.search.kernels import (
    DistanceEstimator,
    Tile,
    block_size,
    squared_distances,
)


def sample_vectors(vectors: DataFrame, rank: int, size: int, seed: int) -> np.ndarray:
    """Collect a sample of up to ``size`` vectors ``(id, features)``, independent of input order."""
    shuffled = vectors.select("id", "features").orderBy(
        expr(keyed_hash(seed, "centres", "id"))
    )
    return Tile.of(shuffled.limit(size).toArrow(), rank).coordinates


def kmeans_plus_plus_init(
    coordinates: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct centres, weighted by squared distance to those already chosen."""
    selected = [rng.integers(coordinates.shape[1])]
    min_sq_distances = np.inf
    while len(selected) < k:
        min_sq_distances = np.minimum(
            min_sq_distances,
            squared_distances(coordinates, coordinates[:, selected[-1]]),
        )
        if not min_sq_distances.any():
            break
        selected.append(
            (min_sq_distances / rng.exponential(size=len(min_sq_distances))).argmax()
        )
    return coordinates[:, selected]


def nearest_centres(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre. Near ties are broken arbitrarily."""
    estimator = DistanceEstimator(centres)
    size = block_size(centres.shape[1])
    blocks = np.split(coordinates, range(size, coordinates.shape[1], size), axis=1)
    return np.concatenate(
        [estimator.estimate(block)[0].argmin(axis=1) for block in blocks]
    )


def run_lloyd_iterations(
    coordinates: np.ndarray, centres: np.ndarray, n_passes: int
) -> np.ndarray:
    """Move each centre to its cluster mean ``n_passes`` times. Empty clusters keep their centre."""
    for _ in range(n_passes):
        labels, k = nearest_centres(coordinates, centres), centres.shape[1]
        sums = np.array([np.bincount(labels, row, k) for row in coordinates])
        sizes = np.bincount(labels, minlength=k)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres
