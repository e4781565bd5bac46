"""User segmentation by k-means over all user vectors, independent of input order.

Only the initial centroids are fitted on a bounded sample. Each later iteration scans all users
and collects one aggregate row per segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from metricrank.factors import Factors
from metricrank.functions.sums import stable_sum
from metricrank.functions.vectors import array, squared_distance
from metricrank.operators.skew import lookup_join, estimate_row_bytes, settle
from metricrank.runtime import create_small_df
from metricrank.search.centres import (
    kmeans_plus_plus_init,
    nearest_centres,
    run_lloyd_iterations,
    sample_vectors,
)
from metricrank.search.exact import nearest
from metricrank.search.kernels import (
    block_size,
    to_coordinate_matrix,
    squared_distances,
)
from metricrank.search.tiles import VectorCatalog
from metricrank.sources.versions import VersionedFolder

_SAMPLED_PER_SEGMENT, _MOST_SAMPLED = 256, 2**16
_N_STARTS, _PASSES_PER_START = 4, 25


@dataclass(frozen=True)
class Segmentation:
    """A published segmentation.

    Attributes:
        members: ``(user_id, segment_no, distance)``, with the squared distance to the centroid.
        segments: ``(segment_no, n_users, centre, item_id)``. ``centre`` is the mean of the
            segment's user vectors. ``item_id`` is the item nearest to it, with ties broken by the
            lowest id, or null if there are no items.
        n_bytes: The estimated size of ``segments`` in bytes.
    """

    members: DataFrame
    segments: DataFrame
    n_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load the latest segmentation published at ``path``."""
        version = VersionedFolder(spark, path).current()
        return cls(
            version.read("members"), version.read("segments"), version.facts["n_bytes"]
        )

    def described_members(self) -> DataFrame:
        """Join users to their segments as ``(user_id, segment_no, n_users, distance, item_id)``."""
        joined = lookup_join(
            self.members, self.segments, ["segment_no"], table_bytes=self.n_bytes
        )
        return joined.select("user_id", "segment_no", "n_users", "distance", "item_id")


def segment_users(
    factors: Factors,
    path: str,
    n_segments: int = 16,
    seed: int = 42,
    tolerance: float = 0.015,
) -> Segmentation:
    """Cluster users into at most ``n_segments`` and publish both tables atomically at ``path``.

    Iterates until the fraction of users closer to another centroid than to their own is at most
    ``tolerance``. Identical vectors share a segment, so an input with few distinct vectors yields
    fewer segments.
    """
    if n_segments < 1 or not 0 < tolerance < 1:
        raise ValueError("n_segments must be positive, and tolerance between 0 and 1")
    spark = factors.users.sparkSession
    rank = factors.rank
    users = settle(factors.users.selectExpr("bigint(user_id) AS id", "features"))
    prev_centres = centres = _init_centroids(users, rank, n_segments, seed)
    sizes, centres, _ = _run_kmeans_iteration(users, centres, prev_centres)
    while sizes:
        new_sizes, means, n_reassigned = _run_kmeans_iteration(
            users, centres, prev_centres
        )
        if n_reassigned <= tolerance * sum(sizes.values()):
            break
        prev_centres, centres, sizes = centres, means, new_sizes

    segment_rows = [
        (segment_no, size, centres[:, segment_no].tolist())
        for segment_no, size in sizes.items()
    ]
    segments = create_small_df(
        spark, segment_rows, "segment_no INT, n_users BIGINT, centre ARRAY<DOUBLE>"
    )
    queries = segments.selectExpr("segment_no AS key", "centre AS features").coalesce(1)
    items = nearest(queries, VectorCatalog.of(factors), k=1)
    items = items.selectExpr("key AS segment_no", "id AS item_id")
    n_bytes = len(sizes) * estimate_row_bytes(rank + 4)
    assigned = users.withColumn("segment_no", _nearest_centroid(prev_centres))
    members = lookup_join(
        assigned, segments, ["segment_no"], "left", n_bytes
    ).selectExpr(
        "id AS user_id",
        "segment_no",
        f"{squared_distance('features', 'centre', rank)} AS distance",
    )
    with VersionedFolder(spark, path).replace({"n_bytes": n_bytes}) as version:
        version.write("members", members)
        version.write("segments", segments.join(items, "segment_no", "left"))
    return Segmentation.load(spark, path)


def _init_centroids(users: DataFrame, rank: int, k: int, seed: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on a sample of users."""
    sample = sample_vectors(
        users, rank, min(_SAMPLED_PER_SEGMENT * k, _MOST_SAMPLED), seed
    )
    if not sample.size:
        return np.zeros((rank, 1))
    rng = np.random.default_rng(seed % 2**64)

    def compute_inertia(centres: np.ndarray) -> float:
        return squared_distances(
            sample, centres[:, nearest_centres(sample, centres)]
        ).sum()

    inits = (kmeans_plus_plus_init(sample, k, rng) for _ in range(_N_STARTS))
    return min(
        (run_lloyd_iterations(sample, init, _PASSES_PER_START) for init in inits),
        key=compute_inertia,
    )


def _nearest_centroid(centres: np.ndarray) -> Column:
    """Return the index of the centroid nearest to ``features``.

    Uses exact distances and breaks ties by the lowest index.
    """

    @arrow_udf("int")
    def nearest_centre(features: pa.Array) -> pa.Array:
        vectors = to_coordinate_matrix(features, len(centres))
        size = block_size(centres.shape[1])
        blocks = np.split(vectors, range(size, len(features), size), axis=1)
        labels = [
            squared_distances(block[:, :, None], centres).argmin(axis=1)
            for block in blocks
        ]
        return pa.array(np.concatenate(labels), pa.int32())

    return nearest_centre("features")


def _run_kmeans_iteration(
    users: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[dict[int, int], np.ndarray, int]:
    """Return segment sizes, means, and the number of users reassigned since ``prev_centres``."""
    mean_sql = array(
        f"{stable_sum(f'features[{dim}]')} / count(*)" for dim in range(len(centres))
    )
    segment_stats = (
        users.withColumns(
            {"new": _nearest_centroid(centres), "old": _nearest_centroid(prev_centres)}
        )
        .groupBy("new")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS size",
                    f"{mean_sql} AS mean",
                    "count_if(new != old) AS moved",
                ),
            )
        )
        .collect()
    )
    means = centres.copy()
    for row in segment_stats:
        means[:, row.new] = row.mean
    return (
        {row.new: row.size for row in sorted(segment_stats)},
        means,
        sum(row.moved for row in segment_stats),
    )
