"""Count the catalog vectors at least as close to a query as its targets, using ball pruning.

Within a tile, the counting is done by a ``BallTree``. A multi-tile catalog adds a coarser level of
bounding balls, called *regions*, which is used to prune the tiles that each query has to scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.functions.vectors import array
from metricrank.runtime import scratch_table
from metricrank.search.balls import BallSet, BallTree
from metricrank.search.centres import (
    kmeans_plus_plus_init,
    nearest_centres,
    run_lloyd_iterations,
    sample_vectors,
)
from metricrank.search.kernels import (
    Batches,
    Tile,
    slice_batches,
    to_coordinate_matrix,
    list_parent_indices,
    squared_distances,
)
from metricrank.search.tiles import VectorCatalog, columns_ddl, tile_capacity

COMPETITOR_SCHEMA = (
    "id BIGINT, n_rows BIGINT, distance DOUBLE, n_rivals BIGINT, nearest DOUBLE"
)

# Smaller regions give tighter bounds, but shuffling a query to one would cost more than the scan.
_MEMBERS_PER_REGION = 2**16
_MAX_REGIONS = 2**12
_SAMPLES_PER_REGION = 32


@dataclass(frozen=True)
class CompetitorOptions:
    """Options for counting competitors.

    A competitor's squared distance may exceed the target's by up to ``margin``. Finding the nearest
    competitor requires a second search, which only runs if ``with_nearest`` is set.
    """

    margin: float = 0.0
    with_nearest: bool = True


def count_rivals(
    batches: Batches,
    tile: Tile,
    rivalry: CompetitorOptions = CompetitorOptions(),
    skip_excluded: bool = False,
) -> Batches:
    """Yield ``(key, id, n_rows, distance, n_rivals, nearest)`` for each of a query's ``targets``.

    ``n_rivals`` counts competitors: tile vectors that are neither excluded nor targets, and are no
    farther from the query than this target plus the margin. ``nearest`` is the distance to the
    nearest competitor.

    Each target is the ``(id, n_rows)`` of a catalog vector, and must include its ``features`` or
    ``distance`` if it may be in another tile. Extra fields are passed through. With
    ``skip_excluded``, targets in the query's exclusion list are dropped.
    """
    tree = None
    for queries in batches:
        vectors = to_coordinate_matrix(queries["features"], len(tile.coordinates))
        targets = queries["targets"].flatten()
        query_idx = list_parent_indices(queries["targets"])
        if skip_excluded:
            keep_mask = ~_is_excluded(queries, query_idx, targets.field("id"))
            targets = targets.filter(keep_mask)
            query_idx = query_idx[keep_mask]
        fields = dict(zip(targets.type.names, targets.flatten()))
        member_idx = tile.find(fields["id"])
        distances = _target_distances(
            fields, vectors.take(query_idx, 1), member_idx, tile
        )
        thresholds = distances + rivalry.margin
        n_competitors = np.zeros(len(targets), np.int64)
        nearest = np.full(len(queries), np.nan)
        if len(targets) and len(tile.ids):
            tree = tree or BallTree(tile.coordinates)
            ignored_query_idx, ignored_member_idx = _excluded_or_target_pairs(
                queries, tile
            )
            ignored_distances = squared_distances(
                vectors.take(ignored_query_idx, 1),
                tile.coordinates.take(ignored_member_idx, 1),
            )
            boundary_idx = np.where(thresholds == distances, member_idx, -1)
            n_competitors = tree.count_within(
                vectors, query_idx, thresholds, boundary_idx
            )
            n_competitors -= _count_distances_within(
                ignored_query_idx, ignored_distances, query_idx, thresholds
            )
            if rivalry.with_nearest:
                np.fmin.at(
                    nearest, query_idx[n_competitors > 0], thresholds[n_competitors > 0]
                )
                nearest = tree.nearest(
                    vectors, nearest, ignored_query_idx, ignored_member_idx
                )
        result_columns = {
            "key": queries["key"].take(query_idx),
            "id": fields["id"],
            "n_rows": fields["n_rows"],
            "distance": distances,
            "n_rivals": n_competitors,
            "nearest": pa.array(
                nearest[query_idx],
                mask=(n_competitors == 0) | np.isnan(nearest[query_idx]),
            ),
        }
        fields.pop("features", None)
        yield pa.record_batch(result_columns | fields)


def _target_distances(
    targets: dict[str, pa.Array],
    vectors: np.ndarray,
    member_idx: np.ndarray,
    tile: Tile,
) -> np.ndarray:
    if "distance" in targets:
        return targets["distance"].to_numpy()
    if "features" in targets:
        target_vectors = to_coordinate_matrix(targets["features"], len(vectors))
    else:
        target_vectors = tile.coordinates.take(member_idx, 1)
    return squared_distances(vectors, target_vectors)


def _is_excluded(
    queries: pa.RecordBatch, query_idx: np.ndarray, ids: pa.Array
) -> np.ndarray:
    """Return a mask of the ids that appear in their query's ``excluded`` list."""
    encoded = pa.concat_arrays([ids, queries["excluded"].flatten()]).dictionary_encode()
    all_query_idx = np.concatenate(
        [query_idx, list_parent_indices(queries["excluded"])]
    )
    pairs = pa.array(
        all_query_idx * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    return pc.is_in(pairs[: len(ids)], pairs[len(ids) :]).to_numpy(zero_copy_only=False)


def _excluded_or_target_pairs(
    queries: pa.RecordBatch, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (query, tile member) index pairs for exclusions and targets."""
    query_idx = np.concatenate(
        [list_parent_indices(queries[name]) for name in ("excluded", "targets")]
    )
    ids = queries["excluded"].flatten(), queries["targets"].flatten().field("id")
    member_idx = tile.find(pa.concat_arrays(ids))
    pairs = np.sort((query_idx * len(tile.ids) + member_idx)[member_idx >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(tile.ids))


def _count_distances_within(
    distance_query_idx: np.ndarray,
    distances: np.ndarray,
    threshold_query_idx: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """For each threshold, count the distances of the same query that do not exceed it."""
    # Complex numbers sort by real part, then imaginary part, so they act as a composite sort key.
    distance_keys, threshold_keys = (
        np.column_stack(pair).view(np.complex128).ravel()
        for pair in ((distance_query_idx, distances), (threshold_query_idx, thresholds))
    )
    distance_keys.sort(kind="stable")
    return np.searchsorted(distance_keys, threshold_keys, "right") - np.searchsorted(
        distance_query_idx, threshold_query_idx
    )


class BallCatalog(VectorCatalog):
    """A catalog that is spatially partitioned when it is too large to broadcast.

    Region centroids are fitted on a bounded sample. Every vector is then assigned to its nearest
    centroid, and radii are computed over all vectors. A region too large for one tile, for example
    one with many duplicate vectors, is hash-partitioned into several tiles.
    """

    def __init__(self, vectors: DataFrame, rank: int, size: int | None = None):
        super().__init__(vectors, rank, size)
        if self.is_shared:
            return
        capacity = tile_capacity(vectors, rank)
        n_regions = math.ceil(self.size / min(capacity // 2, _MEMBERS_PER_REGION))
        n_regions = min(n_regions, _MAX_REGIONS)
        sample = sample_vectors(
            vectors, rank, min(capacity, _SAMPLES_PER_REGION * n_regions), 0
        )
        centres = run_lloyd_iterations(
            sample,
            kmeans_plus_plus_init(sample, n_regions, np.random.default_rng(0)),
            5,
        )
        assigned = scratch_table(
            vectors.select("id", "features").mapInArrow(
                partial(_assign_regions, centres=centres),
                f"{columns_ddl(vectors, 'id', 'features')}, region INT, gap DOUBLE",
            )
        )
        region_stats = assigned.groupBy("region").agg(
            expr("count(*)"), expr("sqrt(max(gap))")
        )
        region_ids, sizes, radii = map(np.array, zip(*sorted(region_stats.collect())))
        tile_counts = np.zeros(centres.shape[1], np.int64)
        # Fill hashed tiles to half capacity on average, leaving headroom for hash skew.
        tile_counts[region_ids] = np.where(
            sizes <= capacity, 1, np.ceil(2 * sizes / capacity)
        )
        offsets_sql = array(f"{n}L" for n in tile_counts.cumsum() - tile_counts)
        counts_sql = array(map(str, tile_counts))
        self.members = assigned.selectExpr(
            f"{offsets_sql}[region] + pmod(xxhash64(id), {counts_sql}[region]) AS tile",
            "id",
            "features",
        )
        self.n_tiles = int(tile_counts.sum())
        self._regions = BallSet(centres[:, region_ids], radii, sizes)
        self._region_of_tile = np.repeat(
            np.arange(len(region_ids)), tile_counts[region_ids]
        )

    def count_across_regions(
        self, queries: DataFrame, ignored_pairs: DataFrame, rivalry: CompetitorOptions
    ) -> DataFrame:
        """Aggregate ``count_rivals`` over all tiles for ``(key, features, targets)`` queries.

        Targets must include their ``features``. ``ignored_pairs`` must contain every ``(key, id)``
        that does not count as a competitor, including the targets.
        """
        per_tile = self.scan(
            self.visits(queries, ignored_pairs, rivalry),
            partial(count_rivals, rivalry=rivalry),
            f"{columns_ddl(queries, 'key')}, {COMPETITOR_SCHEMA}, n_unvisited BIGINT",
        )
        return per_tile.groupBy("key", "id", "n_rows", "distance").agg(
            expr("sum(n_rivals) + max(n_unvisited) AS n_rivals"),
            expr("min(nearest) AS nearest"),
        )

    def visits(
        self, queries: DataFrame, ignored_pairs: DataFrame, rivalry: CompetitorOptions
    ) -> DataFrame:
        """Return one row per query and tile to scan, with the ids excluded in that tile.

        Each target has its ``distance`` and ``n_unvisited``, its competitor count in pruned tiles.
        """
        excluded = scratch_table(
            self.locate(ignored_pairs)
            .groupBy("key", "tile")
            .agg(expr("collect_set(id) AS excluded"))
        )
        exclusion_tiles = excluded.groupBy("key").agg(
            expr("collect_list(tile) AS own_tiles")
        )
        route = partial(
            _route_probes,
            regions=self._regions,
            region_of_tile=self._region_of_tile,
            rivalry=rivalry,
        )
        target_type = (
            "STRUCT<id: BIGINT, n_rows: BIGINT, distance: DOUBLE, n_unvisited: BIGINT>"
        )
        schema = f"{columns_ddl(queries, 'key', 'features')}, tile BIGINT, targets ARRAY<{target_type}>"
        routed = queries.join(exclusion_tiles.hint("merge"), "key").mapInArrow(
            route, schema
        )
        return routed.join(excluded.hint("merge"), ["key", "tile"], "left").withColumn(
            "excluded", expr("coalesce(excluded, array())")
        )


def _assign_regions(batches: Batches, centres: np.ndarray) -> Batches:
    for batch in batches:
        vectors = to_coordinate_matrix(batch["features"], len(centres))
        regions = nearest_centres(vectors, centres).astype(np.int32)
        distances = squared_distances(vectors, centres[:, regions])
        names = [*batch.column_names, "region", "gap"]
        yield pa.record_batch([*batch.columns, regions, distances], names)


def _route_probes(
    batches: Batches,
    regions: BallSet,
    region_of_tile: np.ndarray,
    rivalry: CompetitorOptions,
) -> Batches:
    """Route each query to the tiles of the regions that straddle one of its distance thresholds.

    A region entirely within a threshold is counted by its size without a scan, unless it contains
    one of the query's exclusions or targets, or may contain its nearest competitor.
    """
    for queries in slice_batches(batches, "targets", len(region_of_tile)):
        targets, query_idx = queries["targets"].flatten(), list_parent_indices(
            queries["targets"]
        )
        rank = len(queries["features"][0])
        offsets = np.searchsorted(query_idx, range(len(queries) + 1))
        vectors = to_coordinate_matrix(queries["features"], rank)
        target_vectors = to_coordinate_matrix(targets.field("features"), rank)
        distances = squared_distances(vectors[:, query_idx], target_vectors)
        thresholds = (distances + rivalry.margin)[:, None]

        lower, upper = regions.bounds(vectors)
        inside = upper[query_idx] <= thresholds
        straddles = ~(inside | (lower[query_idx] > thresholds))
        needs_scan = np.zeros(lower.shape, bool)
        exclusion_tiles = queries["own_tiles"]
        needs_scan[
            list_parent_indices(exclusion_tiles),
            region_of_tile[exclusion_tiles.flatten().to_numpy()],
        ] = True
        if rivalry.with_nearest:
            needs_scan |= ~(
                lower > np.where(needs_scan, np.inf, upper).min(axis=1, keepdims=True)
            )
        visited = np.logical_or.reduceat(
            straddles | inside & needs_scan[query_idx], offsets[:-1]
        )

        fields = {name: targets.field(name) for name in ("id", "n_rows")} | {
            "distance": distances
        }
        fields["n_unvisited"] = (inside & ~visited[query_idx]) @ regions.sizes
        target_lists = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        rows, tiles = np.nonzero(visited[:, region_of_tile])
        yield pa.record_batch(
            {name: queries[name].take(rows) for name in ("key", "features")}
            | {"tile": tiles.copy(), "targets": target_lists.take(rows)}
        )
