"""Approximate nearest neighbours by collision counting (Gan et al., 2012; Huang et al., 2015).

Unit vectors are projected onto random directions, and each projection is stored as a sorted array.
A vector *collides* with a query in a projection if it lies in a window centred on the query. The
windows widen at each step, which is equivalent to rehashing with larger buckets. A vector with
enough collisions becomes a candidate and is scored exactly. The search stops when the k-th best
candidate lies within the current search radius.

All vectors are indexed in shards of bounded size, and queries are sent to every shard in blocks of
bounded size. Each shard emits its top k after every step, and the stopping radius is computed from
the merged results. The output therefore matches that of a single index, regardless of sharding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricrank.operators.numbering import top_k_per_group
from metricrank.operators.skew import lookup_join
from metricrank.runtime import get_parallelism, scratch_table

# Window half-width, in units of the search radius. This value best separates near and far vectors.
_HALF_WINDOW = 1.15
# Steps get smaller towards 1.4, the distance of unrelated vectors, where overshooting costs most.
_RADII = (0.125, 0.25, 0.375, 0.5, 0.7, 0.9, 1.0, 1.06, 1.12, 1.2, 1.3, 1.4)
_DIAMETER = 2.0
_MIN_BLOCK_QUERIES = 500
_SHARD_RESULTS_SCHEMA = "query_id BIGINT, radius DOUBLE, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Accuracy and task size settings for the search.

    ``miss_chance`` bounds the probability of missing a true neighbour. More ``projections`` leave
    fewer candidates to verify. Each task holds ``shard_vectors`` vectors and ``block_queries``
    queries; neither setting affects the results.
    """

    projections: int = 128
    miss_chance: float = 0.03
    shard_vectors: int = 10_000
    block_queries: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.projections, self.shard_vectors, self.block_queries) < 1:
            raise ValueError(
                "projections, shard_vectors and block_queries must be positive"
            )
        if not 0 < self.miss_chance < 1:
            raise ValueError("miss_chance must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets ``miss_chance`` within the search radius."""
        n = self.projections
        p = math.erf(_HALF_WINDOW / math.sqrt(2))
        log_probs = (
            math.log(math.comb(n, hits))
            + hits * math.log(p)
            + (n - hits) * math.log1p(-p)
            for hits in range(n + 1)
        )
        return sum(
            cdf <= self.miss_chance for cdf in accumulate(map(math.exp, log_probs))
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: CollisionSearchConfig = CollisionSearchConfig(),
    *,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` by cosine similarity.

    Scores are exact, in double precision. Ranks start at 1, and ties go to the smaller id. A query
    with fewer than ``k`` candidates returns all of them. Rows with a null id are ignored, as are
    vectors that are null, all zero, or contain a null or non-finite value. Only vectors of the same
    dimension are compared. Rows that share an id are deduplicated, keeping the best score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, vector_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    n_tasks = get_parallelism(vectors.sparkSession)
    # With few shards, split the queries into more blocks than memory requires to keep tasks busy.
    min_blocks_expr = (
        f"least(ceil(n_queries / {_MIN_BLOCK_QUERIES}), ceil({n_tasks} / n_shards))"
    )
    grid_df = scratch_table(
        _count_by_dims(vector_df, "n_vectors")
        .join(_count_by_dims(query_df, "n_queries"), "dims")
        .selectExpr(
            "dims",
            f"ceil(n_vectors / {config.shard_vectors}) AS n_shards",
            f"greatest(ceil(n_queries / {config.block_queries}), {min_blocks_expr}) AS n_blocks",
        )
    )
    cell_keys = ["dims", "shard", "block"]
    step_keys = ["query_id", "radius"]

    def group_by_cell(df: DataFrame, hash_col: str, replicate_col: str) -> GroupedData:
        replicated_df = lookup_join(df, grid_df, ["dims"]).selectExpr(
            "id",
            "vector",
            "dims",
            f"pmod(xxhash64(id, vector), n_{hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, n_{replicate_col}s - 1)) AS {replicate_col}",
        )
        return replicated_df.repartition(n_tasks, *cell_keys).groupBy(cell_keys)

    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SHARD_RESULTS_SCHEMA)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(block) and len(shard):
            index = CollisionIndex(
                shard["id"].to_numpy(), _to_scaled_matrix(shard), config
            )
            for query_id, query in zip(
                block["id"].to_pylist(), _to_scaled_matrix(block)
            ):
                for radius, *top_k in index.widen(
                    query, k, query_id if skip_own_id else None
                ):
                    results += (
                        (query_id, radius, *neighbour) for neighbour in zip(*top_k)
                    )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    candidates_df = (
        group_by_cell(query_df, "block", "shard")
        .cogroup(group_by_cell(vector_df, "shard", "block"))
        .applyInArrow(search_shard, _SHARD_RESULTS_SCHEMA)
        .groupBy(*step_keys, "vec_id")
        .agg(F.max("score").alias("score"))
    )
    stop_condition = f"place = {k} AND 2 - 2 * score <= radius * radius"
    last_radius_expr = (
        f"min(IF({stop_condition}, radius, {_DIAMETER}D)) OVER (PARTITION BY query_id)"
    )
    return (
        top_k_per_group(candidates_df, step_keys, ["score DESC", "vec_id"], k)
        .selectExpr("*", f"{last_radius_expr} AS last_radius")
        .where("radius = last_radius")
        .selectExpr("query_id", "place AS rank", "vec_id", "score")
    )


class CollisionIndex:
    """An index of sorted random projections for one shard's vectors.

    ``n_read`` counts the index entries scanned by queries, and ``n_verified`` counts the candidates
    whose exact cosine similarity was computed.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearchConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._norms = _norms(vectors)
        self._min_collisions = config.min_collisions
        shape = config.projections, vectors.shape[1]
        self._lines = np.random.default_rng(config.seed).standard_normal(shape)
        projected = self._lines @ (vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        self._sorted = order.astype(np.min_scalar_type(len(ids))).ravel()
        # Offset each projection into a disjoint value range so one binary search covers them all.
        range_width = 2 * (_norms(self._lines).max() + _HALF_WINDOW * _DIAMETER)
        self._lanes = range_width * np.arange(config.projections)
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._lanes[:, None]
        ).ravel()
        self.n_read = self.n_verified = 0

    def nearest(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosines of the ``k`` nearest vectors found, excluding ``skip_id``."""
        *_, (_, ids, cosines) = self.widen(query, k, skip_id)
        return ids, cosines

    def widen(self, query: np.ndarray, k: int, skip_id: int | None) -> Iterator[tuple]:
        """Yield each step's radius and top ids and cosines, until ``k`` lie within the radius."""
        norm = _norms(query[None])[0]
        centres = self._lines @ (query / norm) + self._lanes
        starts = ends = np.searchsorted(self._values, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != skip_id
        ids, cosines = self._ids[:0], np.zeros(0)
        for radius in (*_RADII, _DIAMETER):
            if radius < _DIAMETER:
                lower = np.searchsorted(self._values, centres - _HALF_WINDOW * radius)
                upper = np.searchsorted(
                    self._values, centres + _HALF_WINDOW * radius, "right"
                )
                collisions += self._count(
                    np.append(lower, ends), np.append(starts, upper)
                )
                starts, ends = lower, upper
            else:
                collisions[:] = self._min_collisions
            candidates = np.flatnonzero(
                unverified & (collisions >= self._min_collisions)
            )
            unverified[candidates] = False
            self.n_verified += len(candidates)
            # Sum row by row, because a matrix product may round identical rows differently.
            scores = np.einsum("ij,j->i", self._vectors[candidates], query) / (
                self._norms[candidates] * norm
            )
            ids, cosines = _top_k_distinct(
                np.append(ids, self._ids[candidates]), np.append(cosines, scores), k
            )
            yield radius, ids, cosines
            if len(ids) == k and 2 - 2 * cosines[-1] <= radius * radius:
                return

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted arrays."""
        slices = [
            self._sorted[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        self.n_read += (ends - starts).sum()
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))


def _top_k_distinct(
    ids: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids, sorting only the top scores unless their ids repeat."""
    if len(ids) > k:
        top = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
        if len(set(ids[top].tolist())) >= k:
            ids, cosines = ids[top], cosines[top]
    order = np.lexsort((ids, -cosines))
    _, first_indices = np.unique(ids[order], return_index=True)
    selected = order[np.sort(first_indices)[:k]]
    return ids[selected], cosines[selected]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    vectors = np.asarray(table["vector"].combine_chunks().flatten(), float).reshape(
        len(table), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    return scratch_table(
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .distinct()
        .withColumn("dims", size("vector"))
    )


def _count_by_dims(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("dims").agg(count("*").alias(count_col))
