"""Approximate nearest neighbour search, with recall calibrated on the data.

A sample of the catalogue vectors serves as *pivots*, each defining a *cell* of a few dozen members.
A query searches only the cell of its nearest pivot, and each member is replicated to the cells of
its ``replication_factor`` nearest pivots, so one task produces a query's whole neighbour list.
Finding the nearest of many pivots is the same problem on a smaller catalogue and is solved
recursively, giving ``n log n`` total work. When the cells are too large to broadcast, they are
shuffled in tile groups that share their vectors (see ``districts``).

``replication_factor`` is the smallest value that meets the target recall on a sample of queries.
A query whose cell yields fewer than ``k`` neighbours falls back to exact search. Results depend
only on the data and the seed, not on size limits or partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from metricrank.functions.draws import keyed_hash, uniform
from metricrank.functions.vectors import double_literal
from metricrank.operators.skew import lookup_join, is_small_source, estimate_row_bytes
from metricrank.runtime import (
    cut_lineage,
    get_parallelism,
    scratch_table,
    materialize_with_count,
)
from metricrank.search import kernels
from metricrank.search.districts import scan_tile_groups
from metricrank.search.exact import LIST_COLUMNS, merge_lists, nearest
from metricrank.search.rivals import COMPETITOR_SCHEMA, count_rivals
from metricrank.search.tiles import (
    VectorCatalog,
    Tiles,
    columns_ddl,
    attach_excluded_ids,
    tile_capacity,
)

# Balances cell assignment cost against cell search cost, at a replication factor of about 20.
_CELLS_PER_SQRT_SIZE = 4
_MAX_MEMBERS_PER_PIVOT = 32
_PIVOT_RECALL = 0.99
_MAX_HUBS = 4096


@dataclass(frozen=True)
class AccuracyTarget:
    """Accuracy settings for approximate search.

    Attributes:
        recall: Target fraction of returned neighbours that match the exact result.
        recall_error: Standard error of the recall estimate. Determines how many sampled queries
            are searched exactly for calibration.
        flat_pivots: Maximum number of pivots to search by brute force.
        seed: Random seed for pivot selection and query sampling.
    """

    recall: float
    recall_error: float = 0.01
    flat_pivots: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.recall <= 1 and 0 < self.recall_error < 1):
            raise ValueError("recall and recall_error must be above 0 and at most 1")
        if self.flat_pivots < 2 * _CELLS_PER_SQRT_SIZE**2:
            raise ValueError(
                f"flat_pivots must be at least {2 * _CELLS_PER_SQRT_SIZE**2}"
            )

    @property
    def n_sampled_queries(self) -> int:
        """Calibration sample size for the worst case, where each query's recall is 0 or 1."""
        variance = max(self.recall * (1 - self.recall), self.recall_error)
        return math.ceil(variance / self.recall_error**2)


def approx_nearest(
    queries: DataFrame,
    catalog: VectorCatalog,
    k: int,
    accuracy: AccuracyTarget,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Approximate ``exact.nearest`` at roughly the target recall.

    Distances are exact, neighbour lists are full length, and excluded pairs are never returned.
    Keys must be integers.
    """
    pivots = _choose_pivots(catalog, accuracy.seed)
    repartitioned = queries.repartition(get_parallelism(queries.sparkSession), "key")
    assigned_queries = cut_lineage(_assign_cells(repartitioned, pivots, 1, accuracy))
    replication_factor = _estimate_replication_factor(
        assigned_queries, catalog, pivots, k, accuracy, excluded
    )
    materialize = cut_lineage if is_small_source(queries) else scratch_table
    neighbours = materialize(
        _search_cells(
            assigned_queries, catalog, pivots, replication_factor, k, accuracy, excluded
        )
    )
    incomplete, n_incomplete = materialize_with_count(
        queries.join(neighbours.filter(f"place = {k}"), "key", "anti")
    )
    if not n_incomplete:
        return neighbours
    complete = lookup_join(
        neighbours,
        incomplete.select("key"),
        ["key"],
        "anti",
        n_incomplete * estimate_row_bytes(1),
    )
    return complete.unionByName(nearest(incomplete, catalog, k, excluded))


def _choose_pivots(catalog: VectorCatalog, seed: int) -> VectorCatalog:
    fraction = max(
        _CELLS_PER_SQRT_SIZE / math.sqrt(max(1, catalog.size)),
        1 / _MAX_MEMBERS_PER_PIVOT,
    )
    # Include the catalogue size in the hash so each recursion level samples independently.
    random_expr = uniform(keyed_hash(seed, "pivot", str(catalog.size), "id"))
    sampled = catalog.members.filter(f"{random_expr} < {double_literal(fraction)}")
    distinct = sampled.groupBy("features").agg(expr("min(id) AS id"))
    if catalog.is_shared:
        return VectorCatalog(distinct, catalog.rank, catalog.size)
    return VectorCatalog(cut_lineage(distinct), catalog.rank)


def _assign_cells(
    vectors: DataFrame,
    pivots: VectorCatalog,
    replication_factor: int,
    accuracy: AccuracyTarget,
) -> DataFrame:
    """Replicate each row to its ``replication_factor`` nearest pivots, with the id in ``cell``."""
    if pivots.size <= accuracy.flat_pivots:
        keyed_by_row = vectors.selectExpr("struct(*) AS key", "features")
        return nearest(keyed_by_row, pivots, replication_factor).selectExpr(
            "key.*", "id AS cell"
        )
    projected = vectors.select("key", "features")
    return vectors.join(
        _materialize_cell_assignments(projected, pivots, replication_factor, accuracy),
        "key",
    )


def _materialize_cell_assignments(
    vectors: DataFrame,
    pivots: VectorCatalog,
    replication_factor: int,
    accuracy: AccuracyTarget,
) -> DataFrame:
    """Like ``_assign_cells``, but return only ``(key, cell)``, backed by a materialized table."""
    if pivots.size <= accuracy.flat_pivots:
        return scratch_table(
            nearest(vectors, pivots, replication_factor).selectExpr("key", "id AS cell")
        )
    nearest_pivots = approx_nearest(
        vectors, pivots, replication_factor, replace(accuracy, recall=_PIVOT_RECALL)
    )
    return nearest_pivots.selectExpr("key", "id AS cell")


def _estimate_replication_factor(
    assigned_queries: DataFrame,
    catalog: VectorCatalog,
    pivots: VectorCatalog,
    k: int,
    accuracy: AccuracyTarget,
    excluded: DataFrame | None,
) -> int:
    """Estimate how many cells each member must be replicated to in order to meet the recall target.

    For each true neighbour of a sampled query, count the pivots that rank ahead of the query's
    pivot, then take the percentile that corresponds to the target recall.
    """
    sort_key = expr(keyed_hash(accuracy.seed, "calibration", "key"))
    sample = assigned_queries.orderBy(sort_key, "key").limit(accuracy.n_sampled_queries)
    pivot_vectors = pivots.members.selectExpr("id AS cell", "features AS home")
    # Both broadcasts are bounded by the sample size.
    ground_truth = nearest(sample.drop("cell"), catalog, k, excluded).join(
        broadcast(sample.select("key", "cell").join(pivot_vectors, "cell")), "key"
    )
    neighbours = catalog.members.join(broadcast(ground_truth), "id").selectExpr(
        "struct(key, id) AS key",
        "features",
        "array(cell) AS excluded",
        "array(struct(cell AS id, 1L AS n_rows, home AS features)) AS targets",
    )
    schema = f"{columns_ddl(neighbours, 'key')}, {COMPETITOR_SCHEMA}"
    competitor_counts = pivots.scan(pivots.probes(neighbours), count_rivals, schema)
    competitor_counts = competitor_counts.groupBy("key").agg(
        expr("sum(n_rivals) AS n_rivals")
    )
    quantile = min(
        1,
        accuracy.recall / (1 if pivots.size <= accuracy.flat_pivots else _PIVOT_RECALL),
    )
    return 1 + math.ceil(
        competitor_counts.selectExpr(f"percentile(n_rivals, {quantile})").first()[0]
        or 0
    )


def _search_cells(
    assigned_queries: DataFrame,
    catalog: VectorCatalog,
    pivots: VectorCatalog,
    replication_factor: int,
    k: int,
    accuracy: AccuracyTarget,
    excluded: DataFrame | None,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours for each query from within its cell."""
    n_assignments = catalog.size * replication_factor
    vectors = catalog.members.selectExpr("id AS key", "features")
    kernel = partial(kernels.nearest_members, k=k)
    schema = f"{columns_ddl(assigned_queries, 'key')}, {LIST_COLUMNS}"
    if n_assignments <= tile_capacity(vectors, catalog.rank):
        members = _assign_cells(
            vectors, pivots, replication_factor, accuracy
        ).withColumnRenamed("key", "id")
        members = members if excluded is None else cut_lineage(members)
        members, query_tiles = (
            df.selectExpr("*", "cell AS tile") for df in (members, assigned_queries)
        )
        probes = _build_probes(
            query_tiles, assigned_queries, members, n_assignments, excluded
        )
        return Tiles(members, catalog.rank, n_assignments).scan(probes, kernel, schema)

    repartitioned = vectors.repartition(get_parallelism(vectors.sparkSession), "key")
    assignments = _materialize_cell_assignments(
        repartitioned, pivots, replication_factor, accuracy
    ).withColumnRenamed("key", "id")
    layout, n_cells = materialize_with_count(
        _lay_out(assignments, n_assignments, pivots, accuracy.seed)
    )
    assignments = _assign_tiles(
        assignments, layout, n_cells, "pmod(xxhash64(id), n_pieces)"
    )
    query_tiles = _assign_tiles(
        assigned_queries, layout, n_cells, "explode(sequence(0L, n_pieces - 1))"
    )
    probes = _build_probes(
        query_tiles,
        assigned_queries,
        assignments,
        n_assignments,
        excluded,
        "max(district) AS district",
    )
    neighbours = scan_tile_groups(
        probes, assignments, n_assignments, catalog, kernel, schema
    )
    return (
        neighbours
        if layout.filter("n_pieces > 1").isEmpty()
        else merge_lists(neighbours, k)
    )


def _build_probes(
    query_tiles: DataFrame,
    assigned_queries: DataFrame,
    assignments: DataFrame,
    n_assignments: int,
    excluded: DataFrame | None,
    *aggregates: str,
) -> DataFrame:
    """Build one probe per (query, tile) pair, with the query's excluded ids for that tile.

    Exclusions are collected into arrays only per tile, since a query may have arbitrarily many.
    """
    query_tiles = query_tiles.drop("cell")
    if excluded is not None:
        excluded_with_cell = lookup_join(
            excluded, assigned_queries.select("key", "cell"), ["key"]
        )
        member_tiles = assignments.select("cell", "id", "tile")
        excluded_pairs = lookup_join(
            excluded_with_cell,
            member_tiles,
            ["cell", "id"],
            table_bytes=n_assignments * estimate_row_bytes(3),
        )
        return attach_excluded_ids(
            query_tiles, excluded_pairs.drop("cell"), *aggregates
        )
    if "excluded" in query_tiles.columns:
        return query_tiles
    return query_tiles.selectExpr("*", "CAST(array() AS ARRAY<BIGINT>) AS excluded")


def _lay_out(
    assignments: DataFrame, n_assignments: int, pivots: VectorCatalog, seed: int
) -> DataFrame:
    """Return the partition layout ``(cell, n_pieces, district)``, which does not affect results.

    Each cell is assigned to the nearest of a few sampled pivots (*hubs*), and each hub's cells are
    split into tile groups of bounded size, identified by ``district``.
    """
    capacity = tile_capacity(assignments, pivots.rank)
    n_cores = assignments.sparkSession.sparkContext.defaultParallelism
    target_n_hubs = max(2 * n_cores, math.ceil(n_assignments / capacity))
    n_hubs = min(target_n_hubs, _MAX_HUBS)
    sort_key = expr(keyed_hash(seed, "hub", "id"))
    hubs = VectorCatalog(
        cut_lineage(pivots.members.orderBy(sort_key, "id").limit(n_hubs)), pivots.rank
    )
    nearest_hubs = nearest(pivots.members.selectExpr("id AS key", "features"), hubs, 1)
    offset_expr = "sum(count) OVER (PARTITION BY hub ORDER BY cell) - count"
    return (
        assignments.groupBy("cell")
        .count()
        .join(
            nearest_hubs.selectExpr("key AS cell", "id AS hub").hint("merge"),
            "cell",
            "left",
        )
        .selectExpr(
            "cell",
            f"IF(count > {capacity}, ceil(2 * count / {capacity}), 1L) AS n_pieces",
            f"xxhash64(hub, ({offset_expr}) DIV {2 * capacity}) AS district",
        )
    )


def _assign_tiles(
    df: DataFrame, layout: DataFrame, n_cells: int, salt_expr: str
) -> DataFrame:
    """Add the ``tile`` and ``district`` (tile group) columns.

    An oversized cell is salted across several tiles, and its queries are replicated to all of them.
    """
    with_layout = lookup_join(
        df, layout, ["cell"], table_bytes=n_cells * estimate_row_bytes(3)
    )
    return with_layout.selectExpr("*", f"{salt_expr} AS piece").selectExpr(
        *df.columns,
        "xxhash64(cell, piece) AS tile",
        "xxhash64(district, piece) AS district",
    )
