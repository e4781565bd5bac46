"""Co-locate queries with the vectors they are compared against, in bounded-size partitions.

The searched vectors (*members*) are partitioned into *tiles*. If they all fit within the broadcast
threshold, they are broadcast and the queries are not shuffled. Otherwise both sides are shuffled,
and each task processes one tile and one block of its queries at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricrank.factors import Factors
from metricrank.operators.interactions import select_interactions
from metricrank.operators.skew import lookup_join, is_small_source, estimate_row_bytes
from metricrank.runtime import (
    get_broadcast_threshold,
    cut_lineage,
    get_hot_key_threshold,
    get_parallelism,
    materialize_with_count,
)
from metricrank.search.kernels import Batches, Tile, group_sorted_batches

Kernel = Callable[[Batches, Tile], Batches]

# A query row contains a vector and a list, so it is about the size of ten flat rows.
_FLAT_ROWS_PER_PROBE = 10
_MAX_ROWS_PER_BLOCK = 20_000_000
# The tile is replicated for every block, which is not worth the cost for only a few queries.
_MAX_SPLITS_PER_BLOCK = 25


def tile_capacity(vectors: DataFrame, rank: int) -> int:
    """Return how many vectors of dimension ``rank`` fit within the broadcast threshold."""
    return max(
        2, get_broadcast_threshold(vectors.sparkSession) // estimate_row_bytes(rank + 1)
    )


def _empty_tile(rank: int) -> Tile:
    return Tile(np.empty(0, np.int64), np.empty((rank, 0)))


def _collect_if_small(
    df: DataFrame, limit: int, size: int | None
) -> tuple[pa.Table | None, int]:
    """Return the collected rows (None if there are more than ``limit``) and the row count."""
    if size is None and is_small_source(df):
        head = df.limit(limit + 1).toArrow()
        if len(head) <= limit:
            return head, len(head)
    size = df.count() if size is None else size
    if size > limit:
        return None, size
    collected = df.toArrow()
    return collected, len(collected)


class Tiles:
    """Vectors ``(tile, id, features)``, partitioned into tiles of at most ``tile_capacity`` rows.

    Attributes:
        size: The number of vectors. Callers may pass a known upper bound instead.
        is_shared: Whether the vectors were broadcast.
    """

    def __init__(self, members: DataFrame, rank: int, size: int | None = None):
        self.members = members.select("tile", "id", "features")
        self.rank = rank
        collected, self.size = _collect_if_small(
            self.members, tile_capacity(members, rank), size
        )
        self.is_shared = collected is not None
        if self.is_shared:
            tiles = group_sorted_batches(collected.sort_by("tile").to_batches(), "tile")
            self._shared = members.sparkSession.sparkContext.broadcast(
                {
                    tile_id: tuple(Tile.of(pa.Table.from_batches(batches), rank))
                    for tile_id, batches in tiles
                }
            )

    def release(self) -> None:
        """Destroy the broadcast variable. Results of ``scan`` must not be evaluated afterwards."""
        if self.is_shared:
            self._shared.destroy()

    def locate(
        self, pairs: DataFrame, how: str = "inner", with_vectors: bool = False
    ) -> DataFrame:
        """Join on ``id`` to add each row's ``tile`` and, optionally, its ``features``."""
        members = self.members if with_vectors else self.members.drop("features")
        values_per_row = 1 + (self.rank if with_vectors else 1)
        return lookup_join(
            pairs, members, ["id"], how, self.size * estimate_row_bytes(values_per_row)
        )

    def scan(
        self, queries: DataFrame, kernel: Kernel, schema: str, rows_per_query: int = 1
    ) -> DataFrame:
        """Run the kernel on each query against the tile given by its ``tile`` column.

        A shuffled block's output is held in memory, so blocks shrink as ``rows_per_query`` grows.
        """
        if self.is_shared:
            return self._scan_shared(queries, kernel, schema)
        rank = self.rank
        n_tasks = get_parallelism(queries.sparkSession)

        def scan_tile(batches: Batches, members: pa.Table) -> Batches:
            return kernel(batches, Tile.of(members, rank))

        return scan_in_blocks(
            queries,
            self.members,
            scan_tile,
            schema,
            n_tasks,
            2 * n_tasks,
            rows_per_query,
        )

    def _scan_shared(
        self, queries: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        broadcast_tiles = self._shared
        empty_tile = _empty_tile(self.rank)

        def scan_partition(batches: Batches) -> Batches:
            for tile_id, tile_batches in group_sorted_batches(batches, "tile"):
                yield from kernel(
                    tile_batches, Tile(*broadcast_tiles.value.get(tile_id, empty_tile))
                )

        return queries.sortWithinPartitions("tile").mapInArrow(scan_partition, schema)


def scan_in_blocks(
    queries: DataFrame,
    members: DataFrame,
    kernel: Callable[[Batches, pa.Table], Batches],
    schema: str,
    n_tasks: int,
    target_blocks: int,
    rows_per_query: int = 1,
) -> DataFrame:
    """Cogroup queries and members by ``tile``, and run the kernel on each block of queries.

    A block's output is held in memory, so blocks shrink as ``rows_per_query`` grows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    member_columns = [name for name in members.columns if name != "tile"]
    max_queries = get_hot_key_threshold(queries.sparkSession) // _FLAT_ROWS_PER_PROBE
    block_size = max(1, min(max_queries, _MAX_ROWS_PER_BLOCK // max(1, rows_per_query)))

    def scan_block(block, tile):
        batches = iter(block.to_batches(max_chunksize=10_000) if len(block) else [])
        results = kernel(
            batches, tile.rename_columns(["tile", "block", *member_columns])
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    queries = cut_lineage(queries)
    query_counts, n_tiles = materialize_with_count(queries.groupBy("tile").count())
    # With only a few large tiles, use more blocks than memory requires to keep all tasks busy.
    max_splits_sql = f"ceil(count / {max(1, block_size // _MAX_SPLITS_PER_BLOCK)})"
    min_blocks_sql = (
        f"least({max_splits_sql}, {math.ceil(target_blocks / max(1, n_tiles))})"
    )
    n_blocks_sql = f"greatest(ceil(count / {block_size}), {min_blocks_sql}) AS n_blocks"
    block_counts = query_counts.selectExpr("tile", n_blocks_sql)
    lookup_bytes = n_tiles * estimate_row_bytes(2)
    salted_queries = lookup_join(
        queries, block_counts, ["tile"], table_bytes=lookup_bytes
    ).selectExpr(*queries.columns, "pmod(xxhash64(key), n_blocks) AS block")
    replicated_members = lookup_join(
        members, block_counts, ["tile"], table_bytes=lookup_bytes
    ).selectExpr(
        "tile AS member_tile",
        "explode(sequence(0L, n_blocks - 1)) AS member_block",
        *(f"{name} AS member_{name}" for name in member_columns),
    )
    left = salted_queries.repartition(n_tasks, "tile", "block").groupBy("tile", "block")
    right = replicated_members.repartition(n_tasks, "member_tile", "member_block")
    return left.cogroup(right.groupBy("member_tile", "member_block")).applyInArrow(
        scan_block, schema
    )


def attach_excluded_ids(
    queries: DataFrame, pairs: DataFrame, *aggregates: str
) -> DataFrame:
    """Add ``excluded`` ids to ``(key, tile, features)`` queries from ``(key, tile, id)`` pairs.

    Ids are deduplicated before the shuffle, so a list never exceeds the size of its tile. Queries
    without a ``tile`` column get one list per key, which is faster because Spark can radix-sort a
    single numeric key.
    """
    return (
        queries.unionByName(pairs, allowMissingColumns=True)
        .groupBy(*(name for name in ("key", "tile") if name in queries.columns))
        .agg(
            expr("any_value(features, true) AS features"),
            expr("collect_set(id) AS excluded"),
            *map(expr, aggregates),
        )
        .where("features IS NOT NULL")
    )


class VectorCatalog(Tiles):
    """Vectors ``(id, features)`` that every query searches exhaustively.

    If they fit within the broadcast threshold, they form a single tile and queries need no ``tile``
    column. Otherwise they are hash-partitioned into as many tiles as needed.
    """

    def __init__(self, vectors: DataFrame, rank: int, size: int | None = None):
        super().__init__(vectors.selectExpr("0L AS tile", "id", "features"), rank, size)
        self.n_tiles = 1
        if not self.is_shared:
            # Fill tiles to half capacity on average, leaving headroom for hash skew.
            self.n_tiles = math.ceil(2 * self.size / tile_capacity(vectors, rank))
            self.members = vectors.selectExpr(
                f"pmod(xxhash64(id), {self.n_tiles}L) AS tile", "id", "features"
            )

    @classmethod
    def of(cls, factors: Factors) -> VectorCatalog:
        """Build a catalog from a model's item vectors."""
        items = factors.items.selectExpr("bigint(item_id) AS id", "features")
        return cls(items, factors.rank, factors.n_items)

    def probes(
        self, vectors: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Expand each ``(key, features)`` row into one query per tile.

        Pass exclusions either as ``(key, id)`` pairs or as a short list in an ``excluded`` column.
        """
        explode_tiles_sql = f"explode(sequence(0L, {self.n_tiles - 1}L)) AS tile"
        queries = (
            vectors if self.is_shared else vectors.selectExpr("*", explode_tiles_sql)
        )
        if excluded is not None:
            return attach_excluded_ids(queries, self.locate(excluded))
        if "excluded" in vectors.columns:
            return queries
        return queries.selectExpr("*", "CAST(array() AS ARRAY<BIGINT>) AS excluded")

    def _scan_shared(
        self, queries: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        broadcast_tiles = self._shared
        empty_tile = _empty_tile(self.rank)
        return queries.mapInArrow(
            lambda batches: kernel(
                batches, Tile(*broadcast_tiles.value.get(0, empty_tile))
            ),
            schema,
        )


def columns_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL of the given columns, for the schema of a kernel that passes them through."""
    types = dict(df.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in names)


def user_queries(users: DataFrame) -> DataFrame:
    """Convert user vectors to ``(key, features)`` queries."""
    return users.selectExpr("bigint(user_id) AS key", "features")


def to_excluded_pairs(df: DataFrame | None) -> DataFrame | None:
    """Convert interactions, if given, to the ``(key, id)`` pairs to exclude from a search."""
    return None if df is None else select_interactions(df).toDF("key", "id")
