"""Search many small, overlapping tiles without shuffling each vector once per tile.

Nearby tiles share most of their members, so they are combined into *tile groups*, identified by
the ``district`` column. Each vector is shuffled once per group, with the list of its tiles there.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metricrank.runtime import num_partitions_for
from metricrank.search.kernels import (
    Batches,
    Tile,
    to_coordinate_matrix,
    list_parent_indices,
    group_sorted_batches,
)
from metricrank.search.tiles import VectorCatalog, Kernel, columns_ddl, scan_in_blocks


def scan_tile_groups(
    probes: DataFrame,
    assignments: DataFrame,
    n_assignments: int,
    catalog: VectorCatalog,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like ``Tiles.scan``, for probes that have a ``district`` column as well as ``tile``.

    ``assignments`` holds ``(district, tile, id)`` rows that map catalogue members to tiles.
    Packing is most effective when each member's rows are adjacent.
    """
    n_partitions = num_partitions_for(probes.sparkSession, n_assignments)
    packed = assignments.select("id", "district", "tile").mapInArrow(
        _pack_tile_assignments,
        f"{columns_ddl(assignments, 'id', 'district')}, tiles ARRAY<BIGINT>",
    )
    vectors = catalog.members.select("id", "features").hint("merge")
    members = packed.repartition(n_partitions, "id").join(vectors, "id")
    return scan_in_blocks(
        probes.withColumnRenamed("tile", "own_tile").withColumnRenamed(
            "district", "tile"
        ),
        members.withColumnRenamed("district", "tile"),
        partial(_scan_each_tile, kernel=kernel, rank=catalog.rank),
        schema,
        n_partitions,
        probes.sparkSession.sparkContext.defaultParallelism,
    )


def _pack_tile_assignments(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        ids, group_ids, tile_ids = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((group_ids, ids))
        ids, group_ids = ids[order], group_ids[order]
        is_new_key = (ids[1:] != ids[:-1]) | (group_ids[1:] != group_ids[:-1])
        starts = np.flatnonzero(np.append(True, is_new_key))
        tile_lists = pa.ListArray.from_arrays(
            np.append(starts, len(ids)), tile_ids[order].astype(np.int64)
        )
        yield pa.record_batch(
            {"id": ids[starts], "district": group_ids[starts], "tiles": tile_lists}
        )


def _scan_each_tile(
    batches: Batches, members: pa.Table, kernel: Kernel, rank: int
) -> Batches:
    probes = list(batches)
    if not probes or not len(members):
        return
    members = members.sort_by("id")
    ids = members["id"].to_numpy()
    tile_lists = members["tiles"].combine_chunks()
    coordinates = to_coordinate_matrix(members["features"].combine_chunks(), rank)
    tile_ids = tile_lists.flatten().to_numpy()
    order = np.argsort(tile_ids, kind="stable")
    tile_ids = tile_ids[order]
    member_indices = list_parent_indices(tile_lists)[order]
    sorted_probes = pa.Table.from_batches(probes).sort_by("own_tile").to_batches()
    for tile_id, tile_probes in group_sorted_batches(sorted_probes, "own_tile"):
        tile_members = member_indices[
            np.searchsorted(tile_ids, tile_id) : np.searchsorted(
                tile_ids, tile_id, "right"
            )
        ]
        yield from kernel(
            tile_probes, Tile(ids[tile_members], coordinates.take(tile_members, axis=1))
        )
