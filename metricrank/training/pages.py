"""Fetching item vectors for blocks of samples, from a catalogue that is too large to broadcast.

The items, in the order of their ids, are cut into *pages*. A block sends each page one row that
lists the distinct items it needs from there, and gets one row back with their vectors. So a vector
travels to a block once, however often it is drawn or used there, and the shuffles move packed
arrays instead of a row per candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metricrank.operators.interactions import item_catalog
from metricrank.runtime import get_parallelism
from metricrank.search.kernels import (
    Batches,
    Tile,
    to_coordinate_matrix,
    group_sorted_batches,
)
from metricrank.search.tiles import tile_capacity

RequiredItemsFn = Callable[[Batches], tuple[np.ndarray, np.ndarray]]
"""Says which items the rows of a block need: ascending positions, and ascending ids."""

_BYTES_PER_BATCH = 2**22


class ItemPages:
    """Where the pages of some items begin. It holds for any vectors of the same ids.

    There is a page per task, or more if that makes them larger than a tile.
    """

    def __init__(self, items: DataFrame, rank: int):
        index, n_items = item_catalog(items)
        self._rank = rank
        self._n_tasks = get_parallelism(items.sparkSession)
        self._size = min(tile_capacity(items, rank), math.ceil(n_items / self._n_tasks))
        firsts = (
            index.filter(f"item_idx % {self._size} = 0").select("item_id").toArrow()
        )
        self._first_ids = np.sort(firsts["item_id"].to_numpy())

    def fetch(
        self, blocks: DataFrame, needs: RequiredItemsFn, items: DataFrame
    ) -> DataFrame:
        """``(block, entries)``: the packed items that the rows of each ``block`` need.

        Every task asks for its own rows, so a block is best kept in one partition.
        """
        packed = items.select("item_id", "features").mapInArrow(
            partial(_pack_pages, first_ids=self._first_ids, rank=self._rank),
            "page INT, entries BINARY",
        )
        requests = blocks.sortWithinPartitions("block").mapInArrow(
            partial(
                _build_page_requests,
                needs=needs,
                first_ids=self._first_ids,
                size=self._size,
            ),
            "page INT, block INT, positions BINARY, ids BINARY",
        )
        serve = partial(_serve_page_requests, size=self._size, rank=self._rank)
        return _streaming_cogroup(
            packed, requests, "page", self._n_tasks, serve, "block INT, entries BINARY"
        )

    def scan(
        self,
        blocks: DataFrame,
        fetched: DataFrame,
        n_blocks: int,
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``kernel`` with each block's rows, its fetched items and their positions."""
        rank = self._rank

        def unpack_and_run(block: int, replies: pa.Table, rows: Batches) -> Batches:
            entries = _unpack_distinct_entries(replies, rank)
            tile = Tile(
                entries["id"].copy(), np.ascontiguousarray(entries["features"].T)
            )
            return kernel(rows, tile, entries["position"].copy())

        return _streaming_cogroup(
            fetched,
            blocks,
            "block",
            min(n_blocks, self._n_tasks),
            unpack_and_run,
            schema,
        )


def _streaming_cogroup(
    held: DataFrame,
    streamed: DataFrame,
    key: str,
    n_tasks: int,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Call ``kernel`` with each key, its ``held`` rows as a table, and its ``streamed`` batches.

    Unlike a cogroup, this deals the keys out evenly and keeps only one side in memory.
    """

    def run(batches: Batches) -> Batches:
        table = None
        for turn, rows in group_sorted_batches(batches, "turn"):
            if turn % 2:
                yield from kernel(turn // 2, table, rows)
            else:
                table = pa.Table.from_batches(rows)

    first, second = (
        rows.selectExpr("*", f"2L * {key} + {n} AS turn")
        for n, rows in enumerate((held, streamed))
    )
    both = first.unionByName(second, allowMissingColumns=True)
    return (
        both.repartitionById(n_tasks, key)
        .sortWithinPartitions("turn")
        .mapInArrow(run, schema)
    )


def _entry_dtype(rank: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("position", "<i8"), ("features", "<f8", (rank,))])


def _unpack_distinct_entries(rows: pa.Table, rank: int) -> np.ndarray:
    """The items that are packed in some rows, in the order of their ids."""
    entries = np.frombuffer(b"".join(rows["entries"].to_pylist()), _entry_dtype(rank))
    return entries.take(np.unique(entries["id"], return_index=True)[1])


def _pack_pages(batches: Batches, first_ids: np.ndarray, rank: int) -> Batches:
    for items in batches:
        entries = np.zeros(len(items), _entry_dtype(rank))
        entries["id"] = items["item_id"]
        entries["features"] = to_coordinate_matrix(items["features"], rank).T
        entries = entries.take(np.argsort(entries["id"]))
        parts = np.split(entries, np.searchsorted(entries["id"], first_ids[1:]))
        rows = ((page, part.tobytes()) for page, part in enumerate(parts) if len(part))
        yield from _batches(rows, page=pa.int32(), entries=pa.binary())


def _build_page_requests(
    batches: Batches, needs: RequiredItemsFn, first_ids: np.ndarray, size: int
) -> Batches:
    later_starts = size * np.arange(1, len(first_ids)), first_ids[1:]

    def rows() -> Iterator[tuple]:
        for block, own in group_sorted_batches(batches, "block"):
            cut = zip(needs(own), later_starts)
            by_page = (
                np.split(wanted, np.searchsorted(wanted, starts))
                for wanted, starts in cut
            )
            for page, lists in enumerate(zip(*by_page)):
                if any(map(len, lists)):
                    yield page, block, *(
                        numbers.astype("<i8").tobytes() for numbers in lists
                    )

    number, packed = pa.int32(), pa.binary()
    return _batches(rows(), page=number, block=number, positions=packed, ids=packed)


def _serve_page_requests(
    page: int, packed: pa.Table, requests: Batches, size: int, rank: int
) -> Batches:
    entries = _unpack_distinct_entries(packed, rank)
    entries["position"] = page * size + np.arange(len(entries))
    own_ids = entries["id"].copy()

    def reply(request: dict) -> tuple[int, bytes]:
        positions, ids = (
            np.frombuffer(request[name], "<i8") for name in ("positions", "ids")
        )
        places = np.sort(
            np.append(positions - page * size, np.searchsorted(own_ids, ids))
        )
        return (
            request["block"],
            entries.take(places[np.diff(places, prepend=-1) > 0]).tobytes(),
        )

    replies = (reply(request) for batch in requests for request in batch.to_pylist())
    return _batches(replies, block=pa.int32(), entries=pa.binary())


def _batches(rows: Iterable[tuple], **types: pa.DataType) -> Batches:
    """Rows that hold packed arrays, gathered into batches of a few megabytes."""
    gathered = []
    n_bytes = 0
    schema = pa.schema(types)
    for row in rows:
        gathered.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*gathered)), schema)
            gathered, n_bytes = [], 0
    if gathered:
        yield pa.record_batch(list(zip(*gathered)), schema)
