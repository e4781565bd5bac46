"""Per-task kernels that compare a partition of probes with one bounded tile of vectors.

A *probe* is a row ``(key, features, excluded)``: a query vector and the ids it must not be
compared with. A kernel takes Arrow batches of probes and a ``Tile`` and yields Arrow batches.
Pairwise distances are computed in small blocks and reduced within the task.

A matrix product selects candidate pairs. It is subject to rounding error, so every distance that
is returned, or that could be tied, is recomputed by summing in coordinate order.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

_BLOCK_PAIRS = 2**17
_MIN_BLOCK_PROBES = 8
_RELATIVE_TOLERANCE = 1e-14
_MAX_ESTIMATOR_NORM = 1e300


def to_coordinate_matrix(features: pa.ListArray, rank: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with one row per coordinate."""
    if (features.value_lengths().to_numpy(zero_copy_only=False) != rank).any():
        raise ValueError(f"expected a vector of {rank} coordinates")
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(-1, rank).T, dtype=np.float64)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Batches]]:
    """Yield ``(value, batches)`` for each value of an integer column the input is sorted by."""
    slices = (
        (value, batch.slice(start, size))
        for batch in batches
        for value, start, size in zip(
            *np.unique(batch[column], True, return_counts=True)
        )
    )
    for value, group in itertools.groupby(slices, key=lambda item: item[0]):
        yield int(value), (rows for _, rows in group)


def slice_batches(batches: Batches, column: str, pairs_per_element: int = 1) -> Batches:
    """Split batches at row boundaries to limit the pairs each slice's list column expands to."""
    for batch in batches:
        lengths = batch[column].value_lengths().to_numpy()
        pair_offsets = pairs_per_element * (np.cumsum(lengths) - lengths)
        _, starts, sizes = np.unique(
            pair_offsets // _BLOCK_PAIRS, True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


class Tile(NamedTuple):
    """In-memory vectors: ascending ids and a matrix with one row per coordinate."""

    ids: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(cls, members: pa.Table, rank: int) -> Tile:
        """Build a tile from an Arrow table ``(id, features)``."""
        members = members.sort_by("id")
        features = members["features"].combine_chunks()
        return cls(members["id"].to_numpy(), to_coordinate_matrix(features, rank))

    def find(self, ids: pa.Array) -> np.ndarray:
        """Return the position of each id in the tile, or -1 if it is absent."""
        lookup_ids = ids.to_numpy()
        if not len(self.ids):
            return np.full(len(lookup_ids), -1)
        positions = np.searchsorted(self.ids, lookup_ids)
        return np.where(
            self.ids.take(positions, mode="clip") == lookup_ids, positions, -1
        )


class _ProbeBlock(NamedTuple):
    """A block of consecutive probes and their excluded (probe, member) index pairs."""

    first: int
    vectors: np.ndarray
    excluded: tuple[np.ndarray, np.ndarray]


def block_size(n_members: int) -> int:
    """Return the number of probes per block when comparing against ``n_members`` vectors."""
    return max(_MIN_BLOCK_PROBES, _BLOCK_PAIRS // n_members)


def _blocks(probes: pa.RecordBatch, tile: Tile) -> Iterator[_ProbeBlock]:
    if not len(tile.ids):
        return
    vectors = to_coordinate_matrix(probes["features"], len(tile.coordinates))
    members = tile.find(probes["excluded"].flatten())
    rows = list_parent_indices(probes["excluded"])[members >= 0]
    members = members[members >= 0]
    size = block_size(len(tile.ids))
    for start in range(0, len(probes), size):
        span = slice(*np.searchsorted(rows, [start, start + size]))
        yield _ProbeBlock(
            start, vectors[:, start : start + size], (rows[span] - start, members[span])
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum squared differences over the first axis, in order. The other axes broadcast."""
    total = np.square(left[0] - right[0])
    diff = np.empty_like(total)
    for a, b in zip(left[1:], right[1:]):
        total += np.square(np.subtract(a, b, out=diff), out=diff)
    return total


class DistanceEstimator:
    """Estimates squared distances to a fixed set of vectors with a single matrix product."""

    def __init__(self, coordinates: np.ndarray):
        self.coordinates = coordinates
        norms = np.square(coordinates).sum(axis=0)
        self._members = np.vstack([-2 * coordinates, norms, np.ones_like(norms)])
        self._largest_norm = norms.max(initial=0)

    def estimate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of estimates per vector, and an absolute error bound for each row."""
        norms = np.square(vectors).sum(axis=0)
        scale = norms + self._largest_norm
        if not scale.max() < _MAX_ESTIMATOR_NORM:
            return squared_distances(
                vectors[:, :, None], self.coordinates
            ), np.zeros_like(scale)
        estimates = np.vstack([vectors, np.ones_like(norms), norms]).T @ self._members
        return (
            estimates,
            _RELATIVE_TOLERANCE * len(self._members) * scale + np.finfo(float).tiny,
        )


def _estimate_block_distances(
    probes: pa.RecordBatch, tile: Tile
) -> Iterator[tuple[_ProbeBlock, np.ndarray, np.ndarray]]:
    """Yield each block, its estimated distances (NaN where excluded) and per-probe error bounds."""
    estimator = DistanceEstimator(tile.coordinates)
    for block in _blocks(probes, tile):
        estimates, tolerance = estimator.estimate(block.vectors)
        estimates[block.excluded] = np.nan
        yield block, estimates, tolerance


def nonzero_pairs(condition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(condition), condition.shape[1])


def _top_k_indices(
    groups: np.ndarray, distances: np.ndarray, tiebreakers: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's ``k`` nearest entries and their 1-based ranks."""
    order = np.lexsort((tiebreakers, distances, groups))
    groups = groups[order]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups, groups)
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)


def all_distances(batches: Batches, tile: Tile) -> Batches:
    """Yield ``(key, id, distance)`` for every (probe, member) pair that is not excluded."""
    for probes in batches:
        for block in _blocks(probes, tile):
            distances = squared_distances(block.vectors[:, :, None], tile.coordinates)
            is_included = np.ones(distances.shape, dtype=bool)
            is_included[block.excluded] = False
            rows = np.repeat(
                np.arange(len(is_included)) + block.first, is_included.sum(axis=1)
            )
            ids = np.broadcast_to(tile.ids, is_included.shape)[is_included]
            yield pa.record_batch(
                {
                    "key": probes["key"].take(rows),
                    "id": ids,
                    "distance": distances[is_included],
                }
            )


def nearest_members(
    batches: Batches, tile: Tile, k: int, carried: Sequence[str] = ("key",)
) -> Batches:
    """Yield ``(place, id, distance)`` for each probe's ``k`` nearest members.

    The probe columns in ``carried`` are passed through. Ties are broken by the smaller id.
    """
    kth = min(k, len(tile.ids)) - 1
    for probes in batches:
        results = []
        for block, estimates, tolerance in _estimate_block_distances(probes, tile):
            threshold = np.partition(estimates, kth, axis=1)[:, kth] + 2 * tolerance
            rows, members = nonzero_pairs(
                estimates <= np.fmin(threshold, np.inf)[:, None]
            )
            distances = squared_distances(
                block.vectors[:, rows], tile.coordinates[:, members]
            )
            top_k, ranks = _top_k_indices(rows, distances, members, k)
            results.append(
                (rows[top_k] + block.first, ranks, members[top_k], distances[top_k])
            )
        if results:
            rows, ranks, members, distances = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {name: probes[name].take(rows) for name in carried}
                | {"place": ranks, "id": tile.ids[members], "distance": distances}
            )


def nearest_probes(batches: Batches, tile: Tile, k: int) -> Batches:
    """Yield ``(key, id, distance)`` for each member's ``k`` nearest probes within this task.

    Keys must be integers. Ties are broken by the smaller key.
    """
    thresholds = np.full(len(tile.ids), np.inf)
    candidates = []

    def prune_to_top_k() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, members, distances = map(np.concatenate, zip(*candidates))
        top_k, ranks = _top_k_indices(members, distances, keys, k)
        thresholds[members[top_k[ranks == k]]] = distances[top_k[ranks == k]]
        return keys[top_k], members[top_k], distances[top_k]

    n_pending = 0
    for probes in batches:
        keys = probes["key"].to_numpy()
        for block, estimates, tolerance in _estimate_block_distances(probes, tile):
            rows, members = nonzero_pairs(estimates <= thresholds + tolerance.max())
            distances = squared_distances(
                block.vectors[:, rows], tile.coordinates[:, members]
            )
            candidates.append((keys[rows + block.first], members, distances))
            n_pending += len(rows) + 1
            if n_pending > k * len(thresholds):
                candidates, n_pending = [prune_to_top_k()], 0
    if candidates:
        keys, members, distances = prune_to_top_k()
        yield pa.record_batch(
            {"key": keys, "id": tile.ids[members], "distance": distances}
        )


def nearest_excluded(batches: Batches, tile: Tile) -> Batches:
    """Yield ``(key, place, id, nearest_id, distance)`` for list entries with ``excluded`` ids.

    ``nearest_id`` is the excluded member closest to the entry, with ties broken by the smaller id.
    Entries must include ``features`` unless they are members of the tile themselves.
    """
    for entries in slice_batches(batches, "excluded"):
        if "features" in entries.schema.names:
            vectors = to_coordinate_matrix(entries["features"], len(tile.coordinates))
        else:
            vectors = tile.coordinates[:, tile.find(entries["id"])]
        rows = list_parent_indices(entries["excluded"])
        members = tile.find(entries["excluded"].flatten())
        distances = squared_distances(
            vectors.take(rows, 1), tile.coordinates.take(members, 1)
        )
        min_distances = np.full(len(entries), np.inf)
        nearest = np.full(len(entries), len(tile.ids))
        np.minimum.at(min_distances, rows, distances)
        is_min = distances == min_distances[rows]
        np.minimum.at(nearest, rows[is_min], members[is_min])
        is_null = nearest == len(tile.ids)
        yield pa.record_batch(
            {name: entries[name] for name in ("key", "place", "id")}
            | {
                "nearest_id": pa.array(
                    tile.ids.take(nearest, mode="clip"), mask=is_null
                )
            }
            | {"distance": pa.array(min_distances, mask=is_null)}
        )
