"""Per-partition training kernel that fuses the ``triplets`` operators into a single pass.

A *run* is ``(user_id, item_id, draw_key, first_copy, n_copies)``: the run-length encoded samples
of one user-item pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from metricrank.search.kernels import Batches, Tile, to_coordinate_matrix
from metricrank.settings import Settings
from metricrank.training.draws import (
    candidate_positions,
    generate_keep_masks,
    generate_slot_bits,
)

_SLOTS_PER_CHUNK = 2**15


class _SampleChunk(NamedTuple):
    """A chunk of samples: input row indices, plus the random bits and tile index of each slot."""

    rows: np.ndarray
    words: np.ndarray
    items: np.ndarray


def mine_terms(batches: Batches, catalog: Tile, settings: Settings) -> Batches:
    """Compute partial sums ``(side, id, gradient)`` from runs joined with user ``features``.

    Every run's item must be in the catalog. Candidates are never materialized as rows.
    """
    return _mine_hard_negatives(
        batches, catalog, lambda positions: positions, len(catalog.ids), settings
    )


def mine_fetched_terms(
    batches: Batches,
    fetched: Tile,
    positions: np.ndarray,
    n_items: int,
    settings: Settings,
) -> Batches:
    """Like ``mine_terms``, but using only the items fetched from the catalog ``positions``."""
    position_index = pd.Index(positions)

    def to_tile_indices(catalog_positions: np.ndarray) -> np.ndarray:
        return position_index.get_indexer(catalog_positions.ravel()).reshape(
            catalog_positions.shape
        )

    return _mine_hard_negatives(batches, fetched, to_tile_indices, n_items, settings)


def needed_items(
    batches: Batches, n_items: int, settings: Settings
) -> tuple[np.ndarray, ...]:
    """Return the distinct candidate positions and positive item ids that the runs require."""
    sampled_positions, positive_ids = [], []
    for runs in batches:
        positive_ids.append(runs["item_id"].to_numpy())
        sampled_positions += (
            candidate_positions(bits[1:], n_items)
            for _, bits in _expand_runs(runs, settings)
        )
    positions = np.sort(np.concatenate(sampled_positions, axis=None))
    return positions[np.diff(positions, prepend=-1) > 0], np.unique(
        np.concatenate(positive_ids)
    )


def _mine_hard_negatives(
    batches: Batches,
    tile: Tile,
    to_tile_indices: Callable[[np.ndarray], np.ndarray],
    n_items: int,
    settings: Settings,
) -> Batches:
    def iter_chunks(runs: pa.RecordBatch) -> Iterator[_SampleChunk]:
        positive_indices = tile.find(runs["item_id"])
        for row_indices, slot_bits in _expand_runs(runs, settings):
            item_indices = to_tile_indices(candidate_positions(slot_bits, n_items))
            item_indices[0] = positive_indices[row_indices]
            yield _SampleChunk(row_indices, slot_bits, item_indices)

    accumulator = _GradientAccumulator(tile, n_items, settings)
    for runs in batches:
        yield accumulator.add(runs, iter_chunks(runs))
    yield accumulator.item_terms()


def _expand_runs(
    runs: pa.RecordBatch, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand runs into chunks of samples, yielding their run row indices and random slot bits."""
    chunk_size = max(1, _SLOTS_PER_CHUNK // (settings.n_candidates + 1))
    draw_keys = runs["draw_key"].to_numpy()
    n_copies = runs["n_copies"].to_numpy()
    run_starts = np.cumsum(n_copies) - n_copies
    n_samples = n_copies.sum()
    copy_offsets = runs["first_copy"].to_numpy() - run_starts
    for chunk_start in range(0, n_samples, chunk_size):
        samples = np.arange(chunk_start, min(chunk_start + chunk_size, n_samples))
        rows = np.searchsorted(run_starts, samples, "right") - 1
        yield rows, generate_slot_bits(
            draw_keys[rows], samples + copy_offsets[rows], settings
        )


class _GradientAccumulator:
    """Accumulates user gradients per input batch and a tile's item gradients across all batches."""

    def __init__(self, tile: Tile, n_items: int, settings: Settings):
        self._tile = tile
        self._n_items = n_items
        self._settings = settings
        self._item_sums = np.zeros(tile.coordinates.shape)
        self._has_term = np.zeros(len(tile.ids), dtype=bool)

    def add(
        self, batch: pa.RecordBatch, chunks: Iterable[_SampleChunk]
    ) -> pa.RecordBatch:
        """Accumulate the samples of one input batch and return its user gradient terms."""
        settings = self._settings
        grid = self._settings.gradient_grid
        user_vectors = to_coordinate_matrix(batch["features"], settings.rank)
        user_ids, user_indices = np.unique(
            batch["user_id"].to_numpy(), return_inverse=True
        )
        user_sums = np.zeros((settings.rank, len(user_ids)))
        for chunk in chunks:
            n_impostors, hardest, pos_diff, neg_diff = self._hardest(
                chunk, user_vectors.take(chunk.rows, axis=1)
            )
            active = np.flatnonzero(n_impostors)
            weights = np.log2(
                self._n_items * n_impostors[active] // settings.n_candidates + 3
            )
            pull, push = (
                np.rint(diff.take(active, 1) * (2 * weights / grid)) * grid
                for diff in (pos_diff, neg_diff)
            )
            positives = chunk.items[0, active]
            negatives = hardest[active]
            _scatter_add_columns(
                user_sums, user_indices[chunk.rows[active]], pull - push
            )
            _scatter_add_columns(self._item_sums, positives, -pull)
            _scatter_add_columns(self._item_sums, negatives, push)
            self._has_term[positives] = self._has_term[negatives] = True
        return _build_gradient_batch("user", user_ids, user_sums)

    def item_terms(self) -> pa.RecordBatch:
        """Return the item gradient terms accumulated so far."""
        return _build_gradient_batch(
            "item", self._tile.ids[self._has_term], self._item_sums[:, self._has_term]
        )

    def _hardest(
        self, chunk: _SampleChunk, user_vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the hardest negative for each sample.

        Returns the impostor count, the tile index of the hardest negative, and the dropout-masked
        differences ``user - positive`` and ``user - negative``.
        """
        item_indices = chunk.items
        diffs = np.empty((len(user_vectors), *item_indices.shape))
        sq_distances = np.zeros(item_indices.shape)
        for dim, keep_mask in enumerate(
            generate_keep_masks(chunk.words, self._settings)
        ):
            diff = self._tile.coordinates[dim].take(
                item_indices, out=diffs[dim], mode="wrap"
            )
            np.subtract(user_vectors[dim], diff, out=diff)
            diff *= keep_mask
            sq_distances += np.square(diff)
        violations = self._settings.margin + sq_distances[0] - sq_distances
        violations[item_indices == item_indices[0]] = -1.0
        hardest_slots = violations.argmax(axis=0)
        samples = np.arange(item_indices.shape[1])
        n_impostors = (violations >= 0).sum(axis=0)
        return (
            n_impostors,
            item_indices[hardest_slots, samples],
            diffs[:, 0],
            diffs[:, hardest_slots, samples],
        )


def _scatter_add_columns(
    sums: np.ndarray, columns: np.ndarray, vectors: np.ndarray
) -> None:
    flat_indices = np.arange(len(sums))[:, None] * sums.shape[1] + columns
    np.add.at(sums.reshape(-1), flat_indices.ravel(), vectors.ravel())


def _build_gradient_batch(
    side: str, ids: np.ndarray, gradients: np.ndarray
) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * len(gradients)
    gradient_column = pa.ListArray.from_arrays(offsets, gradients.T.ravel())
    return pa.record_batch(
        {"side": pa.repeat(side, len(ids)), "id": ids, "gradient": gradient_column}
    )
