"""Shingle sets and SuperMinHash signatures (Ertl, 2017), vectorized over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from metricrank.functions.bits import GOLDEN_GAMMA, mix64
from metricrank.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
)
from metricrank.llm.words import WHITE_SPACE, extend_ngram_hashes, split_words

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and their offsets.

    A text with fewer words than ``width`` has one shingle, and a text without words has none.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes, n_words = words.hashes(), words.counts
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    text_indices = offsets_to_row_indices(offsets)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    text_end = words.offsets[1:][text_indices]
    shingles = hashes[first_word]
    for step in range(1, width):
        extended = extend_ngram_hashes(
            shingles, hashes.take(first_word + step, mode="clip")
        )
        shingles = np.where(first_word + step < text_end, extended, shingles)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_distinct = is_run_start(shingles, text_indices)
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature per set. A slot's collision probability is the sets' Jaccard similarity.

    Each element generates its own Fisher-Yates permutation of the slots and assigns the hash value
    ``rank + fraction`` to the slot at each rank. Each slot keeps its minimum value. An element
    cannot rank first in two slots, so the slots are negatively correlated, which lowers variance.

    Each rank is vectorized across elements. A set terminates early once all its slots are filled,
    since later ranks only give larger values, so a large set costs one hash value per element.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    set_indices, has_empty_slots = offsets_to_row_indices(offsets), np.diff(offsets) > 0
    rng_state = elements ^ mix64(np.array([seed]).astype(np.uint64))

    def update_signatures(
        set_indices: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_indices * size + slots, values)
        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots].max(axis=1) == _UNSET
        )
        return has_empty_slots[set_indices]

    swap_indices, values = _draw_swap_and_value(rng_state, 0, size)
    is_active = update_signatures(set_indices, swap_indices, values)
    set_indices, rng_state = set_indices[is_active], rng_state[is_active]
    # Allocate permutations only for the small sets that still have empty slots.
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(set_indices)
    )
    perm_starts = np.arange(len(set_indices)) * size
    permutations[perm_starts + swap_indices[is_active]] = 0
    for rank in range(1, size):
        if not len(set_indices):
            break
        swap_indices, values = _draw_swap_and_value(rng_state, rank, size)
        slots = permutations[perm_starts + swap_indices]
        permutations[perm_starts + swap_indices] = permutations[perm_starts + rank]
        is_active = update_signatures(set_indices, slots, values)
        set_indices, rng_state, perm_starts = (
            set_indices[is_active],
            rng_state[is_active],
            perm_starts[is_active],
        )
    return signatures


def _draw_swap_and_value(
    rng_state: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each element's RNG in place and return its swap index and hash value for ``rank``."""
    rng_state += GOLDEN_GAMMA
    bits = mix64(rng_state)
    high_bits = (bits >> np.uint64(_FRACTION_BITS)).view(np.int64)
    values = bits & np.uint64(2**_FRACTION_BITS - 1) | np.uint64(rank << _FRACTION_BITS)
    return rank + (high_bits * (size - rank) >> 64 - _FRACTION_BITS), values


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of each signature."""
    n_sets, size = signatures.shape
    banded = signatures.reshape(n_sets, bands, size // bands)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = extend_ngram_hashes(keys, banded[:, :, row])
    return keys.view(np.int64)
