"""Deterministic candidate sampling and dropout masks for training samples.

Spark hashes the seed, the step and a user-item pair into a ``draw_key``. This module expands that
key and a sample's copy number into one random 64-bit value per *slot*: slot 0 is the positive item,
and slot ``n + 1`` is candidate ``n``. Random draws therefore depend only on the sample, never on
which task processes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from metricrank.functions.bits import GOLDEN_GAMMA, mix64
from metricrank.functions.draws import FRACTION_BITS, keyed_hash
from metricrank.settings import Settings

# A multiplier whose successive products modulo 2^64 pass the spectral test (Steele and Vigna).
_DRAW_INCREMENT = np.uint64(0xF1357AEA2E62A9C5)


def draw_key_sql(seed: int) -> str:
    """Return the SQL expression for the ``draw_key`` of a ``(step, user_id, item_id)`` row.

    The step is read from its column because a literal would force new codegen on every step.
    """
    return f"{keyed_hash(seed, 'slots', 'step', 'user_id', 'item_id')} AS draw_key"


def generate_slot_bits(
    draw_keys: np.ndarray, copy_numbers: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return random 64-bit values in an array of shape ``(n_slots, n_samples)``."""
    sample_seeds = mix64(
        draw_keys.view(np.uint64) + copy_numbers.view(np.uint64) * GOLDEN_GAMMA
    )
    slot_offsets = (
        np.arange(1, settings.n_candidates + 2, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return mix64(slot_offsets[:, None] + sample_seeds)


def candidate_positions(random_bits: np.ndarray, n_items: int) -> np.ndarray:
    """Map each random value to a uniformly distributed index into the items sorted by id."""
    fractions = (random_bits >> np.uint64(64 - FRACTION_BITS)).view(np.int64)
    return (fractions * (2.0**-FRACTION_BITS * n_items)).astype(np.intp)


def generate_keep_masks(
    random_bits: np.ndarray, settings: Settings
) -> Iterator[np.ndarray]:
    """Yield a dropout keep mask for each embedding dimension. Every draw uses all 64 bits."""
    threshold = np.uint64(min(round(settings.drop_rate * 2**64), 2**64 - 1))
    draws = random_bits.copy()
    for _ in range(settings.rank):
        draws *= _DRAW_INCREMENT
        yield draws >= threshold
