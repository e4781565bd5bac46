"""Compress token ids by adaptive context mixing of three predictors.

Order 0 uses the frequency of each id seen so far. Orders 1 and 2 each predict the id that recently
followed the previous one or two ids. An id's probability is a weighted sum of the three. Weights
are learned separately for each *mixer context*: the last four hits and misses of both predictors,
and whether their current predictions agree. The model is not stored, because the decoder rebuilds
it from the same ids. All arithmetic is exact, so decoding is deterministic across machines.

The ids are split into lanes, which advance in lockstep and share the model.
"""

from __future__ import annotations

import math

import numpy as np

from metricrank.llm.arrays import lengths_to_offsets
from metricrank.llm.range_coder import TOTAL_BITS, RangeDecoder, RangeEncoder

_MAX_VOCAB_SIZE = 2**19
_FREQUENCY_BITS = 20
_WEIGHT_TOTAL = 2 ** (TOTAL_BITS - _FREQUENCY_BITS)
# Priors: each id starts with a pseudocount of 1/128, and each mixer context with 8 misses.
_UNSEEN_PER_SEEN, _ASSUMED_MISSES = 128, 8
_PAIR_SLOT_BITS = 18
# Two odd multipliers from 32-bit xxHash.
_PAIR_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
_HISTORY_BITS = 4
_HISTORY_MASK = 2**_HISTORY_BITS - 1
_N_MIXER_CONTEXTS = 2 ** (2 * _HISTORY_BITS + 1)
_LANE_LENGTH = 512


def compress(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more ids below ``n_ids``, returning the coded words and per-lane word counts."""
    n_lanes = math.ceil(len(ids) / _LANE_LENGTH)
    steps = np.pad(ids, (0, -len(ids) % n_lanes), "edge").reshape(n_lanes, -1).T
    model = MixingModel(n_ids, n_lanes)
    encoder = RangeEncoder(n_lanes, len(steps))
    for step in np.ascontiguousarray(steps, np.int32):
        model.predict()
        encoder.encode(*model.observe(step))
    return encoder.finish()


def decompress(
    words: np.ndarray, counts: np.ndarray, n_ids: int, length: int
) -> np.ndarray:
    """Decode ``length`` ids from the output of ``compress``."""
    steps = np.empty((math.ceil(length / len(counts)), len(counts)), np.int32)
    model = MixingModel(n_ids, len(counts))
    decoder = RangeDecoder(words, counts)
    for step in steps:
        model.predict()
        step[:] = model.locate(decoder.targets())
        decoder.advance(*model.observe(step))
    return np.ascontiguousarray(steps.T, "<u4").ravel()[:length]


class MixingModel:
    """A probability model that divides the range coder's total into one interval per id, per lane.

    An id's interval size is its frequency times the order-0 weight. Orders 1 and 2 each add a
    *bonus*, their entire probability mass, to the interval of the id they predict. In two-row
    arrays, the rows correspond to order 1 and order 2.
    """

    def __init__(self, n_ids: int, n_lanes: int):
        if n_ids > _MAX_VOCAB_SIZE:
            raise ValueError(f"token ids must be below {_MAX_VOCAB_SIZE}")
        self._id_counts = np.zeros(n_ids, np.int64)
        self._outcome_counts = np.zeros(4 * _N_MIXER_CONTEXTS, np.int64)
        self._uncounted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # One cell per context, packing its predicted id and its hit/miss history.
        self._cells = np.zeros(n_ids + 2**_PAIR_SLOT_BITS, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._slots[1] = n_ids
        self._last_hashed = np.zeros(n_lanes, np.uint32)
        self._n_steps = 0

    def predict(self) -> None:
        """Start a step by computing each lane's predictions and mixing weights."""
        if self._n_steps.bit_count() <= 1:
            self._reweigh()
        cells = self._cells.take(self._slots)
        self._records = histories = cells & _HISTORY_MASK
        self._guesses = predictions = cells >> _HISTORY_BITS
        predictions_agree = predictions[0] == predictions[1]
        self._situations = (
            histories[0] << _HISTORY_BITS | histories[1]
        ) << 1 | predictions_agree
        weights = self._guess_weights.take(self._situations, axis=1)
        self._weights = _WEIGHT_TOTAL - weights[0] - weights[1]
        self._bonuses = weights << _FREQUENCY_BITS

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each target: subtract bonuses, then look up order 0."""
        if self._id_at is None:
            ids = np.arange(
                len(self._id_counts), dtype=np.min_scalar_type(len(self._id_counts))
            )
            self._id_at = np.repeat(ids, self._frequencies)
        predictions = self._guesses
        bonuses = self._bonuses
        bonus_offsets = targets - self._weights * self._below.take(predictions)
        second_is_lower = predictions[1] < predictions[0]
        bonus_offsets[0] -= bonuses[1] * second_is_lower
        bonus_offsets[1] -= bonuses[0] * ~second_is_lower
        bonus_below = np.minimum(bonus_offsets, bonuses) * (bonus_offsets > 0)
        return self._id_at.take(
            ((targets - bonus_below[0] - bonus_below[1]) / self._weights).astype(
                np.intp
            )
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's 32-bit id; return pre-update interval starts and sizes."""
        hits = self._guesses == ids
        indices = ids.astype(np.intp)
        bonus_below = self._bonuses * (self._guesses < ids)
        hit_bonus = self._bonuses * hits
        starts = (
            self._weights * self._below.take(indices) + bonus_below[0] + bonus_below[1]
        )
        sizes = (
            self._weights * self._frequencies.take(indices)
            + hit_bonus[0]
            + hit_bonus[1]
        )

        # Replace a prediction once its history is all misses. If lanes share a cell, last write wins.
        histories = (self._records << 1 | hits) & _HISTORY_MASK
        predictions = ids + (self._guesses - ids) * (histories > 0)
        self._cells[self._slots.ravel()] = (
            predictions << _HISTORY_BITS | histories
        ).ravel()
        self._uncounted.append((ids, self._situations, hits))
        self._n_steps += 1

        pair_hashes = (self._last_hashed ^ ids.view(np.uint32)) * _PAIR_MULTIPLIERS[0]
        self._slots[0], self._slots[1] = indices, pair_hashes >> (32 - _PAIR_SLOT_BITS)
        self._slots[1] += len(self._id_counts)
        self._last_hashed = ids.view(np.uint32) * _PAIR_MULTIPLIERS[1]
        return starts, sizes

    def _reweigh(self) -> None:
        """Recompute the frequencies and mixing weights. Called each time the step count doubles."""
        for ids, mixer_contexts, hits in self._uncounted:
            np.add.at(self._id_counts, ids, 1)
            np.add.at(
                self._outcome_counts, (mixer_contexts << 1 | hits[1]) << 1 | hits[0], 1
            )
        self._uncounted = []
        smoothed_counts = _UNSEEN_PER_SEEN * self._id_counts + 1
        frequencies = (
            1
            + smoothed_counts
            * (2**_FREQUENCY_BITS - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        frequencies[smoothed_counts.argmax()] += 2**_FREQUENCY_BITS - frequencies.sum()
        self._frequencies = frequencies.astype(np.int32)
        self._below, self._id_at = (
            lengths_to_offsets(frequencies).astype(np.int32),
            None,
        )
        neither_hit, order1_only, order2_only, both_hit = self._outcome_counts.reshape(
            -1, 4
        ).T
        totals = neither_hit + order1_only + order2_only + both_hit + _ASSUMED_MISSES
        weights = (
            np.array([order1_only, order2_only + both_hit]) * _WEIGHT_TOTAL // totals
        )
        self._guess_weights = weights.astype(np.int32)
