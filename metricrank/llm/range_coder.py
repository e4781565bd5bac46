"""Vectorized range coding. Each *lane* is an independent coder with its own 32-bit word stream.

Each call codes one symbol in every lane, which amortizes Python's call overhead over thousands of
symbols. A symbol is represented as an interval (start and size) within ``[0, 2**TOTAL_BITS)``.
"""

from __future__ import annotations

import numpy as np

from metricrank.llm.arrays import lengths_to_offsets, concat_ranges

# The range never stays below 2**32, so it exceeds the frequency total and needs at most one
# renormalization shift per symbol.
TOTAL_BITS = 30
_WORD_BITS = 32
_WORD_MODULUS = 2**_WORD_BITS
_FULL_RANGE = 2**64 - 1


class RangeEncoder:
    """Encodes up to ``n_steps`` symbols per lane, emitting the high words as each range narrows."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, _FULL_RANGE, np.uint64)
        self._words = np.zeros(n_lanes * (n_steps + 1), np.uint32)
        self._firsts = np.arange(n_lanes) * (n_steps + 1)
        self._next = self._firsts.copy()

    def encode(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode one symbol per lane."""
        scale = self._range >> TOTAL_BITS
        self._raise_low(scale * starts.astype(np.uint64))
        self._range = scale * sizes.astype(np.uint64)
        self._shed(np.flatnonzero(self._range < _WORD_MODULUS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return all lanes' words concatenated, and the count per lane."""
        # Round the lower bound up to a whole word so it stays in range when followed by zeros.
        self._raise_low(np.uint64(_WORD_MODULUS - 1))
        self._shed(np.arange(len(self._low)))
        counts = self._next - self._firsts
        return self._words[concat_ranges(self._firsts, counts)], counts

    def _raise_low(self, increments: np.ndarray) -> None:
        self._low += increments
        carry_positions = self._next[np.flatnonzero(self._low < increments)] - 1
        while len(carry_positions):
            self._words[carry_positions] += 1
            carry_positions = carry_positions[self._words[carry_positions] == 0] - 1

    def _shed(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next[lanes]
        self._words[positions] = low >> _WORD_BITS
        self._next[lanes] = positions + 1
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class RangeDecoder:
    """Decodes the output of a ``RangeEncoder``, one symbol per lane at a time."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        # The decoder reads one word past the end of each lane, so pad every lane with a zero.
        self._words = np.insert(words, np.cumsum(counts), 0)
        lane_offsets = lengths_to_offsets(counts + 1)[:-1]
        high = self._words[lane_offsets]
        low = self._words[lane_offsets + 1]
        self._above_low = high.astype(np.uint64) << _WORD_BITS | low
        self._range = np.full(len(counts), _FULL_RANGE, np.uint64)
        self._next = lane_offsets + 2

    def targets(self) -> np.ndarray:
        """Return, for each lane, a value within the interval of its next symbol."""
        return (self._above_low // (self._range >> TOTAL_BITS)).astype(np.int32)

    def advance(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Consume one symbol per lane, given the intervals that contain the current targets."""
        scale = self._range >> TOTAL_BITS
        self._above_low -= scale * starts.astype(np.uint64)
        self._range = scale * sizes.astype(np.uint64)
        lanes = np.flatnonzero(self._range < _WORD_MODULUS)
        positions = self._next[lanes]
        self._above_low[lanes] = (
            self._above_low[lanes] << _WORD_BITS | self._words[positions]
        )
        self._next[lanes] = positions + 1
        self._range[lanes] <<= _WORD_BITS
