"""Varint (unsigned LEB128) encoding of non-negative integer lists as binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from metricrank.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each row of values as one binary value. Values below 128 take one byte."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.ones((len(values), max_bytes), bool)
    lengths = np.ones(len(values), np.uint8)
    for byte_idx in range(max_bytes):
        has_more = values >= _CONTINUATION_BIT
        encoded[:, byte_idx] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        is_used[:, byte_idx + 1 : byte_idx + 2] = has_more[:, None]
        lengths += has_more
        values = values >> 7
    return to_binary_array(
        encoded.ravel()[is_used.ravel()], lengths_to_offsets(lengths)[offsets]
    )


def unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint-encoded column into flat values and row offsets."""
    data, byte_offsets = flatten_bytes(column)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for byte_idx in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > byte_idx)
        values[pending] = (
            values[pending] << 7
            | data[ends[pending] - byte_idx] & _CONTINUATION_BIT - 1
        )
    return values, np.searchsorted(ends, byte_offsets)


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode rows of ascending values, then varint-encode them with ``pack``."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    return pack(deltas, offsets)


def unpack_sorted(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted``. The result is exact even if prefix sums overflow."""
    deltas, offsets = unpack(column)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
