"""Exact integer inner products using lookup tables (the Method of Four Russians).

Candidates are stored as *bit planes*: plane ``p`` holds bit ``p`` of every component in two's
complement, packed eight dimensions per byte. For each group of eight dimensions, an anchor has a
lookup table with the sums of all 256 subsets of its components. Each plane byte indexes into a
table, and the inner product is the sum of those lookups, each shifted by its plane's bit position.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from metricrank.llm.arrays import to_binary_array, flatten_bytes

_GROUP_SIZE = 8
_SUMS_IN_CACHE = 2**16


def pack_planes(vectors: np.ndarray) -> pa.Array:
    """Pack vectors into a binary column of bit planes, least significant plane first.

    Every row gets as many planes as the widest value in ``vectors`` requires.
    """
    n_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    padded = _pad_vectors(vectors)
    planes = [
        np.packbits(padded >> bit & 1, axis=1, bitorder="little")
        for bit in range(n_planes)
    ]
    packed = np.hstack(planes)
    return to_binary_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def read_planes(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Read packed rows into a ``(plane, group, row)`` byte array, sign-extending shorter rows."""
    data, offsets = flatten_bytes(column)
    groups = np.arange(_n_groups(dims))[:, None]
    n_planes = np.diff(offsets) // len(groups)
    plane_indices = (np.minimum(plane, n_planes - 1) for plane in range(n_planes.max()))
    return np.array(
        [data[offsets[:-1] + index * len(groups) + groups] for index in plane_indices]
    )


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """Decode bit planes into integer vectors, zero-padded to a multiple of the group size."""
    sign_plane, *lower_planes = np.unpackbits(planes[::-1], axis=1, bitorder="little")
    vectors = -sign_plane.astype(np.int64)
    for bits in lower_planes:
        vectors = 2 * vectors + bits
    return vectors.T


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Build ``(group, byte, anchor)`` tables summing the components each byte's bits select."""
    components = _pad_vectors(anchors).T.reshape(-1, _GROUP_SIZE, len(anchors))
    tables = np.zeros((len(components), 2**_GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(_GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = (
            tables[:, : 2**bit] + components[:, bit, None]
        )
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return the ``(anchor, candidate)`` matrix of inner products, which must fit in 64 bits."""
    fits_int32 = int(np.abs(anchors).sum(axis=1).max()) << len(planes) < 2**31
    tables = build_subset_sum_tables(
        anchors.astype(np.int32 if fits_int32 else np.int64)
    )
    scores = np.empty((len(anchors), planes.shape[2]), tables.dtype)
    chunk_size = max(1, _SUMS_IN_CACHE // len(anchors))
    for start in range(0, planes.shape[2], chunk_size):
        sign_plane, *lower_planes = planes[::-1, :, start : start + chunk_size]
        total = -sum(
            table.take(index, axis=0) for table, index in zip(tables, sign_plane)
        )
        for plane in lower_planes:
            total <<= 1
            for table, index in zip(tables, plane):
                total += table.take(index, axis=0)
        scores[:, start : start + chunk_size] = total.T
    return scores


def _n_groups(dims: int) -> int:
    return max(1, math.ceil(dims / _GROUP_SIZE))


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    dims = vectors.shape[1]
    return np.pad(vectors, ((0, 0), (0, _GROUP_SIZE * _n_groups(dims) - dims)))
