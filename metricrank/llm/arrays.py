"""NumPy helpers for ragged arrays, stored as a flat array of values plus row start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those that differ from the previous one in any key."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column that has no nulls."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(array).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    start = np.frombuffer(array.buffers()[1], np.int64)[array.offset]
    return (
        np.frombuffer(array.buffers()[2], np.uint8)[start : start + offsets[-1]],
        offsets,
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each row holds the raw bytes of its values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about 1 MiB of ``column`` each, to bound memory use."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        boundaries = [*np.flatnonzero(is_run_start(starts // _SLICE_BYTES)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple]:
    """Yield rows as tuples, converting one slice at a time. Slices are sized by ``column``."""
    for batch in slice_batches(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns))
