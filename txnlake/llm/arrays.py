"""Vectorised array utilities for processing batches of text within a single task.

A ragged array is stored as flat values plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent row index for each of the given flat positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals into sorted, disjoint intervals."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.r_[True, has_gap]], max_stops[np.r_[has_gap, True]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window in ``log2(window_size)`` passes."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _FIRST_MULTIPLIER
        combined ^= combined >> 29
        combined += right
        combined *= _SECOND_MULTIPLIER
        return combined

    return _rolling_reduce(values.astype(np.uint64, copy=False), window_size, combine)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _rolling_reduce(values, window_size, np.minimum)


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` of a small graph with their connected component's lowest ID."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix, one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row."""
    buffers = [
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
