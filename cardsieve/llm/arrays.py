"""NumPy and Arrow helpers for the work that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays are tens of times as large as their input, so batches are taken in small slices.
SLICE_SIZE = 1 << 18
SLICE_ROWS = 1 << 12

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit values in which every bit moves all."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element starts a run of equal keys."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def find_sorted(
    haystack: np.ndarray, needles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: where each needle belongs in the sorted haystack, and whether it is there."""
    places = np.searchsorted(haystack, needles)
    if not len(haystack):
        return places, np.zeros(len(needles), bool)
    return places, haystack.take(places, mode="clip") == needles


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a column of lists end to end."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def value_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of elements of each list, or of bytes of each string."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as a column of their raw bytes."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Columns of equal length as one column of structs."""
    return pa.record_batch(fields).to_struct_array()


def iter_slices(
    sizes: np.ndarray, limit: int = SLICE_SIZE, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Cut rows into slices whose sizes sum to ``limit`` at most; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_slices(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``function`` to a column of non-null strings or lists, a slice at a time."""

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[rows]) for rows in iter_slices(value_lengths(batch))]
        )

    return apply(values)
