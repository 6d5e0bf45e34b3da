"""Vectorized helpers that process a task's text batches as flat arrays, not Python objects."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time, since intermediate arrays are many times larger.
SLICE_BYTES = 1 << 18


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total under ``limit``, excluding their last element."""
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // limit))
    ]


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].fill_null(""), *columns[1:])
        chunks = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` as binary, which Spark transfers much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_window_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Read the ``width`` bytes starting at each position of ``data`` as a little-endian integer."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
