"""Helpers for splitting Arrow batches into blocks and viewing their text and list columns as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 14
# Number of elements that stay in the CPU cache between successive passes.
_CACHE_CHUNK_SIZE = 1 << 15


def chunk_slices(n_rows: int, size: int) -> list[slice]:
    """Split ``n_rows`` rows into consecutive slices of ``size`` rows."""
    return [slice(start, start + size) for start in range(0, n_rows, size)]


def slices_by_size(
    sizes: np.ndarray, max_size: int, most_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of rows whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks bounded by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            # Arrow's allocator would otherwise retain each block's peak memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's zero-based dense rank, and the sorted distinct values. Values must be non-negative."""
    shift = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + shift > 63:
        return np.unique(values, return_inverse=True)[::-1]
    # Packing each index into the value's low bits and sorting directly is several times faster than an argsort.
    keys = values << shift | np.arange(len(values))
    keys.sort()
    sorted_values = keys >> shift
    is_run_start = np.ones(len(values), bool)
    ranks = np.empty(len(values), np.int64)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    keys &= (1 << shift) - 1
    ranks[keys] = np.cumsum(is_run_start) - 1
    return ranks, sorted_values.compress(is_run_start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    hashes = values.astype(np.uint64, order="C")
    for chunk in (
        hashes.reshape(-1)[chunk_slice]
        for chunk_slice in chunk_slices(hashes.size, _CACHE_CHUNK_SIZE)
    ):
        chunk += np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> np.uint64(shift)
            chunk *= np.uint64(multiplier)
        chunk ^= chunk >> np.uint64(31)
    return hashes
