"""Records of 64-bit integers, stored as an array with one row per field: two key fields and an optional count."""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tabknn.llm.kernels.arrays import run_starts, mix64

# Byte widths for small values. The maximum value of a width is an escape code: the real value follows in a wider one.
_NARROW_BYTE_WIDTHS = (1, 3)
# The minimum number of byte-plane bytes worth compressing as a separate frame.
_FRAME_BYTES = 2048


def hash_keys(records: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each record's key."""
    return mix64(mix64(records[0]) + records[1].astype(np.uint64))


def distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by key, returning one record per key and each input record's index in that result."""
    codes, unique_hashes = pd.factorize(hash_keys(records))
    indices = np.empty(len(unique_hashes), np.int64)
    indices[codes] = np.arange(len(codes))
    return records.take(indices, axis=1), codes


def summed(records: np.ndarray) -> np.ndarray:
    """Sum the counts by key. The output order depends only on the keys."""
    order, hashes = _sort_hashes(hash_keys(records))
    starts = run_starts(hashes)
    running_totals = np.cumsum(records[2].take(order)).take(
        np.append(starts, len(hashes))[1:] - 1
    )
    return np.vstack(
        [
            records[:2].take(order.take(starts), axis=1),
            np.diff(running_totals, prepend=0),
        ]
    )


def argsort_records(records: np.ndarray) -> np.ndarray:
    """Return the indices that sort records by key, the order in which they compress best."""
    first_field, *other_fields = records.view(np.uint64)
    order = np.argsort(other_fields[0]) if other_fields else np.arange(len(first_field))
    return order.take(_sort_hashes(first_field.take(order))[0])


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned hashes, returning the sort indices and the sorted hashes."""
    # A direct sort with indices in place of the low bits is fast, and leaves almost no work for the argsort.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & index_mask).view(np.int64)
    hashes = hashes.take(order)
    fixup_order = (
        np.argsort(hashes, kind="stable")
        if (hashes[1:] < hashes[:-1]).any()
        else slice(None)
    )
    return order[fixup_order], hashes[fixup_order]


def argsort_by_partition(partition_ids: np.ndarray) -> np.ndarray:
    """Return the order in which ``pack_by_partition`` emits the records."""
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def pack_by_partition(
    records: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield the ID and packed records of each non-empty partition."""
    order = argsort_by_partition(partition_ids)
    for indices in np.split(order, run_starts(partition_ids[order]))[1:]:
        yield int(partition_ids[indices[0]]), pack(records.take(indices, axis=1))


def pack(records: np.ndarray) -> bytes:
    """Serialize and compress records, preserving their order. Keys are delta-encoded, so sorted input packs best."""
    fields = list(np.ascontiguousarray(records, np.int64))
    planes = []
    if len(fields) > 1:
        first, second = fields[:2]
        starts = run_starts(first)
        is_start = np.zeros(len(first), bool)
        fields[:2] = np.diff(first[starts], prepend=0), np.diff(second, prepend=0)
        is_start[starts], fields[1][starts] = True, second[starts]
        planes.append(np.packbits(is_start))
    planes += [
        plane for field in fields for plane in _byte_planes(field.view(np.uint64))
    ]
    body = np.concatenate(planes)
    frame_starts = [0]
    end = 0
    for plane in planes[:-1]:
        end += len(plane)
        if end - frame_starts[-1] >= _FRAME_BYTES:
            frame_starts.append(end)
    codec = pa.Codec("zstd")
    frames = (
        codec.compress(body[start:stop], asbytes=True)
        for start, stop in pairwise([*frame_starts, len(body)])
    )
    return b"".join(
        [np.array([*records.shape, len(body)], np.int64).tobytes(), *frames]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize records written by ``pack``."""
    header = np.frombuffer(packed, np.int64, 3)
    n_fields, n_records, n_bytes = header.tolist()
    body = BytesIO(
        pa.decompress(packed[header.nbytes :], n_bytes, "zstd", asbytes=True)
    )
    if n_fields == 1:
        return _numbers(body, n_records)[None]
    is_start = np.unpackbits(
        np.frombuffer(body.read((n_records + 7) // 8), np.uint8), count=n_records
    ).view(bool)
    starts = np.flatnonzero(is_start)
    first = np.cumsum(_numbers(body, len(starts)))
    second, *other_fields = (_numbers(body, n_records) for _ in range(n_fields - 1))
    if len(starts) < n_records:
        run_ids = np.cumsum(is_start.astype(np.int64)) - 1
        running_totals = np.cumsum(second)
        first = first.take(run_ids)
        second = running_totals - (running_totals - second).take(starts).take(run_ids)
    return np.stack([first, second, *other_fields])


def n_packed(packed: bytes) -> int:
    """Return the record count from the header, without decompressing."""
    return int(np.frombuffer(packed, np.int64, 2)[1])


def _byte_planes(values: np.ndarray) -> Iterator[np.ndarray]:
    """Split unsigned integers into byte planes, width by width. High bytes are similar, so planes compress well."""

    def split_planes(
        column: np.ndarray, width: int, has_overflow: bool
    ) -> list[np.ndarray]:
        return [
            np.array([width, has_overflow], np.uint8),
            *column.view(np.uint8).reshape(-1, 8).T[:width],
        ]

    max_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    for width in (width for width in _NARROW_BYTE_WIDTHS if width < max_width):
        escape_code = np.uint64(256**width - 1)
        is_overflow = values >= escape_code
        if np.count_nonzero(is_overflow) < 0.9 * len(values):
            yield from split_planes(np.minimum(values, escape_code), width, True)
            values = values.compress(is_overflow)
    yield from split_planes(values, max_width, False)


def _numbers(stream: BytesIO, n: int) -> np.ndarray:
    """Decode the next ``n`` integers from a stream of byte planes."""
    width, has_overflow = stream.read(2)
    values = np.frombuffer(stream.read(n), np.uint8).astype(np.int64)
    for byte_idx in range(1, width):
        values.view(np.uint8)[byte_idx::8] = np.frombuffer(stream.read(n), np.uint8)
    if has_overflow:
        overflow_idx = np.flatnonzero(values == 256**width - 1)
        values[overflow_idx] = _numbers(stream, len(overflow_idx))
    return values
