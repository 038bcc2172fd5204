"""Serialization of each cell's rows into compressed bundles, which Spark shuffles and sorts as single rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabknn.kernels.rows import (
    CATEGORIES,
    CELL,
    HASHES,
    NUMBERS,
    ROW,
    CellProcessor,
    as_matrix,
    serialize_table,
    deserialize_table,
)
from tabknn.kernels.tiles import REDUCERS, factorize_tags, run_starts

BUNDLE, N_BUNDLED = "_bundle", "_n_bundled"
BUNDLE_COLUMNS = f"{BUNDLE} binary, {N_BUNDLED} bigint"
BUNDLE_SCHEMA = f"{CELL} string, {BUNDLE_COLUMNS}"
RANGE_SCHEMA = f"{CELL} string, {ROW} bigint, {BUNDLE_COLUMNS}"

# Uncompressed bytes that a task buffers when packing and unpacking bundles, respectively.
_DEALT_BYTES, _OPENED_BYTES = 12 << 20, 2 << 20


def bundled(
    batches: Iterable[pa.RecordBatch],
    most_rows: int,
    totals: Mapping[str, str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``CELL`` and ``BUNDLE_COLUMNS`` for bundles of up to ``most_rows`` rows from the same cell.

    If ``totals`` is given, each block is first pre-aggregated with ``merge_duplicate_points``.
    """
    for block in coalesce_batches(batches, _DEALT_BYTES):
        block = merge_duplicate_points(block, totals)
        yield _bundles(block, block.select([CELL]), most_rows)


def bundled_columns(
    batches: Iterable[pa.RecordBatch], columns: list[str], most_rows: int
) -> Iterator[pa.RecordBatch]:
    """Select ``columns`` from each batch and pack the result with ``bundled``."""
    return bundled((batch.select(columns) for batch in batches), most_rows)


def bundled_by_range(
    batches: Iterable[pa.RecordBatch], range_rows: int
) -> Iterator[pa.RecordBatch]:
    """Bundle rows by cell and ``ROW`` range into ``RANGE_SCHEMA`` batches. A bundle's ``ROW`` is its range index."""
    for block in coalesce_batches(batches, _DEALT_BYTES):
        keys = pa.record_batch(
            {CELL: block[CELL], ROW: block[ROW].to_numpy() // range_rows}
        )
        yield _bundles(block.drop_columns(CELL), keys, len(block))


def _bundles(
    block: pa.RecordBatch, keys: pa.RecordBatch, most_rows: int
) -> pa.RecordBatch:
    """Group rows by key into bundles of up to ``most_rows`` rows, and return the keys and ``BUNDLE_COLUMNS``."""
    group_ids = factorize_tags(keys.columns)
    order = np.argsort(group_ids, kind="stable")
    table = pa.table(block)
    starts = [
        start
        for run in pairwise([*run_starts(group_ids[order]), len(order)])
        for start in range(*run, most_rows)
    ]
    chunks = np.split(order, starts[1:])
    bundles = keys.take(order[starts]).append_column(
        BUNDLE, pa.array([serialize_table(table.take(idx)) for idx in chunks])
    )
    return bundles.append_column(N_BUNDLED, pa.array(map(len, chunks), pa.int64()))


def unpack_bundles(bundles: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """Deserialize each bundle into a record batch."""
    return (deserialize_table(bundle.as_buffer()) for bundle in bundles)


def on_bundles(
    work: CellProcessor, cell: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Unpack a cell's bundles and run ``work`` on their rows."""
    return work(
        cell,
        coalesce_batches(
            (rows for batch in batches for rows in unpack_bundles(batch[BUNDLE])),
            _OPENED_BYTES,
        ),
    )


def merge_duplicate_points(
    points: pa.RecordBatch, totals: Mapping[str, str] | None
) -> pa.RecordBatch:
    """Merge points that differ only in the ``totals`` columns, aggregating those columns.

    ``totals`` maps column names to reducer names. If it is empty or None, the points are returned unchanged.
    """
    if not totals:
        return points
    _, hash_ids, counts = np.unique(
        as_matrix(points[HASHES])[:, -1], return_inverse=True, return_counts=True
    )
    has_duplicate_hash = counts[hash_ids] > 1
    if not has_duplicate_hash.any():
        return points

    candidates = points.filter(has_duplicate_hash)
    category_codes = factorize_tags([candidates[CATEGORIES].flatten()]).reshape(
        len(candidates), -1
    )
    other_columns = candidates.drop_columns(
        [NUMBERS, CATEGORIES, HASHES, *totals]
    ).columns
    keys = [
        *as_matrix(candidates[NUMBERS]).T,
        *category_codes.T,
        *(factorize_tags([column]) for column in other_columns),
    ]
    keys.append(hash_ids[has_duplicate_hash])
    order = np.lexsort(keys)
    starts = run_starts(*(key[order] for key in keys))
    deduped = candidates.take(order[starts])
    for name, reducer in totals.items():
        aggregated = pa.array(
            REDUCERS[reducer].reduceat(candidates[name].to_numpy()[order], starts)
        )
        deduped = deduped.set_column(
            points.schema.get_field_index(name), points.schema.field(name), aggregated
        )
    return pa.concat_batches([points.filter(~has_duplicate_hash), deduped])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
