"""Distributed count tables, and their join to blocks of texts.

Each row holds many packed ``kernels.records`` from one logical partition (``part``), and a task unpacks one partition
at a time. The distinct keys of each text block are shuffled to their partitions, and a second shuffle joins the lookup
results back to the block. Each stage materializes its result and frees its shuffle files, so only one stage's shuffle
data is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm.frames import get_shuffle_partitions
from tabknn.llm.kernels import records
from tabknn.runtime import materialize

Batches = Iterable[pa.RecordBatch]
# Records and the partition id of each record.
PartitionedRecords = tuple[np.ndarray, np.ndarray]
# Maps an array of keys to one 64-bit integer per key.
LookupFn = Callable[[np.ndarray], np.ndarray]

_SCHEMA = "part bigint, block bigint, data binary"
_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "block": pa.int64(), "data": pa.binary()}
)
# Target chunk sizes: packed bytes per output batch, and records unpacked at a time.
_CHUNK_BYTES, _CHUNK_RECORDS = 4 << 20, 1_250_000
_UNSUMMED_RECORDS = 2_000_000


class _ShuffleRow(NamedTuple):
    """A packed shuffle row. Counts have a null ``block``; a negative ``part`` marks block data, not keys or results."""

    part: int
    block: int | None
    data: bytes


def deal(
    rows: DataFrame, count: Callable[[Batches], Iterable[PartitionedRecords]]
) -> DataFrame:
    """Apply ``count`` to each Spark partition and pack the resulting records into shuffle rows."""
    return _map_to_shuffle_rows(
        rows,
        lambda batches: (
            row for counts in count(batches) for row in _partition_to_rows(counts)
        ),
    )


def aggregate_counts(
    counted: DataFrame, finalize: Callable[[int, np.ndarray], PartitionedRecords]
) -> DataFrame:
    """Sum the counts in each partition, apply ``finalize(part, totals)`` and materialize the resulting table."""

    def sum_partitions(batches: Batches) -> Iterator[_ShuffleRow]:
        for part, rows in groupby(_batches_to_rows(batches), attrgetter("part")):
            buffered = [_empty_counts()]
            for chunk in _chunk_rows(rows):
                buffered += (records.unpack(row.data) for row in chunk)
                # Aggregate only once the buffer has doubled, so the amortized cost stays linear in the partition size.
                if sum(counts.shape[1] for counts in buffered) > max(
                    2 * buffered[0].shape[1], _UNSUMMED_RECORDS
                ):
                    buffered = [records.summed(np.hstack(buffered))]
            yield from _partition_to_rows(
                finalize(
                    part,
                    (
                        records.summed(np.hstack(buffered))
                        if len(buffered) > 1
                        else buffered[0]
                    ),
                )
            )

    return materialize(
        _map_to_shuffle_rows(_grouped(counted, "part"), sum_partitions),
        frees_shuffles=True,
    )


def read_records(batches: Batches) -> Iterator[np.ndarray]:
    """Unpack the records in each row of a count table."""
    return (records.unpack(row.data) for row in _batches_to_rows(batches))


def build_blocks(
    rows: DataFrame, split_blocks: Callable[[Batches], Iterable[bytes]]
) -> DataFrame:
    """Split each Spark partition into blocks with unique non-negative ids. Materialize the result before any lookup."""
    blocks = _map_to_shuffle_rows(
        rows,
        lambda batches: (_ShuffleRow(-1, None, data) for data in split_blocks(batches)),
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def lookup_block_keys(
    blocks: DataFrame,
    table: DataFrame,
    extract_keys: Callable[[bytes], PartitionedRecords],
    build_lookup: Callable[[np.ndarray], LookupFn],
) -> DataFrame:
    """Look up each block's keys in a count table and materialize the results.

    Args:
        extract_keys: returns the keys to look up for a block.
        build_lookup: builds the ``LookupFn`` for a partition from its records.
    """

    def emit_requests(batches: Batches) -> Iterator[_ShuffleRow]:
        for row in _batches_to_rows(batches):
            yield from _partition_to_rows(extract_keys(row.data), row.block)

    def resolve_requests(batches: Batches) -> Iterator[_ShuffleRow]:
        for _, rows in groupby(_batches_to_rows(batches), attrgetter("part")):
            yield from _resolve_lookups(rows, build_lookup)

    counts_and_requests = _grouped(
        table.union(_map_to_shuffle_rows(blocks, emit_requests)), "part", "block"
    )
    return materialize(
        _map_to_shuffle_rows(counts_and_requests, resolve_requests), frees_shuffles=True
    )


def join_lookup_results(
    blocks: DataFrame,
    lookup_results: Sequence[DataFrame],
    block_filter: Column,
    finalize: Callable[[bytes, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join the selected blocks to their lookup results, apply ``finalize`` and materialize the output with ``schema``.

    Args:
        lookup_results: outputs of ``lookup_block_keys``. ``finalize`` receives a block and its values from each
            lookup, in ``argsort_by_partition`` order.
        block_filter: a predicate on the ``block`` id column.
    """
    n_lookups = len(lookup_results)

    def finalize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, (block, *rows) in groupby(
            _batches_to_rows(batches), attrgetter("block")
        ):
            values = [[np.zeros(0, np.int64)] for _ in range(n_lookups)]
            for row in rows:
                values[row.part % n_lookups].append(records.unpack(row.data)[0])
            values = [np.concatenate(chunks) for chunks in values]
            yield finalize(block.data, values)

    tagged_results = (
        rows.withColumn("part", F.col("part") * n_lookups + i)
        for i, rows in enumerate(lookup_results)
    )
    combined = _grouped(
        reduce(DataFrame.union, tagged_results, blocks).filter(block_filter),
        "block",
        "part",
    )
    return materialize(
        combined.mapInArrow(finalize_blocks, schema), frees_shuffles=True
    )


def _resolve_lookups(
    rows: Iterable[_ShuffleRow], build_lookup: Callable[[np.ndarray], LookupFn]
) -> Iterator[_ShuffleRow]:
    """Resolve the lookup requests in one partition. Count rows must precede request rows."""
    totals, lookup = _empty_counts(), None
    for chunk in _chunk_rows(rows):
        if count_rows := [row for row in chunk if row.block is None]:
            totals = _added(totals, count_rows)
        if requests := chunk[len(count_rows) :]:
            lookup = lookup or build_lookup(totals)
            keys = [records.unpack(row.data) for row in requests]
            results = np.split(
                lookup(np.hstack(keys)),
                np.cumsum([row_keys.shape[1] for row_keys in keys]),
            )
            yield from (
                row._replace(data=records.pack(values[None]))
                for row, values in zip(requests, results)
            )


def _empty_counts() -> np.ndarray:
    return np.zeros((3, 0), np.int64)


def _added(totals: np.ndarray, rows: list[_ShuffleRow]) -> np.ndarray:
    return records.summed(
        np.hstack([totals, *(records.unpack(row.data) for row in rows)])
    )


def _map_to_shuffle_rows(
    rows: DataFrame, map_fn: Callable[[Batches], Iterable[_ShuffleRow]]
) -> DataFrame:
    return rows.mapInArrow(lambda batches: _rows_to_batches(map_fn(batches)), _SCHEMA)


def _grouped(rows: DataFrame, key: str, *order: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key, *order)


def _partition_to_rows(
    partitioned: PartitionedRecords, block: int | None = None
) -> Iterator[_ShuffleRow]:
    return (
        _ShuffleRow(part, block, data)
        for part, data in records.pack_by_partition(*partitioned)
    )


def _batches_to_rows(batches: Batches) -> Iterator[_ShuffleRow]:
    for batch in batches:
        yield from map(
            _ShuffleRow, *(batch[name].to_pylist() for name in _ShuffleRow._fields)
        )


def _rows_to_batches(rows: Iterable[_ShuffleRow]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_rows(rows, len, _CHUNK_BYTES):
        yield pa.record_batch(list(map(list, zip(*chunk))), _ARROW_SCHEMA)


def _chunk_rows(
    rows: Iterable[_ShuffleRow],
    size_of: Callable[[bytes], int] = records.n_packed,
    target_size: int = _CHUNK_RECORDS,
) -> Iterator[list[_ShuffleRow]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += size_of(row.data)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
