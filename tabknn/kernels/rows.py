"""The encoded row format that Spark passes to the other kernels."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Columns of an encoded row: its cell, its features, and a hash per category followed by one that distinguishes duplicates.
CELL = "_cell"
NUMBERS = "_numbers"
CATEGORIES = "_categories"
HASHES = "_hashes"
# Optional columns: a point's tile within its cell, the group of a point or query, and a query's row ID.
TILE, GROUP, ROW = "_tile", "_group", "_row"
# A small per-cell table, serialized as a single binary value.
PACKED = "_packed"

# Takes a cell's deserialized table (None if it has none) and the rows routed to that cell.
CellProcessor = Callable[
    [pa.RecordBatch | None, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]
# Maps a task's input batches to output batches.
BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class DistanceFormula:
    """``numeric_share * norm(numbers) + (weights of the mismatched categories) / n_features``.

    Numeric features at the indices in ``narrow`` are subtracted in float32. The cosine norm normalizes rows to unit
    length, where it equals half the squared Euclidean distance.
    """

    norm: str
    narrow: Sequence[int] = ()
    mismatch_weights: Sequence[float] = ()
    numeric_share: float = 1.0
    n_features: int = 1

    def numbers(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the scaled numeric features as a float64 matrix with one row per encoded row."""
        return self.scaled(as_matrix(rows[NUMBERS]))

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """Cast numeric features to float64 and, for the cosine norm, normalize them along the last axis."""
        features = features.astype(np.float64, copy=False)
        if self.norm != "cosine":
            return features
        # cumsum guarantees left-to-right summation order, which sum does not.
        l2_norm = np.sqrt(np.cumsum(features * features, axis=-1)[..., -1:])
        return np.divide(
            features, l2_norm, out=np.zeros_like(features), where=l2_norm > 0
        )

    def term(self, difference: np.ndarray) -> np.ndarray:
        """Return the contribution of one feature's difference to the norm's sum."""
        return (
            np.abs(difference) if self.norm == "manhattan" else difference * difference
        )

    def from_sum(self, total: np.ndarray) -> np.ndarray:
        """Convert a sum of terms to the numeric component of the distance."""
        if self.norm == "euclidean":
            return np.sqrt(total) * self.numeric_share
        return total * (
            self.numeric_share / 2 if self.norm == "cosine" else self.numeric_share
        )

    def to_sum(self, distance: np.ndarray) -> np.ndarray:
        """Return the sum of terms at which the numeric component alone equals ``distance``."""
        unweighted = distance / (self.numeric_share or 1)
        return {
            "euclidean": unweighted * unweighted,
            "manhattan": unweighted,
            "cosine": 2 * unweighted,
        }[self.norm]


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a small table to one compressed binary value, so that Spark can move it as a single row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def by_cell(
    batches: Iterable[pa.RecordBatch],
    work: CellProcessor,
    shared: Mapping[str, bytes] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to rows sorted by cell, keeping one cell's table and one batch in memory at a time.

    The serialized tables are either ``shared`` by all tasks or arrive as separate rows ahead of their cell's rows. With
    shared tables the input may also be unsorted, in which case each batch is sorted individually.
    """
    if shared is not None:
        batches = (
            batch.sort_by(CELL) if len(pc.unique(batch[CELL])) > 1 else batch
            for batch in batches
        )
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch[CELL]).run_ends.to_pylist()]
        )
    )
    for cell, chunks in groupby(runs, key=lambda run: run[CELL][0].as_py()):
        if shared is None:
            first = next(chunks)
            serialized = first[PACKED][0].as_buffer()
            chunks = (
                chunk[len(chunk) - chunk[PACKED].null_count :].drop_columns(PACKED)
                for chunk in chain([first], chunks)
            )
        else:
            serialized = shared.get(cell)
        with np.errstate(over="ignore"):
            yield from work(
                serialized and deserialize_table(serialized), filter(len, chunks)
            )
        pa.default_memory_pool().release_unused()
    first = serialized = chunks = None
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak memory."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the C heap, and glibc only releases fragmented free space on request.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def deserialize_table(serialized: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
