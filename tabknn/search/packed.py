"""Join rows to their cell's small packed table without duplicating that table for every row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabknn.kernels.bundles import (
    BUNDLE,
    BUNDLE_SCHEMA,
    N_BUNDLED,
    bundled,
    coalesce_batches,
    on_bundles,
)
from tabknn.kernels.rows import (
    CELL,
    HASHES,
    PACKED,
    ROW,
    CellProcessor,
    BatchTransform,
    by_cell,
)
from tabknn.operators.joins import (
    SALT_COLUMN,
    LookupTable,
    salt_uniformly,
    salt_hot_keys,
)
from tabknn.runtime import Limits, SizedFrame, materialize, materialize_with_size

_ROWS_PER_TASK = 50_000
_MAX_TASKS_PER_CORE = 64
# Shuffling and deserializing a cell's table costs about as much as processing this many rows.
_ROWS_PER_PACKED_TABLE = 100
# Replicating all packed tables is considered cheap while the extra bytes fit this multiple of the broadcast limit.
_MAX_CHEAP_REPLICAS = 4
# Bundles are hash-distributed across a cell's replicas, which is balanced enough if each replica gets this many.
_BUNDLES_PER_REPLICA = 16
# Bytes of rows that a Python worker sorts by cell locally, and the most cells for which the runs stay long enough.
_SORTED_BYTES, _FEW_CELLS = 4 << 20, 512


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks for a search step, rounded up to full waves across the cores.

    A search takes far more time per byte than Spark assumes when it coalesces partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(
        cores * _MAX_TASKS_PER_CORE, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(cores * max(1, math.ceil(n_rows / _ROWS_PER_TASK / cores)), max_tasks)


class PackedCells:
    """A table with one row per ``CELL``, whose ``PACKED`` column holds a serialized table of bounded size.

    It is co-partitioned with the input rows. A hot cell is replicated across several tasks, each of which takes at
    least ``rows_per_copy`` rows, so that replicating a large cell does not cost more than shuffling the rows.
    """

    def __init__(self, table: DataFrame | SizedFrame, rows_per_copy: int = 0) -> None:
        self.table, self.n_cells, self.n_bytes = materialize_with_size(table)
        self._spark, self._limits = self.table.sparkSession, Limits.of(
            self.table.sparkSession
        )
        self._rows_per_copy = max(rows_per_copy, self._limits.tile_queries)
        self._shared = None

    @classmethod
    def shared_if_small(cls, table: DataFrame, max_bytes: int) -> PackedCells:
        """Create cells that are broadcast if they fit within the broadcast limit.

        ``max_bytes`` is an upper bound on the table's size. If it is within the limit, materialization is skipped.
        """
        broadcast_limit = Limits.of(table.sparkSession).broadcast_bytes
        if max_bytes > broadcast_limit:
            table, _, max_bytes = materialized = materialize_with_size(table)
            if max_bytes > broadcast_limit:
                return cls(materialized)
        tables_by_cell = dict(table.select(CELL, PACKED).collect())
        cells = cls(SizedFrame(table, len(tables_by_cell), max_bytes))
        cells._shared = table.sparkSession.sparkContext.broadcast(tables_by_cell)
        return cells

    @property
    def bundle_rows(self) -> int:
        """The maximum number of rows per bundle shuffled to a cell."""
        return math.ceil(self._rows_per_copy / _BUNDLES_PER_REPLICA)

    def apply(
        self,
        work: CellProcessor,
        df: DataFrame,
        max_rows_per_cell: int,
        schema: StructType | str | None = None,
        postprocess: BatchTransform = iter,
    ) -> DataFrame:
        """Run ``work`` on each cell's table and rows, then apply ``postprocess`` to each task's output batches.

        ``schema`` is the output schema and defaults to that of ``df``.
        """
        schema = schema or df.schema
        broadcast = self._shared
        if broadcast is None:
            copartitioned = self._together(df, max_rows_per_cell)
            work = (
                partial(on_bundles, work) if BUNDLE in copartitioned.columns else work
            )
            return copartitioned.mapInArrow(
                lambda batches: postprocess(by_cell(batches, work)), schema
            )
        sorted_df = df.sortWithinPartitions(CELL) if self.n_cells > 1 else df
        return sorted_df.mapInArrow(
            lambda batches: postprocess(by_cell(batches, work, broadcast.value)), schema
        )

    def as_step(
        self, work: CellProcessor, postprocess: BatchTransform
    ) -> BatchTransform | None:
        """Return the per-task logic of ``apply`` as a batch transform, or None if it needs a Spark shuffle or sort."""
        broadcast = self._shared
        if broadcast is None or self.n_cells > _FEW_CELLS:
            return None
        return lambda batches: postprocess(
            by_cell(coalesce_batches(batches, _SORTED_BYTES), work, broadcast.value)
        )

    def apply_by_range(
        self,
        work: CellProcessor,
        bundles: DataFrame,
        source: SizedFrame,
        schema: StructType,
    ) -> DataFrame:
        """Run ``work`` on each cell's table and still-serialized bundles, in range order and without splitting a range.

        Per-cell row counts come from ``source``, the materialized rows that the ranges refer to, so the bundles do not
        need to be materialized.
        """
        copartitioned = self._shuffled(
            bundles, source.n_rows, source.n_rows, ROW, counted=source.frame
        )
        return copartitioned.mapInArrow(partial(by_cell, work=work), schema)

    def must_count(self, max_rows_per_cell: int) -> bool:
        """Return whether counting rows per cell is cheaper than replicating every cell for ``max_rows_per_cell``."""
        return (
            self._n_salts(max_rows_per_cell) - 1
        ) * self.n_bytes > _MAX_CHEAP_REPLICAS * self._limits.broadcast_bytes

    def _n_salts(self, n_rows: int) -> int:
        return max(1, math.ceil(n_rows / self._rows_per_copy))

    def _together(self, df: DataFrame, max_rows_per_cell: int) -> DataFrame:
        """Co-partition rows and packed tables, first materializing the rows as bundles if they must be counted."""
        if self.must_count(max_rows_per_cell):
            bundles = materialize(df if BUNDLE in df.columns else self._bundled(df))
            (n_rows,) = bundles.selectExpr(f"coalesce(sum({N_BUNDLED}), 0)").first()
            return self._shuffled(
                bundles,
                n_rows,
                max_rows_per_cell,
                BUNDLE,
                counted=bundles,
                weight=N_BUNDLED,
            )
        n_rows = max_rows_per_cell
        if max_rows_per_cell < self.n_cells:
            df, n_rows, _ = materialize_with_size(df)
        return self._shuffled(df, n_rows, max_rows_per_cell, HASHES, counted=df)

    def _shuffled(
        self,
        df: DataFrame,
        n_rows: int,
        max_rows_per_cell: int,
        salt_by: str,
        counted: DataFrame,
        weight: str = "1",
    ) -> DataFrame:
        """Salt, shuffle and sort rows and packed tables so that each task reads a cell's table before its rows."""
        packed = self.table.select(CELL, PACKED)
        if max_rows_per_cell < self.n_cells:
            packed = LookupTable(counted.select(CELL).distinct(), [CELL]).join(
                packed, "left_semi"
            )

        n_tasks = estimate_task_count(
            self._spark, n_rows + _ROWS_PER_PACKED_TABLE * min(n_rows, self.n_cells)
        )
        tasks_per_cell = math.ceil(n_tasks / max(self.n_cells, 1))
        if self.must_count(max_rows_per_cell):
            df, packed = salt_hot_keys(
                df, packed, [CELL], salt_by, self._rows_per_copy, weight, counted
            )
        else:
            tasks_per_cell = max(
                self._n_salts(max_rows_per_cell),
                min(tasks_per_cell, n_rows // _ROWS_PER_PACKED_TABLE),
            )
            df, packed = salt_uniformly(df, packed, salt_by, str(tasks_per_cell))

        return (
            df.unionByName(packed, allowMissingColumns=True)
            .repartitionById(n_tasks, _assign_task_id(n_tasks, tasks_per_cell))
            .drop(SALT_COLUMN)
            .sortWithinPartitions(
                CELL, F.expr(f"{PACKED} IS NULL"), *({ROW} & set(df.columns))
            )
        )

    def _bundled(self, df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(bundled, most_rows=self.bundle_rows), BUNDLE_SCHEMA
        )


def apply_levels(
    levels: Sequence[PackedCells],
    work: CellProcessor,
    df: DataFrame,
    n_rows: int,
    schema: str | None = None,
    postprocess: BatchTransform = iter,
) -> DataFrame:
    """Run ``PackedCells.apply`` on each level in order, using ``schema`` and ``postprocess`` for the last level.

    Spark starts a Python worker for every Python step in a task, so a broadcast level is fused with the previous step.
    """
    if not levels:
        return df.mapInArrow(postprocess, schema) if schema else df
    *upper_levels, last_level = levels
    if upper_levels and (step := last_level.as_step(work, postprocess)):
        return apply_levels(upper_levels, work, df, n_rows, schema, step)
    return last_level.apply(
        work, apply_levels(upper_levels, work, df, n_rows), n_rows, schema, postprocess
    )


def _assign_task_id(n_tasks: int, tasks_per_cell: int) -> Column:
    """Assign consecutively numbered sibling cells to tasks round-robin, which balances load better than hashing."""
    last_segment = f"substring_index({CELL}, '/', -1)"
    sibling_index = f"coalesce(try_cast({last_segment} AS int), hash({CELL}))"
    parent_hash = f"hash(left({CELL}, length({CELL}) - length({last_segment})))"
    return F.expr(
        f"int(pmod({sibling_index} * {tasks_per_cell}L + {SALT_COLUMN} + {parent_hash}, {n_tasks}))"
    )
