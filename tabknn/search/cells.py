"""Multidimensional range partitioning of points into cells of bounded size.

Cells form a tree and are identified by their path, such as ``0/17/4``. Each level is a table keyed by the parent cell,
so a row is routed to its cell, or to all nearby cells, in one step per level. Larger datasets add levels; no task ever
needs the whole tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import hash_fraction
from tabknn.kernels.bundles import (
    BUNDLE,
    BUNDLE_SCHEMA,
    bundled,
    bundled_columns,
    merge_duplicate_points,
    unpack_bundles,
)
from tabknn.kernels.layout import (
    BBOX_COLUMNS,
    HOME,
    REACH,
    CellPartitioner,
    merge_bounding_boxes,
)
from tabknn.kernels.rows import (
    CELL,
    HASHES,
    NUMBERS,
    PACKED,
    CellProcessor,
    serialize_table,
    release_memory,
)
from tabknn.runtime import Limits, SizedFrame, materialize_with_size
from tabknn.search.packed import PackedCells, apply_levels

# With this many sampled points per cell, the probability of a cell being twice its target size is one in a billion.
_SAMPLE_PER_CELL = 64
# Over twice the serialized size of one sampled point or child cell, even when it is the only row in its table.
_PACKING_BYTES = 2048
# Points per tile, the block within a cell that a query either scans or prunes as a whole.
_TILE_ROWS = 768
_BUNDLED_POINTS = 16_384
# Points that would fill at most this many cells are not split, provided they fit within ``cell_bytes``.
_UNCUT_CELLS = 2
# Minimum expected sample size, before deduplication, for estimating the number of distinct points.
_LEAST_SAMPLE = 8192


class CellTree:
    """A tree of cells that partitions a set of encoded points.

    Points and queries must have their scope, the root of their path, in ``CELL``. ``size_factor`` scales the session's
    ``cell_rows``, and larger cells get larger tiles. Points that differ only in their ``totals`` (column name to
    reducer) are merged both before and after the shuffle; without totals, all points must be distinct.

    Attributes:
        points: the leaf cells with their points.
    """

    def __init__(
        self,
        points: SizedFrame,
        layout: CellPartitioner,
        size_factor: float = 1,
        totals: Mapping[str, str] | None = None,
    ) -> None:
        self._layout = layout
        self._cuts: list[PackedCells] = []
        source_df = points.frame
        distinct_estimate = points
        if totals and not _fits_in_one_cell(points, size_factor):
            source_df, distinct_estimate = _sample_distinct_points(points, size_factor)
        cell_sizes = _planned_sizes(distinct_estimate, size_factor)
        for size in cell_sizes:
            rate = min(1.0, _SAMPLE_PER_CELL / size)
            n_sampled = math.ceil(rate * distinct_estimate.n_rows)
            splits = _compute_cell_splits(
                self.home(_sampled(source_df, rate), n_sampled),
                layout,
                round(rate * size),
            )
            self._cuts.append(
                PackedCells.shared_if_small(splits, _PACKING_BYTES * (n_sampled + 1))
            )

        def build_leaf(bundles: pa.Table) -> dict:
            table = pa.table(
                merge_duplicate_points(
                    pa.concat_batches(
                        list(unpack_bundles(bundles[BUNDLE]))
                    ).drop_columns(CELL),
                    totals,
                )
            )
            table = layout.tiled(table, round(_TILE_ROWS * max(size_factor, 1)))
            return {
                PACKED: serialize_table(table.drop_columns(HASHES)),
                **layout.box(table),
            }

        leaves_df = _aggregate_per_cell(
            self._bundled_by_home(points, totals), build_leaf, BBOX_COLUMNS
        )
        self.points = PackedCells(
            leaves_df,
            rows_per_copy=round(min(cell_sizes, default=distinct_estimate.n_rows)),
        )

    def _bundled_by_home(
        self, points: SizedFrame, totals: Mapping[str, str] | None
    ) -> DataFrame:
        """Assign the points to their leaf cells and batch them into bundles per cell."""
        bundle_fn = partial(bundled, most_rows=_BUNDLED_POINTS, totals=totals)
        return apply_levels(
            self._cuts,
            self._layout.place,
            points.frame,
            points.n_rows,
            BUNDLE_SCHEMA,
            bundle_fn,
        )

    @property
    def n_levels(self) -> int:
        """The number of levels below the roots; 0 if every scope is a single cell."""
        return len(self._cuts)

    def home(
        self, rows: DataFrame, n_rows: int, required_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Route each row from its root to the leaf cell that contains it.

        If ``required_columns`` is given, this method and ``near`` return rows that are ready for ``points.apply``.
        """
        return self._sent(
            self._cuts, self._layout.place, rows, n_rows, required_columns
        )

    def near(
        self,
        rows: DataFrame,
        n_rows: int,
        reach: str,
        required_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replicate each row to every other leaf cell in its scope that may contain a point within radius ``reach``."""
        routing_exprs = {HOME: CELL, CELL: _ancestor_cell_expr(0), REACH: reach}
        probes_df = rows.withColumns(
            {name: F.expr(expr) for name, expr in routing_exprs.items()}
        )
        return self._sent(
            self.boxes, self._layout.route, probes_df, n_rows, required_columns
        )

    def _sent(
        self,
        levels: Sequence[PackedCells],
        work: CellProcessor,
        rows: DataFrame,
        n_rows: int,
        columns: Sequence[str],
    ) -> DataFrame:
        """Route rows through all levels. Any bundling is done by the same worker that assigns their cell."""
        if columns and self.points.must_count(n_rows):
            bundle_fn = partial(
                bundled_columns,
                columns=list(columns),
                most_rows=self.points.bundle_rows,
            )
            return apply_levels(levels, work, rows, n_rows, BUNDLE_SCHEMA, bundle_fn)
        rows = apply_levels(levels, work, rows, n_rows)
        return (
            rows.selectExpr(
                *map(quote, columns), f"element_at({HASHES}, -1) AS {HASHES}"
            )
            if columns
            else rows
        )

    @cached_property
    def boxes(self) -> list[PackedCells]:
        """For each level from the root down, the parent cells with the minimum bounding box of each child's points."""

        def build_parent(children: pa.Table) -> dict:
            child_boxes = children.drop_columns(CELL).rename_columns({"child": CELL})
            return {
                PACKED: serialize_table(child_boxes),
                **merge_bounding_boxes(children),
            }

        levels = [self.points]
        for level in reversed(range(self.n_levels)):
            children = (
                levels[0]
                .table.drop(PACKED)
                .withColumns(
                    {"child": F.col(CELL), CELL: F.expr(_ancestor_cell_expr(level))}
                )
            )
            max_bytes = levels[0].n_bytes + _PACKING_BYTES * levels[0].n_cells
            levels.insert(
                0,
                PackedCells.shared_if_small(
                    _aggregate_per_cell(children, build_parent, BBOX_COLUMNS), max_bytes
                ),
            )
        return levels[:-1]


def _sampled(points: DataFrame, rate: float) -> DataFrame:
    """Sample points by hash, so that duplicates are kept or dropped together and lower rates yield subsets."""
    return points.filter(f"{hash_fraction(CELL, NUMBERS, HASHES)} < {literal(rate)}")


def _sample_distinct_points(
    points: SizedFrame, size_factor: float
) -> tuple[DataFrame, SizedFrame]:
    """Return a distinct sample large enough for the leaf splits, and ``points`` with its estimated distinct size."""
    n_rows = points.n_rows
    rate = min(
        1.0,
        max(_SAMPLE_PER_CELL * _estimate_cell_count(points, size_factor), _LEAST_SAMPLE)
        / n_rows,
    )
    sample = materialize_with_size(
        _sampled(points.frame, rate).select(CELL, NUMBERS, HASHES).distinct()
    )
    n_distinct = min(round(sample.n_rows / rate), n_rows)
    return sample.frame, SizedFrame(
        points.frame, n_distinct, points.n_bytes * n_distinct // n_rows
    )


def _estimate_cell_count(points: SizedFrame, size_factor: float) -> float:
    limits = Limits.of(points.frame.sparkSession)
    return max(
        points.n_rows / limits.cell_rows / size_factor,
        points.n_bytes / limits.cell_bytes,
    )


def _fits_in_one_cell(points: SizedFrame, size_factor: float) -> bool:
    within_byte_limit = (
        points.n_rows <= 1
        or points.n_bytes <= Limits.of(points.frame.sparkSession).cell_bytes
    )
    return (
        within_byte_limit and _estimate_cell_count(points, size_factor) <= _UNCUT_CELLS
    )


def _planned_sizes(points: SizedFrame, size_factor: float) -> list[float]:
    """Return the target number of points per cell for each level from the top, decreasing geometrically."""
    limits = Limits.of(points.frame.sparkSession)
    n_cells = _estimate_cell_count(points, size_factor)
    if _fits_in_one_cell(points, size_factor):
        return []
    n_levels = math.ceil(math.log(n_cells, limits.cell_fanout))
    return [
        points.n_rows / n_cells ** (level / n_levels)
        for level in range(1, n_levels + 1)
    ]


def _compute_cell_splits(
    sample_df: DataFrame, layout: CellPartitioner, capacity: int
) -> DataFrame:
    """Compute the splits that partition each cell into children, based on its sampled points."""
    return _aggregate_per_cell(
        sample_df,
        lambda points: {PACKED: serialize_table(layout.cuts(points, capacity))},
    )


def _aggregate_per_cell(
    rows: DataFrame, agg_fn: Callable[[pa.Table], dict], *extra_columns: str
) -> DataFrame:
    """Aggregate each cell's rows into ``PACKED`` and any extra columns. The partitioning bounds the group size."""

    def agg_cell(group: pa.Table) -> pa.Table:
        row = pa.Table.from_pylist([{CELL: group[CELL][0].as_py(), **agg_fn(group)}])
        release_memory()
        return row

    return rows.groupBy(CELL).applyInArrow(
        agg_cell, ", ".join([f"{CELL} string", f"{PACKED} binary", *extra_columns])
    )


def _ancestor_cell_expr(level: int) -> str:
    return f"substring_index({CELL}, '/', {level + 1})"
