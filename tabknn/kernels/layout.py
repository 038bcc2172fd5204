"""K-d tree partitioning of a cell: choosing splits, assigning rows to child cells and routing rows to nearby children.

A row's position has one axis per numeric feature and one per hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabknn.kernels.rows import CELL, HASHES, TILE, DistanceFormula, as_matrix

# Routing columns: a row's search radius, and its home cell, which routing skips.
REACH, HOME = "_reach", "_home"
BBOX_COLUMNS = "low array<double>, high array<double>, values binary"

# A categorical mismatch adds its full weight to a distance, whereas a small numeric gap nearly vanishes under the
# square root. When splitting a cell, the full range of a category's 32-bit hashes counts as this many mismatches.
_CATEGORY_WIDTH = 2
_VALUE_BITS = 4096
_ROWS_PER_STEP, _POINTS_PER_STEP = 512, 8192
_SAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions points into cells along the features of a distance formula."""

    formula: DistanceFormula

    def positions(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a matrix with the position of each row."""
        return np.hstack([self.formula.numbers(rows), as_matrix(rows[HASHES])])

    def box(self, points: pa.RecordBatch | pa.Table) -> dict:
        """Compute the points' ``BBOX_COLUMNS``: per-axis min and max, and a bitset of each category's values."""
        hashes = as_matrix(points[HASHES])[:, :-1]
        bitsets = np.zeros((hashes.shape[1], _VALUE_BITS), bool)
        bitsets[np.arange(len(bitsets)), hashes % _VALUE_BITS] = True
        lows, highs = zip(
            *(
                (chunk.min(axis=0), chunk.max(axis=0))
                for chunk in self._positions_in_steps(points)
            )
        )
        return {
            "low": np.min(lows, axis=0),
            "high": np.max(highs, axis=0),
            "values": np.packbits(bitsets).tobytes(),
        }

    def tiled(self, points: pa.Table, capacity: int) -> pa.Table:
        """Group a cell's points into tiles of up to roughly ``capacity`` nearby points and sort them by ``TILE``."""
        sample = points.take(
            np.arange(0, len(points), max(capacity // _SAMPLES_PER_TILE, 1))
        )
        (tree,) = self.cuts(sample, _SAMPLES_PER_TILE).to_batches()
        tile_ids = np.concatenate(
            [_assign_leaves(tree, chunk) for chunk in self._positions_in_steps(points)]
        )
        return points.append_column(TILE, pa.array(tile_ids, pa.int32())).take(
            np.argsort(tile_ids, kind="stable")
        )

    def _positions_in_steps(
        self, points: pa.RecordBatch | pa.Table
    ) -> Iterator[np.ndarray]:
        return (
            self.positions(points[i : i + _POINTS_PER_STEP])
            for i in range(0, len(points), _POINTS_PER_STEP)
        )

    def cuts(self, sample: pa.Table, capacity: int) -> pa.Table:
        """Build a k-d tree with at most ``capacity`` sampled points per leaf. Leaf nodes point to themselves."""
        positions = self.positions(sample)
        formula = self.formula
        hash_scales = [
            *(
                w * _CATEGORY_WIDTH / formula.n_features / 2**32
                for w in formula.mismatch_weights
            ),
            0,
        ]
        scales = np.r_[
            np.full(positions.shape[1] - len(hash_scales), formula.numeric_share),
            hash_scales,
        ]
        nodes, node_points = [], [positions]
        for node_id, points in enumerate(node_points):
            split = (
                _find_widest_split(points, scales) if len(points) > capacity else None
            )
            if split is None:
                nodes.append(
                    {"axis": 0, "bound": 0.0, "below": node_id, "above": node_id}
                )
                continue
            axis, threshold = split
            nodes.append(
                {
                    "axis": axis,
                    "bound": threshold,
                    "below": len(node_points),
                    "above": len(node_points) + 1,
                }
            )
            node_points += [
                points[points[:, axis] < threshold],
                points[points[:, axis] >= threshold],
            ]
        return pa.Table.from_pylist(nodes)

    def place(
        self, tree: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign each row to the child cell containing its position. A cell without a split tree has a single child."""
        for rows in batches:
            child_ids = (
                np.zeros(len(rows), np.int64)
                if tree is None
                else _assign_leaves(tree, self.positions(rows))
            )
            yield _replace_column(
                rows,
                CELL,
                pc.binary_join_element_wise(
                    rows[CELL], pc.cast(child_ids, pa.string()), "/"
                ),
            )

    def route(
        self, boxes: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every child whose bounding box is within its search radius, except its home cell."""
        if boxes is None:
            return
        low, high = (
            np.ascontiguousarray(as_matrix(boxes[corner]).T)
            for corner in ("low", "high")
        )
        absent_bits = np.unpackbits(~_category_bitsets(boxes), axis=1).T.astype(
            bool, order="C"
        )
        absent_masks = absent_bits.reshape(-1, _VALUE_BITS, len(boxes))
        chunks = (
            batch[i : i + _ROWS_PER_STEP]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_STEP)
        )
        for rows in chunks:
            lower_bounds = self._bounds(self.positions(rows), low, high, absent_masks)
            home_idx = pc.index_in(rows[HOME], boxes[CELL]).fill_null(-1).to_numpy()
            within_radius = lower_bounds <= rows[REACH].to_numpy()[:, None]
            row_idx, box_idx = np.nonzero(
                within_radius & (home_idx[:, None] != np.arange(len(boxes)))
            )
            yield _replace_column(rows.take(row_idx), CELL, boxes[CELL].take(box_idx))

    def _bounds(
        self,
        positions: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        absent_masks: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each row-to-box distance, reduced slightly so rounding never prunes a neighbor."""
        formula = self.formula
        axes = list(zip(positions.T[:, :, None], low, high))
        n_numeric = len(axes) - len(formula.mismatch_weights) - 1
        numeric_sum, mismatch_sum = np.zeros((2, len(positions), low.shape[1]))
        for x, axis_min, axis_max in axes[:n_numeric]:
            numeric_sum += formula.term(x - np.clip(x, axis_min, axis_max))
        for weight, (x, axis_min, axis_max), absent in zip(
            formula.mismatch_weights, axes[n_numeric:], absent_masks
        ):
            mismatch_sum += (
                (x < axis_min)
                | (x > axis_max)
                | absent[x[:, 0].astype(np.int64) % _VALUE_BITS]
            ) * weight
        return (formula.from_sum(numeric_sum) + mismatch_sum / formula.n_features) * (
            1 - 1e-6
        ) - 1e-12


def merge_bounding_boxes(boxes: pa.Table) -> dict:
    """Return the ``BBOX_COLUMNS`` of the bounding box that encloses all the given boxes."""
    low = as_matrix(boxes["low"]).min(axis=0)
    high = as_matrix(boxes["high"]).max(axis=0)
    return {
        "low": low,
        "high": high,
        "values": np.bitwise_or.reduce(_category_bitsets(boxes)).tobytes(),
    }


def _category_bitsets(boxes: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(boxes["values"].to_pylist()), np.uint8).reshape(
        len(boxes), -1
    )


def _replace_column(
    rows: pa.RecordBatch, name: str, column: pa.Array
) -> pa.RecordBatch:
    return rows.set_column(rows.schema.get_field_index(name), name, column)


def _assign_leaves(tree: pa.RecordBatch, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based leaf index of each position, using a vectorized traversal of the split tree."""
    axis, threshold, left, right = map(np.asarray, tree.columns)
    is_leaf = left == right
    node = np.zeros(len(positions), np.int64)
    while not is_leaf[node].all():
        node = np.where(
            positions[np.arange(len(node)), axis[node]] < threshold[node],
            left[node],
            right[node],
        )
    return is_leaf.cumsum()[node] - 1


def _find_widest_split(
    points: np.ndarray, scales: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis and threshold of the widest split that leaves at least 25% of the points on each side, or None.

    Width is measured between the medians of the two sides, so that a few outliers do not dominate every split.
    """
    n, axes = len(points), np.arange(len(scales))
    sorted_points = np.sort(points, axis=0)
    n_left = np.arange(1, n)
    min_side_size = np.minimum(n_left, n - n_left)[:, None] * (
        sorted_points[1:] > sorted_points[:-1]
    )
    split_idx = min_side_size.argmax(axis=0) + 1
    balance = min_side_size.max(axis=0) / n
    separation = (
        sorted_points[(split_idx + n) // 2, axes] / 2
        - sorted_points[(split_idx - 1) // 2, axes] / 2
    )
    scores = np.where(balance >= 0.25, separation * scales * balance, -1.0)
    axis = int(scores.argmax())
    left_max, right_min = sorted_points[split_idx[axis] - 1 : split_idx[axis] + 1, axis]
    midpoint = left_max / 2 + right_min / 2
    return (
        (axis, float(midpoint if midpoint > left_max else right_min))
        if scores[axis] >= 0
        else None
    )
