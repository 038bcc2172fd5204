"""Nearest-neighbor search over the points of one cell for the queries that Spark routes to it.

A query scans only the tiles whose bounding box is within its radius, nearest first. Within a tile, cheap float32
bounds shrink the radius and prune most pairs; exact distances are computed only for the rest. The result is therefore
bit-for-bit identical to a brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabknn.kernels.rows import (
    CATEGORIES,
    GROUP,
    NUMBERS,
    TILE,
    DistanceFormula,
    as_matrix,
)

RADIUS, HITS = "_radius", "_hits"
REDUCERS = {"sum": np.add, "min": np.minimum, "max": np.maximum}
# Predicates on (row group, query group) that decide whether a row is an eligible neighbor of a query.
GROUP_FILTERS = {"other": np.not_equal, "lower": np.less}

_PAIRS_PER_CHUNK = 1 << 16
_TILE_POINTS = 1 << 12
# Above this dimension, caching all tiles' offsets would double a cell's memory, so a tile holds them only while scanned.
_LOW_DIM_THRESHOLD = 16
# With fewer rows than this, a matrix multiplication is dominated by reading the points.
_QUERIES_PER_MATMUL = 128
# Limits on the queries searched together and on their candidate pairs. Batches shrink when many pairs tie.
_MOST_QUERIES, _MOST_PAIRS = 1 << 14, 1 << 19
# Radii are tightened after each query has scanned this many nearest tiles, until only a few per query remain in range.
_NEAREST_TILES, _FEW_TILES = (1, 4, 16), 8
_VALUE_BITS = 4096
# Bounding a single pair costs about as much as bounding this many in a dense matrix.
_SPARSITY_FACTOR = 8
# NumPy copies a broadcast column into a buffer unless the rows are longer than the buffer, and that copy dominates.
_BUFFERED_ELEMENTS = 256
# Clipping never increases a distance, and keeps squares finite in float32.
_LARGE_MAGNITUDE = 1e15


class FeatureBlock(NamedTuple):
    """The unscaled numeric feature matrix, category code matrix and groups of a set of rows."""

    numbers: np.ndarray
    codes: np.ndarray
    groups: np.ndarray

    def take(self, rows: slice | np.ndarray) -> FeatureBlock:
        """Return the selected rows."""
        return FeatureBlock(*(values[rows] for values in self))


class CandidatePairs(NamedTuple):
    """Query and point indices, with float32 lower (``least``) and upper (``most``) bounds on each pair's distance."""

    query: np.ndarray
    point: np.ndarray
    least: np.ndarray
    most: np.ndarray


class Tile:
    """Neighboring points of a cell, starting at index ``first``, stored as float32 offsets from their center."""

    def __init__(
        self, points: FeatureBlock, first: int, formula: DistanceFormula
    ) -> None:
        self.first = first
        self.groups = points.groups
        self._formula = formula
        self._numbers = points.numbers
        features = formula.scaled(points.numbers)
        sample = features[:: 1 + len(features) // 16]
        self._center = np.sort(sample, axis=0)[len(sample) // 2]
        self.low = features.min(axis=0)
        self.high = features.max(axis=0)
        self.codes = np.ascontiguousarray(points.codes.T)
        self._code_bytes = self.codes.astype(np.uint8)

        # Bounds the rounding error of a float32 sum with one term per feature, relative to the magnitude of its terms.
        self._slack = (len(self._center) + 16) * 2.0**-22
        offsets, self._sizes, self.doubts = self._centered(features)
        self._factors = self._factors_of(offsets)
        self.release()

    def release(self) -> None:
        """Free the cached offsets of high-dimensional points until the next query needs them."""
        if len(self._center) > _LOW_DIM_THRESHOLD:
            self._factors = None

    def _factors_of(self, offsets: np.ndarray) -> np.ndarray:
        factors = np.column_stack(
            [offsets, np.ones_like(self._sizes), self._sizes * (1 - self._slack)]
        )
        return np.ascontiguousarray(factors.T)

    def _centered(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each row's offsets, their sum of terms, and the most its error can add to a distance's lower bound."""
        formula = self._formula
        offsets = np.clip(
            features - self._center, -_LARGE_MAGNITUDE, _LARGE_MAGNITUDE
        ).astype(np.float32)
        term_sums = formula.term(offsets).sum(axis=1)
        error_bounds = formula.from_sum(2 * self._slack * term_sums)
        error_bounds[term_sums > formula.term(_LARGE_MAGNITUDE / 2)] = np.inf
        if formula.norm == "cosine":
            error_bounds += np.abs(1 - (features * features).sum(axis=1))
        return offsets, term_sums, error_bounds

    def least_sums(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query-by-point lower bounds on the sum of terms for scaled queries, and each query's error bound."""
        if self._factors is None:
            self._factors = self._factors_of(
                self._centered(self._formula.scaled(self._numbers))[0]
            )
        offsets, term_sums, error_bounds = self._centered(features)
        if self._formula.norm != "manhattan":
            factors = np.column_stack(
                [-2 * offsets, term_sums * (1 - self._slack), np.ones_like(term_sums)]
            )
            return factors @ self._factors, error_bounds
        total = np.add.outer(-self._slack * term_sums, -self._slack * self._sizes)
        term = np.empty_like(total)
        for query_offsets, point_offsets in zip(offsets.T, self._factors):
            total += np.abs(
                np.subtract(query_offsets[:, None], point_offsets, out=term), out=term
            )
        return total, error_bounds

    def may_agree(self, codes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a query-by-point mask that is false only where category mismatches alone exceed a query's threshold."""
        formula = self._formula
        weights = self._formula.mismatch_weights
        n_mismatches = np.zeros(
            (len(codes), len(self.groups)), np.min_scalar_type(len(weights))
        )
        for query_codes, point_codes in zip(codes.astype(np.uint8).T, self._code_bytes):
            n_mismatches += (query_codes[:, None] != point_codes).view(np.uint8)
        min_penalties = np.cumsum(sorted(weights)) / formula.n_features
        return n_mismatches <= np.searchsorted(
            min_penalties, thresholds, "right"
        ).astype(n_mismatches.dtype)

    def least_of_pairs(
        self, codes: np.ndarray, sum_bounds: np.ndarray, flat_indices: np.ndarray
    ) -> np.ndarray:
        """Compute ``least_distances`` only at the given indices of the flattened matrix."""
        formula, (row, column) = self._formula, np.divmod(
            flat_indices, len(self.groups)
        )
        lower = formula.from_sum(np.maximum(sum_bounds.take(flat_indices), 0))
        for weight, query_codes, point_codes in zip(
            formula.mismatch_weights, codes.T, self.codes
        ):
            lower += (query_codes.take(row) != point_codes.take(column)) * np.float32(
                weight / formula.n_features
            )
        return lower

    def least_distances(self, codes: np.ndarray, sum_bounds: np.ndarray) -> np.ndarray:
        """Convert the matrix from ``least_sums`` to lower bounds on the full distance, including categories."""
        formula = self._formula
        weights = self._formula.mismatch_weights
        lower = formula.from_sum(
            np.maximum(sum_bounds, np.zeros_like(self._sizes), out=sum_bounds)
        )
        for weight in set(weights):
            n_mismatches = np.zeros(lower.shape, np.min_scalar_type(len(weights)))
            for feature_weight, query_codes, point_codes in zip(
                weights, codes.T, self.codes
            ):
                if feature_weight == weight:
                    n_mismatches += (query_codes[:, None] != point_codes).view(np.uint8)
            lower += np.multiply(
                n_mismatches, np.float32(weight / formula.n_features), out=sum_bounds
            )
        return lower


class EncodedPoints:
    """Encoded points, prepared for comparison with blocks of queries."""

    def __init__(self, rows: pa.RecordBatch, formula: DistanceFormula) -> None:
        self.rows, self._formula = rows, formula
        self._values = pc.unique(rows[CATEGORIES].flatten())
        self._own = self.block_of(rows)

    def block_of(self, rows: pa.RecordBatch) -> FeatureBlock:
        """Convert rows to a ``FeatureBlock``. Category values not found among the cell's points get the code -1."""
        codes = (
            pc.index_in(rows[CATEGORIES].flatten(), self._values)
            .fill_null(-1)
            .to_numpy()
        )
        return FeatureBlock(
            numbers=as_matrix(rows[NUMBERS]),
            codes=codes.reshape(len(rows), -1).astype(
                np.min_scalar_type(-1 - len(self._values))
            ),
            groups=(
                rows[GROUP].to_numpy()
                if GROUP in rows.schema.names
                else np.zeros(len(rows), np.int8)
            ),
        )

    def distances(
        self, queries: FeatureBlock, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact distances for the pairs given by two index arrays."""
        formula = self._formula
        total, penalty = np.zeros(
            (2, *np.broadcast_shapes(query_idx.shape, point_idx.shape))
        )
        sides = (queries, query_idx), (self._own, point_idx)
        features = (
            np.moveaxis(formula.scaled(side.numbers.take(rows, axis=0)), -1, 0)
            for side, rows in sides
        )
        codes = (
            np.moveaxis(side.codes.take(rows, axis=0), -1, 0) for side, rows in sides
        )
        for i, (query_values, point_values) in enumerate(zip(*features)):
            if formula.norm == "cosine":
                total += query_values * point_values
            else:
                difference = np.subtract(
                    query_values,
                    point_values,
                    dtype=np.float32 if i in formula.narrow else np.float64,
                )
                total += formula.term(difference.astype(np.float64, copy=False))
        for weight, query_values, point_values in zip(formula.mismatch_weights, *codes):
            penalty += (query_values != point_values) * weight
        numeric = (
            (1.0 - total) * formula.numeric_share
            if formula.norm == "cosine"
            else formula.from_sum(total)
        )
        return numeric + penalty / formula.n_features


class TiledPoints(EncodedPoints):
    """The points of one cell, split into tiles with bounding boxes. Each point represents ``n_rows`` rows."""

    def __init__(self, rows: pa.RecordBatch, formula: DistanceFormula) -> None:
        super().__init__(rows, formula)
        self.n_rows = rows["n_rows"].to_numpy()
        runs = (
            run_starts(rows[TILE].to_numpy()).tolist()
            if TILE in rows.schema.names
            else [0]
        )
        starts = [
            start
            for run in pairwise([*runs, len(rows)])
            for start in range(*run, _TILE_POINTS)
        ]
        self.tiles = [
            Tile(self._own.take(slice(start, end)), start, formula)
            for start, end in pairwise([*starts, len(rows)])
        ]

        self._low = np.column_stack([tile.low for tile in self.tiles])
        self._high = np.column_stack([tile.high for tile in self.tiles])
        self.group_ranges = np.array(
            [(tile.groups.min(), tile.groups.max()) for tile in self.tiles]
        ).T
        n_bits = min(len(self._values) + 1, _VALUE_BITS)
        self._lacking = np.ones(
            (self._own.codes.shape[1], n_bits, len(self.tiles)), bool
        )
        for tile_idx, tile in enumerate(self.tiles):
            self._lacking[
                np.arange(len(tile.codes))[:, None],
                tile.codes.astype(np.int64) % n_bits,
                tile_idx,
            ] = False

    def least_by_tile(self, queries: FeatureBlock) -> np.ndarray:
        """Return a query-by-tile matrix of distances to the tiles' bounding boxes."""
        formula = self._formula
        lower = np.empty((len(queries.numbers), len(self.tiles)), np.float32)
        for chunk in _chunk_slices(
            len(lower), _PAIRS_PER_CHUNK // 2 // max(len(self.tiles), len(self._low))
        ):
            total = np.zeros(lower[chunk].shape)
            penalty = np.zeros_like(lower[chunk])
            for x, low, high in zip(
                formula.scaled(queries.numbers[chunk]).T[:, :, None],
                self._low,
                self._high,
            ):
                total += formula.term(np.minimum(np.maximum(x, low), high) - x)
            for weight, codes, is_absent in zip(
                formula.mismatch_weights, queries.codes[chunk].T, self._lacking
            ):
                penalty += is_absent[
                    codes.astype(np.int64) % len(is_absent)
                ] * np.float32(weight / formula.n_features)
            lower[chunk] = formula.from_sum(total) + penalty
        return lower


@dataclass(frozen=True)
class TileSearch:
    """Finds each query's hits among the points of a cell.

    The output for a query has its ``carried`` columns, its radius tightened to the cell's ``k``-th nearest row, and its
    hits within that radius plus ``margin``. A hit groups the points with the same distance and ``tags``, and aggregates
    their ``totals`` (column name to reducer). Without ``k``, distance is not part of the grouping key. ``sees`` is an
    optional key of ``GROUP_FILTERS`` that restricts which points a query can match.
    """

    formula: DistanceFormula
    totals: dict[str, str]
    tags: Sequence[str]
    carried: Sequence[str]
    k: int | None
    margin: float
    sees: str | None = None

    def __call__(
        self, cell: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (
            points,
            queries,
            block,
            radii,
            (query_idx, point_idx, _, _),
        ) in self._bounded(cell, batches):
            dist = np.empty(len(query_idx))
            for chunk in _chunk_slices(
                len(dist), _PAIRS_PER_CHUNK // (1 + block.numbers.shape[1])
            ):
                dist[chunk] = points.distances(
                    block, query_idx[chunk], point_idx[chunk]
                )
            query_idx, hits = self._hits(
                cell, *self._nearest(points, query_idx, point_idx, dist, radii)
            )
            result = queries.select(self.carried).append_column(RADIUS, pa.array(radii))
            yield result.append_column(
                HITS, to_query_lists(query_idx, hits, len(queries))
            )

    def radii(
        self, cell: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the queries with their radii but no hits. The radii may be slightly larger than the exact ones."""
        for _, queries, _, radii, _ in self._bounded(cell, batches):
            yield queries.select(self.carried).append_column(RADIUS, pa.array(radii))

    def _bounded(
        self, cell: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[
        tuple[TiledPoints, pa.RecordBatch, FeatureBlock, np.ndarray, CandidatePairs]
    ]:
        """Yield batches of queries with their radii and candidate pairs, sized so that the pairs fit in memory."""
        points = None
        batch_size = min(_MOST_QUERIES, 1 + _MOST_PAIRS * 3 // 4 // (self.k or 1))
        for pending in batches if cell is not None else ():
            points = points or TiledPoints(cell, self.formula)
            pending_block = points.block_of(pending)
            while len(pending):
                queries = pending[:batch_size]
                block = pending_block.take(slice(batch_size))
                radii = np.array(queries[RADIUS])
                with np.errstate():
                    np.setbufsize(_BUFFERED_ELEMENTS)
                    pairs = self._possible_pairs(points, block, radii)
                if pairs is None:
                    batch_size = max(len(queries) // 4, 1)
                    continue
                yield points, queries, block, radii, pairs
                pending = pending[len(queries) :]
                pending_block = pending_block.take(slice(len(queries), None))
                if len(queries) == batch_size and len(pairs.query) < _MOST_PAIRS // 4:
                    batch_size = min(2 * batch_size, _MOST_QUERIES)

    def _possible_pairs(
        self, points: TiledPoints, block: FeatureBlock, radii: np.ndarray
    ) -> CandidatePairs | None:
        """Return the pairs that survive pruning, or None if there are too many. Tightens ``radii`` in place."""
        bounds = points.least_by_tile(block)
        unvisited = np.ones(bounds.shape, bool)
        if self.sees:
            unvisited = GROUP_FILTERS[self.sees](
                points.group_ranges[:, None], block.groups[:, None]
            ).any(axis=0)
            bounds[~unvisited] = np.inf
        scaled = block._replace(numbers=self.formula.scaled(block.numbers))
        candidates = [
            CandidatePairs(*np.zeros((2, 0), np.int32), *np.zeros((2, 0), np.float32))
        ]
        n_new = 0
        max_new = (
            min(2 * self.k * len(radii) + _PAIRS_PER_CHUNK // 8, _MOST_PAIRS)
            if self.k
            else _MOST_PAIRS
        )

        for n_tiles in (*_NEAREST_TILES, len(points.tiles)):
            to_visit = unvisited & (bounds <= self._reach(radii)[:, None])
            is_last = (
                not self.k
                or n_tiles >= len(points.tiles)
                or np.count_nonzero(to_visit) <= _FEW_TILES * len(to_visit)
            )
            if not is_last:
                to_visit &= (
                    bounds
                    <= np.partition(bounds, n_tiles - 1, axis=1)[:, n_tiles - 1, None]
                )
                unvisited &= ~to_visit
            for tile, query_idx in self._meetings(points, to_visit):
                candidates.append(self._candidates(tile, scaled, query_idx, radii))
                n_new += len(candidates[-1].query)
                if n_new > max_new:
                    candidates = [self._narrowed(points, candidates, radii)]
                    n_new = 0
                    if len(candidates[0].query) > _MOST_PAIRS and len(radii) > 1:
                        return None
            candidates = [self._narrowed(points, candidates, radii)]
            n_new = 0
            if is_last:
                break
        return candidates[0]

    def _meetings(
        self, points: TiledPoints, to_visit: np.ndarray
    ) -> Iterator[tuple[Tile, np.ndarray]]:
        """Yield each tile with the indices of the queries that need to scan it, in chunks."""
        min_chunk_size = 1 if self.formula.norm == "manhattan" else _QUERIES_PER_MATMUL
        for tile, query_mask in zip(points.tiles, np.ascontiguousarray(to_visit.T)):
            query_idx = np.flatnonzero(query_mask).astype(np.int32)
            for chunk in _chunk_slices(
                len(query_idx),
                max(_PAIRS_PER_CHUNK // len(tile.groups), min_chunk_size),
            ):
                yield tile, query_idx[chunk]
            tile.release()

    def _reach(self, radii: np.ndarray) -> np.ndarray:
        return _add_tolerance(radii + self.margin).astype(np.float32)

    def _candidates(
        self, tile: Tile, scaled: FeatureBlock, query_idx: np.ndarray, radii: np.ndarray
    ) -> CandidatePairs:
        """Return the pairs of the given queries and a tile's points that survive pruning. May tighten ``radii``."""
        formula = self.formula
        k = self.k
        thresholds = self._reach(radii[query_idx])[:, None]
        lower, error_bounds = tile.least_sums(scaled.numbers.take(query_idx, axis=0))

        def has_too_many_candidates(is_candidate: np.ndarray) -> bool:
            return bool(k) and np.count_nonzero(is_candidate) > 2 * k * len(query_idx)

        def build_pairs(flat_indices: np.ndarray, bounds: np.ndarray) -> CandidatePairs:
            flat_indices = flat_indices.astype(np.int32)
            row = flat_indices // len(tile.groups)
            column = flat_indices - row * len(tile.groups)
            upper = bounds + error_bounds.take(row) + tile.doubts.take(column)
            return CandidatePairs(
                query_idx.take(row), tile.first + column, bounds, upper
            )

        if not (formula.mismatch_weights or self.sees):
            is_candidate = lower <= formula.to_sum(thresholds)
            if not has_too_many_candidates(is_candidate):
                flat_indices = np.flatnonzero(is_candidate)
                return build_pairs(
                    flat_indices,
                    formula.from_sum(np.maximum(lower.take(flat_indices), 0)),
                )

        codes = scaled.codes.take(query_idx, axis=0)
        if formula.mismatch_weights and not self.sees and thresholds.min() < np.inf:
            # The numeric or categorical component alone prunes most pairs, at a fraction of the cost of their sum.
            is_candidate = lower <= formula.to_sum(thresholds)
            is_candidate &= tile.may_agree(codes, thresholds)
            if np.count_nonzero(is_candidate) * _SPARSITY_FACTOR < is_candidate.size:
                flat_indices = np.flatnonzero(is_candidate)
                bounds = tile.least_of_pairs(codes, lower, flat_indices)
                selected = np.flatnonzero(
                    bounds <= thresholds.take(flat_indices // len(tile.groups))
                )
                return build_pairs(flat_indices.take(selected), bounds.take(selected))

        lower = tile.least_distances(codes, lower)
        is_candidate = lower <= thresholds
        if self.sees:
            is_candidate &= GROUP_FILTERS[self.sees](
                tile.groups, scaled.groups[query_idx, None]
            )
        if has_too_many_candidates(is_candidate):
            upper = (
                np.where(is_candidate, lower + tile.doubts, np.inf)
                if self.sees
                else lower + tile.doubts
            )
            upper.partition(k - 1, axis=1)
            radii[query_idx] = np.minimum(
                radii[query_idx], _add_tolerance(upper[:, k - 1] + error_bounds)
            )
            is_candidate &= lower <= self._reach(radii[query_idx])[:, None]
        flat_indices = np.flatnonzero(is_candidate)
        return build_pairs(flat_indices, lower.take(flat_indices))

    def _narrowed(
        self, points: TiledPoints, candidates: list[CandidatePairs], radii: np.ndarray
    ) -> CandidatePairs:
        """Tighten ``radii`` to the k-th smallest upper bound and return the pairs that are still candidates."""
        pairs = CandidatePairs(*map(np.concatenate, zip(*candidates)))
        if not self.k:
            return pairs
        # Non-negative floats sort like their bit patterns, so a single integer sort orders by query and bound.
        keys = (
            pairs.query.astype(np.int64) << 48
            | np.abs(pairs.most).view(np.int32).astype(np.int64) << 16
        )
        keys |= np.minimum(points.n_rows.take(pairs.point), 0xFFFF)
        keys.sort()
        with_k, kth = find_kth_positions(keys >> 48, keys & 0xFFFF, self.k)
        radii[with_k] = np.minimum(
            radii[with_k],
            _add_tolerance((keys[kth] >> 16).astype(np.int32).view(np.float32)),
        )
        selected = np.flatnonzero(pairs.least <= self._reach(radii).take(pairs.query))
        return CandidatePairs(*(values.take(selected) for values in pairs))

    def _nearest(
        self,
        points: TiledPoints,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        dist: np.ndarray,
        radii: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Tighten ``radii`` to the k-th nearest row and return the pairs within range, sorted by query."""
        order = argsort_by_query_and_distance(query_idx, dist)
        if self.k:
            with_k, kth = find_kth_positions(
                query_idx[order], points.n_rows[point_idx[order]], self.k
            )
            radii[with_k] = np.minimum(radii[with_k], dist[order[kth]])
        order = order[(dist <= radii[query_idx] + self.margin)[order]]
        return query_idx[order], point_idx[order], dist[order]

    def _hits(
        self,
        cell: pa.RecordBatch,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        dist: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array]:
        """Aggregate pairs into hits. Return the query index of each hit and the hits."""
        starts = run_starts(query_idx, dist) if self.k else run_starts(query_idx)
        if self.tags and len(starts) < len(query_idx):
            run_ids = np.repeat(starts, np.diff(starts, append=len(query_idx)))
            distinct, inverse = np.unique(point_idx, return_inverse=True)
            keys = (
                run_ids * len(distinct)
                + factorize_tags([cell[tag].take(distinct) for tag in self.tags])[
                    inverse
                ]
            )
            order = np.argsort(keys)
            point_idx, dist, starts = (
                point_idx[order],
                dist[order],
                run_starts(keys[order]),
            )
        totals = [
            REDUCERS[agg].reduceat(cell[name].to_numpy()[point_idx], starts)
            for name, agg in self.totals.items()
        ]
        columns = [
            np.maximum.reduceat(dist, starts),
            *totals,
            *(cell[tag].take(point_idx[starts]) for tag in self.tags),
        ]
        return query_idx[starts], pa.StructArray.from_arrays(
            columns, ["dist", *self.totals, *self.tags]
        )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across the equal-length ``keys`` arrays."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def factorize_tags(tags: Sequence[pa.Array]) -> np.ndarray:
    """Encode each row's combination of tags as an integer less than the number of rows."""
    codes = np.array([tag.dictionary_encode("encode").indices for tag in tags])
    if len(codes) == 1:
        return codes[0]
    order = np.lexsort(codes)
    combined_codes = np.zeros(codes.shape[1], np.int64)
    combined_codes[order[1:]] = np.diff(codes[:, order]).any(axis=0).cumsum()
    return combined_codes


def argsort_by_query_and_distance(
    query_idx: np.ndarray, dist: np.ndarray
) -> np.ndarray:
    """Return the indices that sort pairs by query and then by distance."""
    order = np.argsort(dist)
    return order[
        np.argsort(
            query_idx.astype(np.min_scalar_type(query_idx.max(initial=0)))[order],
            kind="stable",
        )
    ]


def find_kth_positions(
    query_idx: np.ndarray, n_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given pairs sorted by query, return the queries with at least ``k`` rows and the pair index of each k-th row."""
    starts = run_starts(query_idx)
    n_before = np.r_[0, n_rows.cumsum()]
    kth = np.searchsorted(n_before, n_before[starts] + k) - 1
    has_k = kth < np.append(starts[1:], len(query_idx))
    return query_idx[starts[has_k]], kth[has_k]


def to_query_lists(query_idx: np.ndarray, values: pa.Array, n_queries: int) -> pa.Array:
    """Group values that are sorted by query into one list per query."""
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(n_queries + 1)).astype(np.int32), values
    )


def _add_tolerance(distances: np.ndarray) -> np.ndarray:
    return distances.astype(np.float64, copy=False) * (1 + 1e-5) + 1e-12


def _chunk_slices(n: int, chunk_size: int) -> Iterator[slice]:
    return (
        slice(start, start + max(chunk_size, 1))
        for start in range(0, n, max(chunk_size, 1))
    )
