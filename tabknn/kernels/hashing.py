"""Cross-polytope locality-sensitive hashing (LSH): vectors at a smaller angle are more likely to share a bucket."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabknn.kernels.rows import NUMBERS, DistanceFormula

_COSINE_FORMULA = DistanceFormula("cosine")
_MAX_DIRECTIONS = 256
_SIMULATED_PAIRS = 4000
_PAIRS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes a vector to its nearest signed random direction in each of ``n_sets`` sets and concatenates the codes."""

    n_directions: int
    n_sets: int

    @classmethod
    def with_buckets(cls, n_buckets: float) -> CrossPolytopeHash:
        """Create a hash with approximately ``n_buckets`` buckets."""
        n_sets = max(math.ceil(math.log(n_buckets, 2 * _MAX_DIRECTIONS)), 1)
        return cls(math.ceil(n_buckets ** (1 / n_sets) / 2), n_sets)

    @property
    def n_buckets(self) -> int:
        """The number of buckets per hash table."""
        return (2 * self.n_directions) ** self.n_sets

    def chances(self, cosines: np.ndarray) -> np.ndarray:
        """Estimate the collision probability for each cosine similarity. It depends only on the similarity."""
        base, noise = np.random.default_rng(0).standard_normal(
            (2, _SIMULATED_PAIRS, self.n_directions), np.float32
        )
        correlated = (
            cosine * base + math.sqrt(1 - cosine**2) * noise
            for cosine in cosines.tolist()
        )
        collision_rates = (
            np.mean(_nearest(base) == _nearest(projections))
            for projections in correlated
        )
        return np.fromiter(collision_rates, float) ** self.n_sets

    def deal(
        self, batches: Iterable[pa.RecordBatch], partitions: range
    ) -> Iterator[pa.RecordBatch]:
        """Append a ``buckets`` column to the encoded rows, with one bucket id per hash table in ``partitions``.

        Vectors of different dimensions never share a bucket.
        """
        for batch in batches:
            dims = batch[NUMBERS].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                vectors = _COSINE_FORMULA.numbers(rows).astype(np.float32)
                buckets = np.column_stack(
                    [self._buckets(vectors, table_id) for table_id in partitions]
                )
                offsets = len(partitions) * np.arange(len(rows) + 1)
                yield rows.append_column(
                    "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
                )

    def _buckets(self, vectors: np.ndarray, table_id: int) -> np.ndarray:
        rng = np.random.default_rng([table_id, vectors.shape[1]])
        bucket_ids = 0
        for directions in rng.standard_normal(
            (self.n_sets, vectors.shape[1], self.n_directions), np.float32
        ):
            bucket_ids = bucket_ids * 2 * self.n_directions + _nearest(
                vectors @ directions
            )
        return bucket_ids + rng.integers(1 << 62)


def _nearest(projections: np.ndarray) -> np.ndarray:
    direction = np.abs(projections).argmax(axis=1)
    return 2 * direction + (projections[np.arange(len(direction)), direction] < 0)


def nearest_in_bucket(rows: pa.Table, k: int) -> pa.Table:
    """Find the k nearest neighbors of each query row (``asks`` is true) in a bucket, excluding the row itself.

    Return each query's ``id`` and ``share`` with the ``dists`` and ``ids`` of its neighbors.
    """
    rows = rows.sort_by("id").combine_chunks()
    vectors = _COSINE_FORMULA.numbers(rows)
    query_idx = np.flatnonzero(rows["asks"])
    k = min(k, len(rows) - 1)
    neighbor_idx = np.empty((len(query_idx), k), np.int64)
    vectors_f32 = vectors.astype(np.float32)
    chunk_size = 1 + _PAIRS_PER_CHUNK // len(rows)
    for start in range(0, len(query_idx), chunk_size):
        cosines = vectors_f32[query_idx[start : start + chunk_size]] @ vectors_f32.T
        excluded_idx = query_idx[start : start + chunk_size]
        for rank in range(k):
            cosines[np.arange(len(cosines)), excluded_idx] = -2
            excluded_idx = neighbor_idx[start : start + chunk_size, rank] = (
                cosines.argmax(axis=1)
            )
    dists = 1 - sum(
        component[query_idx, None] * component[neighbor_idx] for component in vectors.T
    )
    list_columns = {
        "dists": pa.array(dists.ravel()),
        "ids": rows["id"].chunk(0).take(neighbor_idx.ravel()),
    }
    result = rows.select(["id", "share"]).take(query_idx)
    for name, values in list_columns.items():
        result = result.append_column(
            name, pa.ListArray.from_arrays(k * np.arange(len(query_idx) + 1), values)
        )
    return result
