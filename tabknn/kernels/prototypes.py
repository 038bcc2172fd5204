"""K-prototypes kernels: row-to-prototype distances and prototype initialization from weighted candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabknn.kernels.rows import CATEGORIES, NUMBERS, DistanceFormula, as_matrix
from tabknn.kernels.tiles import EncodedPoints

_CANDIDATES_PER_SEED = 8
_REFINEMENT_ITERATIONS = 30


def distances(
    rows: pa.RecordBatch, prototypes: pa.RecordBatch, formula: DistanceFormula
) -> np.ndarray:
    """Return the exact distance matrix, with one row per prototype."""
    return _prototype_distances(EncodedPoints(rows, formula), prototypes)


def _prototype_distances(
    points: EncodedPoints, prototypes: pa.RecordBatch
) -> np.ndarray:
    pair_indices = np.ogrid[: len(prototypes), : len(points.rows)]
    return points.distances(points.block_of(prototypes), *pair_indices)


def init_prototypes(
    candidates: pa.RecordBatch,
    weights: np.ndarray,
    formula: DistanceFormula,
    n_clusters: int,
    seed: int,
) -> pa.RecordBatch:
    """Seed prototypes with greedy k-means++ on weighted candidates, then refine them with Lloyd iterations.

    ``weights`` holds the number of rows each candidate represents. Refining on the candidates achieves most of the
    convergence without scanning the table. Fewer prototypes are returned if there are too few distinct candidates.
    """
    points = EncodedPoints(candidates, formula)
    rng = np.random.default_rng(seed)
    selected_idx = [weights.argmax()]
    costs = weights * _prototype_distances(points, candidates.take(selected_idx))[0]
    while len(selected_idx) < n_clusters and 0 < costs.sum() < np.inf:
        trial_idx = rng.choice(
            len(candidates), _CANDIDATES_PER_SEED, p=costs / costs.sum()
        )
        trial_costs = np.minimum(
            costs, weights * _prototype_distances(points, candidates.take(trial_idx))
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        selected_idx = [*selected_idx, trial_idx[best_trial]]
        costs = trial_costs[best_trial]

    numeric = as_matrix(candidates[NUMBERS])
    categorical = candidates[CATEGORIES].flatten().dictionary_encode("encode")
    codes = categorical.indices.to_numpy().reshape(len(candidates), -1)
    values = categorical.dictionary.to_pylist()
    prototypes, labels = candidates.take(selected_idx), None
    for _ in range(_REFINEMENT_ITERATIONS):
        prev_labels, labels = labels, _prototype_distances(points, prototypes).argmin(
            axis=0
        )
        if np.array_equal(labels, prev_labels):
            break
        cluster_masks = [labels == label for label in np.unique(labels)]
        means = [
            np.average(numeric[m], axis=0, weights=weights[m]) for m in cluster_masks
        ]
        modes = [
            [values[np.bincount(column, weights[m]).argmax()] for column in codes[m].T]
            for m in cluster_masks
        ]
        prototypes = pa.record_batch([means, modes], schema=candidates.schema)
    return prototypes
