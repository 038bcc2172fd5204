"""Brute-force NumPy reference implementations of the distances and predictions."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from tabknn.plans.records_sql import LABELED_RECORDS
from tabknn.search.metrics import MixedMetric
from tests.compare import run_sql


def distances(
    queries: pd.DataFrame, references: pd.DataFrame, metric: MixedMetric
) -> np.ndarray:
    """Compute the pairwise mixed-distance matrix, with one row per query."""
    shape = len(queries), len(references)
    numeric_dist, query_sq_norm, ref_sq_norm, mismatches = np.zeros((4, *shape))
    for name in metric.numeric:
        query_vals, ref_vals = (
            queries[name].to_numpy()[:, None],
            references[name].to_numpy(),
        )
        if (
            query_vals.dtype != np.float32
            or name in metric.weights
            or metric.norm == "cosine"
        ):
            query_vals, ref_vals = (
                x.astype(float) * metric.weights.get(name, 1)
                for x in (query_vals, ref_vals)
            )
        diff = (query_vals - ref_vals).astype(float)
        numeric_dist += {
            "euclidean": diff**2,
            "manhattan": abs(diff),
            "cosine": query_vals * ref_vals,
        }[metric.norm]
        query_sq_norm += query_vals**2
        ref_sq_norm += ref_vals**2
    if metric.norm == "euclidean":
        numeric_dist = np.sqrt(numeric_dist)
    if metric.norm == "cosine":
        norm_product = np.sqrt(query_sq_norm * ref_sq_norm)
        numeric_dist = 1 - np.divide(
            numeric_dist, norm_product, out=np.zeros(shape), where=norm_product > 0
        )
    for name in metric.categorical:
        mismatches += (
            queries[name].to_numpy()[:, None] != references[name].to_numpy()
        ) * metric.weights.get(name, 1)
    return numeric_dist * (
        len(metric.numeric) / len(metric.features)
    ) + mismatches / len(metric.features)


def kth_smallest_distance(dist: np.ndarray, k: int) -> np.ndarray:
    """Return each query's k-th smallest distance, or its largest if there are fewer than k."""
    return np.sort(dist, axis=1)[:, min(k, dist.shape[1]) - 1]


def mae(
    train: pd.DataFrame,
    held_out: pd.DataFrame,
    metric: MixedMetric,
    k: int,
    margin: float = 0.0,
) -> float:
    """Compute the mean absolute error of k-NN regression, including ties and rounding fares to cents."""
    dist = distances(held_out, train, metric)
    is_neighbor = dist <= kth_smallest_distance(dist, k)[:, None] + margin
    predicted_cents = np.rint(
        is_neighbor @ train["label"].to_numpy() * 100 / is_neighbor.sum(axis=1)
    )
    return float(
        np.abs(predicted_cents - np.rint(held_out["label"].to_numpy() * 100)).mean()
        / 100
    )


def load_record_splits(data_dir: str) -> dict[str, pd.DataFrame]:
    """Load ``all`` records, their ``test``/``train`` split, and the ``validation``/``fitting`` split of ``train``."""
    records = run_sql(LABELED_RECORDS, data_dir).to_pandas()
    shuffled = records.sort_values(
        "id",
        key=lambda ids: ids.map(lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest()),
    )
    test_end, validation_end = (
        len(shuffled) - len(shuffled) * fifths // 5 for fifths in (4, 3)
    )
    splits = {
        "all": slice(None),
        "test": slice(test_end),
        "train": slice(test_end, None),
    }
    splits |= {
        "validation": slice(test_end, validation_end),
        "fitting": slice(validation_end, None),
    }
    return {
        name: shuffled.iloc[row_slice].set_index("id")
        for name, row_slice in splits.items()
    }
