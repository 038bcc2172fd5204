"""A binary decision tree for small labelled datasets that tasks can evaluate without a JVM."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SplitNode(NamedTuple):
    """An internal node. Each child is either another split or a boolean leaf prediction."""

    feature: int
    threshold: float
    below: SplitNode | bool
    above: SplitNode | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> SplitNode | bool:
    """Split on minimum Gini impurity until a node is pure or at ``max_depth``. Tied or empty leaves predict True."""
    candidates = [
        (
            _gini_impurity(labels[values <= threshold])
            + _gini_impurity(labels[values > threshold]),
            feature,
            threshold,
        )
        for feature, values in enumerate(
            features.T if max_depth and _gini_impurity(labels) else []
        )
        for threshold in np.convolve(np.unique(values), [0.5, 0.5])[1:-1]
    ]
    if not candidates:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, threshold = min(candidates)
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_below, ~is_below)
    )
    return SplitNode(feature, float(threshold), below, above)


def predict_row(tree: SplitNode | bool, row: list[float]) -> bool:
    """Predict the label for one row of features."""
    while not isinstance(tree, bool):
        tree = tree.below if row[tree.feature] <= tree.threshold else tree.above
    return tree


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean()) if len(labels) else 0.0
