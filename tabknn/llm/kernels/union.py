"""Connected components of a bounded block of edges, using union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked components in place. On entry and exit, ``roots`` maps each node to its component's minimum node."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = (
            np.maximum(left, right)[left != right],
            np.minimum(left, right)[left != right],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``root``, the minimum node of its component."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, node_indices = np.unique(
            np.concatenate(edges, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
