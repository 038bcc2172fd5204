"""Indexes one shard of vectors, and finds the links between the vectors of two indexed shards.

Each graph node is the leader of a cluster (bundle) of vectors within half the threshold angle of it, so all vectors in
a cluster link to each other. Links are counted and merged into connected components inside the task, and are never
materialized as an edge list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabknn.llm.kernels.arrays import lengths_to_offsets
from tabknn.llm.kernels.hnsw import MAX_DEGREE, HnswGraph, build_graph
from tabknn.llm.kernels.union import union_components

INDEX_SCHEMA = "size int, shard int, row bigint, vec_id bigint, vector array<double>, node int, links array<int>"
LINK_SCHEMA = (
    "row bigint, vec_id bigint, n_links bigint, linked_id bigint, recall double"
)

_INITIAL_BEAM_WIDTH = 16
_RECALL_SAMPLE_SIZE = 256
_BLOCK_CELLS = 1 << 21
# Angle tolerances in radians, which exceed the rounding error in single and double precision respectively.
_ROUGH, _FINE = 2e-3, 1e-6


class Shard(NamedTuple):
    """A shard's unit vectors grouped by node, leader first, with each cluster's start offset and angular radius."""

    vectors: np.ndarray
    offsets: np.ndarray
    radii: np.ndarray
    graph: HnswGraph

    @classmethod
    def of(cls, rows: pa.Table) -> Shard:
        """Build a shard from sorted index rows."""
        vectors = _unit_vectors(rows)
        offsets = lengths_to_offsets(np.bincount(rows["node"].to_numpy()))
        leaders = vectors[offsets[:-1]]
        adjacency = rows["links"].take(offsets[:-1]).combine_chunks()
        angles = _cosine_to_angle(
            np.einsum("ij,ij->i", vectors, np.repeat(leaders, np.diff(offsets), axis=0))
        )
        lengths = adjacency.value_lengths().to_numpy()
        links = np.full((len(leaders), lengths.max()), -1, np.int32)
        links[np.arange(lengths.max()) < lengths[:, None]] = (
            adjacency.flatten().to_numpy()
        )
        graph = HnswGraph(
            leaders.astype(np.float32),
            links.reshape(len(leaders), -1, MAX_DEGREE).transpose(1, 0, 2),
        )
        return cls(vectors, offsets, np.maximum.reduceat(angles, offsets[:-1]), graph)

    def per_row(self, per_node: np.ndarray) -> np.ndarray:
        """Repeat each node's value for every row in its cluster."""
        return np.repeat(per_node, np.diff(self.offsets))


def index_shard(rows: pa.Table, threshold: float) -> pa.Table:
    """Build an HNSW index, adding each row's ``node`` and, for leader rows, the per-layer neighbors in ``links``."""
    rows = rows.sort_by("vec_id").take(np.random.default_rng(0).permutation(len(rows)))
    graph, leaders, node_ids = build_graph(
        _unit_vectors(rows), np.cos(np.arccos(threshold) / 2 - _FINE)
    )
    layers = np.arange(len(graph.links))
    top_layer = ((graph.links >= 0).any(axis=2).T * layers).max(axis=1)
    neighbors = graph.links.transpose(1, 0, 2)[layers <= top_layer[:, None]].ravel()
    adjacency = pa.ListArray.from_arrays(
        lengths_to_offsets((top_layer + 1) * MAX_DEGREE), neighbors
    )
    is_non_leader = leaders[node_ids] != np.arange(len(rows))
    links = adjacency.take(pa.array(node_ids, mask=is_non_leader))
    return rows.append_column("node", pa.array(node_ids)).append_column("links", links)


def link_shards(rows: pa.Table, threshold: float, min_recall: float) -> pa.Table:
    """Join the index rows of a ``shard`` and its ``partner``, which may be itself, into ``LINK_SCHEMA`` rows."""
    sort_keys = rows["row"], rows["links"].is_null(), rows["node"], rows["shard"]
    rows = rows.take(np.lexsort([key.to_numpy() for key in sort_keys]))
    start = int(np.searchsorted(rows["shard"].to_numpy(), rows["shard"][-1].as_py()))
    if not start and rows["shard"][0] != rows["partner"][0]:
        return pa.table({})
    right = Shard.of(rows[start:])
    left = Shard.of(rows[:start]) if start else right

    forward = _find_candidate_nodes(left, right, threshold, min_recall)
    reverse = (
        _find_candidate_nodes(right, left, threshold, min_recall) if start else forward
    )
    (pairs, left_dense, recall), (reverse_pairs, right_dense, reverse_recall) = (
        forward,
        reverse,
    )
    acc = _LinkAccumulator(left, right, start, threshold)
    a, b = np.unique(np.hstack([pairs, reverse_pairs[::-1]]), axis=1)
    is_sparse = ~left_dense[a] & ~right_dense[b]
    acc.add_bundles(a[is_sparse], b[is_sparse])
    left_dense_rows = left.per_row(left_dense)
    right_dense_rows = right.per_row(right_dense)
    acc.compare(np.flatnonzero(left_dense_rows), np.arange(len(right_dense_rows)))
    acc.compare(np.flatnonzero(~left_dense_rows), np.flatnonzero(right_dense_rows))

    columns = {
        "n_links": acc.n_links,
        "linked_id": rows["vec_id"].take(acc.roots),
        "recall": np.full(len(rows), min(recall, reverse_recall)),
    }
    return pa.table({"row": rows["row"], "vec_id": rows["vec_id"]} | columns).filter(
        (acc.n_links > 0) | (start == 0)
    )


def _find_candidate_nodes(
    query_shard: Shard, shard: Shard, threshold: float, min_recall: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return node pairs whose clusters may link, a mask of query nodes too dense for beam search, and the recall."""
    beam_width, recall = _tune_beam_width(
        query_shard.graph.vectors, shard.graph, threshold, min_recall
    )
    batch_size = max(_BLOCK_CELLS // beam_width, 1)
    pairs = []
    dense_masks = []
    for i in range(0, len(query_shard.radii), batch_size):
        nodes, cosines = _search(
            shard.graph, query_shard.graph.vectors[i : i + batch_size], beam_width
        )
        max_angle = (
            np.arccos(threshold)
            + query_shard.radii[i : i + batch_size, None]
            + shard.radii[nodes]
            + _ROUGH
        )
        is_candidate = (nodes >= 0) & (_cosine_to_angle(cosines) <= max_angle)
        dense_masks.append(is_candidate.sum(axis=1) > _INITIAL_BEAM_WIDTH // 2)
        is_candidate &= ~dense_masks[-1][:, None]
        pairs.append([i + np.nonzero(is_candidate)[0], nodes[is_candidate]])
    if query_shard is shard:
        pairs.append([np.arange(len(shard.radii))] * 2)
    return np.hstack(pairs), np.concatenate(dense_masks), recall


def _tune_beam_width(
    queries: np.ndarray, graph: HnswGraph, threshold: float, min_recall: float
) -> tuple[int, float]:
    """Widen the beam until recall against brute force reaches ``min_recall``, and return the width and its recall.

    Recall is measured separately on a sample of the queries, which may have no links at all, and on synthetic probes
    just inside the threshold angle of random nodes, where links are hardest to find.
    """
    rng = np.random.default_rng(0)
    anchors = rng.choice(graph.vectors, _RECALL_SAMPLE_SIZE)
    ortho = rng.standard_normal(anchors.shape)
    ortho -= anchors * np.einsum("ij,ij->i", ortho, anchors)[:, None]
    angle = 0.99 * np.arccos(threshold)
    probes = np.cos(angle) * anchors + np.sin(angle) * ortho / np.linalg.norm(
        ortho, axis=1, keepdims=True
    ).clip(1e-12)
    samples = [
        sample.astype(np.float32)
        for sample in (probes, rng.choice(queries, _RECALL_SAMPLE_SIZE))
    ]
    truths = [
        np.vstack(
            [chunk @ graph.vectors.T >= threshold for chunk in np.split(sample, 8)]
        )
        for sample in samples
    ]

    def measure_recall(
        sample: np.ndarray, ground_truth: np.ndarray, beam_width: int
    ) -> float:
        if not (has_neighbors := ground_truth.any(axis=1)).any():
            return 1.0
        nodes = _search(graph, sample[has_neighbors], beam_width)[0]
        ground_truth = ground_truth[has_neighbors]
        n_found = (np.take_along_axis(ground_truth, nodes, 1) & (nodes >= 0)).sum(
            axis=1
        )
        return np.mean(n_found / np.minimum(ground_truth.sum(axis=1), beam_width))

    beam_width = _INITIAL_BEAM_WIDTH
    while (
        recall := min(
            measure_recall(*eval_set, beam_width) for eval_set in zip(samples, truths)
        )
    ) < min_recall:
        beam_width += beam_width // 2
    return beam_width, recall


def _search(
    graph: HnswGraph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search the graph. A beam as wide as the graph falls back to brute force, which also finds unreachable nodes."""
    if beam_width < len(graph.vectors):
        return graph.search(queries, beam_width)
    return (
        np.tile(np.arange(len(graph.vectors)), (len(queries), 1)),
        queries @ graph.vectors.T,
    )


class _LinkAccumulator:
    """Tracks each row's link count and component. The right shard's rows begin at ``start``, or 0 in a self-join."""

    def __init__(self, left: Shard, right: Shard, start: int, threshold: float) -> None:
        self._left = left
        self._right = right
        self._start = start
        self._threshold = threshold
        self._ends = np.zeros(start + len(right.vectors), np.int64)
        self.roots = np.zeros_like(self._ends)
        for shard, offset in ((left, 0), (right, start)):
            self.roots[offset : offset + len(shard.vectors)] = offset + shard.per_row(
                shard.offsets[:-1]
            )

    @property
    def n_links(self) -> np.ndarray:
        # A self-join counts every link in both directions, and matches every vector with itself.
        return self._ends if self._start else self._ends // 2 - 1

    def add_bundles(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add the links between pairs of clusters, in bulk where the triangle inequality guarantees them."""
        left, right = self._left, self._right
        cosines = np.einsum(
            "ij,ij->i", left.vectors[left.offsets[a]], right.vectors[right.offsets[b]]
        )
        slack = np.arccos(self._threshold) - _cosine_to_angle(cosines)
        radii = left.radii[a] + right.radii[b] + _FINE
        all_linked = slack >= radii
        for shard, nodes, other, other_nodes, start in (
            (left, a, right, b, 0),
            (right, b, left, a, self._start),
        ):
            per_node = np.bincount(
                nodes[all_linked],
                np.diff(other.offsets)[other_nodes[all_linked]],
                len(shard.radii),
            )
            self._ends[start : start + len(shard.vectors)] += shard.per_row(
                per_node.astype(np.int64)
            )
        union_components(
            self.roots,
            left.offsets[a[all_linked]],
            self._start + right.offsets[b[all_linked]],
        )
        needs_comparison = ~all_linked & (slack >= -radii)
        for i, j in zip(a[needs_comparison], b[needs_comparison]):
            self.compare(
                np.arange(*left.offsets[i : i + 2]),
                np.arange(*right.offsets[j : j + 2]),
            )

    def compare(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Add the links between left and right shard rows by brute-force cosine similarity, in blocks."""
        block_size = _BLOCK_CELLS // (len(right_rows) + 1) + 1
        right_vectors = self._right.vectors[right_rows].T
        right_rows = right_rows + self._start
        for offset in range(0, len(left_rows), block_size):
            block = left_rows[offset : offset + block_size]
            is_linked = self._left.vectors[block] @ right_vectors >= self._threshold
            self._ends[block] += is_linked.sum(axis=1)
            self._ends[right_rows] += is_linked.sum(axis=0)
            i, j = np.nonzero(
                is_linked & (self.roots[block, None] != self.roots[right_rows])
            )
            union_components(self.roots, block[i], right_rows[j])


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
