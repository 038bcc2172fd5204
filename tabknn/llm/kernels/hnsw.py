"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors, built and searched in batches.

The graph follows Malkov and Yashunin (2016). Near-duplicates would fill each other's neighbor lists, so a vector that
is very close to an existing node is assigned to that node's group (its *bundle*) and gets no node of its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabknn.llm.kernels.arrays import run_starts, concat_ranges, chunk_slices

MAX_DEGREE = 32

_LINKS_PER_INSERT = 16
_EF_CONSTRUCTION = 40
_FIRST_BATCH, _LARGEST_BATCH = 64, 1024
# Maximum number of queries searched per batch, and the memory budget for their visited flags.
_WALKERS, _VISITED_BYTES = 256, 32 << 20
_PADDING_SIMILARITY = np.float32(-2)


class HnswGraph(NamedTuple):
    """Node vectors and edges. ``links[layer, node]`` lists neighbors, padded with -1. Node 0 is the entry point."""

    vectors: np.ndarray
    links: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest nodes, padded with -1, and their cosine similarities."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(range(len(self.links))):
            nearest, cosines = self.walk(
                layer, queries, nearest, 1 if layer else beam_width
            )
        return nearest, cosines

    def walk(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, starting from each query's entry points."""
        batch_size = int(np.clip(_VISITED_BYTES // len(self.vectors), 1, _WALKERS))
        results = [
            self._walk(layer, queries[rows], entry_points[rows], beam_width)
            for rows in chunk_slices(len(queries), batch_size)
        ]
        return np.concatenate([nodes for nodes, _ in results]), np.concatenate(
            [cosines for _, cosines in results]
        )

    def _walk(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        queries = queries.astype(np.float32)[:, :, None]
        # Each query has its own slice of visited flags, whose first slot is for the padding node -1.
        visited = np.zeros(len(queries) * (len(self.vectors) + 1), bool)
        visited_offsets = rows * (len(self.vectors) + 1) + 1
        visited[visited_offsets - 1] = True
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        cosines = np.full((len(queries), beam_width), _PADDING_SIMILARITY)
        in_frontier = np.zeros(nodes.shape, bool)
        neighbor_lists = [entry_points]
        while len(rows):
            unvisited, active = [], rows[:, 0]
            for neighbors in neighbor_lists:
                visited_idx = visited_offsets[active] + neighbors
                unvisited.append(~visited[visited_idx])
                visited[visited_idx] = True
            unvisited = np.hstack(unvisited)
            neighbors = np.hstack(neighbor_lists)
            new_cosines = np.where(
                unvisited,
                (self.vectors.take(neighbors, axis=0) @ queries[active])[:, :, 0],
                _PADDING_SIMILARITY,
            )
            updates = (
                (cosines, new_cosines),
                (nodes, neighbors),
                (in_frontier, unvisited),
            )
            merged = [np.hstack([old[active], new]) for old, new in updates]
            top_idx = (
                np.argpartition(merged[0], -beam_width, axis=1)[:, -beam_width:]
                + merged[0].shape[1] * np.arange(len(rows))[:, None]
            )
            cosines[active], nodes[active], in_frontier[active] = (
                values.take(top_idx) for values in merged
            )

            rows = rows[in_frontier[active].any(axis=1)]
            to_expand = np.argsort(
                np.where(in_frontier[rows[:, 0]], -cosines[rows[:, 0]], 2), axis=1
            )[:, : 1 + beam_width // 12]
            expanded = self.links[layer, nodes[rows, to_expand]]
            neighbor_lists = list(
                np.where(in_frontier[rows, to_expand, None], expanded, -1).transpose(
                    1, 0, 2
                )
            )
            in_frontier[rows, to_expand] = False
        return np.where(cosines > _PADDING_SIMILARITY, nodes, -1), cosines


def build_graph(
    vectors: np.ndarray, bundle_cosine: float
) -> tuple[HnswGraph, np.ndarray, np.ndarray]:
    """Index unit vectors and return the graph, each node's representative row, and the node assigned to each row."""
    levels = np.floor(
        np.random.default_rng(0).exponential(
            1 / np.log(_LINKS_PER_INSERT), len(vectors)
        )
    ).astype(int)
    levels[0] = levels.max()
    graph = HnswGraph(
        np.zeros(vectors.shape, np.float32),
        np.full((levels[0] + 1, len(vectors), MAX_DEGREE), -1, np.int32),
    )
    graph.vectors[0] = vectors[0]
    node_to_row = [0]
    row_to_node = np.zeros(len(vectors), np.int32)
    start = 1
    while start < len(vectors):
        rows = np.arange(
            start,
            min(
                start + np.clip(len(node_to_row) // 2, _FIRST_BATCH, _LARGEST_BATCH),
                len(vectors),
            ),
        )
        start, batch = rows[-1] + 1, vectors[rows]
        candidates = _candidates(graph, batch, levels[rows])
        nearest = candidates[0][
            np.arange(len(rows)),
            _cosine_similarities(graph, batch, candidates[0]).argmax(axis=1),
        ]
        row_to_node[rows] = nearest
        is_new = (
            np.einsum("ij,ij->i", batch, vectors[np.array(node_to_row)[nearest]])
            < bundle_cosine
        )

        batch_cosines = batch @ batch.T
        first_node = len(node_to_row)
        for i in np.flatnonzero(is_new):
            if is_new[i]:
                duplicates = (
                    i
                    + 1
                    + np.flatnonzero(
                        is_new[i + 1 :] & (batch_cosines[i, i + 1 :] >= bundle_cosine)
                    )
                )
                is_new[duplicates] = False
                row_to_node[rows[[i, *duplicates]]] = len(node_to_row)
                node_to_row.append(rows[i])
        graph.vectors[first_node : len(node_to_row)] = batch[is_new]

        for layer, layer_candidates in enumerate(candidates):
            if len(new_idx := np.flatnonzero(is_new & (levels[rows] >= layer))):
                # Graph search cannot find nodes from the same batch, so add them to each other's candidates directly.
                peers = np.argpartition(
                    -batch_cosines[np.ix_(new_idx, new_idx)],
                    min(_LINKS_PER_INSERT, len(new_idx) - 1),
                    axis=1,
                )
                nodes = row_to_node[rows[new_idx]]
                peers = nodes[peers[:, : _LINKS_PER_INSERT + 1]]
                _connect_nodes(
                    graph,
                    layer,
                    nodes,
                    np.hstack(
                        [
                            layer_candidates[new_idx],
                            np.where(peers == nodes[:, None], -1, peers),
                        ]
                    ),
                )
    return (
        HnswGraph(
            graph.vectors[: len(node_to_row)], graph.links[:, : len(node_to_row)]
        ),
        np.array(node_to_row),
        row_to_node,
    )


def _candidates(
    graph: HnswGraph, batch: np.ndarray, levels: np.ndarray
) -> list[np.ndarray]:
    """Return each vector's candidate neighbors per layer: a full beam up to its level, and a single node above it."""
    nearest = np.full((len(batch), _EF_CONSTRUCTION), -1, np.int32)
    nearest[:, 0], per_layer = 0, []
    for layer in reversed(range(len(graph.links))):
        for mask, beam_width in (
            (levels >= layer, _EF_CONSTRUCTION),
            (levels < layer, 1),
        ):
            if mask.any():
                nearest[mask, :beam_width] = graph.walk(
                    layer, batch[mask], nearest[mask, :beam_width], beam_width
                )[0]
        per_layer.insert(0, nearest.copy())
    return per_layer


def _cosine_similarities(
    graph: HnswGraph, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    products = (
        graph.vectors.take(nodes, axis=0) @ vectors.astype(np.float32)[:, :, None]
    )
    return np.where(nodes >= 0, products[:, :, 0], _PADDING_SIMILARITY)


def _connect_nodes(
    graph: HnswGraph, layer: int, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Link new nodes to their selected neighbors and add the reverse links."""
    neighbors = _select_neighbors(graph, nodes, candidates, _LINKS_PER_INSERT)
    links = graph.links[layer]
    links[nodes, : neighbors.shape[1]] = neighbors

    sources = np.broadcast_to(nodes[:, None], neighbors.shape).T[neighbors.T >= 0]
    targets = neighbors.T[neighbors.T >= 0]
    order = np.argsort(targets, kind="stable")
    group_starts = run_starts(targets[order])
    n_backlinks = np.minimum(
        np.diff(group_starts, append=len(order)), _LINKS_PER_INSERT
    )
    targets = targets[order[group_starts]]
    backlinks = np.full((len(targets), _LINKS_PER_INSERT), -1, np.int32)
    backlinks[np.arange(_LINKS_PER_INSERT) < n_backlinks[:, None]] = sources[
        order[concat_ranges(group_starts, n_backlinks)]
    ]
    backlinks[(backlinks[:, :, None] == links[targets][:, None, :]).any(axis=2)] = -1
    merged_links = -np.sort(-np.hstack([links[targets], backlinks]), axis=1)
    links[targets] = merged_links[:, :MAX_DEGREE]
    if (needs_pruning := merged_links[:, MAX_DEGREE] >= 0).any():
        links[targets[needs_pruning]] = _select_neighbors(
            graph, targets[needs_pruning], merged_links[needs_pruning], MAX_DEGREE
        )


def _select_neighbors(
    graph: HnswGraph, nodes: np.ndarray, candidates: np.ndarray, n_links: int
) -> np.ndarray:
    """Select up to ``n_links`` neighbors per node with the HNSW diversity heuristic.

    Candidates closer to the node than to any already selected neighbor come first, which keeps clusters connected.
    """
    if len(nodes) > _WALKERS:
        chunks = chunk_slices(len(nodes), _WALKERS)
        return np.vstack(
            [
                _select_neighbors(graph, nodes[rows], candidates[rows], n_links)
                for rows in chunks
            ]
        )
    cosines = _cosine_similarities(graph, graph.vectors[nodes], candidates)
    order = np.argsort(-cosines, axis=1)
    candidates, cosines = np.take_along_axis(candidates, order, 1), np.take_along_axis(
        cosines, order, 1
    )
    vectors = graph.vectors.take(candidates, axis=0)
    dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
    is_diverse = candidates >= 0
    for i in range(candidates.shape[1] - 1):
        is_diverse[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & is_diverse[:, i, None])
    return np.take_along_axis(
        candidates, np.argsort(~is_diverse, axis=1, kind="stable")[:, :n_links], 1
    )
