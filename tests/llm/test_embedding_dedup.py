"""Tests for HNSW near-duplicate vector search, checked against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabknn.llm.embedding_dedup import find_near_duplicate_vectors
from tabknn.llm.kernels import hnsw, shards
from tabknn.runtime import create_local_dataframe
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force(either):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(900, 24)))
    near_duplicates = base[:200] + rng.uniform(0.02, 0.09, (200, 1)) * rng.normal(
        size=(200, 24)
    )
    dense_cluster, sparse_cluster = (
        base[n] + noise * rng.normal(size=(300, 24))
        for n, noise in ((300, 0.01), (301, 0.045))
    )
    arc = np.outer(np.cos(np.arange(20) / 4), base[302]) + np.outer(
        np.sin(np.arange(20) / 4), base[303]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                near_duplicates,
                dense_cluster,
                sparse_cluster,
                arc,
                np.tile(base[304] * 7, (200, 1)),
            ]
        )
    )

    vectors_df = create_local_dataframe(either, enumerate(vectors.tolist()), SCHEMA)
    result = (
        find_near_duplicate_vectors(vectors_df, shard_bytes=300_000)
        .toPandas()
        .sort_values("vec_id")
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    assert list(result.n_links) == list(adjacency.sum(axis=1))
    assert list(result.component_id) == list(
        find_connected_components(range(len(vectors)), np.argwhere(adjacency)).values()
    )
    assert (
        list(result.kept) == list(result.vec_id == result.component_id)
        and result.audited_recall.min() >= 0.95
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (24, [2.0]), (25, [3.0])]
    vectors_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["row", "shard", "vector"], F.lit("extra"))
    )
    actual = Counter(
        map(
            tuple,
            find_near_duplicate_vectors(vectors_df).drop("audited_recall").collect(),
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(12), None, 22, 23)]
    linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert actual == Counter(singletons + linked)


def test_hnsw_graph_has_multiple_layers_and_high_recall():
    rng = np.random.default_rng(2)
    vectors = unit(
        np.repeat(rng.normal(size=(40, 16)), 80, axis=0)
        + 0.3 * rng.normal(size=(3200, 16))
    )
    queries, vectors = np.split(rng.permutation(vectors), [200])
    graph, leaders, _ = hnsw.build_graph(vectors, bundle_cosine=2)
    assert len(graph.links) > 1 and len(leaders) == len(vectors)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, graph.search(queries, 24)[0])
            ]
        )
        > 0.97
    )


def test_tuning_increases_beam_width_for_degraded_graph():
    vectors = unit(np.random.default_rng(3).normal(size=(1500, 32)))
    graph, _, _ = hnsw.build_graph(vectors, bundle_cosine=2)
    baseline_width, _ = shards._tune_beam_width(vectors, graph, 0.95, 0.95)
    graph.links[:, :, 4:] = -1
    degraded_width, recall = shards._tune_beam_width(vectors, graph, 0.95, 0.95)
    assert degraded_width > 2 * baseline_width and recall >= 0.95


def test_empty_input_and_invalid_threshold(spark):
    assert (
        find_near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(
            create_local_dataframe(spark, [], SCHEMA), threshold=1.5
        )
