"""Tests that Python worker memory and the number of workers per search task do not grow with table size."""

import tracemalloc
from contextvars import copy_context

import numpy as np
import pytest

from tabknn import runtime
from tabknn.kernels.rows import PACKED, DistanceFormula, deserialize_table
from tabknn.kernels.tiles import HITS, TileSearch
from tabknn.search.hashed import approx_top_k_others
from tabknn.search.index import NeighborIndex
from tabknn.search.metrics import VectorMetric
from tests import brute_force
from tests.conftest import create_session_with_limits
from tests.test_search import METRIC, ROWS
from tests.test_search_costs import neighbors, make_vector_batch


def capture_materialized_tables(job):
    """Run a job and return its result along with every DataFrame it materializes."""
    materialized_dfs, context = [], copy_context()
    context.run(runtime._intermediate_frames.set, materialized_dfs)
    return context.run(job), materialized_dfs


def get_cell_sizes(materialized_dfs):
    return [
        len(deserialize_table(cell[PACKED]))
        for df in materialized_dfs
        if PACKED in df.columns
        for cell in df.collect()
    ]


def test_hashed_search_fallback_uses_small_cells(spark):
    rows = [
        *enumerate(np.random.default_rng(0).normal(size=(2000, 6)).tolist()),
        (-1, [1.0]),
        (-2, [2.0]),
    ]
    df = runtime.create_local_dataframe(
        create_session_with_limits(spark, bucket_rows=32),
        rows,
        "id long, v array<double>",
    )
    hits_df, materialized_dfs = capture_materialized_tables(
        lambda: approx_top_k_others(df, VectorMetric("v", "cosine"), 2, "id", 0.8)
    )
    cell_sizes = get_cell_sizes(materialized_dfs)
    hits = hits_df.toPandas()
    assert sum(cell_sizes) == len(rows) and max(cell_sizes) <= 256
    assert hits.groupby("id").neighbor_id.nunique().tolist() == [1, 1] + [2] * 2000


def test_vector_cells_are_split_to_fit_byte_limit(spark):
    rows = enumerate(np.random.default_rng(0).normal(size=(1000, 64)).tolist())
    df = runtime.create_local_dataframe(
        create_session_with_limits(spark, cell_bytes=200_000),
        rows,
        "id long, v array<float>",
    )
    cell_sizes = get_cell_sizes(
        capture_materialized_tables(
            lambda: NeighborIndex(df, VectorMetric("v", "manhattan"))
        )[1]
    )
    assert sum(cell_sizes) == 1000 and max(cell_sizes) * 64 * 4 <= 200_000


def test_search_retains_no_copy_of_high_dimensional_vectors():
    vectors = np.random.default_rng(0).standard_normal((100_000, 64), np.float32)
    cell = make_vector_batch(vectors)
    search = TileSearch(
        DistanceFormula("manhattan"), {"n_rows": "sum"}, ["id"], ["id"], 3, 0.0
    )
    tracemalloc.start()
    try:
        result_batches = search(cell, [cell[:4]])
        first_batch = next(result_batches)
        snapshot = tracemalloc.take_snapshot().filter_traces(
            [tracemalloc.DomainFilter(True, np.lib.tracemalloc_domain)]
        )
    finally:
        tracemalloc.stop()
    assert sum(trace.size for trace in snapshot.traces) < vectors.nbytes / 4
    expected_ids = [
        np.abs(vectors - query.astype(float)).sum(axis=1).argsort()[:3].tolist()
        for query in vectors[:4]
    ]
    assert [
        [hit["id"] for hit in hits] for hits in first_batch[HITS].to_pylist()
    ] == expected_ids


@pytest.fixture
def workers_per_task(spark, monkeypatch):
    """Return a function that verifies a search under given limits and returns the maximum Python operators per task."""

    def run_search(k, **limits):
        session = create_session_with_limits(spark, **limits)
        dataframe_cls = type(spark.range(0))
        operator_counts = []
        original_map_in_arrow = dataframe_cls.mapInArrow

        def spy_map_in_arrow(df, *args, **kwargs):
            mapped_df = original_map_in_arrow(df, *args, **kwargs)
            if df.sparkSession is session:
                plan = mapped_df._jdf.queryExecution().analyzed().toString()
                operator_counts.append(
                    plan.split("RepartitionByExpression")[0].count("MapInArrow")
                )
            return mapped_df

        monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
        input_df = session.createDataFrame(ROWS)
        actual = (
            NeighborIndex(input_df, METRIC)
            .totals_by_k(input_df, [k], ["id"])
            .select("id", "n_rows")
            .collect()
        )
        assert sorted(actual) == list(
            enumerate(
                neighbors(brute_force.distances(ROWS, ROWS, METRIC), k).sum(axis=1)
            )
        )
        return max(operator_counts)

    return run_search


def test_all_broadcast_levels_share_one_worker(workers_per_task):
    assert workers_per_task(10, cell_rows=32, cell_fanout=4) == 1


@pytest.mark.parametrize("k", [5, 20])
def test_probe_routing_and_bundling_share_one_worker(workers_per_task, k):
    assert workers_per_task(k, cell_rows=128, tile_queries=20, broadcast_bytes=0) == 1
