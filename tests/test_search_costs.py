"""Regression tests for the shuffle, storage and memory costs of searches. Each checks a cost bound and the result."""

import os
import tracemalloc
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabknn import runtime
from tabknn.kernels.rows import CATEGORIES, CELL, NUMBERS, DistanceFormula, by_cell
from tabknn.kernels.tiles import HITS, RADIUS, TileSearch
from tabknn.models import validation
from tabknn.models.knn import KnnClassifier, KnnRegressor
from tabknn.operators.sampling import assign_folds
from tabknn.search import agreement, cells
from tabknn.search.index import NeighborIndex
from tabknn.search.metrics import MixedMetric
from tests import brute_force
from tests.compare import get_physical_plan
from tests.conftest import create_session_with_limits
from tests.test_search import METRIC, QUERIES, ROWS


def neighbors(dist, k, margin=0):
    return np.isfinite(dist) & (
        dist
        <= brute_force.kth_smallest_distance(dist, min(k, dist.shape[1]))[:, None]
        + margin
    )


@pytest.mark.parametrize(
    ("limits", "margin"), [("spark", 0), ("nested", 1e-9), ("tight", 0)]
)
def test_large_k_regression_aggregates_without_window_function(request, limits, margin):
    session = request.getfixturevalue(limits)
    ks = [3, 20, 5000]
    model = KnnRegressor(
        session.createDataFrame(ROWS), METRIC, margin=margin, extremes=True
    )
    dist = brute_force.distances(QUERIES, ROWS, METRIC)
    labels = ROWS.label.to_numpy()
    for selected_ks in (ks[:2], ks) if limits == "nested" else (ks[:2],):
        predictions_df = model.predict(session.createDataFrame(QUERIES), selected_ks)
        assert "Window" not in get_physical_plan(predictions_df)
        actual = predictions_df.toPandas().sort_values("id")
        for k in selected_ks:
            is_neighbor = neighbors(dist, k, margin)
            actual_for_k = actual[actual.k == k]
            assert list(actual_for_k.n_neighbors) == list(is_neighbor.sum(axis=1))
            assert list(actual_for_k.kth_dist) == list((dist * is_neighbor).max(axis=1))
            assert list(actual_for_k.mean_label) == list(
                is_neighbor @ labels / is_neighbor.sum(axis=1)
            )
            assert list(actual_for_k.high_label) == list(
                (is_neighbor * labels).max(axis=1)
            )


def make_vector_batch(vectors):
    n_rows, n_dims = vectors.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32)
    numbers = pa.ListArray.from_arrays(offsets * n_dims, vectors.ravel())
    categories = pa.ListArray.from_arrays(offsets * 0, pa.array([], pa.string()))
    extra_columns = {
        "n_rows": np.ones(n_rows, np.int64),
        RADIUS: np.full(n_rows, np.inf),
    }
    return pa.record_batch(
        {NUMBERS: numbers, CATEGORIES: categories, "id": offsets[:-1], **extra_columns}
    )


def test_many_ties_are_aggregated_in_small_query_batches():
    hypercube_vertices = (np.arange(4096)[:, None] >> np.arange(12) & 1) * 2.0 - 1
    search = TileSearch(
        DistanceFormula("euclidean"), {"n_rows": "sum"}, [], ["id"], 5, 0.0
    )
    result_batches = list(
        search(
            make_vector_batch(hypercube_vertices),
            [make_vector_batch(np.zeros((600, 12)))],
        )
    )
    assert max(map(len, result_batches)) <= 128
    assert (
        pa.Table.from_batches(result_batches)[HITS].to_pylist()
        == [[{"dist": 12**0.5, "n_rows": 4096}]] * 600
    )


def test_materialize_with_cleanup_deletes_intermediate_checkpoints(spark):
    def checkpoint_exists(df):
        return os.path.exists(
            urlparse(
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            ).path
        )

    def build_result():
        intermediate_dfs.extend(
            runtime.run_concurrently(
                spark, [lambda: runtime.materialize(input_df.where("id < 4"))]
            )
        )
        return intermediate_dfs[0].where("id > 1")

    input_df = runtime.materialize(spark.range(9))
    intermediate_dfs = []
    result_df = runtime.materialize_with_cleanup(build_result)
    assert [
        checkpoint_exists(df) for df in (input_df, *intermediate_dfs, result_df)
    ] == [True, False, True]
    assert sorted(result_df.collect()) == [(2,), (3,)]


@pytest.mark.parametrize("limits", ["spark", "nested"])
def test_nearest_lists_avoids_shuffle_for_small_index(request, limits):
    session = request.getfixturevalue(limits)
    index = NeighborIndex(session.createDataFrame(ROWS), METRIC, tags=["id"])
    neighbor_lists_df = index.nearest_lists(session.createDataFrame(QUERIES), 4, ["id"])
    assert ("Exchange" in get_physical_plan(neighbor_lists_df)) == (limits == "nested")
    expected = np.argwhere(
        neighbors(brute_force.distances(QUERIES, ROWS, METRIC), 4)
    ).tolist()
    assert (
        sorted(
            [row.id, hit.neighbor_id]
            for row in neighbor_lists_df.collect()
            for hit in row.hits
        )
        == expected
    )


@pytest.fixture
def indexed(spark, monkeypatch):
    """Return a session with small cells and a list that records the point count of each index built in it."""
    session = create_session_with_limits(spark, cell_rows=64)
    index_sizes = []
    original_planned_sizes = cells._planned_sizes

    def spy_planned_sizes(points, size_factor):
        index_sizes.extend([points.n_rows] * (points.frame.sparkSession is session))
        return original_planned_sizes(points, size_factor)

    monkeypatch.setattr(cells, "_planned_sizes", spy_planned_sizes)
    return session, index_sizes


def expected_errors_by_group(pdf, groups, candidate_mask, k):
    is_neighbor = neighbors(
        np.where(candidate_mask, brute_force.distances(pdf, pdf, METRIC), np.inf), k
    )
    labels = pdf.label.to_numpy()
    neighbor_counts = np.where(is_neighbor.any(axis=1), is_neighbor.sum(axis=1), np.nan)
    abs_error_cents = np.abs(
        np.rint(is_neighbor @ labels * 100 / neighbor_counts) - labels * 100
    )
    return pytest.approx(
        list(pd.Series(abs_error_cents / 100).groupby(groups).mean()), nan_ok=True
    )


def test_cross_validation_shares_one_index_across_folds(indexed):
    (session, index_sizes), pdf = indexed, ROWS.assign(y=ROWS.id / 500)
    materialized = runtime.materialize_with_size(session.createDataFrame(pdf))
    actual = (
        validation.cross_validate(materialized, METRIC, [2, 20], 3)
        .toPandas()
        .sort_values("fold")
    )
    folds = (
        assign_folds(materialized.frame, 3).toPandas().sort_values("id").fold.to_numpy()
    )
    assert index_sizes == [len(pdf)]
    for k in (2, 20):
        assert list(actual.mae[actual.k == k]) == expected_errors_by_group(
            pdf, folds, folds != folds[:, None], k
        )


def test_cosine_search_memory_stays_below_twice_the_cell_size():
    vectors = np.random.default_rng(0).standard_normal((100_000, 64), np.float32)
    cell = make_vector_batch(vectors)
    search = TileSearch(
        DistanceFormula("cosine"), {"n_rows": "sum"}, ["id"], ["id"], 1, 0.0
    )
    tracemalloc.start()
    try:
        result_batches = search(cell, [cell[:200]])
        first_batch = next(result_batches)
        snapshot = tracemalloc.take_snapshot().filter_traces(
            [tracemalloc.DomainFilter(True, np.lib.tracemalloc_domain)]
        )
    finally:
        tracemalloc.stop()
    assert sum(trace.size for trace in snapshot.traces) < 2 * vectors.nbytes
    assert (
        first_batch[HITS].flatten().field("id").to_pylist()
        == first_batch["id"].to_pylist()
    )


def test_backtest_reindexes_few_rows(indexed):
    (session, index_sizes), pdf = indexed, ROWS.assign(
        y=ROWS.id % 97 / 50, week=np.sqrt(ROWS.id).astype(int)
    )
    actual = (
        validation.backtest(session.createDataFrame(pdf), METRIC, 3, "week")
        .toPandas()
        .sort_values("week")
    )
    weeks = pdf.week.to_numpy()
    assert sum(index_sizes) <= len(pdf) * 8 / 7
    assert list(actual.n_train) == [week**2 for week in range(30)]
    assert list(actual.mae) == expected_errors_by_group(
        pdf, weeks, weeks < weeks[:, None], 3
    )


def test_interleaved_scopes_are_grouped_into_one_batch_per_cell():
    input_batch = pa.record_batch({CELL: ["0", "1"] * 500})
    assert [
        len(batch)
        for batch in by_cell([input_batch], lambda table, batches: batches, {})
    ] == [500, 500]


def test_rows_are_prefiltered_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    session = create_session_with_limits(spark, broadcast_bytes=2000)
    pass_rates = []
    original_prefilter = agreement._perhaps_wanted

    def spy_prefilter(candidates_df, keys_df, n_words):
        filtered_df = original_prefilter(candidates_df, keys_df, n_words)
        if candidates_df.sparkSession is session:
            pass_rates.append(filtered_df.count() / candidates_df.count())
        return filtered_df

    monkeypatch.setattr(agreement, "_perhaps_wanted", spy_prefilter)
    values = np.random.default_rng(1).integers(0, 9, (1040, 6))
    metric = MixedMetric(categorical="abcdef")
    pdf = pd.DataFrame(values.astype(str), columns=list("abcdef")).assign(
        id=range(1040), label=1.0
    )
    model = KnnRegressor(session.createDataFrame(pdf[40:]), metric)
    actual = (
        model.predict(session.createDataFrame(pdf[:40]), [1])
        .toPandas()
        .sort_values("id")
    )
    assert list(actual.n_neighbors) == list(
        neighbors((values[:40, None] != values[40:]).sum(axis=2), 1).sum(axis=1)
    )
    assert pass_rates[0] < 0.3


def test_large_k_classification_counts_votes_without_window_function(nested):
    train_pdf = ROWS.assign(label=ROWS.id % 4)
    predictions_df = KnnClassifier(nested.createDataFrame(train_pdf), METRIC).predict(
        nested.createDataFrame(QUERIES), [2, 20]
    )
    assert "Window" not in get_physical_plan(predictions_df)
    actual = predictions_df.toPandas().sort_values("id")
    for k in (2, 20):
        votes = (
            neighbors(brute_force.distances(QUERIES, train_pdf, METRIC), k)
            @ np.eye(4)[train_pdf.label]
        )
        k_mask = actual.k == k
        assert list(actual.prediction[k_mask]) == list(votes.argmax(axis=1))
        assert list(actual.n_votes[k_mask]) == list(votes.max(axis=1))
