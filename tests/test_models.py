"""Test reports that have no SQL equivalent, using brute-force references or accuracy on held-out records."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabknn.models import validation
from tabknn.models.prototypes import cluster_k_prototypes
from tabknn.operators import sampling
from tabknn.plans import features, neighbors, other_tables, predictions
from tabknn.plans.features_sql import RAW_NUMERIC_COLUMN_TABLES
from tabknn.plans.other_tables_sql import VECTOR_NEIGHBORS_COSINE
from tabknn.plans.records import FARE_METRIC, FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from tabknn.search.metrics import MixedMetric
from tests import brute_force
from tests.compare import run_sql
from tests.conftest import create_session_with_limits

NUMBERS = list(NUMERIC_FEATURES)
TEXTS = list(TEXT_FEATURES)


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_nearest_neighbors_has_high_recall(spark, medium_tables):
    splits = brute_force.load_record_splits(medium_tables)
    approx = neighbors.approx_nearest_neighbors(
        create_session_with_limits(spark, cell_rows=128), medium_tables
    ).toPandas()
    dist = brute_force.distances(splits["test"], splits["train"], FARE_METRIC)
    query_idx = splits["test"].index.get_indexer(approx.id)
    neighbor_idx = splits["train"].index.get_indexer(approx.neighbor_id)
    assert approx.groupby("id").neighbor_id.nunique().tolist() == [10] * len(dist)
    assert list(approx.dist) == list(dist[query_idx, neighbor_idx])
    assert (
        approx.dist <= brute_force.kth_smallest_distance(dist, 10)[query_idx]
    ).groupby(approx.id).sum().min() == 9


def test_approx_vector_neighbors_has_high_recall(spark, tables, small_tables):
    approx = other_tables.approx_vector_neighbors(spark, tables).toPandas()
    exact = run_sql(VECTOR_NEIGHBORS_COSINE, tables).to_pandas()
    assert (
        approx.groupby("vec_id")
        .neighbor_id.nunique()
        .equals(exact.groupby("vec_id").neighbor_id.nunique())
    )
    matched = approx.merge(exact, on=["vec_id", "neighbor_id"])
    assert np.allclose(matched.dist_x, matched.dist_y, rtol=0, atol=1e-12)
    recall = (
        approx.dist <= approx.vec_id.map(exact.groupby("vec_id").dist.max()) + 1e-9
    ).mean()
    assert recall >= 0.8 and (recall < 1 or tables != small_tables)


def test_estimated_mae_is_within_tolerance_with_label_outliers(spark):
    label_expr = "round((x / 10 + 4 * randn(1)) * if(id % 997 = 0, 100, 1)) AS label"
    df = (
        spark.range(60_000)
        .selectExpr("id", "id % 401 AS x")
        .selectExpr("*", label_expr)
    )
    split = sampling.split_train_test(df, train_share=0.2)
    metric = MixedMetric(["x"])
    exact = validation.sweep_k(split, metric, [5]).first().mae
    estimate = validation.estimate_mae(split, metric, [5], tolerance=0.05)[5]
    assert 1e-5 < abs(estimate - exact) <= 0.05 * exact


def test_approx_quantile_bounds_are_within_rank_tolerance(spark, tables):
    quantiles = features.approx_quantile_buckets(spark, tables).collect()
    assert len(quantiles) == 9 * len(RAW_NUMERIC_COLUMN_TABLES)
    columns = {
        name: run_sql(
            f"SELECT {name}::DOUBLE FROM {table} WHERE isfinite({name})", tables
        )[0].to_numpy()
        for name, table in RAW_NUMERIC_COLUMN_TABLES.items()
    }
    for name, decile, n, bound in quantiles:
        assert n == len(columns[name]) and bound in columns[name]
        assert (columns[name] < bound).sum() <= (decile / 10 + 0.005) * n + 1
        assert (columns[name] <= bound).sum() >= (decile / 10 - 0.005) * n - 1


def test_linear_model_matches_per_product_ridge_regression(either, tables):
    splits = brute_force.load_record_splits(tables)
    result = predictions.linear_fare_model(either, tables).toPandas().set_index("id")
    assert sorted(result.index) == sorted(splits["test"].index)
    for (company, product), test in splits["test"].groupby(["cab_type", "name"]):
        train = splits["train"][
            (splits["train"].cab_type == company) & (splits["train"].name == product)
        ]
        expected = splits["train"].label.mean()
        if len(train):
            design_matrix = np.r_[
                np.c_[np.ones(len(train)), train[NUMBERS]], np.eye(10)[1:]
            ]
            coefficients, *_ = np.linalg.lstsq(
                design_matrix, np.r_[train.label, [0] * 9]
            )
            expected = np.c_[np.ones(len(test)), test[NUMBERS]] @ coefficients
        assert set(result.n_train[test.index]) == {len(train)}
        assert np.allclose(result.prediction[test.index], expected, atol=1e-6, rtol=0)


def test_tree_model_halves_mae_of_mean_baseline(spark, small_tables):
    result = predictions.tree_fare_model(spark, small_tables).toPandas()
    splits = brute_force.load_record_splits(small_tables)
    assert (result.label - result.prediction).abs().mean() <= (
        result.label - splits["train"].label.mean()
    ).abs().mean() / 2


def test_tree_model_handles_unseen_categories_and_is_consistent_for_equal_features(
    spark, odd_tables
):
    test = brute_force.load_record_splits(odd_tables)["test"]
    test = test.assign(
        prediction=predictions.tree_fare_model(spark, odd_tables)
        .toPandas()
        .set_index("id")
        .prediction
    )
    assert np.isfinite(test.prediction).all()
    assert test.groupby(list(FEATURES)).prediction.nunique().max() == 1


def compute_prototypes(records: pd.DataFrame, cluster_ids: pd.Series) -> pd.DataFrame:
    clusters = records.groupby(cluster_ids)
    return (
        clusters[NUMBERS]
        .mean()
        .join(clusters[TEXTS].agg(lambda values: min(values.mode())))
    )


def test_k_prototypes_finds_small_outlier_cluster_and_raises_if_not_converged(spark):
    df = spark.range(50_000).selectExpr("id", "if(id < 2, 1e9, id % 100) AS x")
    cluster_sizes = (
        cluster_k_prototypes(df, MixedMetric(["x"]), 2).groupBy("group_no").count()
    )
    assert sorted(size for _, size in cluster_sizes.collect()) == [2, 49_998]
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_k_prototypes(df.limit(50), MixedMetric(["x"]), 2, max_passes=1)


@pytest.mark.parametrize(
    ("report", "n_lone", "n_empty"),
    [
        (neighbors.approx_nearest_neighbors, 0, 0),
        (other_tables.approx_vector_neighbors, 0, 0),
        (features.approx_quantile_buckets, 72, 0),
        (predictions.linear_fare_model, 0, 0),
        (predictions.tree_fare_model, 0, 0),
    ],
)
def test_reports_handle_single_row_and_empty_tables(
    spark, lone_tables, empty_tables, report, n_lone, n_empty
):
    assert [
        len(report(spark, data_dir).collect())
        for data_dir in (lone_tables, empty_tables)
    ] == [n_lone, n_empty]
