"""Tests for the data that searches shuffle and materialize while computing neighbor aggregates."""

import numpy as np
import pandas as pd
import pytest

from tabknn.kernels.bundles import BUNDLE
from tabknn.kernels.rows import ROW
from tabknn.kernels.tiles import HITS
from tabknn.models.knn import KnnRegressor
from tabknn.operators.sampling import split_train_validation_test
from tabknn.search.metrics import MixedMetric
from tests import brute_force
from tests.conftest import create_session_with_limits
from tests.test_search_costs import neighbors
from tests.test_search_storage import get_materialized_columns

METRIC = MixedMetric(tuple("abcdefgh"))
ROWS = pd.DataFrame(
    np.random.default_rng(0).random((2000, 8)), columns=METRIC.features
).assign(id=range(2000), label=np.arange(2000) % 4 / 2)


def last_shuffle_bytes(df):
    """Return the in-memory size (`dataSize`) of the last shuffle of a DataFrame that has already been collected."""
    plan_node = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while plan_node.nodeName() != "ShuffleQueryStage":
        plan_node = plan_node.children().head()
    return plan_node.shuffle().metrics().apply("dataSize").value()


def test_cross_cell_hits_are_shuffled_compressed(spark):
    df = create_session_with_limits(spark, cell_rows=500).createDataFrame(ROWS)
    predictions_df = (
        KnnRegressor(df, METRIC).predict(df, [100]).select("id", "mean_label")
    )
    is_neighbor = neighbors(brute_force.distances(ROWS, ROWS, METRIC), 100)
    assert sorted(predictions_df.collect()) == list(
        enumerate(is_neighbor @ ROWS.label / 100)
    )
    assert last_shuffle_bytes(predictions_df) < 25 * is_neighbor.sum()


def test_intermediate_hits_are_not_materialized(spark):
    df = create_session_with_limits(
        spark, cell_rows=500, tile_queries=20, broadcast_bytes=0
    ).createDataFrame(ROWS)
    actual = []
    model = KnnRegressor(df, METRIC)
    column_sets = get_materialized_columns(
        lambda: actual.extend(
            model.predict(df, [20]).select("id", "mean_label").collect()
        )
    )
    assert not any(
        HITS in columns or {BUNDLE, ROW} <= columns for columns in column_sets
    )
    is_neighbor = neighbors(brute_force.distances(ROWS, ROWS, METRIC), 20)
    assert sorted(actual) == list(enumerate(is_neighbor @ ROWS.label / 20))
