"""Tests that compare distributed neighbor searches with a brute-force reference."""

import logging
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tabknn.kernels.layout import CellPartitioner
from tabknn.kernels.rows import CELL, HASHES
from tabknn.models.knn import KnnClassifier, regress_leave_one_out
from tabknn.plans.predictions import knn_classify, knn_regress, knn_regress_scaled
from tabknn.runtime import create_local_dataframe, materialize_with_size
from tabknn.search import cells
from tabknn.search.agreement import CategoricalIndex
from tabknn.search.hashed import approx_top_k_others
from tabknn.search.index import NeighborIndex
from tabknn.search.metrics import MixedMetric, VectorMetric
from tabknn.search.packed import PackedCells
from tests import brute_force
from tests.conftest import create_session_with_limits

METRIC = MixedMetric(("x", "y", "n"), ("color", "shape"))


def make_shape_rows(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate rows with many distance ties and a null category; a third of them have identical features."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "x": (rng.integers(0, 60, n_rows) / 10).astype(np.float32),
            "y": rng.choice([0.0, 0.3, 1.1, 1000.0], n_rows, p=[0.5, 0.3, 0.19, 0.01]),
            "n": rng.integers(-2, 3, n_rows),
            "color": rng.choice(["red", "Red", "", None], n_rows),
            "shape": rng.choice(list("abcdefgh"), n_rows),
        }
    )
    pdf.loc[::3] = [np.float32(1.5), 0.0, 1, "red", "a"]
    return pdf.assign(id=range(n_rows), label=rng.integers(1, 80, n_rows) / 2)


ROWS = make_shape_rows(900, seed=1)
QUERIES = make_shape_rows(90, seed=2)


@pytest.mark.parametrize(
    ("limits", "metric", "margin"),
    [
        pytest.param("tight", METRIC, 0, id="shuffled"),
        pytest.param("nested", METRIC, 0, id="euclidean"),
        pytest.param("nested", replace(METRIC, norm="manhattan"), 0, id="manhattan"),
        pytest.param("nested", replace(METRIC, norm="cosine"), 1e-9, id="cosine"),
        pytest.param(
            "nested",
            replace(METRIC, weights={"x": 0.2, "y": 0, "color": 7, "shape": 0}),
            1e-9,
            id="weights",
        ),
        pytest.param("nested", METRIC.only(["x"]), 0, id="numeric"),
        pytest.param("nested", METRIC.only(["color", "shape"]), 0, id="categorical"),
    ],
)
def test_nested_cell_search_matches_brute_force(request, limits, metric, margin):
    session = request.getfixturevalue(limits)
    index = NeighborIndex(session.createDataFrame(ROWS), metric, tags=["id"])
    hits = index.nearest(session.createDataFrame(QUERIES), 7, ["id"], margin).toPandas()
    dist = brute_force.distances(QUERIES, ROWS, metric)
    expected = np.argwhere(
        dist <= brute_force.kth_smallest_distance(dist, 7)[:, None] + margin
    )
    assert sorted(zip(hits.id, hits.neighbor_id)) == list(map(tuple, expected))
    assert np.abs(hits.dist - dist[hits.id, hits.neighbor_id]).max() <= margin / 1000
    assert list(hits.neighbor_rank) == list(
        1 + (dist[hits.id] < hits.dist.to_numpy()[:, None] - margin).sum(axis=1)
    )


def test_search_respects_scope_even_when_k_exceeds_scope_size(tight):
    train_pdf = ROWS.assign(scope=np.where(ROWS.id < 3, -1, ROWS.id % 2))
    queries_pdf = QUERIES.assign(scope=QUERIES.id % 4 - 1)
    index = NeighborIndex(
        tight.createDataFrame(train_pdf), METRIC, tags=["id"], scope="scope"
    )
    hits = index.nearest(tight.createDataFrame(queries_pdf), 60, ["id"]).toPandas()
    in_scope = queries_pdf.scope.to_numpy()[:, None] == train_pdf.scope.to_numpy()
    dist = np.where(
        in_scope, brute_force.distances(queries_pdf, train_pdf, METRIC), np.inf
    )
    expected = np.argwhere(
        in_scope & (dist <= brute_force.kth_smallest_distance(dist, 60)[:, None])
    )
    assert sorted(zip(hits.id, hits.neighbor_id)) == list(map(tuple, expected))


def test_duplicate_rows_are_aggregated_into_one_hit(either):
    df = either.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 300) AS x", "1 AS label"
    )
    index = NeighborIndex(df, MixedMetric(["x"]), totals=[("label", "sum")])
    hits_df = index.nearest(df.where("id < 300 AND x = 0"), 5, ["id"]).drop("id")
    assert Counter(map(tuple, hits_df.collect())) == {(0, 10_000, 10_000, 1): 100}


def test_cell_tree_prunes_most_cells(spark):
    session = create_session_with_limits(spark, cell_rows=128, cell_fanout=16)
    metric = MixedMetric(["x", "y"])
    df = session.range(20_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y")
    points = materialize_with_size(
        metric.encode(df, "id", f"'0' AS {CELL}", f"array(hash(id)) AS {HASHES}")
    )
    tree = cells.CellTree(points, CellPartitioner(metric.formula(df.schema)))
    assert tree.n_levels == 2 and tree.points.n_cells > 150
    assert (
        tree.home(points.frame, 20_000)
        .groupBy(CELL)
        .count()
        .where("count > 256")
        .isEmpty()
    )
    assert (
        tree.near(points.frame.where("id < 1000"), 1000, reach="0.01D").count() < 2000
    )


def test_categorical_index_matches_neighbor_index(either):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {c: rng.choice([*"uvwx"[: i + 1], None], 260) for i, c in enumerate("abcd")}
    )
    pdf.loc[250:254, ["a", "b", "c"]] = "unknown"
    pdf.loc[255:, :] = "unknown"
    pdf = pdf.assign(id=range(260), label=np.arange(260) / 2)
    metric = MixedMetric(categorical="abcd")
    train_df = either.createDataFrame(pdf[:200])
    queries_df = either.createDataFrame(pdf[200:])
    categorical_df = CategoricalIndex(train_df, metric, ["label"]).nearest(
        queries_df, 4, ["id"]
    )
    reference_df = NeighborIndex(train_df, metric, totals=[("label", "sum")]).nearest(
        queries_df, 4, ["id"]
    )
    by_distance = (
        df.groupBy("id", "dist", "neighbor_rank").sum("n_rows", "label_sum")
        for df in (categorical_df, reference_df)
    )
    actual, expected = (sorted(hits_df.collect()) for hits_df in by_distance)
    assert actual == expected


def test_approximate_search_achieves_expected_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8))
    rows = [*enumerate(vectors.tolist()), (-1, [1.0]), (-2, [2.0])]
    df = create_local_dataframe(
        create_session_with_limits(spark, cell_rows=64),
        rows,
        "id long, v array<double>",
    )
    hits = approx_top_k_others(
        df, VectorMetric("v", "cosine"), 5, "id", recall=0.86
    ).toPandas()
    assert sorted(zip(hits.id[hits.id < 0], hits.neighbor_id[hits.id < 0])) == [
        (-2, -1),
        (-1, -2),
    ]

    hits = hits[hits.id >= 0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dist = (
        1 - unit_vectors @ unit_vectors.T + 9 * np.eye(len(unit_vectors), dtype=np.int8)
    )
    assert hits.groupby("id").neighbor_id.nunique().tolist() == [5] * len(unit_vectors)
    assert np.allclose(hits.dist, dist[hits.id, hits.neighbor_id], atol=1e-12)
    assert (
        0.8
        <= (
            hits.dist <= brute_force.kth_smallest_distance(dist, 5)[hits.id] + 1e-9
        ).mean()
        < 1
    )


def test_hashed_search_comparisons_grow_subquadratically(spark, caplog):
    def count_compared_pairs(n_vectors):
        vectors = np.random.default_rng(n_vectors).normal(size=(n_vectors, 32))
        vectors[: n_vectors // 3] = vectors[0]
        caplog.clear()
        with caplog.at_level(logging.INFO, "tabknn.search.hashed"):
            df = create_local_dataframe(
                spark, enumerate(vectors.tolist()), "id long, v array<float>"
            )
            approx_top_k_others(df, VectorMetric("v", "cosine"), 5, "id", recall=0.8)
        return sum(
            record.args["pairs"]
            for record in caplog.records
            if record.name == "tabknn.search.hashed"
        )

    n_pairs_small = count_compared_pairs(1000)
    n_pairs_large = count_compared_pairs(16_000)
    assert n_pairs_large < n_pairs_small * 16**1.75 and n_pairs_large < 16_000**2 / 4


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Return a function that tracks how many rows a given session's searches co-locate with their cells' points."""
    row_counts = []
    original_together = PackedCells._together
    tracked = {}

    def spy_together(self, df, most_per_cell):
        if df.sparkSession is tracked.get("session"):
            row_counts.append(df.count())
        return original_together(self, df, most_per_cell)

    def track_session(session):
        tracked["session"] = session
        return row_counts

    monkeypatch.setattr(PackedCells, "_together", spy_together)
    return track_session


@pytest.mark.parametrize(
    ("report", "most_visits"),
    [(knn_regress, 3), (knn_classify, 3), (knn_regress_scaled, 14)],
)
def test_sample_data_queries_probe_few_of_over_sixty_cells(
    spark, medium_tables, shuffled_rows, report, most_visits
):
    session = create_session_with_limits(spark, cell_rows=128)
    row_counts = shuffled_rows(session)
    report(session, medium_tables)
    n_home_cell_probes, n_other_cell_probes = row_counts
    assert n_home_cell_probes + n_other_cell_probes <= most_visits * n_home_cell_probes


def test_unique_categories_are_collapsed_but_rare_shared_ones_still_match(
    spark, monkeypatch
):
    point_counts = []
    original_planned_sizes = cells._planned_sizes

    def spy_planned_sizes(points, size_factor):
        point_counts.extend([points.n_rows] * (points.frame.sparkSession is session))
        return original_planned_sizes(points, size_factor)

    session = spark.newSession()
    monkeypatch.setattr(cells, "_planned_sizes", spy_planned_sizes)
    pdf = ROWS.assign(
        name=(ROWS.id // (1 + ROWS.id % 3)).astype(str), code=(ROWS.id // 2).astype(str)
    )
    metric = MixedMetric(["n"], ["color", "name", "code"])
    actual = (
        regress_leave_one_out(session.createDataFrame(pdf), metric, 3, "id", "label")
        .toPandas()
        .sort_values("id")
    )
    dist = brute_force.distances(pdf, pdf, metric) + np.diag([np.inf] * len(pdf))
    is_neighbor = dist <= brute_force.kth_smallest_distance(dist, 3)[:, None]
    assert list(actual.n_neighbors) == list(is_neighbor.sum(axis=1)) and list(
        actual.kth_dist
    ) == list(brute_force.kth_smallest_distance(dist, 3))
    assert np.allclose(
        actual.prediction, is_neighbor @ pdf.label / is_neighbor.sum(axis=1)
    )
    assert point_counts[0] <= 5 * 4 * 2


def test_classifier_breaks_ties_by_lowest_class(spark):
    train_df = create_local_dataframe(
        spark, enumerate(["b", "b", "a", None, "a", "b"]), "x int, label string"
    )
    predictions_df = KnnClassifier(train_df, MixedMetric(["x"])).predict(
        create_local_dataframe(spark, [(0, 0)], "id int, x int"), [4]
    )
    assert predictions_df.select("prediction", "n_votes", "n_neighbors").collect() == [
        ("a", 2, 4)
    ]


def test_metric_infers_feature_types_from_schema(spark):
    schema = create_local_dataframe(
        spark, [], "a long, b string, c decimal(5, 2), d date"
    ).schema
    assert MixedMetric.from_schema(schema, "abc") == MixedMetric(("a", "c"), ("b",))
    with pytest.raises(TypeError, match="'d' has type date"):
        MixedMetric.from_schema(schema, "ad")


@pytest.mark.parametrize("value", ["NULL", "'nan'", "'inf'"])
def test_index_rejects_null_and_non_finite_features(spark, value):
    with pytest.raises(SparkRuntimeException, match="fill or drop"):
        NeighborIndex(
            spark.range(3).selectExpr(f"if(id = 1, double({value}), id) AS x"),
            MixedMetric(["x"]),
        )


def test_float_index_column_requires_float_query_column(spark):
    index = NeighborIndex(
        spark.range(3).selectExpr("float(id) AS x"), MixedMetric(["x"])
    )
    with pytest.raises(TypeError, match="float"):
        index.nearest(spark.range(3).selectExpr("id", "id / 3 AS x"), 1, ["id"])


@pytest.mark.parametrize(
    "settings",
    [{}, {"numeric": ["x"], "norm": "max"}, {"numeric": ["x"], "weights": {"x": -1}}],
)
def test_metric_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MixedMetric(**settings)
