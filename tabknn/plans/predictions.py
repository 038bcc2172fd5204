"""Fare and fare class predictions for the test set, from KNN and from baseline linear and tree models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabknn.functions.values import round_half_even
from tabknn.models.knn import KnnClassifier, KnnRegressor
from tabknn.models.linear import GroupedRidge
from tabknn.models.trees import TreeRegressor
from tabknn.models.validation import ID_LABEL_COLUMNS
from tabknn.operators.cleaning import add_band_columns
from tabknn.operators.sampling import DatasetSplit
from tabknn.operators.scaling import TIE_MARGIN, Scaler
from tabknn.plans.features import BAND_COLUMNS, BAND_BOUNDS, PRODUCT_KEY
from tabknn.plans.neighbors import DEFAULT_K
from tabknn.plans.probes import FARE_CLASS_EXPR
from tabknn.plans.records import (
    FARE_METRIC,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    load_split,
)
from tabknn.search.metrics import MixedMetric


def predict_test_fares(
    split: DatasetSplit,
    k: int = DEFAULT_K,
    metric: MixedMetric = FARE_METRIC,
    margin: float = 0.0,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``KnnRegressor.predict`` on the test set, keeping ``extra_cols`` and adding the rounded ``actual`` fare."""
    model = KnnRegressor(split.measured("train"), metric, margin=margin)
    predictions_df = model.predict(
        split.measured("test"), [k], [*ID_LABEL_COLUMNS, *extra_cols]
    )
    return predictions_df.selectExpr("*", f"{round_half_even('label', 2)} AS actual")


def classify_test_fares(split: DatasetSplit, ks: Sequence[int]) -> DataFrame:
    """Return each test record's ``actual_class`` and, for each ``k``, its ``predicted_class`` and vote count."""
    split_with_classes = replace(
        split, rows=split.rows.selectExpr("*", f"{FARE_CLASS_EXPR} AS actual_class")
    )
    model = KnnClassifier(
        split_with_classes.measured("train"), FARE_METRIC, label="actual_class"
    )
    predictions_df = model.predict(
        split_with_classes.measured("test"), ks, ["id", "actual_class"]
    )
    return predictions_df.withColumnRenamed("prediction", "predicted_class")


def scale_split(split: DatasetSplit, method: str) -> DatasetSplit:
    """Scale the split's numeric features with a scaler fitted on the training set only."""
    return replace(
        split,
        rows=Scaler.fit(split["train"], NUMERIC_FEATURES, method).transform(split.rows),
    )


def knn_regress(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Predict each test record's fare as the mean fare of its ``k`` nearest training records, including ties."""
    return predict_test_fares(load_split(spark, data_dir), k).select(
        "id", "actual", "prediction", "n_neighbors"
    )


def knn_regress_scaled(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Like ``knn_regress`` on standardized features, so that wide-ranging ones such as pressure do not dominate."""
    split = scale_split(load_split(spark, data_dir), "zscore")
    return predict_test_fares(split, k, margin=TIE_MARGIN).select(
        "id", "actual", "prediction", "n_neighbors"
    )


def knn_regress_weighted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predict each test record's unrounded fare using inverse distance weighting."""
    split = load_split(spark, data_dir)
    predictions_df = KnnRegressor(split["train"], FARE_METRIC).predict_weighted(
        split["test"], k, ID_LABEL_COLUMNS
    )
    return predictions_df.withColumnRenamed("label", "actual")


def knn_regress_bucketed(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Like ``knn_regress`` on categorical features only (five text and four band columns), using the mismatch ratio."""
    split = load_split(spark, data_dir)
    metric = MixedMetric(categorical=(*TEXT_FEATURES, *BAND_COLUMNS))
    predictions_df = predict_test_fares(
        replace(split, rows=add_band_columns(split.rows, BAND_BOUNDS)), k, metric
    )
    return predictions_df.select(
        "id", "actual", "prediction", "n_neighbors", "kth_dist"
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Predict each test record's fare class by plurality vote of its nearest training records."""
    return classify_test_fares(load_split(spark, data_dir), [k]).drop("k")


def abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its prediction and absolute error, both of which are null for training records."""
    split = load_split(spark, data_dir)
    joined_df = split.rows.select(*ID_LABEL_COLUMNS).join(
        predict_test_fares(split).select("id", "prediction"), "id", "left"
    )
    return joined_df.selectExpr("*", "abs(label - prediction) AS abs_error")


def linear_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's fare with a per-product ridge regression on the nine numeric features."""
    split = load_split(spark, data_dir)
    predictions_df = GroupedRidge(
        split["train"], NUMERIC_FEATURES, by=PRODUCT_KEY
    ).predict(split["test"])
    report_df = predictions_df.select(*ID_LABEL_COLUMNS, "n_train", "prediction")
    return report_df if split.sizes["train"] else report_df.limit(0)


def tree_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's fare with a forest of regression trees on all fourteen features."""
    split = load_split(spark, data_dir)
    if not split.sizes["train"]:
        return split["train"].selectExpr(*ID_LABEL_COLUMNS, "label AS prediction")
    model = TreeRegressor(split["train"], NUMERIC_FEATURES, TEXT_FEATURES)
    return model.predict(split["test"]).select(*ID_LABEL_COLUMNS, "prediction")
