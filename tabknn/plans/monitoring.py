"""Model and input monitoring: conformal prediction intervals, request feature drift and weather imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabknn.models.imputation import impute
from tabknn.models.intervals import with_conformal_margins
from tabknn.models.knn import KnnRegressor
from tabknn.models.validation import ERROR_CENTS, ID_LABEL_COLUMNS
from tabknn.operators import statistics
from tabknn.operators.cleaning import fill_defaults
from tabknn.operators.sampling import split_train_validation_test
from tabknn.plans.features import PRODUCT_KEY
from tabknn.plans.neighbors import DEFAULT_K
from tabknn.plans.records import (
    FARE_METRIC,
    MEASURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    load_records,
)
from tabknn.plans.scoring import load_model
from tabknn.runtime import materialize, new_work_folder
from tabknn.sources.store import write_stored
from tabknn.sources.tables import read_table


def fare_interval_job(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, coverage: float = 0.9
) -> DataFrame:
    """Compute each test record's prediction interval and coverage flag, calibrated per product on the validation set."""
    split = split_train_validation_test(load_records(spark, data_dir))
    holdout_df = split.rows.filter("split != 'train'")
    predictions_df = KnnRegressor(split["train"], FARE_METRIC).predict(
        holdout_df, [k], [*ID_LABEL_COLUMNS, "split", *PRODUCT_KEY]
    )
    predictions_df = materialize(
        predictions_df.selectExpr(
            *ID_LABEL_COLUMNS,
            "split",
            *PRODUCT_KEY,
            "prediction",
            f"{ERROR_CENTS} AS error",
        )
    )
    test_df, validation_df = (
        predictions_df.filter(f"split = '{name}'") for name in ("test", "validation")
    )
    return with_conformal_margins(
        test_df, validation_df, "error", PRODUCT_KEY, coverage
    ).selectExpr(
        "id",
        "rint(label * 100) / 100 AS actual",
        "prediction",
        "n_calibration",
        "(rint(prediction * 100) - margin) / 100 AS low_price",
        "(rint(prediction * 100) + margin) / 100 AS high_price",
        "error <= margin AS covered",
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the scored requests and the model's training records. Requires no labels."""
    model = load_model(spark, data_dir)
    scored_df = model.trips(read_table(spark, data_dir, "fare_requests")).filter(
        "status = 'scored'"
    )
    drift_df = statistics.drift(
        model.records, scored_df, NUMERIC_FEATURES, TEXT_FEATURES
    )
    return drift_df.withColumnsRenamed({"n_known": "n_records", "n_new": "n_requests"})


def impute_readings(
    readings_df: DataFrame, table_path: str, k: int = DEFAULT_K
) -> DataFrame:
    """Deduplicate readings, impute missing measures with KNN and write them to a table. Missing rain is treated as 0."""
    deduplicated_df = fill_defaults(readings_df.distinct(), {"rain": 0}).select(
        "location", "time_stamp", *MEASURES
    )
    return write_stored(impute(deduplicated_df, MEASURES, k), table_path)


def impute_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``impute_readings`` on the stored weather readings, so that zero-filled values do not distort distances."""
    return impute_readings(
        read_table(spark, data_dir, "weather_readings"),
        new_work_folder(spark, "repaired-weather"),
    )
