"""Feature profiling, scaling and bucketing, plus correlation with fares and contribution to distances."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.operators import statistics
from tabknn.operators.cleaning import add_band_columns
from tabknn.operators.scaling import Scaler
from tabknn.plans.records import (
    MEASURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    labeled_records,
    load_split,
)
from tabknn.runtime import materialize
from tabknn.sources.tables import read_table

PRODUCT_KEY = ("cab_type", "name")

# Lower bound of each band, per feature. Units: miles, hour of day, degrees Fahrenheit and inches per hour.
BAND_BOUNDS = {
    "distance": {"short": 0, "medium": 1.5, "long": 3.5},
    "hour": {"night": 0, "morning": 6, "afternoon": 12, "evening": 18},
    "temp": {"cold": 0, "cool": 40, "warm": 55},
    "rain": {"dry": 0, "light": 0.01, "heavy": 0.1},
}
BAND_COLUMNS = tuple(f"{feature}_band" for feature in BAND_BOUNDS)


def _report_raw_numeric_columns(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    rides_report_df = report_fn(
        read_table(spark, data_dir, "cab_rides"),
        ["distance", "price", "surge_multiplier"],
    )
    return rides_report_df.union(
        report_fn(read_table(spark, data_dir, "weather_readings"), MEASURES)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, min, max, mean and standard deviation of each raw numeric column."""
    return _report_raw_numeric_columns(spark, data_dir, statistics.profile)


def approx_quantile_buckets(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compute the lower bounds of approximately equal-frequency buckets for each raw numeric column."""
    return _report_raw_numeric_columns(
        spark,
        data_dir,
        lambda df, columns: statistics.compute_quantile_bounds(df, columns, n_bands),
    )


def _load_scaled_records(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    numeric_df = materialize(
        labeled_records(spark, data_dir).select("id", *NUMERIC_FEATURES)
    )
    return Scaler.fit(numeric_df, NUMERIC_FEATURES, method).transform(numeric_df)


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features to zero mean and unit standard deviation."""
    return _load_scaled_records(spark, data_dir, "zscore")


def range_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric features to the range [0, 1]."""
    return _load_scaled_records(spark, data_dir, "range")


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each record's trip distance, hour, temperature and rain into named bands."""
    return add_band_columns(labeled_records(spark, data_dir), BAND_BOUNDS).select(
        "id", *BAND_COLUMNS
    )


def fares_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean fare, mean trip distance and surge rate by product, temperature band and rain band."""
    return (
        add_band_columns(labeled_records(spark, data_dir), BAND_BOUNDS)
        .fillna("unknown", ["temp_band", "rain_band"])
        .groupBy(*PRODUCT_KEY, "temp_band", "rain_band")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("avg(label) AS mean_price"),
            F.expr("avg(distance) AS mean_distance"),
            F.expr("avg(int(surge_multiplier > 1)) AS surge_share"),
        )
    )


def feature_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each numeric feature and the fare, per product."""
    correlations_df = statistics.compute_correlations(
        labeled_records(spark, data_dir), NUMERIC_FEATURES, "label", by=PRODUCT_KEY
    )
    return correlations_df.withColumnRenamed("n_rows", "n_records")


def distance_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean distance term over all test/train pairs and its share within its feature type."""
    split = load_split(spark, data_dir)
    terms_df = statistics.compute_mean_pairwise_terms(
        split["test"], split["train"], NUMERIC_FEATURES, TEXT_FEATURES
    )
    return terms_df.selectExpr(
        "*",
        "try_divide(mean_term, sum(mean_term) OVER (PARTITION BY kind)) AS term_share",
    )
