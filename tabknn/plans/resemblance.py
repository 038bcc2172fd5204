"""Distances between related rows, such as a record and its product centroid, or a reading and the retained one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions import distance
from tabknn.operators.joins import LookupTable
from tabknn.operators.statistics import compute_group_centroids
from tabknn.plans.features import PRODUCT_KEY
from tabknn.plans.records import (
    FARE_METRIC,
    MEASURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    WEATHER_JOIN_KEY,
    bucket_readings,
    dedup_weather,
    load_records,
)
from tabknn.sources.tables import read_table

_OTHER_PREFIX = "other_"


def _join_with_prefix(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to ``other_df``, which has one row per key, aliasing the latter's columns as ``other_<column>``."""
    return LookupTable(
        other_df.selectExpr(
            *join_keys,
            *(f"{name} AS {_OTHER_PREFIX}{name}" for name in other_df.columns),
        ),
        join_keys,
    ).join(df)


def _compute_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = load_records(spark, data_dir).frame
    pairs_df = _join_with_prefix(
        records_df,
        compute_group_centroids(
            records_df, PRODUCT_KEY, NUMERIC_FEATURES, TEXT_FEATURES
        ),
        PRODUCT_KEY,
    )
    numeric_expr, text_expr = FARE_METRIC.halves(records_df.schema, _OTHER_PREFIX)
    return pairs_df.selectExpr(
        "id", f"{numeric_expr} AS numeric_dist", f"{text_expr} AS text_dist"
    )


def mixed_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's mixed distance to its product centroid, an outlier score that needs no neighbor search."""
    return _compute_centroid_distances(spark, data_dir).selectExpr(
        "id", "numeric_dist + text_dist AS dist"
    )


def weighted_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric component of each record's ``mixed_distance``, which is where sensor faults show up."""
    return _compute_centroid_distances(spark, data_dir).select("id", "numeric_dist")


def weighted_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text component of each record's ``mixed_distance``, which comes from its weekday and route."""
    return _compute_centroid_distances(spark, data_dir).select("id", "text_dist")


def _compute_retained_reading_distances(
    spark: SparkSession,
    data_dir: str,
    distance_fn: Callable[[list[str], list[str]], str],
) -> DataFrame:
    readings_df = bucket_readings(read_table(spark, data_dir, "weather_readings"))
    dist_expr = distance_fn(
        *(
            [f"double({prefix}{name})" for name in MEASURES]
            for prefix in ("", _OTHER_PREFIX)
        )
    )
    pairs_df = _join_with_prefix(
        readings_df, dedup_weather(spark, data_dir), WEATHER_JOIN_KEY
    )
    return pairs_df.selectExpr(
        "location",
        "time_stamp",
        f"{_OTHER_PREFIX}time_stamp AS kept_time",
        f"{dist_expr} AS dist",
    )


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure deduplication loss as each reading's Euclidean distance to the one retained for its weekly bucket."""
    return _compute_retained_reading_distances(spark, data_dir, distance.euclidean)


def manhattan_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's Manhattan distance to the retained reading; less sensitive to a single faulty measure."""
    return _compute_retained_reading_distances(spark, data_dir, distance.manhattan)


def cosine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's cosine distance to the retained reading; null if either is missing all its measures."""
    return _compute_retained_reading_distances(spark, data_dir, distance.cosine)


def mismatch_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of non-id columns in which each withdrawal differs from the closest ride with the same id.

    A withdrawal only removes exact matches, so a small nonzero ratio suggests a typo in the withdrawal.
    """
    rides_df = read_table(spark, data_dir, "cab_rides").filter("id != ''")
    withdrawn_df = read_table(spark, data_dir, "withdrawn_rides").selectExpr(
        "struct(*) AS withdrawal"
    )
    compared_columns = [name for name in rides_df.columns if name != "id"]
    pairs_df = LookupTable(
        withdrawn_df.distinct().selectExpr("withdrawal", "withdrawal.id"), ["id"]
    ).join(rides_df)
    ratio_expr = distance.mismatch_ratio(
        compared_columns, [f"withdrawal.{name}" for name in compared_columns]
    )
    min_ratio_lookup = LookupTable(
        pairs_df.groupBy("withdrawal").agg(
            F.expr(f"min({ratio_expr}) AS mismatch_ratio")
        ),
        ["withdrawal"],
    )
    return min_ratio_lookup.join(withdrawn_df).select(
        "withdrawal.id", "withdrawal.time_stamp", "mismatch_ratio"
    )
