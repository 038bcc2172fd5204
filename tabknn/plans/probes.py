"""Compare probe (what-if) trips against all records: pairwise distances, top-k neighbors and fare classification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions import distance
from tabknn.functions.sqltext import literal
from tabknn.operators.cleaning import fill_defaults
from tabknn.operators.sampling import take_first_n
from tabknn.plans.records import (
    FILL_DEFAULTS,
    FARE_METRIC,
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    labeled_records,
)
from tabknn.runtime import materialize
from tabknn.search.index import NEIGHBOR_PREFIX
from tabknn.search.lists import all_distances, side_by_side, top_k
from tabknn.sources.tables import read_table

# Thresholds in dollars. The fare class is the number of thresholds that the fare meets or exceeds.
FARE_CLASS_BOUNDS = (10, 20, 30)
FARE_CLASS_EXPR = (
    "(" + " + ".join(f"int(label >= {bound})" for bound in FARE_CLASS_BOUNDS) + ")"
)

EXAMPLE_TRIP = {
    "distance": 2.5,
    "cab_type": "Plumbrio",
    "day": "FRIDAY",
    "hour": 17,
    "destination": "Tesselby Quay",
    "source": "Orvane Junction",
    "surge_multiplier": 1,
    "name": "Basic",
    "temp": 48.5,
    "clouds": 0.75,
    "pressure": 1011.5,
    "rain": 0,
    "humidity": 0.75,
    "wind": 7.25,
}


def classify_trip(
    records_df: DataFrame, trip: Mapping[str, str | float], k: int
) -> DataFrame:
    """Return the ``k`` nearest records to a trip, each with its ``fare_class`` and the majority-vote class.

    Omitted features use their defaults. Distance ties are broken by id, and vote ties by the lowest class.
    """
    if unknown_features := set(trip) - set(FEATURES):
        raise ValueError(
            f"a trip has no feature {sorted(unknown_features)}; its features are {list(FEATURES)}"
        )
    values = FILL_DEFAULTS | dict(trip)
    dtypes = dict(records_df.dtypes)
    pairs_df = records_df.selectExpr(
        "*",
        *(f"cast({literal(values[f])} AS {dtypes[f]}) AS trip_{f}" for f in FEATURES),
    )
    dist_expr = " + ".join(FARE_METRIC.halves(records_df.schema, "trip_"))
    scored_df = pairs_df.selectExpr(
        "id", f"{dist_expr} AS dist", f"{FARE_CLASS_EXPR} AS fare_class"
    )
    neighbors_df = materialize(
        take_first_n(scored_df, "struct(dist, id)", k, "neighbor_rank")
    )
    return neighbors_df.withColumn(
        "predicted_class",
        neighbors_df.agg(F.mode("fare_class", deterministic=True)).scalar(),
    )


def knn_single_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the example trip by majority vote of its ten nearest neighbors."""
    return classify_trip(labeled_records(spark, data_dir), EXAMPLE_TRIP, k=10)


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_defaults(read_table(spark, data_dir, "probe_trips"), FILL_DEFAULTS)


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mixed distance and its numeric and text components for every probe-record pair."""
    pairs_df = all_distances(
        labeled_records(spark, data_dir), _probes(spark, data_dir), FARE_METRIC
    )
    record_exprs = "neighbor_id AS id", "neighbor_label AS label"
    return pairs_df.selectExpr(
        "probe_id", *record_exprs, "numeric_dist", "text_dist", "dist"
    )


def pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean, Manhattan and cosine distances and the mismatch ratio for every probe-record pair."""
    numeric_exprs = [
        [f"double({prefix}{name})" for name in NUMERIC_FEATURES]
        for prefix in ("", NEIGHBOR_PREFIX)
    ]
    text_columns = [
        [prefix + name for name in TEXT_FEATURES] for prefix in ("", NEIGHBOR_PREFIX)
    ]
    return side_by_side(
        labeled_records(spark, data_dir), _probes(spark, data_dir)
    ).selectExpr(
        "probe_id",
        "neighbor_id AS id",
        f"{distance.euclidean(*numeric_exprs)} AS euclidean_distance",
        f"{distance.manhattan(*numeric_exprs)} AS manhattan_distance",
        f"{distance.cosine(*numeric_exprs)} AS cosine_distance",
        f"{distance.mismatch_ratio(*text_columns)} AS mismatch_ratio",
    )


def top_k_per_key(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return exactly the ``k`` nearest records for each probe trip, breaking ties by id."""
    records_df = labeled_records(spark, data_dir)
    probes_df = _probes(spark, data_dir)
    neighbors_df = top_k(
        records_df, probes_df, FARE_METRIC, k, "probe_id", tags=["id", "label"]
    )
    return neighbors_df.selectExpr(
        "probe_id",
        "neighbor_rank",
        "neighbor_id AS id",
        "dist",
        "neighbor_label AS label",
    )
