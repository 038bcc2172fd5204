"""Human-readable previews of each stage of a prediction run, with short ids and rounded values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions.values import round_half_even, rounded_mean, short_id
from tabknn.operators.cleaning import top_n_per_key
from tabknn.operators.sampling import DatasetSplit, take_first_n
from tabknn.plans.neighbors import DEFAULT_K
from tabknn.plans.records import (
    FARE_METRIC,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    filter_priced,
    labeled_records,
    load_split,
)
from tabknn.runtime import materialize, materialize_with_size
from tabknn.search.index import expand_hits_per_k
from tabknn.search.lists import all_distances

PREVIEW_ROWS = 4
PRICE_PLACES, DISTANCE_PLACES = 2, 4


def preview_stages(
    split: DatasetSplit, ks: Sequence[int], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` distances, radii, neighbors and predictions for each ``k``, by test id and train id.

    Only the first ``n`` test records can appear, so only those are compared with the training set. One scan computes
    their radii and later scans find their neighbors, which is cheaper than materializing the pairs.
    """
    train_df = split["train"].select(*RECORD_COLUMNS)
    preview_queries = materialize_with_size(
        split["test"].select(*RECORD_COLUMNS).orderBy("id").limit(n)
    )

    def compute_distances(candidates_df: DataFrame) -> DataFrame:
        return all_distances(candidates_df, preview_queries, FARE_METRIC).select(
            "id", "label", "neighbor_id", "neighbor_label", "dist"
        )

    pairs_df = compute_distances(train_df)
    first_pairs_df = compute_distances(train_df.orderBy("id").limit(n))
    nearest_df = top_n_per_key(
        pairs_df.select("id", "dist"), ["id"], ["dist"], max(ks), "neighbor_rank"
    )
    radii_df = materialize(
        expand_hits_per_k(nearest_df, ks)
        .groupBy("k", "id")
        .agg(F.expr("max(dist) AS radius"))
    )
    neighbors_df = (
        pairs_df.join(F.broadcast(radii_df), "id")
        .filter("dist <= radius")
        .drop("dist", "radius")
    )
    prediction_expr = F.expr(
        f"{rounded_mean('sum(neighbor_label)', 'count(*)')} AS neighbor_label"
    )
    stage_dfs = {
        "distances": expand_hits_per_k(
            first_pairs_df.selectExpr("*", "1 AS neighbor_rank"), ks
        ),
        "radii": radii_df.withColumnRenamed("radius", "dist"),
        "neighbors": neighbors_df,
        "predictions": neighbors_df.groupBy("k", "id", "label").agg(prediction_expr),
    }
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.selectExpr("*", f"'{stage}' AS stage") for stage, df in stage_dfs.items()),
    )
    return top_n_per_key(
        combined_df, ["k", "stage"], ["id", "neighbor_id"], n, "row_no"
    ).selectExpr(
        "k",
        "stage",
        "row_no",
        f"{short_id('id')} AS short_id",
        f"{round_half_even('label', PRICE_PLACES)} AS actual",
        f"{round_half_even('neighbor_label', PRICE_PLACES)} AS other_price",
        f"{round_half_even('dist', DISTANCE_PLACES)} AS dist",
    )


def stage_preview(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the first four rows of each stage of the ``knn_regress`` run."""
    return preview_stages(load_split(spark, data_dir), [k]).drop("k")


def preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` records by id, with short ids and two decimals, to spot-check the preprocessing."""
    float_cols = [name for name in (*NUMERIC_FEATURES, "label") if name != "hour"]
    display_exprs = {
        "id": F.expr(short_id("id")),
        **{name: F.expr(round_half_even(name, PRICE_PLACES)) for name in float_cols},
    }
    preview_df = take_first_n(labeled_records(spark, data_dir), "id", n, "row_no")
    return preview_df.withColumns(display_exprs).withColumnRenamed("id", "short_id")


def rounded_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priced rides per fare rounded to cents, along with how many prices the rounding changed."""
    fare_expr = round_half_even("price", PRICE_PLACES)
    by_fare = filter_priced(spark, data_dir).groupBy(F.expr(f"{fare_expr} AS fare"))
    return by_fare.agg(
        F.expr("count(*) AS n_rides"),
        F.expr(f"count_if({fare_expr} != price) AS n_changed"),
    )


def short_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each short id shown in previews to its record count and lowest full id."""
    by_short_id = labeled_records(spark, data_dir).groupBy(
        F.expr(f"{short_id('id')} AS short_id")
    )
    return by_short_id.agg(
        F.expr("count(*) AS n_records"), F.expr("min(id) AS first_id")
    )
