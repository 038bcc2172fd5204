"""Neighbor queries on ride records: exact, approximate and radius search, k-th distances and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions.clock import SECONDS_PER_WEEK
from tabknn.models.knn import kth_neighbor_distance
from tabknn.operators.sampling import take_first_n
from tabknn.plans.records import FARE_METRIC, load_records, load_split
from tabknn.runtime import new_work_folder
from tabknn.search.index import NeighborIndex, expand_hits_per_k
from tabknn.search.lists import closest, list_index, with_ties
from tabknn.search.stored import NeighborTable

DEFAULT_K = 5
K_VALUES = (5, 10, 50, 100)


def nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the ``k`` nearest training records for each test record, including ties at the k-th distance."""
    split = load_split(spark, data_dir)
    hits_df = with_ties(
        split.measured("train"),
        split.measured("test"),
        FARE_METRIC,
        k,
        ["id", "label"],
        ["id", "label"],
    )
    rank_expr = "int(neighbor_rank) AS neighbor_rank"
    return hits_df.selectExpr(
        "id", "neighbor_id", "dist", rank_expr, "label", "neighbor_label"
    )


def approx_nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, recall: float = 0.9
) -> DataFrame:
    """Find exactly ``k`` approximate nearest training records per test record, with a recall of at least ``recall``."""
    split = load_split(spark, data_dir)
    index = list_index(split["train"], FARE_METRIC, ["id"], k)
    return closest(
        index.nearly_nearest(split.measured("test"), k, ["id"], recall), "id", ["id"], k
    )


def kth_distance(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = K_VALUES
) -> DataFrame:
    """Compute each test record's distance to its k-th nearest training record, for each k."""
    split = load_split(spark, data_dir)
    hits_df = NeighborIndex(split["train"], FARE_METRIC).nearest(
        split.measured("test"), max(ks), ["id"]
    )
    kth_dist_df = (
        expand_hits_per_k(hits_df, ks)
        .groupBy("id", "k")
        .agg(F.expr("max(dist) AS kth_dist"))
    )
    return kth_dist_df.selectExpr(
        "id", "k", f"int(least(k, {split.sizes['train']})) AS effective_k", "kth_dist"
    )


def radius_neighbors(
    spark: SparkSession, data_dir: str, radius: float = 0.5
) -> DataFrame:
    """Compute the count and mean fare of the training records within ``radius`` of each test record."""
    split = load_split(spark, data_dir)
    totals_df = NeighborIndex(
        split["train"], FARE_METRIC, totals=[("label", "sum")]
    ).within(split["test"], radius, ["id"])
    return totals_df.selectExpr(
        "id", "n_rows AS n_within", "try_divide(label_sum, n_rows) AS mean_label"
    )


def knn_outliers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n: int = 100
) -> DataFrame:
    """Return the top ``n`` outliers by k-th neighbor distance, e.g. sensor faults, zero fills or implausible trips."""
    kth_dist_df = kth_neighbor_distance(load_records(spark, data_dir), FARE_METRIC, k)
    return take_first_n(kth_dist_df, "struct(-kth_dist, id)", n, "outlier_rank")


def neighbor_table_refresh(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Build the test set's neighbor table from older training records, then incrementally merge in the latest week."""
    split = load_split(spark, data_dir)
    train_df = split["train"]
    (max_timestamp,) = train_df.selectExpr("coalesce(max(time_stamp), 0)").first()
    is_new = f"time_stamp > {max_timestamp - SECONDS_PER_WEEK * 1000}"

    table = NeighborTable(
        new_work_folder(spark, "neighbors"), split["test"], FARE_METRIC, k
    )
    table.add("older", train_df.filter(f"NOT {is_new}"))
    table.add("latest-week", train_df.filter(is_new))
    return table.read().selectExpr(
        "id", "neighbor_id", "dist", "load = 'latest-week' AS is_new"
    )
