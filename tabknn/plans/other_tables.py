"""KNN search and prediction on non-fare datasets: a parts catalog and embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabknn.models.knn import KnnClassifier, regress_leave_one_out
from tabknn.operators.cleaning import fill_defaults
from tabknn.search.hashed import approx_top_k_others
from tabknn.search.lists import top_k_others
from tabknn.search.metrics import MixedMetric, VectorMetric
from tabknn.sources.tables import read_table

PART_FEATURES = ("p_name", "p_brand", "p_type", "p_size")


def knn_regress_any_table(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each part's retail price with leave-one-out KNN regression. Feature types are inferred from the schema."""
    parts_df = read_table(spark, data_dir, "part")
    metric = MixedMetric.from_schema(parts_df.schema, PART_FEATURES)
    filled_df = fill_defaults(
        parts_df,
        dict.fromkeys(metric.numeric, 0) | dict.fromkeys(metric.categorical, ""),
    )
    return regress_leave_one_out(filled_df, metric, k, "p_partkey", "p_retailprice")


def _load_valid_vectors(
    spark: SparkSession, data_dir: str, norm: str
) -> tuple[DataFrame, VectorMetric]:
    metric = VectorMetric("embedding", norm)
    return read_table(spark, data_dir, "embeddings").filter(metric.usable), metric


def _find_vector_neighbors(
    spark: SparkSession, data_dir: str, norm: str, k: int
) -> DataFrame:
    vectors_df, metric = _load_valid_vectors(spark, data_dir, norm)
    return top_k_others(vectors_df, metric, k, "vec_id").withColumnRenamed(
        "neighbor_vec_id", "neighbor_id"
    )


def vector_neighbors_cosine(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbors of the same dimension by cosine distance, excluding itself."""
    return _find_vector_neighbors(spark, data_dir, "cosine", k)


def vector_neighbors_manhattan(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbors of the same dimension by Manhattan distance, excluding itself."""
    return _find_vector_neighbors(spark, data_dir, "manhattan", k)


def approx_vector_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.83
) -> DataFrame:
    """Approximate ``vector_neighbors_cosine`` for large tables, finding a true neighbor with probability ``recall``."""
    vectors_df, metric = _load_valid_vectors(spark, data_dir, "cosine")
    return approx_top_k_others(
        vectors_df, metric, k, "vec_id", recall
    ).withColumnRenamed("neighbor_vec_id", "neighbor_id")


def vector_knn_classify(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Classify each vector by a leave-one-out vote of its nearest labeled neighbors under Euclidean distance."""
    vectors_df, metric = _load_valid_vectors(spark, data_dir, "euclidean")
    return KnnClassifier(vectors_df, metric).leave_one_out(k, "vec_id")
