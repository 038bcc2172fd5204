"""Clusters near-duplicate embeddings using one navigable small-world (NSW) graph index per shard."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabknn.llm.components import connected_components
from tabknn.llm.expressions import column
from tabknn.llm.frames import broadcast_if_small, get_shuffle_partitions
from tabknn.llm.kernels.shards import (
    INDEX_SCHEMA,
    LINK_SCHEMA,
    index_shard,
    link_shards,
)
from tabknn.runtime import materialize, materialize_with_size

_MIN_SHARDS = 4
# Task memory used by one vector's neighbor lists, and enough partitions per group that two groups rarely share one.
_LINK_BYTES = 640
_PARTITIONS_PER_GROUP = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    min_recall: float = 0.95,
    shard_bytes: int = 48 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, and group them into connected components.

    Rows are hash-partitioned into shards, and a graph index is built for each shard. Every index is queried with all
    vectors, one query shard at a time. The beam width is increased until recall, measured against brute force, reaches
    ``min_recall``. A link is missed only if the searches from both endpoints miss it. If a beam is saturated with
    matches, the shard is searched exactly, so the number of matches is not capped. All links are verified in double
    precision.

    Every pair of shards is compared, so the cost grows with rows times shards: set ``shard_bytes`` to about an eighth
    of the memory available to a task.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the lowest id in its connected component), ``kept`` (whether that is its own id) and ``audited_recall`` (the lowest
    recall measured in its own shard and the shards it links to). Vectors that are null, empty or zero, or contain a
    null or non-finite element, are never linked; nor are rows with a null id. Vectors of different dimensions never
    link. Rows that share an id count as separate vectors, but belong to the same component.
    """
    if not 0 < threshold < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "the threshold must lie between 0 and 1, and min_recall be from 0 to 1"
        )
    vector = column(vector_column).cast("array<double>").alias("vector")
    projected = vectors.select(column(id_column).cast("bigint").alias("vec_id"), vector)
    rows = materialize_with_size(
        projected.withColumn("row", F.monotonically_increasing_id())
    )
    n_shards = max(
        _MIN_SHARDS, math.ceil((rows.n_bytes + _LINK_BYTES * rows.n_rows) / shard_bytes)
    )

    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    sharded = rows.frame.filter(is_valid & F.col("vec_id").isNotNull()).selectExpr(
        "size(vector) AS size",
        f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard",
        "row",
        "vec_id",
        "vector",
    )
    shards = _repartition_and_group(sharded, "shard", n_shards)
    index = shards.applyInArrow(
        lambda shard: index_shard(shard, threshold), INDEX_SCHEMA
    )

    replicated = index.withColumn(
        "partner", F.expr(f"explode(sequence(0, {n_shards - 1}))")
    )
    replicated = replicated.withColumn(
        "meeting",
        F.expr(f"least(shard, partner) * {n_shards}L + greatest(shard, partner)"),
    )
    shard_pairs = _repartition_and_group(
        replicated, "meeting", math.comb(n_shards + 1, 2)
    )
    links = materialize(
        shard_pairs.applyInArrow(
            lambda pair: link_shards(pair, threshold, min_recall), LINK_SCHEMA
        )
    )

    link_stats = links.groupBy("row").agg(
        F.sum("n_links").alias("n_links"), F.min("recall").alias("audited_recall")
    )
    components = broadcast_if_small(
        connected_components(links.select("vec_id", "linked_id")).toDF("vec_id", "root")
    )
    return (
        rows.frame.join(link_stats, "row", "left")
        .join(components, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "coalesce(root = vec_id, true) AS kept",
            "audited_recall",
        )
    )


def _repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by vector size and ``key``, using an explicit partition count.

    These groups take far more time per byte than Spark assumes, so they must not be coalesced into a few tasks.
    """
    spark = df.sparkSession
    parallelism = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        _PARTITIONS_PER_GROUP * min(n_groups, parallelism), "size", key
    ).groupBy("size", key)
