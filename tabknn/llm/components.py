"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.llm.frames import broadcast_if_small
from tabknn.llm.kernels.union import label_block
from tabknn.runtime import Limits, materialize, materialize_with_size


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as its ``root``.

    ``edges`` has two integer columns; self-loops and edges with a null endpoint are ignored. Each round contracts every
    node into its lowest-hash neighbor, which shrinks stars, cliques and chains by at least a constant factor. A hub's
    edges are aggregated before the shuffle. A single task finishes once the edges fit within the ``key_rows`` limit.
    """
    materialized = materialize_with_size(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    if materialized.n_rows <= Limits.of(edges.sparkSession).key_rows:
        return materialize(
            materialized.frame.coalesce(1).mapInArrow(
                label_block, "node bigint, root bigint"
            )
        )

    min_hash_node = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = materialized.frame.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("hub")
    )
    hubs = materialize(
        candidates.groupBy("node").agg(
            F.min_by("hub", F.xxhash64(F.lit(seed), "hub")).alias("hub")
        )
    )
    edges_with_hubs = materialized.frame.join(hubs.toDF("a", "hub_a"), "a").join(
        hubs.toDF("b", "hub_b"), "b"
    )
    contracted_edges = edges_with_hubs.select(
        F.least("hub_a", "hub_b"), F.greatest("hub_a", "hub_b")
    ).distinct()
    hub_components = connected_components(contracted_edges, seed + 1).toDF(
        "hub", "group"
    )
    labeled = materialize(
        hubs.join(hub_components, "hub", "left").select(
            "node", F.coalesce("group", "hub").alias("group")
        )
    )
    return labeled.join(
        broadcast_if_small(labeled.groupBy("group").agg(F.min("node").alias("root"))),
        "group",
    ).drop("group")
