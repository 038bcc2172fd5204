"""Approximate cosine neighbors via locality-sensitive hashing (LSH), for high dimensions where pruning is ineffective.

The n vectors are repeatedly hashed into about sqrt(n) buckets and compared only within each bucket. One such hash table
is called a *partition*. Each vector stops querying independently, once a neighbor as close as its current k-th would
have been found with the target probability. On unstructured data, the number of pairs compared grows as n^1.7.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.kernels.hashing import CrossPolytopeHash, nearest_in_bucket
from tabknn.kernels.rows import CATEGORIES, NUMBERS
from tabknn.operators.joins import LookupTable
from tabknn.runtime import Limits, materialize, materialize_with_size
from tabknn.search.index import NEIGHBOR_PREFIX
from tabknn.search.lists import closest_others, list_index
from tabknn.search.metrics import VectorMetric
from tabknn.search.packed import estimate_task_count

log = logging.getLogger(__name__)

_FIRST_PARTITIONS = 8
_MOST_PARTITIONS_AT_ONCE = 32
_DISTANCE_STEPS = 50
# A bucket is split once it exceeds this multiple of its target size.
_BUCKET_OVERFLOW_FACTOR = 4


def approx_top_k_others(
    vectors: DataFrame, metric: VectorMetric, k: int, id_column: str, recall: float
) -> DataFrame:
    """Approximate ``top_k_others``, finding each true neighbor with probability at least ``recall``.

    Distances are exact and every neighbor list has its full length. Exact search is used for outliers, where hashing
    would cost more than a scan, and for the last few vectors, which do not justify another full shuffle.
    """
    if metric.norm != "cosine" or not 0 < recall < 1:
        raise ValueError("hashing needs the cosine norm and a recall between 0 and 1")
    quoted_id = quote(id_column)
    points, n_points, _ = materialize_with_size(
        metric.encode(vectors, f"{quoted_id} AS id").drop(CATEGORIES)
    )
    limits = Limits.of(vectors.sparkSession)
    bucket_rows = min(math.isqrt(n_points) + 1, limits.bucket_rows, limits.cell_rows)
    lsh = CrossPolytopeHash.with_buckets(n_points / bucket_rows + 1)

    empty_list = "slice(array(struct(0D AS dist, id AS other)), 1, 0) AS nearest"
    top_k_agg = F.expr(
        f"slice(sort_array(array_distinct(flatten(collect_list(nearest)))), 1, {k}) AS nearest"
    )
    remaining_expr = (
        f"{_required_partitions_expr(lsh, k, recall)} - n_seen AS n_lacking"
    )
    pending = points.selectExpr("id", "0D AS n_seen", empty_list)
    partitions = range(_FIRST_PARTITIONS)
    finished = []
    while partitions:
        assignments = _assign_buckets(
            points, pending, lsh, partitions, _BUCKET_OVERFLOW_FACTOR * bucket_rows
        )
        candidates = _find_nearest_in_buckets(
            assignments, n_points * len(partitions), k
        )
        top_k = (
            candidates.union(pending)
            .groupBy("id")
            .agg(F.expr("round(sum(n_seen), 6) AS n_seen"), top_k_agg)
        )
        top_k = materialize(top_k.selectExpr("*", remaining_expr))
        finished.append(top_k.filter("n_lacking <= 0"))
        unfinished = top_k.filter("n_lacking > 0")
        n_pending, n_next = unfinished.selectExpr(
            "count(*)", "coalesce(ceil(avg(n_lacking)), 0)"
        ).first()
        n_next = min(
            n_next,
            2 * partitions.stop,
            _MOST_PARTITIONS_AT_ONCE,
            lsh.n_buckets - partitions.stop,
        )
        pending = unfinished.drop("n_lacking")
        partitions = (
            range(partitions.stop, partitions.stop + n_next)
            if n_pending > _BUCKET_OVERFLOW_FACTOR * bucket_rows
            else None
        )

    exploded = reduce(DataFrame.union, finished).selectExpr(
        "id", "posexplode(nearest) AS (place, entry)"
    )
    approx_neighbors = exploded.selectExpr(
        "id", "place + 1", "entry.other", "entry.dist"
    )
    approx_neighbors = approx_neighbors.toDF(
        id_column, "neighbor_rank", NEIGHBOR_PREFIX + id_column, "dist"
    )
    if not n_pending:
        return approx_neighbors
    log.info(
        "%(pairs)d pairs at most for %(vectors)d exact lists",
        {"pairs": n_pending * n_points, "vectors": n_pending},
    )
    exact_queries = vectors.join(
        pending.selectExpr(f"id AS {quoted_id}"), id_column, "left_semi"
    )
    # Larger cells only reduce query replication. One point per query in a cell already keeps that below the table size.
    size_factor = min(
        max(n_pending, _BUCKET_OVERFLOW_FACTOR * limits.bucket_rows) / limits.cell_rows,
        metric.cell_size_factor,
    )
    index = list_index(
        vectors, replace(metric, cell_size_factor=size_factor), [id_column], k + 1
    )
    exact_hits = index.nearest(exact_queries, k + 1, [id_column])
    return approx_neighbors.union(closest_others(exact_hits, id_column, k))


def _required_partitions_expr(lsh: CrossPolytopeHash, k: int, recall: float) -> str:
    """Build SQL for the partition count needed to find a neighbor at the k-th distance with probability ``recall``."""
    collision_probs = lsh.chances(
        1 - np.arange(_DISTANCE_STEPS) / _DISTANCE_STEPS
    ).clip(1e-12, 0.99)
    unreachable_count = lsh.n_buckets + _FIRST_PARTITIONS
    required_counts = np.minimum(
        math.log(1 - recall) / np.log1p(-collision_probs), unreachable_count
    )
    kth_dist = f"get(nearest, {k - 1}).dist"
    lookup_expr = f"get(array({', '.join(map(literal, required_counts))}), int(ceil({kth_dist} * {_DISTANCE_STEPS})))"
    return f"if({kth_dist} < 1e-12, 0, coalesce({lookup_expr}, {unreachable_count}))"


def _assign_buckets(
    points: DataFrame,
    pending: DataFrame,
    lsh: CrossPolytopeHash,
    partitions: range,
    most_rows: int,
) -> DataFrame:
    """Assign each point a ``bucket`` per partition, salting oversized ones into ``part``s of fraction ``share``."""
    flagged = points.join(
        pending.selectExpr("id", "true AS asks"), "id", "left"
    ).fillna({"asks": False})
    schema = f"{flagged.schema.toDDL()}, buckets array<bigint>"
    hashed = materialize(
        flagged.mapInArrow(partial(lsh.deal, partitions=partitions), schema)
    )
    assignments = hashed.selectExpr("id", NUMBERS, "asks", "explode(buckets) AS bucket")

    sizes = materialize(
        assignments.groupBy("bucket").agg(
            F.expr("count(*) AS n"), F.expr("count_if(asks) AS n_asking")
        )
    )
    sizes = sizes.selectExpr("*", f"ceil(n / {most_rows}) AS n_parts")
    (n_pairs,) = sizes.selectExpr("coalesce(sum(n_asking * n / n_parts), 0)").first()
    log.info(
        "%(pairs)d pairs in %(partitions)d partitions",
        {"pairs": n_pairs, "partitions": len(partitions)},
    )
    oversized_buckets = LookupTable(
        sizes.filter("n_parts > 1").select("bucket", "n_parts"), ["bucket"]
    )
    with_part_counts = oversized_buckets.join(assignments, "left").fillna(
        {"n_parts": 1}
    )
    return with_part_counts.selectExpr(
        "*", "pmod(xxhash64(bucket, id), n_parts) AS part", "1 / n_parts AS share"
    )


def _find_nearest_in_buckets(assignments: DataFrame, n_rows: int, k: int) -> DataFrame:
    """For each query and bucket, return its ``id``, the fraction of the bucket searched and its ``nearest`` there."""
    id_type = assignments.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, share double, dists array<double>, ids array<{id_type}>"
    grouped = assignments.repartition(
        estimate_task_count(assignments.sparkSession, n_rows), "bucket", "part"
    ).groupBy("bucket", "part")
    nearest_expr = "zip_with(dists, ids, (dist, other) -> struct(dist AS dist, other AS other)) AS nearest"
    candidates = grouped.applyInArrow(lambda rows: nearest_in_bucket(rows, k), schema)
    return candidates.selectExpr("id", "share AS n_seen", nearest_expr)
