"""K-prototypes clustering for mixed numeric and categorical features."""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.functions.values import hash_fraction
from tabknn.kernels.prototypes import distances, init_prototypes
from tabknn.kernels.rows import CATEGORIES, NUMBERS, DistanceFormula
from tabknn.operators.scaling import TIE_MARGIN
from tabknn.operators.statistics import compute_group_centroids
from tabknn.runtime import materialize_with_size
from tabknn.search.metrics import MixedMetric

log = logging.getLogger(__name__)

_N_DRAWS, _DRAWN_PER_GROUP = 3, 12
_ENCODED_SCHEMA = pa.schema(
    {NUMBERS: pa.list_(pa.float64()), CATEGORIES: pa.list_(pa.string())}
)


def cluster_k_prototypes(
    df: DataFrame,
    metric: MixedMetric,
    n_clusters: int,
    id_column: str = "id",
    tolerance: float = 0.015,
    max_passes: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Return each row's id, its cluster ``group_no`` (below ``n_clusters``) and its 64-bit ``dist`` to the prototype.

    A prototype holds the cluster's mean for each numeric feature and its mode for each categorical feature. Each pass
    assigns all rows to their nearest prototype and recomputes the prototypes in one aggregation, until the fraction of
    rows that would be reassigned is at most ``tolerance``. Raises ``RuntimeError`` if the clustering does not converge
    within ``max_passes``.
    """
    formula = replace(metric.formula(df.schema), narrow=())
    encoded, n_rows, _ = materialize_with_size(metric.encode(df, quote(id_column)))
    if not n_rows:
        return encoded.selectExpr(quote(id_column), "0 AS group_no", "0D AS dist")

    candidates, weights = _candidates(
        encoded, id_column, formula, _DRAWN_PER_GROUP * n_clusters, seed
    )
    previous = current = init_prototypes(candidates, weights, formula, n_clusters, seed)
    for iteration in range(max_passes):
        updated, reassigned_fraction = _update_prototypes(
            _reassign_clusters(encoded, previous, current, formula), current
        )
        log.info(
            "pass %d: %.2f%% of the rows move", iteration, 100 * reassigned_fraction
        )
        if iteration and reassigned_fraction <= tolerance:
            return _reassign_clusters(encoded, previous, current, formula).select(
                id_column, "group_no", "dist"
            )
        previous = current.take(list(updated))
        current = pa.RecordBatch.from_pylist(list(updated.values()), _ENCODED_SCHEMA)
    raise RuntimeError(
        f"the groups have not settled in {max_passes} passes; allow more, or try another seed"
    )


def _candidates(
    encoded: DataFrame,
    id_column: str,
    formula: DistanceFormula,
    sample_size: int,
    seed: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sample candidate prototypes with k-means|| and weight each by the number of rows nearest to it.

    Each round samples up to ``sample_size`` rows, weighted by their distance to the nearest existing candidate.
    """
    sampled_rows = []
    assigned = encoded.withColumn("dist", F.lit(1.0))
    for round_no in range(_N_DRAWS):
        sort_key = F.expr(
            f"-ln(1 - {hash_fraction(str(seed), str(round_no), quote(id_column))}) / dist"
        )
        sample = (
            assigned.filter("dist > 0")
            .orderBy(sort_key, quote(id_column))
            .limit(sample_size)
            .select(NUMBERS, CATEGORIES)
        )
        sampled_rows += [row.asDict() for row in sample.collect()]
        candidates = pa.RecordBatch.from_pylist(sampled_rows, _ENCODED_SCHEMA)
        assigned = _reassign_clusters(encoded, candidates, candidates, formula)
    indices, weights = zip(*sorted(assigned.groupBy("group_no").count().collect()))
    return candidates.take(list(indices)), np.array(weights)


def _reassign_clusters(
    encoded: DataFrame,
    previous: pa.RecordBatch,
    current: pa.RecordBatch,
    formula: DistanceFormula,
) -> DataFrame:
    """Add each row's cluster under ``previous``, its distance to that cluster in ``current``, and its next cluster."""

    @F.arrow_udf("group_no int, dist double, next_group int, moves boolean")
    def assign_clusters(numbers: pa.Array, categories: pa.Array) -> pa.Array:
        batch = pa.record_batch({NUMBERS: numbers, CATEGORIES: categories})
        current_dists = distances(batch, current, formula)
        cluster_ids = (
            current_dists
            if previous is current
            else distances(batch, previous, formula)
        ).argmin(axis=0)
        dist = current_dists[cluster_ids, np.arange(len(batch))]
        columns = [
            np.int32(cluster_ids),
            dist,
            np.int32(current_dists.argmin(axis=0)),
            current_dists.min(axis=0) < dist - TIE_MARGIN,
        ]
        return pa.StructArray.from_arrays(
            columns, ["group_no", "dist", "next_group", "moves"]
        )

    # Wrap the UDF in a generator (inline) so that a downstream filter does not evaluate it a second time.
    return encoded.select("*", F.inline(F.array(assign_clusters(NUMBERS, CATEGORIES))))


def _update_prototypes(
    assignments: DataFrame, current: pa.RecordBatch
) -> tuple[dict[int, dict], float]:
    """Return the updated prototype of each non-empty cluster and the fraction of rows that were reassigned."""
    numeric = {f"x{i}": f"{NUMBERS}[{i}]" for i, _ in enumerate(current[NUMBERS][0])}
    categorical = {
        f"t{i}": f"{CATEGORIES}[{i}]" for i, _ in enumerate(current[CATEGORIES][0])
    }
    features = assignments.selectExpr(
        "next_group",
        "moves",
        *(f"{expr} AS {name}" for name, expr in (numeric | categorical).items()),
    )
    centroids = sorted(
        compute_group_centroids(
            features, ["next_group"], ["moves", *numeric], list(categorical)
        ).collect()
    )
    prototypes = {
        c.next_group: {
            NUMBERS: [c[name] for name in numeric],
            CATEGORIES: [c[name] for name in categorical],
        }
        for c in centroids
    }
    return prototypes, sum(c.moves * c.n_rows for c in centroids) / sum(
        c.n_rows for c in centroids
    )
