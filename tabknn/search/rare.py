"""A nearest-neighbor self-join that scales linearly even when a categorical feature is unique or nearly unique.

Rows that differ only in such a feature are distinct points that all tie, and would be compared pairwise. To avoid this,
rare values are first masked so that they match nothing, which collapses their rows into a few points. Masking
overestimates the distance only for the few pairs that share a rare value. A join finds those pairs and moves each from
its overestimated distance to its exact one. The same correction excludes each row from its own neighbors.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.functions.values import finite_or_null
from tabknn.operators.joins import LookupTable
from tabknn.runtime import materialize, materialize_with_size
from tabknn.search.index import NEIGHBOR_PREFIX, NeighborIndex
from tabknn.search.metrics import MixedMetric

# Labels are later subtracted from sums. Bucket them by magnitude so an outlier cannot cause catastrophic cancellation.
_MAGNITUDE_EXPR = "floor(log2(abs(_label)) / 16) AS _magnitude"


def aggregate_neighbor_labels(
    df: DataFrame, metric: MixedMetric, k: int, id_column: str, label: str
) -> DataFrame:
    """Return ``n_rows`` and ``label_sum`` by ID and ``dist`` for each row's ``k`` nearest neighbors with finite labels.

    Ties are included and the row itself is excluded. The norm must be Euclidean or Manhattan, for which SQL and the
    index compute bit-identical distances.
    """
    if metric.norm == "cosine":
        raise ValueError(
            "a search without the row itself needs the Euclidean or the Manhattan norm"
        )
    base_exprs = (
        f"{quote(id_column)} AS _id",
        f"double({finite_or_null(quote(label))}) AS _label",
    )
    table = _with_rare_values(
        df.selectExpr(*base_exprs, *map(quote, metric.features)).selectExpr(
            "*", _MAGNITUDE_EXPR
        ),
        metric,
    )
    queries = _hidden(table, metric, "asked")
    candidates = _hidden(table.filter("_label IS NOT NULL"), metric, "offered")
    coarse_names = {name: f"_coarse{i}" for i, name in enumerate(metric.categorical)}
    weights = {
        coarse_names.get(name, name): weight for name, weight in metric.weights.items()
    }
    coarse_metric = replace(
        metric, categorical=tuple(coarse_names.values()), weights=weights
    )

    index = NeighborIndex(
        candidates, coarse_metric, tags=["_magnitude"], totals=[("_label", "sum")]
    )
    hits = index.nearest(queries, k + 1, ["_id"]).select(
        "_id", f"{NEIGHBOR_PREFIX}_magnitude", "dist", "n_rows", "_label_sum"
    )

    neighbors = candidates.toDF(
        *(NEIGHBOR_PREFIX + name for name in candidates.columns)
    )
    left_df = queries.selectExpr("*", "explode(_rare) AS _shared")
    right_df = neighbors.selectExpr("*", f"explode({NEIGHBOR_PREFIX}_rare) AS _shared")
    pairs = left_df.join(right_df, "_shared").filter(
        f"_shared = array_intersect(_rare, {NEIGHBOR_PREFIX}_rare)[0]"
    )
    coarse_dist, exact_dist = (
        " + ".join(m.halves(queries.schema, NEIGHBOR_PREFIX))
        for m in (coarse_metric, metric)
    )
    corrections = pairs.selectExpr(
        "_id",
        f"{NEIGHBOR_PREFIX}_magnitude",
        f"stack(2, {coarse_dist}, -1L, -{NEIGHBOR_PREFIX}_label, if(_id != {NEIGHBOR_PREFIX}_id, {exact_dist}, NULL), 1L, {NEIGHBOR_PREFIX}_label)",
    )

    # Corrections leave incorrect totals beyond the coarse search radius, but at least k rows remain within it.
    corrected = hits.union(corrections).filter("dist IS NOT NULL").repartition("_id")
    corrected = corrected.groupBy("_id", f"{NEIGHBOR_PREFIX}_magnitude", "dist")
    totals = corrected.agg(
        F.expr("sum(n_rows) AS n_rows"), F.expr("sum(_label_sum) AS label_sum")
    ).filter("n_rows > 0")
    window_template = "sum(n_rows) OVER (PARTITION BY _id ORDER BY dist RANGE {})"
    cumulative_count = window_template.format("UNBOUNDED PRECEDING")
    tie_count = window_template.format("CURRENT ROW")
    nearest = totals.selectExpr(
        "*", f"{cumulative_count} - {tie_count} AS _n_nearer"
    ).filter(f"_n_nearer < {k}")
    return nearest.selectExpr(
        f"_id AS {quote(id_column)}", "dist", "n_rows", "label_sum"
    )


def _with_rare_values(df: DataFrame, metric: MixedMetric) -> DataFrame:
    """Add ``_common<i>`` (each categorical value, or null if rare) and ``_rare`` (the row's ID and rare values)."""
    df, n_rows, _ = materialize_with_size(df)
    # The threshold balances the join, which costs up to this many pairs per row, against the index, which needs one
    # point per this many rows but is far cheaper per pair.
    max_rare_count = 4 + math.isqrt(n_rows) // 32
    value_exprs = [
        f"concat_ws('=', '{i}', string({quote(name)}))"
        for i, name in enumerate(metric.categorical)
    ]
    exploded = df.selectExpr(
        f"explode(cast(array({', '.join(value_exprs)}) AS array<string>)) AS _value"
    )
    counts = exploded.groupBy("_value").count()
    common_values = LookupTable(
        counts.filter(f"count > {max_rare_count}").selectExpr(
            "_value", "_value AS _common"
        ),
        ["_value"],
    )
    for i, expr in enumerate(value_exprs):
        df = common_values.join(
            df.withColumn("_value", F.expr(expr)), "left"
        ).withColumnRenamed("_common", f"_common{i}")
    rare_exprs = [
        "concat('id=', string(_id))",
        *(
            f"if(_common{i} IS NULL, {expr}, NULL)"
            for i, expr in enumerate(value_exprs)
        ),
    ]
    return materialize(
        df.drop("_value").selectExpr(
            "*", f"array_compact(array({', '.join(rare_exprs)})) AS _rare"
        )
    )


def _hidden(df: DataFrame, metric: MixedMetric, placeholder: str) -> DataFrame:
    coarse_exprs = (
        f"coalesce(_common{i}, '{placeholder}') AS _coarse{i}"
        for i, _ in enumerate(metric.categorical)
    )
    return df.selectExpr("*", *coarse_exprs)
