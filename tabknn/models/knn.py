"""K-nearest-neighbor regression and classification. Rows tied with the k-th neighbor are included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.functions.values import rounded_mean
from tabknn.runtime import SizedFrame, as_dataframe, inherit_size
from tabknn.search.agreement import CategoricalIndex
from tabknn.search.index import NEIGHBOR_PREFIX, NeighborIndex, expand_hits_per_k
from tabknn.search.metrics import Metric, MixedMetric
from tabknn.search.rare import aggregate_neighbor_labels

_CLASS_COLUMN = f"{NEIGHBOR_PREFIX}_class"


class KnnRegressor:
    """Predicts a query's label as the mean label of its neighbors.

    Args:
        train: training rows with the metric's features and a finite label.
        metric: the distance metric.
        label: the column to predict.
        margin: tie tolerance. Rows at most this much farther than the k-th neighbor count as tied with it.
        scope, group, sees: see ``NeighborIndex``.
        extremes: also return the neighbors' minimum and maximum label, as ``low_label`` and ``high_label``.
    """

    def __init__(
        self,
        train: DataFrame | SizedFrame,
        metric: Metric,
        label: str = "label",
        margin: float = 0.0,
        scope: str = "0",
        extremes: bool = False,
        group: str | None = None,
        sees: str = "other",
    ) -> None:
        train_df = as_dataframe(train).selectExpr("*", f"{quote(label)} AS _label")
        self._extremes = {"min": "low_label", "max": "high_label"} if extremes else {}
        if (
            CategoricalIndex.suits(metric)
            and scope == "0"
            and not (margin or extremes or group)
        ):
            self._nearest, self._totals_by_k = (
                CategoricalIndex(train_df, metric, ["_label"]).nearest,
                self._summed_hits,
            )
        else:
            totals = [("_label", agg) for agg in ("sum", *self._extremes)]
            index = NeighborIndex(
                inherit_size(train, train_df),
                metric,
                totals=totals,
                scope=scope,
                group=group,
                sees=sees,
            )
            self._nearest = partial(index.nearest, margin=margin)
            self._totals_by_k = partial(index.totals_by_k, margin=margin)

    def predict(
        self,
        queries: DataFrame | SizedFrame,
        ks: Sequence[int],
        keep: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Return one prediction per query and k from a single search. Queries without neighbors are omitted.

        The output has the ``keep`` columns, the first of which identifies a query, plus ``k``, ``n_neighbors``,
        ``kth_dist``, ``mean_label`` and ``prediction`` (the mean rounded half to even to two decimals).
        """
        return self._totals_by_k(queries, ks, keep).selectExpr(
            *map(quote, keep),
            "k",
            "n_rows AS n_neighbors",
            "dist AS kth_dist",
            "_label_sum / n_rows AS mean_label",
            f"{rounded_mean('_label_sum', 'n_rows')} AS prediction",
            *(f"_label_{agg} AS {name}" for agg, name in self._extremes.items()),
        )

    def _summed_hits(
        self, queries: DataFrame | SizedFrame, ks: Sequence[int], keep: Sequence[str]
    ) -> DataFrame:
        agg_exprs = (
            "max(dist) AS dist",
            "sum(n_rows) AS n_rows",
            "sum(_label_sum) AS _label_sum",
        )
        hits = expand_hits_per_k(self._nearest(queries, max(ks), keep), ks)
        return hits.groupBy(*map(quote, keep), "k").agg(*map(F.expr, agg_exprs))

    def predict_weighted(
        self, queries: DataFrame, k: int, keep: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return an unrounded, inverse-distance-weighted ``prediction`` and ``n_neighbors`` for each query.

        If any neighbors are at distance 0, the prediction uses only those.
        """
        exact_match_mean = "sum(_label_sum) FILTER (WHERE dist <= 0) / sum(n_rows) FILTER (WHERE dist <= 0)"
        weighted_mean = "try_divide(sum(try_divide(_label_sum, dist)), sum(try_divide(n_rows, dist)))"
        return (
            self._nearest(queries, k, keep)
            .groupBy(*map(quote, keep))
            .agg(
                F.expr(
                    f"coalesce({exact_match_mean}, {weighted_mean}, sum(_label_sum) / sum(n_rows)) AS prediction"
                ),
                F.expr("sum(n_rows) AS n_neighbors"),
            )
        )


class KnnClassifier:
    """Predicts a query's class by the plurality vote of its neighbors. A tied vote goes to the lowest class."""

    def __init__(
        self, train: DataFrame | SizedFrame, metric: Metric, label: str = "label"
    ) -> None:
        labeled_df = (
            as_dataframe(train)
            .selectExpr("*", f"{quote(label)} AS _class")
            .filter("_class IS NOT NULL")
        )
        self._index = NeighborIndex(
            inherit_size(train, labeled_df), metric, tags=["_class"]
        )
        self._train, self._label = train, label

    def predict(
        self,
        queries: DataFrame | SizedFrame,
        ks: Sequence[int],
        keep: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Return one row per query and ``k`` with ``prediction``, its ``n_votes``, and ``n_neighbors``."""
        return _plurality_vote(self._index.totals_by_k(queries, ks, keep), [*keep, "k"])

    def leave_one_out(self, k: int, id_column: str = "id") -> DataFrame:
        """Predict every training row, labeled or not, from all the others."""
        keep = [id_column, self._label]
        label = quote(self._label)
        hits = self._index.nearest(self._train, k + 1, keep)
        is_same_class = f"{_CLASS_COLUMN} <=> {label}"
        return _plurality_vote(
            _exclude_self_matches(
                hits,
                id_column,
                k,
                is_indexed=f"{label} IS NOT NULL",
                may_hold=is_same_class,
            ),
            keep,
        )


def regress_leave_one_out(
    df: DataFrame, metric: MixedMetric, k: int, id_column: str, label: str
) -> DataFrame:
    """Predict every row from all other rows that have a finite label.

    Returns one row per id with ``kth_dist``, ``n_neighbors`` and the unrounded ``prediction``. For a row without
    neighbors, ``n_neighbors`` is 0 and the other two are null.
    """
    predictions = (
        aggregate_neighbor_labels(df, metric, k, id_column, label)
        .groupBy(quote(id_column))
        .agg(
            F.expr("max(dist) AS kth_dist"),
            F.expr("sum(n_rows) AS n_neighbors"),
            F.expr("sum(label_sum) / sum(n_rows) AS prediction"),
        )
    )
    return (
        df.select(quote(id_column))
        .join(predictions, id_column, "left")
        .fillna({"n_neighbors": 0})
    )


def kth_neighbor_distance(
    df: DataFrame | SizedFrame, metric: Metric, k: int, id_column: str = "id"
) -> DataFrame:
    """Return each row's distance to its ``k``-th nearest other row as ``kth_dist``. Large values indicate outliers."""
    hits = NeighborIndex(df, metric).nearest(df, k + 1, [id_column])
    distances = hits.groupBy(quote(id_column)).agg(
        F.expr("max(dist) AS kth_dist"), F.expr("sum(n_rows) AS _n_with_self")
    )
    return distances.filter("_n_with_self > 1").drop("_n_with_self")


def _exclude_self_matches(
    hits: DataFrame, id_column: str, k: int, is_indexed: str, may_hold: str
) -> DataFrame:
    """Reduce the hits of a k + 1 search to the k nearest neighbors, excluding the query row itself.

    A query that satisfies ``is_indexed`` is counted in its nearest hit that satisfies ``may_hold``, so that hit's row
    count is decremented.
    """
    window_spec = (
        f"PARTITION BY {quote(id_column)} ORDER BY dist ROWS UNBOUNDED PRECEDING"
    )
    contains_self = (
        f"{is_indexed} AND {may_hold} AND count_if({may_hold}) OVER ({window_spec}) = 1"
    )
    return (
        hits.selectExpr("*", f"{contains_self} AS _held_self")
        .withColumn("n_rows", F.expr("n_rows - int(_held_self)"))
        .filter(f"n_rows > 0 AND neighbor_rank <= {k} + int({is_indexed})")
    )


def _plurality_vote(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = [quote(key) for key in keys]
    votes = hits.groupBy(*keys, _CLASS_COLUMN).agg(F.expr("sum(n_rows) AS _votes"))
    return votes.groupBy(*keys).agg(
        F.expr(
            f"min_by({_CLASS_COLUMN}, struct(-_votes, {_CLASS_COLUMN})) AS prediction"
        ),
        F.expr("max(_votes) AS n_votes"),
        F.expr("sum(_votes) AS n_neighbors"),
    )
