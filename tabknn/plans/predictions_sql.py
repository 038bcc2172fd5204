"""DuckDB reference queries for the ``predictions`` module."""

from collections.abc import Sequence

from tabknn.plans.features_sql import BAND_EXPRS, scaled
from tabknn.plans.neighbors_sql import mixed, neighbors, pairs
from tabknn.plans.probes_sql import fare_class
from tabknn.plans.records_sql import TEXT_FEATURES
from tabknn.plans.splits_sql import TRAIN_TEST_CTES


def round_half_even(value: str) -> str:
    """Build an expression that rounds ``value`` to the nearest integer, with ties to even (banker's rounding)."""
    return f"(CASE WHEN abs({value} - trunc({value})) = 0.5 THEN 2 * round(({value}) / 2) ELSE round({value}) END)"


def predicted(pairs_sql: str, ks: Sequence[int] = (5,), margin: float = 0) -> str:
    """Build a subquery with the rounded actual fare, predicted fare and absolute error in cents per query and k."""
    return f"""(
    SELECT *, actual_cents / 100 AS actual, predicted_cents / 100 AS prediction,
        abs(actual_cents - predicted_cents)::BIGINT AS error_cents
    FROM (
        SELECT id, k, label, radius, count(*) AS n_neighbors, min(neighbor_label) AS low_price,
            max(neighbor_label) AS high_price, {round_half_even("label * 100")} AS actual_cents,
            {round_half_even("sum(neighbor_label) * 100 / count(*)")} AS predicted_cents
        FROM {neighbors(pairs_sql, ks, margin)} GROUP BY id, k, label, radius))"""


def majority_vote_sql(neighbors_sql: str, vote_expr: str) -> str:
    """Build a subquery with the most frequent value of ``vote_expr`` among the neighbors, per query and k."""
    return f"""(
    SELECT id, k, label, {vote_expr} AS prediction, count(*) AS n_votes,
        (sum(count(*)) OVER (PARTITION BY id, k))::BIGINT AS n_neighbors
    FROM {neighbors_sql} GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY id, k ORDER BY n_votes DESC, prediction) = 1)"""


def classification_sql(ks: Sequence[int]) -> str:
    """Build a subquery with the actual and predicted fare class per test record and k."""
    return f"""(
    SELECT id, k, {fare_class("label")} AS actual_class, prediction AS predicted_class, n_votes, n_neighbors
    FROM {majority_vote_sql(neighbors(pairs(), ks), fare_class("neighbor_label"))})"""


def scaled_pairs_sql(method: str, kind: str = "euclidean") -> str:
    """Build a subquery of all test/train pairs, with features scaled using training set statistics."""
    return pairs(
        scaled("test", "train", method),
        scaled("train", "train", method),
        mixed(kind=kind),
    )


PREDICTIONS_SUBQUERY = predicted(pairs())

KNN_REGRESS = f"WITH {TRAIN_TEST_CTES} SELECT id, actual, prediction, n_neighbors FROM {PREDICTIONS_SUBQUERY}"

KNN_REGRESS_SCALED = f"""
WITH {TRAIN_TEST_CTES} SELECT id, actual, prediction, n_neighbors FROM {predicted(scaled_pairs_sql("zscore"), margin=1e-9)}"""

KNN_REGRESS_WEIGHTED = f"""
WITH {TRAIN_TEST_CTES}
SELECT id, label AS actual,
    coalesce(avg(neighbor_label) FILTER (dist = 0), sum(neighbor_label / nullif(dist, 0)) / sum(1 / nullif(dist, 0)))
        AS prediction,
    count(*) AS n_neighbors
FROM {neighbors(pairs(), [10])} GROUP BY id, label"""

_BANDED_PAIRS = pairs(
    f"(SELECT *, {BAND_EXPRS} FROM test)",
    f"(SELECT *, {BAND_EXPRS} FROM train)",
    mixed((), (*TEXT_FEATURES, "distance_band", "hour_band", "temp_band", "rain_band")),
)

KNN_REGRESS_BUCKETED = f"""
WITH {TRAIN_TEST_CTES} SELECT id, actual, prediction, n_neighbors, radius AS kth_dist FROM {predicted(_BANDED_PAIRS)}"""

KNN_CLASSIFY = (
    f"WITH {TRAIN_TEST_CTES} SELECT * EXCLUDE (k) FROM {classification_sql([5])}"
)

ABS_ERROR = f"""
WITH {TRAIN_TEST_CTES}
SELECT id, r.label, prediction, abs(r.label - prediction) AS abs_error
FROM records r LEFT JOIN {PREDICTIONS_SUBQUERY} USING (id)"""
