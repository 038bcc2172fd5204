"""DuckDB reference queries for ``errors``."""

from collections.abc import Sequence

from tabknn.plans.neighbors_sql import K_VALUES_TABLE, pairs
from tabknn.plans.predictions_sql import (
    PREDICTIONS_SUBQUERY,
    classification_sql,
    round_half_even,
    predicted,
)
from tabknn.plans.records_sql import RECORDS_CTES, RIDE_SECONDS, floor_div
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

ALL_KS = (5, 10, 50, 100)
MAE_EXPR = "avg(abs(actual - prediction))"


def k_sweep_sql(
    pairs_sql: str, k_values: Sequence[int] = ALL_KS, margin: float = 0
) -> str:
    """Build a subquery with one row per k: the ``train`` and ``test`` row counts, the tie count and the MAE."""
    return f"""(
    SELECT k, least(k, n_train)::INT AS effective_k, n_train, n_test, coalesce(n_tied, 0) AS n_tied, mae
    FROM unnest({list(k_values)}) ks(k)
    CROSS JOIN (SELECT count(*) AS n_train FROM train) CROSS JOIN (SELECT count(*) AS n_test FROM test)
    LEFT JOIN (
        SELECT k, count(*) FILTER (n_neighbors > k) AS n_tied, {MAE_EXPR} AS mae
        FROM {predicted(pairs_sql, k_values, margin)} GROUP BY k
    ) USING (k))"""


K_SWEEP = f"WITH {TRAIN_TEST_CTES} SELECT * FROM {k_sweep_sql(pairs())}"

MEAN_ABS_ERROR = f"""
WITH {TRAIN_TEST_CTES}
SELECT count(*) AS n_test, {MAE_EXPR} AS mae, sqrt(avg(pow(prediction - actual, 2))) AS rmse,
    avg(prediction - actual) AS bias
FROM {PREDICTIONS_SUBQUERY}"""

CROSS_VALIDATE_K = f"""
WITH {TRAIN_TEST_CTES}
SELECT (drawn_at % 5)::INT AS fold, k, n - count(*) AS n_train, count(*) AS n_test, {MAE_EXPR} AS mae
FROM drawn CROSS JOIN {K_VALUES_TABLE}
LEFT JOIN {predicted(pairs("drawn", "drawn", allowed="q.drawn_at % 5 <> t.drawn_at % 5"), ALL_KS)} USING (id, k)
GROUP BY fold, k, n"""

# Epoch second 363600 is Monday 00:00 in UTC-5.
WEEKLY_BACKTEST = f"""
WITH {RECORDS_CTES},
weekly AS (
    SELECT *, ({floor_div(f"{RIDE_SECONDS} - 363600", 604800)} * 604800 + 363600)::BIGINT AS week_start FROM records)
SELECT week_start, (sum(count(*)) OVER (ORDER BY week_start) - count(*))::BIGINT AS n_train, count(*) AS n_test,
    {MAE_EXPR} AS mae
FROM weekly LEFT JOIN {predicted(pairs("weekly", "weekly", allowed="t.week_start < q.week_start"))} USING (id)
GROUP BY week_start"""

ERROR_BY_SEGMENT = f"""
WITH {TRAIN_TEST_CTES}
SELECT dimension, segment, count(*) AS n_test, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction,
    {MAE_EXPR} AS mae
FROM (
    SELECT actual, prediction, unnest(['cab_type', 'name', 'source', 'day', 'hour', 'all']) AS dimension,
        unnest([cab_type, name, source, day, hour::VARCHAR, 'all']) AS segment
    FROM {PREDICTIONS_SUBQUERY} JOIN records USING (id))
GROUP BY dimension, segment"""

WORST_PREDICTIONS = f"""
WITH {TRAIN_TEST_CTES}
SELECT (row_number() OVER (ORDER BY error_cents DESC, id))::INT AS error_rank, id, name, source, destination,
    surge_multiplier, actual, prediction, error_cents
FROM {PREDICTIONS_SUBQUERY} JOIN records USING (id) QUALIFY error_rank <= 100"""

CLASSIFY_CONFUSION = f"""
WITH {TRAIN_TEST_CTES}
SELECT k, actual_class, predicted_class, count(*) AS n_test,
    count(*) / sum(count(*)) OVER (PARTITION BY k, actual_class) AS share_of_actual,
    count(*) / sum(count(*)) OVER (PARTITION BY k, predicted_class) AS share_of_predicted
FROM {classification_sql(ALL_KS)} GROUP BY k, actual_class, predicted_class"""


def _mean_cents_sql(*columns: str) -> str:
    match_condition = " AND ".join(
        ["true", *(f"t.{name} = q.{name}" for name in columns)]
    )
    return f"(SELECT {round_half_even('sum(t.label) * 100 / nullif(count(*), 0)')} FROM train t WHERE {match_condition})"


BASELINE_COMPARISON = f"""
WITH {TRAIN_TEST_CTES},
means AS (
    SELECT {round_half_even("label * 100")} / 100 AS actual, {_mean_cents_sql()} / 100 AS overall,
        {_mean_cents_sql("cab_type", "name")} / 100 AS by_product,
        {_mean_cents_sql("cab_type", "name", "source", "destination")} / 100 AS by_route
    FROM test q)
SELECT method, count(*) AS n_test, count(*) FILTER (fell_back) AS n_fallback, {MAE_EXPR} AS mae FROM (
    SELECT 'knn' AS method, actual, prediction, false AS fell_back FROM {PREDICTIONS_SUBQUERY}
    UNION ALL SELECT 'overall_mean', actual, overall, false FROM means
    UNION ALL SELECT 'product_mean', actual, coalesce(by_product, overall), by_product IS NULL FROM means
    UNION ALL SELECT 'route_product_mean', actual, coalesce(by_route, by_product, overall), by_route IS NULL FROM means
) WHERE prediction IS NOT NULL GROUP BY method"""
