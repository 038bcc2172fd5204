"""DuckDB reference queries for the ``tuning`` results that can be expressed in SQL."""

from tabknn.plans.errors_sql import ALL_KS, MAE_EXPR, k_sweep_sql
from tabknn.plans.neighbors_sql import K_VALUES_TABLE, mixed, pairs
from tabknn.plans.predictions_sql import predicted, scaled_pairs_sql
from tabknn.plans.records_sql import (
    FILLED_MEASURES,
    LEGACY_RECORDS_CTES,
    MEASURE_SELECT_LIST,
    MEASURES,
    RECORDS_CTES,
    RIDE_SECONDS,
    deduplicate_rides_sql,
)
from tabknn.plans.splits_sql import (
    TRAIN_VALIDATION_TEST_CTES,
    TRAIN_TEST_CTES,
    train_test_ctes,
)
from tabknn.plans.weather_joins_sql import HOURLY_WEATHER_CTE

SELECT_K_ON_VALIDATION = f"""
WITH {TRAIN_VALIDATION_TEST_CTES}
SELECT k, validation_mae, chosen, CASE WHEN chosen THEN mae END AS test_mae
FROM (
    SELECT k, {MAE_EXPR} AS validation_mae, row_number() OVER (ORDER BY sum(error_cents), k) = 1 AS chosen
    FROM {predicted(pairs("validation", "fitting"), ALL_KS)} GROUP BY k)
JOIN (SELECT k, {MAE_EXPR} AS mae FROM {predicted(pairs("test", "fitting"), ALL_KS)} GROUP BY k) USING (k)"""

SCALER_SWEEP = f"""
WITH {TRAIN_TEST_CTES}
SELECT 'none' AS scaler, k, n_test, mae FROM {k_sweep_sql(pairs())}
UNION ALL SELECT 'zscore', k, n_test, mae FROM {k_sweep_sql(scaled_pairs_sql("zscore"), margin=1e-9)}
UNION ALL SELECT 'range', k, n_test, mae FROM {k_sweep_sql(scaled_pairs_sql("range"), margin=1e-9)}"""

METRIC_SWEEP = f"WITH {TRAIN_TEST_CTES} " + " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, n_test, mae FROM {k_sweep_sql(scaled_pairs_sql('zscore', metric), [5], 1e-9)}"
    for metric in ("euclidean", "manhattan", "cosine")
)

WEATHER_ABLATION = f"""
WITH {TRAIN_TEST_CTES}
SELECT 'all' AS feature_set, k, n_test, mae FROM {k_sweep_sql(pairs())}
UNION ALL SELECT 'ride_only', k, n_test, mae
FROM {k_sweep_sql(pairs(dist=mixed(("distance", "hour", "surge_multiplier"))))}"""

CLOCK_SWEEP = " UNION ALL ".join(
    f"(WITH {records_ctes}, {train_test_ctes()} SELECT '{clock_name}' AS clock, k, n_test, mae FROM {k_sweep_sql(pairs())})"
    for clock_name, records_ctes in {
        "current": RECORDS_CTES,
        "legacy": LEGACY_RECORDS_CTES,
    }.items()
)

_WEATHER_JOINS = {
    "weekly_bucket": "FROM quotes JOIN kept USING (source, day, hour, slot)",
    "dated_hour": f"""
        SELECT q.*, {", ".join(f"{name}::FLOAT AS {name}" for name in MEASURES)}
        FROM quotes q JOIN hourly h ON q.source = h.source AND asked_at - hour_start BETWEEN 0 AND 3599""",
    "latest_reading": f"""
        FROM quotes JOIN (
            SELECT coalesce(location, '') AS place, time_stamp AS reading_time, {FILLED_MEASURES} FROM weather_readings
        ) ON source = place AND reading_time <= asked_at
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY reading_time DESC, {MEASURE_SELECT_LIST}) = 1""",
}
_WEATHER_JOIN_EVALUATIONS = " UNION ALL ".join(
    f"""(WITH records AS MATERIALIZED ({join_query}), {train_test_ctes()}
    SELECT '{join_name}' AS weather_join, k, id, (SELECT count(*) FROM train) AS n_train, actual, prediction
    FROM test CROSS JOIN {K_VALUES_TABLE} LEFT JOIN {predicted(pairs(), ALL_KS)} USING (id, k))"""
    for join_name, join_query in _WEATHER_JOINS.items()
)

KNN_REGRESS_DATED_WEATHER = f"""
WITH {RECORDS_CTES}, {HOURLY_WEATHER_CTE},
quotes AS (SELECT *, price AS label, {RIDE_SECONDS} AS asked_at FROM ({deduplicate_rides_sql("FROM priced")})),
tested AS (SELECT *, count(*) OVER (PARTITION BY id, k) = 3 AS is_common FROM ({_WEATHER_JOIN_EVALUATIONS}))
SELECT weather_join, k, coalesce(max(n_train), 0) AS n_train, count(id) AS n_test, {MAE_EXPR} AS mae,
    count(*) FILTER (is_common) AS n_common, {MAE_EXPR} FILTER (is_common) AS common_mae
FROM unnest({list(_WEATHER_JOINS)}) joins(weather_join) CROSS JOIN {K_VALUES_TABLE} LEFT JOIN tested USING (weather_join, k)
GROUP BY weather_join, k"""
