"""DuckDB reference queries for the ``monitoring`` module."""

from tabknn.plans.neighbors_sql import neighbors, pairs
from tabknn.plans.predictions_sql import predicted
from tabknn.plans.records_sql import (
    MEASURE_SELECT_LIST,
    MEASURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from tabknn.plans.scoring_sql import REQUESTS_CTES
from tabknn.plans.splits_sql import TRAIN_VALIDATION_TEST_CTES

_MARGIN_AGGREGATES = "count(*) AS n, list_sort(list(error_cents))[(9 * (count(*) + 1) + 9) // 10] AS cents"

FARE_INTERVAL_JOB = f"""
WITH {TRAIN_VALIDATION_TEST_CTES},
errors AS MATERIALIZED (
    SELECT cab_type, name, error_cents FROM {predicted(pairs("validation", "fitting"))} JOIN records USING (id)),
own AS (SELECT cab_type, name, {_MARGIN_AGGREGATES} FROM errors GROUP BY cab_type, name HAVING count(*) >= 9),
overall AS (SELECT {_MARGIN_AGGREGATES} FROM errors HAVING count(*) >= 9)
SELECT id, actual, prediction, coalesce(own.n, overall.n) AS n_calibration,
    (predicted_cents - coalesce(own.cents, overall.cents)) / 100 AS low_price,
    (predicted_cents + coalesce(own.cents, overall.cents)) / 100 AS high_price,
    error_cents <= coalesce(own.cents, overall.cents) AS covered
FROM {predicted(pairs("test", "fitting"))} JOIN records USING (id)
LEFT JOIN own USING (cab_type, name) LEFT JOIN overall ON true"""


def _feature_drift_sql(feature: str) -> str:
    share_diff_expr = "sum(ours) OVER so_far / sum(ours) OVER () - sum(theirs) OVER so_far / sum(theirs) OVER ()"
    if feature in TEXT_FEATURES:
        kind = "text"
        window_spec = "PARTITION BY x"
        drift_expr = "sum(abs(gap)) / 2"
        outside_condition = "ours = 0"
    else:
        kind = "numeric"
        window_spec = "ORDER BY x"
        drift_expr = "max(abs(gap))"
        outside_condition = f"x NOT BETWEEN (SELECT min({feature}) FROM records) AND (SELECT max({feature}) FROM records)"
    return f"""
    SELECT '{feature}' AS feature, '{kind}' AS kind, sum(ours)::BIGINT AS n_records, sum(theirs)::BIGINT AS n_requests,
        {drift_expr} AS drift, sum(theirs * is_outside::INT)::BIGINT AS n_outside
    FROM (
        SELECT *, {share_diff_expr} AS gap, {outside_condition} AS is_outside FROM (
            SELECT x, sum(known) AS ours, sum(1 - known) AS theirs
            FROM (SELECT {feature} AS x, 1 AS known FROM records UNION ALL SELECT {feature}, 0 FROM complete) GROUP BY x
        ) WINDOW so_far AS ({window_spec}))
    HAVING sum(ours) > 0 AND sum(theirs) > 0"""


REQUEST_DRIFT_REPORT = f"WITH {REQUESTS_CTES} " + " UNION ALL ".join(
    map(_feature_drift_sql, (*NUMERIC_FEATURES, *TEXT_FEATURES))
)

_CLEANED_MEASURES = ", ".join(
    f"if(isfinite({x}), {x}::DOUBLE, {0 if x == 'rain' else 'NULL'}) AS {x}"
    for x in MEASURES
)
_SCALE_EXPRS = ", ".join(
    f"if(min({x}) < max({x}), stddev_pop({x}), NULL) AS {x}" for x in MEASURES
)
_SQUARED_DISTANCE = " + ".join(
    f"coalesce(pow((q.{x} - t.{x}) / units.{x}, 2), 0)" for x in MEASURES
)
_DONOR_PAIRS = f"""(
    SELECT q.id, {", ".join(f"t.{x}" for x in MEASURES)}, sqrt({_SQUARED_DISTANCE}) AS dist
    FROM readings q, donors t, (SELECT {_SCALE_EXPRS} FROM donors) units WHERE q.n_missing > 0)"""

IMPUTE_WEATHER_JOB = f"""
WITH readings AS MATERIALIZED (
    SELECT *, (6 - list_count([{MEASURE_SELECT_LIST}]))::INT AS n_missing, row_number() OVER () AS id
    FROM (SELECT location, time_stamp, {_CLEANED_MEASURES} FROM (SELECT DISTINCT * FROM weather_readings))),
donors AS (FROM readings WHERE n_missing = 0),
means AS (
    SELECT id, count(*) AS n, {", ".join(f"avg({x}) AS {x}" for x in MEASURES)}
    FROM {neighbors(_DONOR_PAIRS, margin=1e-9)} GROUP BY id)
SELECT location, time_stamp, {", ".join(f"coalesce(readings.{x}, means.{x}) AS {x}" for x in MEASURES)}, n_missing,
    coalesce(n, 0) AS n_neighbors
FROM readings LEFT JOIN means USING (id)"""
