"""DuckDB reference queries for the ``features`` module."""

from tabknn.plans.records_sql import (
    MEASURES,
    NUMERIC_FEATURES,
    RECORDS_CTES,
    TEXT_FEATURES,
)
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

RAW_NUMERIC_COLUMN_TABLES = {
    **dict.fromkeys(("distance", "price", "surge_multiplier"), "cab_rides"),
    **dict.fromkeys(MEASURES, "weather_readings"),
}

BAND_EXPRS = """
    CASE WHEN distance >= 3.5 THEN 'long' WHEN distance >= 1.5 THEN 'medium' WHEN distance >= 0 THEN 'short'
        END AS distance_band,
    CASE WHEN hour >= 18 THEN 'evening' WHEN hour >= 12 THEN 'afternoon' WHEN hour >= 6 THEN 'morning' ELSE 'night'
        END AS hour_band,
    CASE WHEN temp >= 55 THEN 'warm' WHEN temp >= 40 THEN 'cool' WHEN temp >= 0 THEN 'cold' END AS temp_band,
    CASE WHEN rain >= '0.1'::FLOAT THEN 'heavy' WHEN rain >= '0.01'::FLOAT THEN 'light' WHEN rain >= 0 THEN 'dry'
        END AS rain_band"""


def scaled(table: str, fit_table: str, method: str) -> str:
    """Build a subquery that scales the nine numeric features of ``table`` using statistics from ``fit_table``."""

    def build_scale_expr(name: str) -> str:
        x = f"{name}::DOUBLE"
        stats_by_method = {
            "zscore": (f"avg({x})", f"stddev_pop({x})"),
            "range": (f"min({x})", f"max({x}) - min({x})"),
        }
        offset, scale = stats_by_method[method]
        return f"""CASE WHEN (SELECT min({x}) < max({x}) FROM {fit_table})
            THEN ({x} - (SELECT {offset} FROM {fit_table})) / (SELECT {scale} FROM {fit_table}) ELSE 0 END AS {name}"""

    return f"(SELECT * REPLACE ({', '.join(map(build_scale_expr, NUMERIC_FEATURES))}) FROM {table})"


FEATURE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, min(x) AS min_value,
        max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_dev
    FROM (SELECT CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS x FROM {table})"""
    for name, table in RAW_NUMERIC_COLUMN_TABLES.items()
)

ZSCORE = f"WITH {RECORDS_CTES} SELECT id, {', '.join(NUMERIC_FEATURES)} FROM {scaled('records', 'records', 'zscore')}"

RANGE_SCALE = f"WITH {RECORDS_CTES} SELECT id, {', '.join(NUMERIC_FEATURES)} FROM {scaled('records', 'records', 'range')}"

BUCKETIZE = f"WITH {RECORDS_CTES} SELECT id, {BAND_EXPRS} FROM records"

FARES_BY_WEATHER_BAND = f"""
WITH {RECORDS_CTES}
SELECT cab_type, name, coalesce(temp_band, 'unknown') AS temp_band, coalesce(rain_band, 'unknown') AS rain_band,
    count(*) AS n_records, avg(label) AS mean_price, avg(distance) AS mean_distance,
    avg((surge_multiplier > 1)::INT) AS surge_share
FROM (SELECT *, {BAND_EXPRS} FROM records) GROUP BY 1, 2, 3, 4"""

FEATURE_PRICE_CORRELATION = f"WITH {RECORDS_CTES} " + " UNION ALL ".join(
    f"""SELECT cab_type, name, '{feature}' AS feature, count(*) AS n_records,
        CASE WHEN min({feature}) < max({feature}) AND min(label) < max(label) THEN corr({feature}::DOUBLE, label)
        END AS correlation
    FROM records GROUP BY cab_type, name""" for feature in NUMERIC_FEATURES
)

_PAIR_TERMS = [
    *(
        (name, "numeric", f"pow(q.{name}::DOUBLE - t.{name}::DOUBLE, 2)")
        for name in NUMERIC_FEATURES
    ),
    *((name, "text", f"(q.{name} <> t.{name})::INT") for name in TEXT_FEATURES),
]

DISTANCE_CONTRIBUTIONS = f"""
WITH {TRAIN_TEST_CTES}, terms AS ({
    " UNION ALL ".join(
        f"SELECT '{name}' AS feature, '{kind}' AS kind, favg({term}) AS mean_term FROM test q, train t"
        for name, kind, term in _PAIR_TERMS
    )
})
SELECT *, mean_term / nullif(sum(mean_term) OVER (PARTITION BY kind), 0) AS term_share
FROM terms WHERE mean_term IS NOT NULL"""
