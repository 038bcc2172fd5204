"""DuckDB reference queries for ``probes``."""

from tabknn.plans.neighbors_sql import norm, pairs, mismatch_count_sql
from tabknn.plans.records_sql import (
    FILLED_MEASURES,
    NUMERIC_FEATURES,
    RECORDS_CTES,
    TEXT_FEATURES,
    fill_default_sql,
)


def fare_class(label: str) -> str:
    """Build a SQL expression that bins a fare into a class from 0 to 3."""
    return f"CASE WHEN {label} >= 30 THEN 3 WHEN {label} >= 20 THEN 2 WHEN {label} >= 10 THEN 1 ELSE 0 END"


_PROBES_SUBQUERY = f"""(
    SELECT probe_id, {fill_default_sql("distance")} AS distance, coalesce(hour, 0) AS hour,
        {fill_default_sql("surge_multiplier", 1)} AS surge_multiplier, {FILLED_MEASURES},
        {", ".join(f"coalesce({name}, '') AS {name}" for name in TEXT_FEATURES)}
    FROM probe_trips)"""

_EXAMPLE_TRIP_SUBQUERY = """(
    SELECT 0 AS id, 0 AS label, 2.5::FLOAT AS distance, 'Plumbrio' AS cab_type, 'FRIDAY' AS day, 17 AS hour,
        'Tesselby Quay' AS destination, 'Orvane Junction' AS source, 1::DOUBLE AS surge_multiplier, 'Basic' AS name,
        48.5::FLOAT AS temp, 0.75::FLOAT AS clouds, 1011.5::FLOAT AS pressure, 0::FLOAT AS rain,
        0.75::FLOAT AS humidity, 7.25::FLOAT AS wind)"""

_NUMERIC_AS_DOUBLE = [f"{name}::DOUBLE" for name in NUMERIC_FEATURES]

PAIRWISE_DISTANCES = f"""
WITH {RECORDS_CTES}
SELECT probe_id, id, label, {norm("euclidean", NUMERIC_FEATURES)} * (9 / 14) AS numeric_dist, {mismatch_count_sql(TEXT_FEATURES)} / 14 AS text_dist,
    numeric_dist + text_dist AS dist
FROM {_PROBES_SUBQUERY} q, records t"""

PAIR_METRICS = f"""
WITH {RECORDS_CTES}
SELECT probe_id, id, {norm("euclidean", _NUMERIC_AS_DOUBLE)} AS euclidean_distance, {norm("manhattan", _NUMERIC_AS_DOUBLE)} AS manhattan_distance,
    {norm("cosine", _NUMERIC_AS_DOUBLE)} AS cosine_distance, {mismatch_count_sql(TEXT_FEATURES)} / 5 AS mismatch_ratio
FROM {_PROBES_SUBQUERY} q, records t"""

TOP_K_PER_KEY = f"""
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY dist, id))::INT AS neighbor_rank, id, dist, label
FROM ({PAIRWISE_DISTANCES}) QUALIFY neighbor_rank <= 100"""

KNN_SINGLE_QUERY = f"""
WITH {RECORDS_CTES},
nearest AS (
    SELECT (row_number() OVER (ORDER BY dist, neighbor_id))::INT AS neighbor_rank, neighbor_id AS id, dist,
        {fare_class("neighbor_label")} AS fare_class
    FROM {pairs(_EXAMPLE_TRIP_SUBQUERY, "records")} QUALIFY neighbor_rank <= 10)
SELECT *, (SELECT fare_class FROM nearest GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS predicted_class
FROM nearest"""
