"""DuckDB reference queries for ``resemblance``."""

from tabknn.plans.neighbors_sql import MIXED_DISTANCE_EXPR, norm, mismatch_count_sql
from tabknn.plans.records_sql import (
    DEDUP_WEATHER,
    MEASURES,
    NUMERIC_FEATURES,
    RAW_RIDE_SELECT_LIST,
    RECORDS_CTES,
    TEXT_FEATURES,
    bucketed_readings_sql,
)


def _mode_join_sql(text: str) -> str:
    return f"""JOIN (
        SELECT cab_type, name, {text} FROM records GROUP BY cab_type, name, {text}
        QUALIFY row_number() OVER (PARTITION BY cab_type, name ORDER BY count(*) DESC, {text}) = 1
    ) USING (cab_type, name)"""


def _centroid_distance_sql(select_expr: str) -> str:
    return f"""
    WITH {RECORDS_CTES}, typical AS (
        FROM (SELECT cab_type, name, {", ".join(f"avg({name}) AS {name}" for name in NUMERIC_FEATURES)} FROM records GROUP BY 1, 2)
        {" ".join(map(_mode_join_sql, ("day", "destination", "source")))})
    SELECT id, {select_expr} FROM records q JOIN typical t USING (cab_type, name)"""


def _retained_reading_distance_sql(metric: str) -> str:
    return f"""
    SELECT location, q.time_stamp, t.time_stamp AS kept_time, {norm(metric, [f"{name}::DOUBLE" for name in MEASURES])} AS dist
    FROM ({bucketed_readings_sql("weather_readings")}) q JOIN ({DEDUP_WEATHER}) t USING (location, day, hour, slot)"""


MIXED_DISTANCE = _centroid_distance_sql(f"{MIXED_DISTANCE_EXPR} AS dist")

WEIGHTED_EUCLIDEAN = _centroid_distance_sql(
    f"{norm('euclidean', NUMERIC_FEATURES)} * (9 / 14) AS numeric_dist"
)

WEIGHTED_MISMATCH = _centroid_distance_sql(
    f"{mismatch_count_sql(TEXT_FEATURES)} / 14 AS text_dist"
)

EUCLIDEAN_DISTANCE = _retained_reading_distance_sql("euclidean")

MANHATTAN_DISTANCE = _retained_reading_distance_sql("manhattan")

COSINE_DISTANCE = _retained_reading_distance_sql("cosine")

_COMPARED_COLUMNS = [name for name in RAW_RIDE_SELECT_LIST.split(", ") if name != "id"]

MISMATCH_RATIO = f"""
SELECT id, q.time_stamp, min({mismatch_count_sql(_COMPARED_COLUMNS)}) / {len(_COMPARED_COLUMNS)} AS mismatch_ratio
FROM (SELECT *, row_number() OVER () AS row_no FROM withdrawn_rides) q JOIN cab_rides t USING (id)
WHERE id <> '' GROUP BY row_no, id, q.time_stamp"""
