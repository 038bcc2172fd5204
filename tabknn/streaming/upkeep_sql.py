"""DuckDB batch queries equivalent to the final results of the ``upkeep`` jobs."""

from tabknn.plans.neighbors_sql import neighbors, pairs
from tabknn.plans.records_sql import (
    LABELED_RECORDS,
    MEASURES,
    SUBTRACT_ROWS,
    bucketed_readings_sql,
    fill_default_sql,
    deduplicate_readings_sql,
    floor_div,
    records,
)
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

STREAM_WEATHER_LOOKUP = f"""
SELECT * FROM ({deduplicate_readings_sql("weather_readings")})
JOIN (
    SELECT location, day, hour, slot, count(*) AS n_readings
    FROM ({bucketed_readings_sql("weather_readings")}) GROUP BY ALL)
USING (location, day, hour, slot)"""

STREAM_LABELED_RECORDS = LABELED_RECORDS

STREAM_RIDE_WEATHER_JOIN = f"""
SELECT id, r.source, hour_start::BIGINT AS hour_start, count(DISTINCT time_stamp) AS n_times,
    max({fill_default_sql("temp")}) AS max_temp, max({fill_default_sql("rain")}) AS max_rain
FROM (
    SELECT id, coalesce(source, '') AS source, {floor_div("time_stamp", 3600000)} * 3600 AS hour_start FROM cab_rides) r
JOIN weather_readings ON coalesce(location, '') = r.source AND {floor_div("time_stamp", 3600)} * 3600 = hour_start
WHERE id <> '' GROUP BY 1, 2, 3"""

STREAM_SCALER_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_values, count(*) FILTER (isfinite({name}) IS NOT TRUE) AS n_filled,
        avg(x) AS mean_value, stddev_pop(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}, ({fill_default_sql(name)})::DOUBLE AS x FROM weather_readings) HAVING count(*) > 0"""
    for name in MEASURES
)

STREAM_NEIGHBOR_REFRESH = f"""
WITH {TRAIN_TEST_CTES}, surviving AS (WITH {records(f"({SUBTRACT_ROWS})")} FROM records ANTI JOIN test USING (id))
SELECT id, neighbor_id, dist, (rank() OVER (PARTITION BY id ORDER BY dist))::INT AS neighbor_rank, neighbor_label
FROM {neighbors(pairs("test", "surviving"))}"""
