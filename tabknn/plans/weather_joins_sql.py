"""DuckDB SQL equivalents of the ``weather_joins`` queries."""

from tabknn.plans.records_sql import (
    FILLED_MEASURES,
    MEASURE_SELECT_LIST,
    MEASURES,
    RECORDS_CTES,
    RIDE_SECONDS,
    bucket,
    bucketed_readings_sql,
    fill_default_sql,
    filled_rides_sql,
    floor_div,
)


def _match_counts_sql(width: int) -> str:
    return f"""
    SELECT {width} AS width_seconds, count(*) AS n_rides, count(*) FILTER (n > 0) AS n_matched,
        count(*) FILTER (n > 1) AS n_multi_matched, coalesce(sum(n), 0)::BIGINT AS n_pairs
    FROM (
        SELECT (
            SELECT count(*) FROM weather_readings w
            WHERE coalesce(location, '') = r.place AND {floor_div("w.time_stamp", width)} = r.period
        ) AS n
        FROM (SELECT coalesce(source, '') AS place, {floor_div("time_stamp", 1000 * width)} AS period
            FROM cab_rides WHERE time_stamp IS NOT NULL) r)"""


JOIN_GRANULARITY = " UNION ALL ".join(map(_match_counts_sql, (1, 60, 3600)))

HOURLY_WEATHER_CTE = f"""hourly AS (
    SELECT coalesce(location, '') AS source, {floor_div("time_stamp", 3600)} * 3600 AS hour_start,
        count(*) AS n_readings, {", ".join(f"avg({fill_default_sql(name)}) AS {name}" for name in MEASURES)}
    FROM (SELECT DISTINCT * FROM weather_readings) GROUP BY 1, 2)"""

JOIN_DATED_HOUR = f"""
WITH {RECORDS_CTES}, {HOURLY_WEATHER_CTE}
SELECT id, source, time_stamp, price, hour_start::BIGINT AS hour_start, n_readings, {MEASURE_SELECT_LIST}
FROM (SELECT *, {floor_div("time_stamp", 3600000)} * 3600 AS hour_start FROM priced)
JOIN hourly USING (source, hour_start)"""

JOIN_LATEST_READING = f"""
SELECT request_id, reading_time, try_cast(asked_at - reading_time AS BIGINT) AS age_seconds, {MEASURE_SELECT_LIST}
FROM (SELECT DISTINCT request_id, coalesce(source, '') AS place, {RIDE_SECONDS} AS asked_at FROM fare_requests) q
LEFT JOIN (
    SELECT coalesce(location, '') AS place, time_stamp AS reading_time, {FILLED_MEASURES} FROM weather_readings) w
    ON q.place = w.place AND reading_time <= asked_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reading_time DESC, {MEASURE_SELECT_LIST}) = 1"""

WEATHER_BUCKET_COLLISIONS = f"""
SELECT coalesce(location, '') AS location, {bucket("time_stamp")}, count(*) AS n_readings,
    count(DISTINCT time_stamp) AS n_times, count(DISTINCT {floor_div("time_stamp::HUGEINT - 18000", 86400)}) AS n_dates,
    min(temp) FILTER (isfinite(temp)) AS min_temp, max(temp) FILTER (isfinite(temp)) AS max_temp
FROM weather_readings WHERE time_stamp IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

JOIN_LOSS_BY_PLACE = f"""
SELECT source, count(*) AS n_rides, count(*) FILTER (price <= -1) AS n_unpriced,
    count(*) FILTER (price > -1 AND time_stamp IS NULL) AS n_no_time,
    count(*) FILTER (price > -1 AND time_stamp IS NOT NULL AND n IS NULL) AS n_no_weather,
    count(n) FILTER (price > -1) AS n_joined, coalesce(sum(n) FILTER (price > -1), 0)::BIGINT AS n_raw_pairs
FROM (SELECT *, {bucket(RIDE_SECONDS)} FROM ({filled_rides_sql("cab_rides")}))
LEFT JOIN (SELECT location AS source, day, hour, slot, count(*) AS n
    FROM ({bucketed_readings_sql("weather_readings")}) GROUP BY ALL) USING (source, day, hour, slot)
GROUP BY source"""
