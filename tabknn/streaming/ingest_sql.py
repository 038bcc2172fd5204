"""DuckDB batch queries equivalent to the final results of the ``ingest`` jobs."""

from tabknn.plans.deliveries_sql import LINES_CTES
from tabknn.plans.records_sql import MEASURE_SELECT_LIST, deduplicate_readings_sql

STREAM_RIDE_FILE_INGEST = f"""
WITH {LINES_CTES}
SELECT file_name, count(*) - count(reason) AS n_rides,
    count(*) FILTER (reason IS NULL AND price > -1) AS n_priced, count(reason) AS n_bad,
    min(time_stamp) FILTER (reason IS NULL) AS first_time, max(time_stamp) FILTER (reason IS NULL) AS last_time
FROM ride_judged GROUP BY file_name"""

_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in "file_name time_stamp distance cab_type destination source price surge_multiplier name".split()
)

RIDE_TABLE_UPSERT = f"""
WITH {LINES_CTES}
SELECT *, CASE WHEN bool_and(file_name IS NOT NULL) OVER (PARTITION BY id) THEN 'inserted'
    WHEN file_name IS NULL THEN 'kept' ELSE 'replaced' END AS outcome
FROM (SELECT * EXCLUDE (product_id) FROM cab_rides UNION ALL BY NAME FROM delivered_rides) WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST}) = 1"""

WEATHER_LOOKUP_UPSERT = f"""
WITH {LINES_CTES},
starting AS (
    SELECT location, day, hour, slot, (time_stamp, {MEASURE_SELECT_LIST}) AS reading
    FROM ({deduplicate_readings_sql("weather_readings")}))
SELECT * EXCLUDE (reading), CASE WHEN reading IS NULL THEN 'inserted'
    WHEN reading = (time_stamp, {MEASURE_SELECT_LIST}) THEN 'kept' ELSE 'replaced' END AS outcome
FROM ({deduplicate_readings_sql("(FROM weather_readings UNION ALL BY NAME FROM delivered_readings)")})
LEFT JOIN starting USING (location, day, hour, slot)"""
