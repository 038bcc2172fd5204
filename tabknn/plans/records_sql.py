"""DuckDB reference queries for ``records``, plus SQL fragments shared by the other SQL modules.

This module shares no code with the Spark implementation, so a bug in either one shows up as a result mismatch.
"""

MEASURES = ("temp", "clouds", "pressure", "rain", "humidity", "wind")
NUMERIC_FEATURES = ("distance", "hour", "surge_multiplier", *MEASURES)
TEXT_FEATURES = ("cab_type", "day", "destination", "source", "name")

MEASURE_SELECT_LIST = ", ".join(MEASURES)
RAW_RIDE_SELECT_LIST = "distance, cab_type, time_stamp, destination, source, price, surge_multiplier, id, product_id, name"
RECORD_SELECT_LIST = f"id, distance, cab_type, day, hour, destination, source, surge_multiplier, name, {MEASURE_SELECT_LIST}, label"


def fill_default_sql(column: str, default: int = 0) -> str:
    """Build an expression that replaces null, NaN and infinite values with ``default``."""
    return f"CASE WHEN isfinite({column}) THEN {column} ELSE {default} END"


def positive_mod(value: str, divisor: int) -> str:
    """Build a modulo expression whose result is never negative."""
    return f"((({value}) % {divisor} + {divisor}) % {divisor})"


def floor_div(value: str, divisor: int) -> str:
    """Build an integer division expression that rounds toward negative infinity."""
    return f"((({value})::HUGEINT - {positive_mod(value, divisor)}) // {divisor})"


def bucket(seconds: str, slot_seconds: int = 1800) -> str:
    """Build the ``day``, ``hour`` and ``slot`` columns at UTC-5 from an expression in epoch seconds."""
    local_seconds = f"({seconds})::HUGEINT - 18000"
    day_names = (
        "['THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY', 'MONDAY', 'TUESDAY', 'WEDNESDAY']"
    )
    return f"""{day_names}[({positive_mod(local_seconds, 604800)} // 86400)::INT + 1] AS day,
        ({positive_mod(local_seconds, 86400)} // 3600)::INT AS hour,
        ({positive_mod(local_seconds, 3600)} // {slot_seconds} + 1)::INT AS slot"""


RIDE_SECONDS = floor_div("time_stamp", 1000)
FILLED_MEASURES = ", ".join(f"{fill_default_sql(name)} AS {name}" for name in MEASURES)


def filled_rides_sql(table: str) -> str:
    """Build a query that selects ride rows with missing values filled with defaults."""
    return f"""
    SELECT {fill_default_sql("distance")} AS distance, coalesce(cab_type, '') AS cab_type, time_stamp,
        coalesce(destination, '') AS destination, coalesce(source, '') AS source, {fill_default_sql("price", -1)} AS price,
        {fill_default_sql("surge_multiplier", 1)} AS surge_multiplier, coalesce(id, '') AS id, coalesce(name, '') AS name
    FROM {table}"""


def bucketed_readings_sql(table: str, slot_seconds: int = 1800) -> str:
    """Build a query that drops readings with no timestamp, fills defaults and adds the bucket columns."""
    return f"""
    SELECT coalesce(location, '') AS location, {bucket("time_stamp", slot_seconds)}, time_stamp, {FILLED_MEASURES}
    FROM {table} WHERE time_stamp IS NOT NULL"""


def deduplicate_readings_sql(table: str, slot_seconds: int = 1800) -> str:
    """Build a query that keeps the earliest reading per location and bucket."""
    return f"""
    SELECT * FROM ({bucketed_readings_sql(table, slot_seconds)})
    QUALIFY row_number() OVER (PARTITION BY location, day, hour, slot ORDER BY time_stamp, {MEASURE_SELECT_LIST}) = 1"""


def deduplicate_rides_sql(
    rides_query: str, seconds: str = RIDE_SECONDS, slot_seconds: int = 1800
) -> str:
    """Build a query that keeps the earliest row per id of default-filled rides and adds the bucket columns."""
    return f"""
    SELECT *, {bucket(seconds, slot_seconds)} FROM ({rides_query}) WHERE id <> '' AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY time_stamp, distance, cab_type, destination, source, price, surge_multiplier, name
    ) = 1"""


def join_weather_sql(
    rides_query: str, seconds: str = RIDE_SECONDS, slot_seconds: int = 1800
) -> str:
    """Build a query that joins the result of ``deduplicate_rides_sql`` to the readings in the ``kept`` CTE."""
    return f"FROM ({deduplicate_rides_sql(rides_query, seconds, slot_seconds)}) JOIN kept USING (source, day, hour, slot)"


def records(
    rides_table: str = "cab_rides",
    readings_table: str = "weather_readings",
    seconds: str = RIDE_SECONDS,
    slot_seconds: int = 1800,
) -> str:
    """Build the ``priced``, ``kept`` and ``records`` CTEs."""
    return f"""
    priced AS (SELECT * FROM ({filled_rides_sql(rides_table)}) WHERE price > -1),
    kept AS (SELECT * RENAME (location AS source, time_stamp AS reading_time)
        FROM ({deduplicate_readings_sql(readings_table, slot_seconds)})),
    records AS MATERIALIZED (SELECT *, price AS label FROM ({join_weather_sql("FROM priced", seconds, slot_seconds)}))"""


RECORDS_CTES = records()
LEGACY_RECORDS_CTES = records(seconds="time_stamp", slot_seconds=3600)

FILLED_READINGS = f"SELECT * REPLACE (coalesce(location, '') AS location, {FILLED_MEASURES}) FROM weather_readings"

FILTER_PRICED = f"WITH {RECORDS_CTES} SELECT * FROM priced"

SUBTRACT_ROWS = f"""
SELECT * FROM cab_rides r WHERE NOT EXISTS (
    SELECT 1 FROM withdrawn_rides w
    WHERE {" AND ".join(f"r.{name} IS NOT DISTINCT FROM w.{name}" for name in RAW_RIDE_SELECT_LIST.split(", "))})"""

TIME_BUCKET = f"""
SELECT origin, time_stamp, {bucket("seconds")}, count(*) AS n_rows FROM (
    SELECT 'ride' AS origin, time_stamp, {RIDE_SECONDS} AS seconds FROM cab_rides
    UNION ALL SELECT 'weather', time_stamp, time_stamp FROM weather_readings
) WHERE time_stamp IS NOT NULL GROUP BY origin, time_stamp, seconds"""

DEDUP_WEATHER = deduplicate_readings_sql("weather_readings")

JOIN_RIDE_WEATHER = f"""
WITH {RECORDS_CTES}
SELECT id, source, time_stamp, price, day, hour, slot, reading_time, {MEASURE_SELECT_LIST}
FROM (SELECT *, {bucket(RIDE_SECONDS)} FROM priced) JOIN kept USING (source, day, hour, slot)"""

LABELED_RECORDS = f"WITH {RECORDS_CTES} SELECT {RECORD_SELECT_LIST} FROM records"

LEGACY_CLOCK_RECORDS = (
    f"WITH {LEGACY_RECORDS_CTES} SELECT {RECORD_SELECT_LIST} FROM records"
)
