"""DuckDB reference queries for ``deliveries``."""

from tabknn.plans.records_sql import (
    MEASURES,
    RAW_RIDE_SELECT_LIST,
    RECORD_SELECT_LIST,
    records,
)

_COLUMN_TYPES = {
    "time_stamp": "BIGINT",
    **dict.fromkeys(("price", "surge_multiplier"), "DOUBLE"),
    **dict.fromkeys(("distance", *MEASURES), "FLOAT"),
}


def _validated_lines_sql(origin: str, columns: list[str]) -> str:
    field_exprs = {
        name: f"fields[{position}]" for position, name in enumerate(columns, 1)
    }
    cast_exprs = {
        name: f"try_cast(nullif({field_expr}, '') AS {_COLUMN_TYPES.get(name, 'VARCHAR')})"
        for name, field_expr in field_exprs.items()
    }

    def build_malformed_check(name: str) -> str:
        pattern = (
            "[+-]?[0-9]+"
            if name == "time_stamp"
            else "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
        )
        is_valid = f"regexp_full_match({field_exprs[name]}, '{pattern}') AND isfinite({cast_exprs[name]}::DOUBLE)"
        return f"({field_exprs[name]} <> '' AND ({is_valid}) IS NOT TRUE)"

    return f"""
    SELECT '{origin}' AS origin, file_name, line_no, raw_line, {", ".join(f"{cast_exprs[n]} AS {n}" for n in columns)},
        CASE WHEN raw_line = '{",".join(columns)}' THEN 'header' WHEN len(fields) <> {len(columns)} THEN 'field_count'
            WHEN {build_malformed_check("time_stamp")} THEN 'bad_time'
            WHEN {" OR ".join(build_malformed_check(name) for name in columns if name in _COLUMN_TYPES)} THEN 'bad_number' END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM {origin}_lines WHERE replace(raw_line, ' ', '') <> '')"""


LINES_CTES = f"""
    ride_judged AS ({_validated_lines_sql("ride", RAW_RIDE_SELECT_LIST.split(", "))}),
    weather_judged AS ({_validated_lines_sql("weather", "temp location clouds pressure rain time_stamp humidity wind".split())}),
    judged AS (FROM ride_judged UNION ALL BY NAME FROM weather_judged),
    delivered_rides AS (
        SELECT * EXCLUDE (origin, line_no, raw_line, reason, product_id) FROM ride_judged WHERE reason IS NULL),
    delivered_readings AS (
        SELECT * EXCLUDE (origin, line_no, raw_line, reason) FROM weather_judged WHERE reason IS NULL)"""

DELIVERED_RECORDS_CTES = (
    f"{LINES_CTES}, {records('delivered_rides', 'delivered_readings')}"
)

SCAN_RIDES_CSV = f"WITH {LINES_CTES} SELECT * FROM delivered_rides"

SCAN_WEATHER_CSV = f"WITH {LINES_CTES} SELECT * FROM delivered_readings"

CSV_QUARANTINE = f"""
WITH {LINES_CTES} SELECT origin, file_name, line_no, raw_line, reason FROM judged WHERE reason IS NOT NULL"""

CSV_STRICT_LOAD = f"""
WITH {LINES_CTES}
SELECT origin, file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad, n_bad = 0 AS accepted,
    CASE WHEN n_bad = 0 THEN n_good ELSE 0 END AS n_loaded
FROM judged GROUP BY origin, file_name"""

PREPARE_RECORDS_JOB = (
    f"WITH {DELIVERED_RECORDS_CTES} SELECT {RECORD_SELECT_LIST} FROM records"
)
