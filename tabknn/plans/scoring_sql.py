"""DuckDB reference queries for ``scoring``."""

from tabknn.plans.features_sql import scaled
from tabknn.plans.neighbors_sql import pairs
from tabknn.plans.predictions_sql import predicted
from tabknn.plans.records_sql import (
    NUMERIC_FEATURES,
    RECORDS_CTES,
    RIDE_SECONDS,
    bucket,
    filled_rides_sql,
    join_weather_sql,
)

_REQUESTS_AS_RIDES = "(SELECT DISTINCT *, request_id::VARCHAR AS id, 0::DOUBLE AS price FROM fare_requests)"

REQUESTS_CTES = f"""{RECORDS_CTES},
requests AS (
    SELECT *, id::BIGINT AS request_id, price AS label
    FROM (SELECT *, {bucket(RIDE_SECONDS)} FROM ({filled_rides_sql(_REQUESTS_AS_RIDES)}))
    LEFT JOIN kept USING (source, day, hour, slot)),
complete AS (SELECT * FROM requests WHERE reading_time IS NOT NULL)"""

SCORE_REQUESTS_JOB = f"""
WITH {REQUESTS_CTES}
SELECT request_id,
    CASE WHEN time_stamp IS NULL THEN 'no_time' WHEN reading_time IS NULL THEN 'no_weather'
        WHEN prediction IS NULL THEN 'no_model' ELSE 'scored' END AS status,
    n_neighbors, prediction, low_price, high_price
FROM requests LEFT JOIN {predicted(pairs("complete", "records"), [10])} USING (id)"""

KNN_MODEL_SAVE_AND_SERVE = f"""
WITH {REQUESTS_CTES}, scaled AS {scaled("complete", "records", "range")}
SELECT request_id, n_neighbors, prediction,
    least({", ".join(NUMERIC_FEATURES)}) < 0 OR greatest({", ".join(NUMERIC_FEATURES)}) > 1 AS out_of_range
FROM scaled JOIN {predicted(pairs("scaled", scaled("records", "records", "range")), [10], 1e-9)} USING (id)"""

KNN_FILL_MISSING_PRICES = f"""
WITH {RECORDS_CTES},
unpriced AS ({join_weather_sql(f"FROM ({filled_rides_sql('cab_rides')}) ANTI JOIN priced USING (id)")})
SELECT id, name, prediction AS estimated_price, n_neighbors
FROM unpriced JOIN {predicted(pairs("(SELECT *, price AS label FROM unpriced)", "records"))} USING (id)"""
