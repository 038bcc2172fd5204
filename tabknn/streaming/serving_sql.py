"""DuckDB batch queries equivalent to the final results of the ``serving`` jobs."""

from tabknn.plans.errors_sql import MAE_EXPR
from tabknn.plans.predictions_sql import PREDICTIONS_SUBQUERY
from tabknn.plans.records_sql import RIDE_SECONDS, floor_div
from tabknn.plans.scoring_sql import SCORE_REQUESTS_JOB
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

STREAM_SCORE_REQUESTS = (
    f"SELECT request_id, status, n_neighbors, prediction FROM ({SCORE_REQUESTS_JOB})"
)

STREAM_ERROR_MONITOR = f"""
WITH {TRAIN_TEST_CTES}
SELECT ({floor_div(f"{RIDE_SECONDS} - 18000", 86400)} * 86400 + 18000)::BIGINT AS day_start, count(*) AS n_test,
    {MAE_EXPR} AS mae, max(abs(actual - prediction)) AS max_error
FROM {PREDICTIONS_SUBQUERY} JOIN records USING (id) GROUP BY day_start"""
