"""DuckDB reference queries for the ``previews`` module."""

from tabknn.plans.neighbors_sql import neighbors, pairs
from tabknn.plans.predictions_sql import PREDICTIONS_SUBQUERY, round_half_even
from tabknn.plans.records_sql import MEASURES, RECORD_SELECT_LIST, RECORDS_CTES
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

STAGE_PREVIEW = f"""
WITH {TRAIN_TEST_CTES}, predicted AS MATERIALIZED {PREDICTIONS_SUBQUERY},
entries AS (
    (SELECT 'distances' AS stage, * FROM {pairs()} ORDER BY id, neighbor_id LIMIT 4)
    UNION ALL SELECT 'neighbors', id, label, neighbor_id, neighbor_label, NULL FROM {neighbors(pairs())}
    UNION ALL SELECT 'radii', id, NULL, NULL, NULL, radius FROM predicted
    UNION ALL SELECT 'predictions', id, label, NULL, prediction, NULL FROM predicted)
SELECT stage, (row_number() OVER (PARTITION BY stage ORDER BY id, neighbor_id))::INT AS row_no,
    split_part(id, '-', 1) AS short_id, {round_half_even("label * 100")} / 100 AS actual,
    {round_half_even("neighbor_label * 100")} / 100 AS other_price, {round_half_even("dist * 10000")} / 10000 AS dist
FROM entries QUALIFY row_no <= 4"""

_ROUNDED_COLUMNS = ", ".join(
    f"{round_half_even(f'{name}::DOUBLE * 100')} / 100 AS {name}"
    for name in ("distance", "surge_multiplier", *MEASURES, "label")
)

PREVIEW = f"""
WITH {RECORDS_CTES}
SELECT (row_number() OVER (ORDER BY id))::INT AS row_no, split_part(id, '-', 1) AS short_id,
    * EXCLUDE (id) REPLACE ({_ROUNDED_COLUMNS})
FROM (SELECT {RECORD_SELECT_LIST} FROM records) QUALIFY row_no <= 4"""

ROUNDED_FARES = f"""
WITH {RECORDS_CTES}
SELECT fare, count(*) AS n_rides, count(*) FILTER (fare <> price) AS n_changed
FROM (SELECT price, {round_half_even("price * 100")} / 100 AS fare FROM priced) GROUP BY fare"""

SHORT_IDS = f"""
WITH {RECORDS_CTES}
SELECT split_part(id, '-', 1) AS short_id, count(*) AS n_records, min(id) AS first_id FROM records GROUP BY short_id"""
