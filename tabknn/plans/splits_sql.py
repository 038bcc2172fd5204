"""DuckDB reference queries for ``splits``."""

from tabknn.plans.records_sql import (
    RAW_RIDE_SELECT_LIST,
    RECORD_SELECT_LIST,
    RECORDS_CTES,
)


def train_test_ctes(table: str = "records") -> str:
    """Build the ``drawn``, ``test`` and ``train`` CTEs."""
    return f"""
    drawn AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS drawn_at, count(*) OVER () AS n
        FROM {table}),
    test AS (SELECT * FROM drawn WHERE drawn_at < n - 4 * n // 5),
    train AS (SELECT * FROM drawn WHERE drawn_at >= n - 4 * n // 5)"""


TRAIN_TEST_CTES = f"{RECORDS_CTES}, {train_test_ctes()}"

# Splits ``train`` further into ``validation`` and the reduced training set ``fitting``.
TRAIN_VALIDATION_TEST_CTES = f"""{TRAIN_TEST_CTES},
    validation AS (SELECT * FROM train WHERE drawn_at < n - 3 * n // 5),
    fitting AS (SELECT * FROM train WHERE drawn_at >= n - 3 * n // 5)"""

SAMPLE_EXACT = f"""
SELECT (row_number() OVER (
    ORDER BY md5('42:' || coalesce(id, '')), {RAW_RIDE_SELECT_LIST.replace(",", " NULLS FIRST,")} NULLS FIRST
))::INT AS draw_no, * FROM cab_rides QUALIFY draw_no <= 500"""

SUBSET_QUERY = "SELECT * FROM records QUALIFY row_number() OVER (ORDER BY id) <= count(*) OVER () // 100"

SUBSET_FRACTION = (
    f"WITH {RECORDS_CTES} SELECT {RECORD_SELECT_LIST} FROM ({SUBSET_QUERY})"
)

TRAIN_TEST_SPLIT = f"""
WITH {TRAIN_TEST_CTES}
SELECT id, 'test' AS split, label FROM test UNION ALL SELECT id, 'train', label FROM train"""

THREE_WAY_SPLIT = f"""
WITH {TRAIN_VALIDATION_TEST_CTES}
SELECT id, 'test' AS split, label FROM test
UNION ALL SELECT id, 'validation', label FROM validation
UNION ALL SELECT id, 'train', label FROM fitting"""

SPLIT_SUMMARY = f"""
WITH {RECORDS_CTES}
SELECT hundredths / 100 AS subset_share, n_records, n_records * hundredths // 100 AS n_subset,
    4 * n_subset // 5 AS n_train, n_subset - n_train AS n_test
FROM (SELECT count(*) AS n_records FROM records), (VALUES (1), (10), (100)) shares(hundredths)"""
