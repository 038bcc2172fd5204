"""DuckDB reference queries for the ``evaluation`` module."""

from tabknn.plans.deliveries_sql import DELIVERED_RECORDS_CTES
from tabknn.plans.errors_sql import k_sweep_sql
from tabknn.plans.neighbors_sql import pairs
from tabknn.plans.splits_sql import SUBSET_QUERY, train_test_ctes

FARE_EVALUATION_JOB = f"""
WITH {DELIVERED_RECORDS_CTES}, {train_test_ctes()}
SELECT k, effective_k, n_train + n_test AS n_records, n_train, n_test, mae FROM {k_sweep_sql(pairs())}"""

FARE_EVALUATION_SUBSET_JOB = f"""
WITH {DELIVERED_RECORDS_CTES}, {train_test_ctes(f"({SUBSET_QUERY})")}
SELECT k, effective_k, (SELECT count(*) FROM records) AS n_records, n_train + n_test AS n_subset, n_train, n_test, mae
FROM {k_sweep_sql(pairs())}"""
