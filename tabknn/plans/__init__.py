"""Fare jobs and reports built from the generic operators.

Functions that take ``(spark, data_dir)`` run with default settings on a directory of Parquet tables. Each module has
a companion ``<module>_sql`` with brute-force DuckDB reference queries that the tests compare its results against.
"""
