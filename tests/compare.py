"""Helpers for comparing Spark and DuckDB results on column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabknn.catalog import Report

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        return pa.table(conn.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return a table's rows in an order that is insensitive to floating-point error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def same_value(left: object, right: object) -> bool:
    """Return whether two values are equal, comparing floats with a tolerance and treating NaNs as equal."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same schema and rows, reporting the first difference."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema]
        for table in (actual_table, expected_table)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema}, expected {expected_schema}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows, expected {len(expected_table)}"
    for row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(same_value, row, expected_row)
        ), f"row {row}, expected {expected_row}"


def check_report(report: Report, sql: str, spark: SparkSession, data_dir: str) -> None:
    """Assert that a report matches its reference SQL and that its plan has no cross joins or row-wise Python UDFs."""
    result = report(spark, data_dir)
    plan = get_physical_plan(result)
    assert not any(operator in plan for operator in UNWANTED_OPERATORS), plan
    assert_tables_equal(result, run_sql(sql, data_dir))
