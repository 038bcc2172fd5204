"""Default imputation, bucketing and deduplication by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, NumericType, StructField

from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import bucketize, is_finite


def fill_defaults(df: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Replace null, NaN and infinite values with each column's default, preserving data types.

    Defaults for columns not in the DataFrame are ignored, so one mapping can be reused across tables.
    """

    def build_fill_expr(field: StructField) -> str:
        name = quote(field.name)
        if field.name not in defaults:
            return name
        is_valid = (
            is_finite(name)
            if isinstance(field.dataType, NumericType)
            else f"{name} IS NOT NULL"
        )
        default = (
            f"cast({literal(defaults[field.name])} AS {field.dataType.simpleString()})"
        )
        return f"if({is_valid}, {name}, {default}) AS {name}"

    return df.selectExpr(*map(build_fill_expr, df.schema))


def add_band_columns(
    df: DataFrame, bands: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Bucketize each column in ``bands`` into a string column ``<column>_band``, given band names and lower bounds."""

    def build_band_expr(column: str) -> str:
        bound_type = (
            "float" if isinstance(df.schema[column].dataType, FloatType) else "double"
        )
        return f"{bucketize(quote(column), bands[column], bound_type)} AS {quote(column + '_band')}"

    return df.selectExpr("*", *map(build_band_expr, bands))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default) Spark also applies the limit
    before the shuffle, so a hot key shuffles at most ``n`` rows from each input partition.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{quote(rank_column)} <= {n}")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key. Values from different rows are never merged."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
