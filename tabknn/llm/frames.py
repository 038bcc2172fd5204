"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.llm.expressions import column, array_literal, text_or_empty
from tabknn.runtime import Limits, materialize_with_size

# Per-row overhead of a broadcast hash table in bytes, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the user has already configured a size.

    Spark's default is nine times larger, and both the JVM and the worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if its measured size is within the limit.

    A larger DataFrame falls back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized = materialize_with_size(df)
    can_broadcast = (
        materialized.n_bytes + _ROW_OVERHEAD_BYTES * materialized.n_rows
        <= Limits.of(df.sparkSession).broadcast_bytes
    )
    return F.broadcast(materialized.frame) if can_broadcast else materialized.frame


def unique_name(prefix: str) -> str:
    """Append a random UUID to ``prefix`` so the name is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase ``name`` until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to ``df`` from the single matching row of ``lookup_df``. The two may share column names.

    Args:
        on: maps each join key column of ``lookup_df`` to the expression on ``df`` it must equal. The join is null-safe.
        derive_columns: builds the new columns from a struct of the matching lookup row, which is null if none matches.
    """
    struct_name = unused_column_name(df, "facts")
    lookup_row = F.col(struct_name)
    lookup_structs = broadcast_if_small(
        lookup_df.select(F.struct("*").alias(struct_name))
    )
    joined = df.join(
        lookup_structs,
        [value.eqNullSafe(lookup_row[key]) for key, value in on.items()],
        "left",
    )
    return joined.withColumns(derive_columns(lookup_row)).drop(struct_name)


def compute_range_bounds(df: DataFrame, value: Column, n_ranges: int) -> list[int]:
    """Return ascending upper bounds that split an integer column into roughly equal-count ranges, ending at its max."""
    quantiles = array_literal([i / n_ranges for i in range(1, n_ranges + 1)], "double")
    bounds, max_value = df.agg(
        F.percentile_approx(value, quantiles, max(10_000, 4 * n_ranges)), F.max(value)
    ).first()
    return sorted({*bounds, max_value}) if bounds else []
