"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import floor_div
from tabknn.runtime import Limits, SizedFrame, materialize, materialize_with_size

SALT_COLUMN = "_salt"

# Caps the size of the broadcast hot-key table. If more keys are hot, the per-task row limit is raised instead.
_MOST_SALTED_KEYS = 100_000
_MAX_IN_LIST_VALUES = 2000


def salt_uniformly(
    df: DataFrame, lookup_df: DataFrame, hash_exprs: str, n_salts: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to ``df`` by hashing ``hash_exprs``, and replicate each ``lookup_df`` row once per salt."""
    return (
        df.selectExpr("*", f"pmod(hash({hash_exprs}), {n_salts}) AS {SALT_COLUMN}"),
        lookup_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS {SALT_COLUMN}"
        ),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int, weight: str = "1"
) -> SizedFrame:
    """Return the ``_key_hash`` and required ``_n_salts`` of each key with more than ``rows_per_task`` rows."""
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
        F.expr(f"sum({weight}) AS count")
    )
    hot_keys = materialize_with_size(key_counts.filter(f"count > {rows_per_task}"))
    if hot_keys.n_rows > _MOST_SALTED_KEYS:
        rows_per_task = math.ceil(
            hot_keys.frame.selectExpr("sum(count)").first()[0] / _MOST_SALTED_KEYS
        )
        hot_keys = materialize_with_size(
            hot_keys.frame.filter(f"count > {rows_per_task}")
        )
    return hot_keys._replace(
        frame=hot_keys.frame.selectExpr(
            "_key_hash", f"int(ceil(count / {rows_per_task})) AS _n_salts"
        )
    )


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hash_exprs: str,
    rows_per_task: int,
    weight: str = "1",
    keyed_data: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``salt_uniformly``, but with just enough salts per key to limit each to about ``rows_per_task`` rows.

    ``weight`` is a SQL expression for each row's contribution to the count. If ``df`` is expensive to compute, pass a
    DataFrame with the same keys as ``keyed_data`` to count that instead.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(
        df if keyed_data is None else keyed_data, keys, rows_per_task, weight
    )
    if hot_keys.n_rows == 0:
        return salt_uniformly(df, lookup_df, "0", "1")
    hashed_sides = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    keyed_data = (
        side.join(F.broadcast(hot_keys.frame), "_key_hash", "left")
        for side in hashed_sides
    )
    df, lookup_df = salt_uniformly(*keyed_data, hash_exprs, "coalesce(_n_salts, 1)")
    return df.drop("_key_hash", "_n_salts"), lookup_df.drop("_key_hash", "_n_salts")


class LookupTable:
    """A lookup table with a few rows per key, materialized once and reused across joins.

    It is broadcast if its measured size is within the broadcast limit. Otherwise both sides are shuffled and hot keys
    are salted. Hot keys are detected up front from the key columns alone, and the large side is never materialized.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table, self.n_rows, n_bytes = materialize_with_size(df)
        self._limits = Limits.of(df.sparkSession)
        self.fits_broadcast = n_bytes <= self._limits.broadcast_bytes

    def join(
        self, df: DataFrame, how: str = "inner", condition: str = "true"
    ) -> DataFrame:
        """Join ``df`` (the left side) to this table on the shared key columns and an additional SQL condition.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self.fits_broadcast:
            return _join_on_keys(df, F.broadcast(self.table), self.keys, how, condition)
        # Hashing the partition ID spreads even exact duplicates and, unlike row position, is stable across task retries.
        hashable_columns = (
            quote(name)
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        )
        hash_exprs = ", ".join(["spark_partition_id()", *hashable_columns])
        left, right = salt_hot_keys(
            df, self.table, self.keys, hash_exprs, self._limits.key_rows
        )
        return _join_on_keys(
            left, right.hint("merge"), [*self.keys, SALT_COLUMN], how, condition
        ).drop(SALT_COLUMN)

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` on the first join key (numeric or string) so that predicate pushdown can skip unmatched data."""
        return df.filter(self._first_key_filter)

    @cached_property
    def _first_key_filter(self) -> str:
        key = quote(self.keys[0])
        values = [
            row[0]
            for row in self.table.select(key)
            .dropna()
            .distinct()
            .take(_MAX_IN_LIST_VALUES + 1)
        ]
        if len(values) <= _MAX_IN_LIST_VALUES:
            return f"{key} IN ({', '.join(map(literal, values)) or 'NULL'})"
        min_key, max_key = self.table.selectExpr(f"min({key})", f"max({key})").first()
        return f"{key} BETWEEN {literal(min_key)} AND {literal(max_key)}"


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, condition: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{quote(key)} = {quote(alias)}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def subtract(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``exclude_df`` on all columns, preserving duplicates.

    Null equals null and NaN equals NaN. ``EXCEPT`` would also deduplicate the remaining rows, and ``EXCEPT ALL`` would
    remove only one occurrence per excluded row.
    """
    row_struct = F.struct(*map(quote, df.columns)).alias("_row")
    lookup = LookupTable(exclude_df.select(row_struct).distinct(), ["_row"])
    return lookup.join(df.select(row_struct), "left_anti").select("_row.*")


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    span: int = 86_400,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its time, or to nulls if there is none.

    Times are integers in the same unit, and ``events_df`` has one row per key and time. Each key's distinct times are
    bucketed by ``span``, so a window partition never exceeds ``2 * span`` rows, even for a hot key. A row with no
    earlier event in its own bucket gets the latest event forward-filled from earlier buckets.
    """
    event_columns = [quote(column) for column in events_df.columns if column != key]
    lookup_times = df.selectExpr(quote(key), f"{quote(row_time)} AS _time").distinct()
    event_structs = events_df.selectExpr(
        quote(key),
        f"{quote(event_time)} AS _time",
        f"struct({', '.join(event_columns)}) AS _event",
    )
    timeline_df = materialize(
        event_structs.unionByName(lookup_times, allowMissingColumns=True)
        .filter("_time IS NOT NULL")
        .selectExpr("*", f"{floor_div('_time', span)} AS _span")
    )
    prior_spans_window = f"PARTITION BY {quote(key)} ORDER BY _span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover_df = (
        timeline_df.groupBy(key, "_span")
        .agg(
            F.expr("max_by(_event, _time) FILTER (WHERE _event IS NOT NULL) AS _event")
        )
        .selectExpr(
            quote(key),
            "_span",
            f"last(_event, true) OVER ({prior_spans_window}) AS _event",
        )
    )
    fill_window = f"PARTITION BY {quote(key)}, _span ORDER BY _time NULLS FIRST, _event IS NULL ROWS UNBOUNDED PRECEDING"
    matches_df = (
        timeline_df.unionByName(carryover_df, allowMissingColumns=True)
        .selectExpr("*", f"last(_event, true) OVER ({fill_window}) AS _latest")
        .filter("_event IS NULL AND _latest IS NOT NULL")
        .selectExpr(quote(key), f"_time AS {quote(row_time)}", "_latest.*")
    )
    return LookupTable(matches_df, [key, row_time]).join(df, "left")


def cross_join_probes(df: DataFrame, probes: DataFrame | SizedFrame) -> DataFrame:
    """Cross join ``df`` with ``probes``, for reports that list every row-probe pair.

    A small probe set is inlined as a scalar subquery, so ``df`` is not shuffled. Larger sets are split into batches of
    that size, each matched to the rows with a salted equi-join that distributes the pairs evenly across the cluster.
    """
    spark = df.sparkSession
    probes = materialize_with_size(probes)
    batch_agg = F.collect_list(F.struct(*map(quote, probes.frame.columns))).alias(
        "_probes"
    )
    limits = Limits.of(spark)
    n_batches = math.ceil(probes.n_rows / limits.scan_queries)
    if n_batches <= 1 and probes.n_bytes <= limits.broadcast_bytes:
        return df.select("*", F.inline(probes.frame.agg(batch_agg).scalar()))

    def build_bucket_expr(side: DataFrame, n_buckets: int) -> str:
        return f"pmod(hash({', '.join(map(quote, side.columns))}), {n_buckets})"

    n_salts = spark.sparkContext.defaultParallelism
    batches_df = probes.frame.groupBy(
        F.expr(f"{build_bucket_expr(probes.frame, n_batches)} AS _pack")
    ).agg(batch_agg)
    right = batches_df.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS _lane")
    left = df.selectExpr(
        "*",
        f"{build_bucket_expr(df, n_salts)} AS _lane",
        f"explode(sequence(0, {n_batches - 1})) AS _pack",
    )
    joined_df = left.join(right.hint("merge"), ["_pack", "_lane"])
    return joined_df.selectExpr(*map(quote, df.columns), "inline(_probes)")
