"""Global row indexes and order statistics, computed without moving all data to a single partition."""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.runtime import Limits, create_local_dataframe, materialize

# A counting pass returns at most 16 ** _MAX_DIGITS_PER_PASS groups.
_MAX_DIGITS_PER_PASS = 4
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def get_keys_at_positions(
    df: DataFrame, n_rows: int, key_expr: str, positions: Sequence[int]
) -> list[str]:
    """Return the values of a unique hexadecimal ``key_expr`` at the given 0-based positions in sort order.

    Uses radix selection: keys are counted by prefix, and only the group containing the target position is refined,
    until it is small enough to sort. Only counts are shuffled.
    """
    keys_df = df.selectExpr(f"{key_expr} AS key")
    max_sort_rows = Limits.of(df.sparkSession).sort_rows

    def filter_by_prefix(prefix: str) -> DataFrame:
        return keys_df.filter(f"startswith(key, '{prefix}')")

    @cache
    def count_subprefixes(prefix: str, size: int) -> list[tuple[str, int]]:
        n_digits = min(
            1 + math.ceil(math.log(size / max_sort_rows, 16)), _MAX_DIGITS_PER_PASS
        )
        subprefix = F.expr(f"left(key, {len(prefix) + n_digits})")
        groups = sorted(
            map(tuple, filter_by_prefix(prefix).groupBy(subprefix).count().collect())
        )
        if len(groups) > 1:
            return groups
        min_key, max_key = (
            filter_by_prefix(prefix).selectExpr("min(key)", "max(key)").first()
        )
        return [(os.path.commonprefix([min_key, max_key]), groups[0][1])]

    def find_key_at(position: int) -> str:
        prefix, size = "", n_rows
        while size > max_sort_rows:
            prefixes, sizes = zip(*count_subprefixes(prefix, size))
            offsets = list(accumulate(sizes, initial=0))
            group_index = bisect_right(offsets, position) - 1
            # Keys with no digits after the prefix form their own group and are all equal to the prefix.
            if prefixes[group_index] == prefix:
                return prefix
            prefix = prefixes[group_index]
            size = sizes[group_index]
            position = position - offsets[group_index]
        return filter_by_prefix(prefix).orderBy("key").offset(position).first().key

    return [find_key_at(position) for position in positions]


def with_row_index(
    df: DataFrame, key_expr: str, index_column: str = "position"
) -> DataFrame:
    """Add a global 0-based row index ordered by a unique ``key_expr``.

    Rows are range-partitioned, sorted and materialized. Each partition's row numbers are then offset by the total row
    count of the preceding partitions.
    """
    sorted_df = df.selectExpr("*", f"{key_expr} AS _key").orderBy("_key").drop("_key")
    indexed_df = materialize(
        sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.selectExpr(
        "*", f"shiftright(_row_id, {_ROW_BITS}) AS _range"
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = accumulate(partition_sizes.values(), initial=0)
    offsets_df = create_local_dataframe(
        df.sparkSession, zip(partition_sizes, offsets), "_range long, _start long"
    )
    return indexed_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        *map(quote, df.columns),
        f"_start + _row_id % {1 << _ROW_BITS} AS {quote(index_column)}",
    )
