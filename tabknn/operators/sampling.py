"""Exact-size samples, subsets, splits and folds that are deterministic across runs and clusters.

Rows are sampled in order of the MD5 hash of ``<seed>:<id>``. ``DataFrame.sample`` and ``randomSplit`` would give only
approximate sizes, and their results depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.operators.ordering import get_keys_at_positions, with_row_index
from tabknn.runtime import Limits, SizedFrame, materialize_with_size

DEFAULT_SEED = 42


def fraction_to_count(n_rows: int, fraction: float | Fraction) -> int:
    """Return ``fraction`` of ``n_rows``, rounded down. The fraction is parsed as a decimal, so 0.29 of 100 is 29."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return math.floor(n_rows * Fraction(str(fraction)))


def sampling_hash_expr(id_column: str, seed: int) -> str:
    """Return the SQL hash expression that determines the sampling order."""
    return f"md5(concat('{seed}:', coalesce(string({quote(id_column)}), '')))"


def _id_sort_key(id_column: str) -> str:
    return f"hex(string({quote(id_column)}))"


def _sampling_sort_key(id_column: str, seed: int) -> str:
    return f"concat({sampling_hash_expr(id_column, seed)}, {_id_sort_key(id_column)})"


@dataclass(frozen=True)
class DatasetSplit:
    """A dataset labeled by a ``split`` column, with the exact row count of each split and the total size in bytes."""

    rows: DataFrame
    sizes: Mapping[str, int]
    n_bytes: int

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.sizes:
            raise KeyError(name)
        return self.rows.filter(f"split = {literal(name)}").drop("split")

    def measured(self, name: str) -> SizedFrame:
        """Return a split with its row count and an upper bound on its bytes, so a search need not rematerialize it."""
        return SizedFrame(self[name], self.sizes[name], self.n_bytes)


def _split_by_sizes(
    data: SizedFrame, sort_key: str, sizes: Mapping[str, int]
) -> DatasetSplit:
    """Assign consecutive ``sort_key`` ranges to the splits. Only boundary keys are looked up, avoiding a full sort."""
    *leading_splits, last_split = [
        name for name, size in sizes.items() if size
    ] or list(sizes)[:1]
    boundaries = get_keys_at_positions(
        data.frame,
        data.n_rows,
        sort_key,
        list(accumulate(sizes[name] for name in leading_splits)),
    )
    split_expr = literal(last_split)
    for name, boundary in zip(reversed(leading_splits), reversed(boundaries)):
        split_expr = f"if({sort_key} < '{boundary}', {literal(name)}, {split_expr})"
    return DatasetSplit(
        data.frame.selectExpr("*", f"{split_expr} AS split"), sizes, data.n_bytes
    )


def split_train_test(
    data: DataFrame | SizedFrame,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
    id_column: str = "id",
) -> DatasetSplit:
    """Split rows with unique IDs into ``test`` and ``train``, sampled in that order."""
    data = materialize_with_size(data)
    n_train = fraction_to_count(data.n_rows, train_share)
    return _split_by_sizes(
        data,
        _sampling_sort_key(id_column, seed),
        {"test": data.n_rows - n_train, "train": n_train},
    )


def split_train_validation_test(
    data: DataFrame | SizedFrame,
    train_share: float = 0.6,
    validation_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    id_column: str = "id",
) -> DatasetSplit:
    """Split rows with unique IDs into ``test``, ``validation`` and ``train``, sampled in that order."""
    data = materialize_with_size(data)
    n_train = fraction_to_count(data.n_rows, train_share)
    n_train_val = fraction_to_count(
        data.n_rows, Fraction(str(train_share)) + Fraction(str(validation_share))
    )
    sizes = {
        "test": data.n_rows - n_train_val,
        "validation": n_train_val - n_train,
        "train": n_train,
    }
    return _split_by_sizes(data, _sampling_sort_key(id_column, seed), sizes)


def take_fraction_by_id(
    data: DataFrame | SizedFrame, fraction: float, id_column: str = "id"
) -> DataFrame:
    """Return exactly the first ``fraction`` of rows, ordered by unique ID compared as a string, by code point."""
    data = materialize_with_size(data)
    n_selected = fraction_to_count(data.n_rows, fraction)
    return _split_by_sizes(
        data,
        _id_sort_key(id_column),
        {"kept": n_selected, "rest": data.n_rows - n_selected},
    )["kept"]


def assign_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED, id_column: str = "id"
) -> DataFrame:
    """Assign rows with unique IDs round-robin to 0-based folds whose sizes differ by at most one."""
    indexed_df = with_row_index(df, _sampling_sort_key(id_column, seed), "_position")
    return indexed_df.selectExpr(
        *map(quote, df.columns), f"int(_position % {n_folds}) AS fold"
    )


def take_first_n(df: DataFrame, key_expr: str, n: int, rank_column: str) -> DataFrame:
    """Return the first ``n`` rows by ascending ``key_expr``, with a 1-based ``rank_column`` as the first column."""
    columns = [quote(column) for column in df.columns]
    if n > Limits.of(df.sparkSession).sort_rows:
        indexed_df = with_row_index(df, key_expr, "_position").filter(
            f"_position < {n}"
        )
        return indexed_df.selectExpr(
            f"int(_position + 1) AS {quote(rank_column)}", *columns
        )
    return (
        df.selectExpr(f"{key_expr} AS _key", f"struct({', '.join(columns)}) AS _row")
        .orderBy("_key")
        .limit(n)
        .agg(F.expr("sort_array(collect_list(struct(_key, _row))) AS _first"))
        .selectExpr("posexplode(_first._row) AS (_position, _row)")
        .selectExpr(f"_position + 1 AS {quote(rank_column)}", "_row.*")
    )


def sample(
    df: DataFrame, n: int, seed: int = DEFAULT_SEED, id_column: str = "id"
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, numbered in ``draw_no``. IDs may be duplicated or null.

    A smaller sample with the same seed is a prefix of a larger one.
    """
    key_expr = f"struct({sampling_hash_expr(id_column, seed)}, {', '.join(map(quote, df.columns))})"
    return take_first_n(df, key_expr, n, "draw_no")
