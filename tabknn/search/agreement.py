"""Exact nearest neighbors for a purely categorical distance, using aggregation instead of pairwise comparison.

Categorical features yield only a few distinct distances, and a fixed fraction of the table ties at each, so any
pairwise search is quadratic. Instead, both tables get one join key for every way of masking m of their columns and
are joined on those keys. Inclusion-exclusion then converts the totals of the rows that match outside m columns into the
totals of the rows that differ in exactly m. A query is excluded from later passes once it has k neighbors.

A *pattern* is a distinct combination of categories, and a *level* is the number of masked columns. A row that differs
from a query in j of c columns shares comb(c - j, m - j) keys of level m with it; ``_exactly`` inverts that relation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.operators.joins import LookupTable
from tabknn.runtime import Limits, SizedFrame, materialize, materialize_with_size
from tabknn.search.metrics import Metric, MixedMetric

# The number of keys doubles with each column.
_MOST_COLUMNS = 12
# Most queries finish in the first levels, so limit each pass to avoid generating the many keys of later levels.
_KEYS_PER_PASS = 16
# Estimated size of one numeric value in a broadcast hash table, including row overhead.
_BROADCAST_VALUE_BYTES = 40
# Above this many keys per 64-bit word, the Bloom filter has too many false positives to be useful.
_KEYS_PER_WORD = 64
# A join key is a 128-bit fingerprint of the unmasked columns, stored as two 64-bit halves.
_HALVES = ("a", "b")
_KEY = [f"_key_{half}" for half in _HALVES]
_PATTERN = [f"_pattern_{half}" for half in _HALVES]


class CategoricalIndex:
    """Index for categorical neighbor search. Hits are like those of ``NeighborIndex``, with ``<column>_sum``."""

    def __init__(
        self, rows: DataFrame, metric: MixedMetric, sum_columns: Sequence[str] = ()
    ) -> None:
        if not self.suits(metric):
            raise ValueError(
                f"counting needs an unweighted metric of 1 to {_MOST_COLUMNS} categories"
            )
        self._columns = list(metric.categorical)
        self._totals = [
            quote(name)
            for name in ("n_rows", *(f"{column}_sum" for column in sum_columns))
        ]
        self._most_broadcast_values = (
            Limits.of(rows.sparkSession).broadcast_bytes // _BROADCAST_VALUE_BYTES
        )
        value_exprs = ["1L", *(f"double({quote(column)})" for column in sum_columns)]
        sum_aggs = (
            F.expr(f"sum({expr}) AS {name}")
            for expr, name in zip(value_exprs, self._totals)
        )
        patterns_df = rows.groupBy(*map(quote, self._columns)).agg(*sum_aggs)
        self._patterns = materialize_with_size(
            patterns_df.selectExpr(*self._hashes(), *self._totals)
        ).on_all_cores()

    @staticmethod
    def suits(metric: Metric) -> bool:
        """Return whether the metric is an unweighted, normalized Hamming distance within the column limit."""
        hamming = isinstance(metric, MixedMetric) and not (
            metric.numeric or metric.weights or metric.norm == "cosine"
        )
        return hamming and len(metric.categorical) <= _MOST_COLUMNS

    def nearest(
        self, queries: DataFrame | SizedFrame, k: int, keep: Sequence[str]
    ) -> DataFrame:
        """Return each query's hits up to its ``k``-th nearest row, aggregating ties into one hit per distance."""
        pattern_exprs = [
            f"{self._fingerprint(half, '0')} AS {name}"
            for half, name in zip(_HALVES, _PATTERN)
        ]
        queries_df = queries.frame if isinstance(queries, SizedFrame) else queries
        hashed_df = queries_df.selectExpr(
            *map(quote, keep), *self._hashes()
        ).selectExpr("*", *pattern_exprs)
        empty_totals = (
            f"cast(array() AS array<bigint>) AS {name}" for name in self._totals
        )
        pending = materialize_with_size(
            hashed_df.drop(*keep).distinct().selectExpr("*", *empty_totals)
        )

        hit_dfs = []
        for levels in self._passes():
            counted = materialize(self._count(pending, levels))
            last_level = levels[-1]
            is_done = (
                "true"
                if last_level == len(self._columns)
                else f"{self._n_within(last_level)} >= {k}"
            )
            hit_dfs.append(self._hits(counted.filter(is_done), last_level))
            pending = materialize_with_size(counted.filter(f"NOT {is_done}"))
            if not pending.n_rows:
                break

        hits_df = reduce(DataFrame.union, hit_dfs).filter(
            f"n_rows > 0 AND neighbor_rank <= {k}"
        )
        return (
            LookupTable(hits_df, _PATTERN)
            .join(hashed_df.selectExpr(*map(quote, keep), *_PATTERN))
            .drop(*_PATTERN)
        )

    def _hashes(self) -> list[str]:
        return [
            f"xxhash64('{half}', {i}, string({quote(column)})) AS _hash_{half}{i}"
            for half in _HALVES
            for i, column in enumerate(self._columns)
        ]

    def _fingerprint(self, half: str, mask: str) -> str:
        """Build SQL that XORs the hashes of the columns whose bit is not set in ``mask``."""
        return " ^ ".join(
            f"if({mask} & {1 << i} = 0, _hash_{half}{i}, 0L)"
            for i, _ in enumerate(self._columns)
        )

    def _n_keys(self, levels: range) -> int:
        return sum(comb(len(self._columns), level) for level in levels)

    def _passes(self) -> Iterator[range]:
        """Yield the levels for each pass, batching consecutive levels while their keys fit in ``_KEYS_PER_PASS``."""
        start, end = 0, len(self._columns) + 1
        for level in range(1, end):
            if self._n_keys(range(start, level + 1)) > _KEYS_PER_PASS:
                yield range(start, level)
                start = level
        yield range(start, end)

    def _keyed(
        self, patterns_df: DataFrame, levels: range, *extra_exprs: str
    ) -> DataFrame:
        """Explode each pattern into one row per join key of ``levels``, selecting the key and ``extra_exprs``."""
        masks = ", ".join(
            str(mask)
            for mask in range(1 << len(self._columns))
            if mask.bit_count() in levels
        )
        key_exprs = (
            f"{self._fingerprint(half, '_ignored')} AS {name}"
            for half, name in zip(_HALVES, _KEY)
        )
        return patterns_df.selectExpr(
            "*", f"explode(array({masks})) AS _ignored"
        ).selectExpr(*key_exprs, *extra_exprs)

    def _count(self, pending: SizedFrame, levels: range) -> DataFrame:
        """Append one entry per level to each total's array: its sum over all keys that mask that many columns."""
        query_keys = self._keyed(
            pending.on_all_cores(), levels, *_PATTERN, "bit_count(_ignored) AS _level"
        )
        index_keys = self._keyed(self._patterns, levels, *self._totals)
        n_query_keys = pending.n_rows * self._n_keys(levels)
        if n_query_keys <= self._most_broadcast_values:
            index_keys = index_keys.join(
                F.broadcast(query_keys.select(_KEY[0])), _KEY[0], "left_semi"
            )
        elif levels[0] and n_query_keys <= _KEYS_PER_WORD * self._most_broadcast_values:
            index_keys = _perhaps_wanted(
                index_keys,
                query_keys,
                min(n_query_keys // 4 + 1, self._most_broadcast_values),
            )
        totals_df = index_keys.groupBy(*_KEY).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in self._totals)
        )
        if n_query_keys * len(totals_df.columns) <= self._most_broadcast_values:
            matched_df = query_keys.join(F.broadcast(totals_df), _KEY)
        else:
            matched_df = LookupTable(totals_df, _KEY).join(query_keys)

        aliases = {
            (i, level): f"_new{i}_{level}"
            for i, _ in enumerate(self._totals)
            for level in levels
        }
        level_totals_df = matched_df.groupBy(*_PATTERN).agg(
            *(
                F.expr(f"sum(if(_level = {level}, {self._totals[i]}, 0)) AS {name}")
                for (i, level), name in aliases.items()
            )
        )
        updated_totals = (
            f"concat({name}, array({', '.join(f'coalesce({aliases[i, level]}, 0)' for level in levels)})) AS {name}"
            for i, name in enumerate(self._totals)
        )
        other_columns = (
            name
            for name in map(quote, pending.frame.columns)
            if name not in self._totals
        )
        return pending.frame.join(level_totals_df, _PATTERN, "left").selectExpr(
            *other_columns, *updated_totals
        )

    def _exactly(self, total: str, n_unequal: int) -> str:
        """Build SQL for ``total`` over the rows that differ from the query in exactly ``n_unequal`` columns."""
        terms = (
            f"{(-1) ** (n_unequal - level) * comb(len(self._columns) - level, n_unequal - level)} * {total}[{level}]"
            for level in range(n_unequal + 1)
        )
        return f"({' + '.join(terms)})"

    def _n_within(self, n_unequal: int) -> str:
        """Build SQL to count rows with at most ``n_unequal`` mismatches, which must be below the number of columns."""
        terms = (
            f"{(-1) ** (n_unequal - level) * comb(len(self._columns) - level - 1, n_unequal - level)} * n_rows[{level}]"
            for level in range(n_unequal + 1)
        )
        return f"({' + '.join(['0L', *terms])})"

    def _hits(self, counted: DataFrame, last_level: int) -> DataFrame:
        """Return one hit per query pattern and mismatch count, up to ``last_level``."""

        def hit_expr(n_unequal: int) -> str:
            totals = ", ".join(
                f"{self._exactly(name, n_unequal)} AS {name}" for name in self._totals
            )
            rank = f"{self._n_within(n_unequal - 1)} + 1 AS neighbor_rank"
            return (
                f"struct({n_unequal}D / {len(self._columns)} AS dist, {totals}, {rank})"
            )

        return counted.selectExpr(
            *_PATTERN,
            f"inline(array({', '.join(map(hit_expr, range(last_level + 1)))}))",
        )


def _perhaps_wanted(offered: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """Prefilter ``offered`` with a broadcast Bloom filter of the keys in ``wanted``, of at most ``n_words`` words."""
    word = f"pmod({_KEY[0]}, {n_words})"
    bits = f"(shiftleft(1L, int({_KEY[1]} & 63)) | shiftleft(1L, int(shiftright({_KEY[1]}, 6) & 63)))"
    bloom = wanted.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bits}) AS _bits")
    )
    return offered.join(
        F.broadcast(materialize(bloom)),
        F.expr(f"{word} = _word AND _bits & {bits} = {bits}"),
        "semi",
    )
