"""Exact nearest-neighbor and radius joins between two large tables, without a cross join.

1. Rows with identical features are aggregated into one point, so any number of duplicates costs the same as one row.
2. Points are partitioned into cells of bounded size.
3. Each query first searches its home cell. The distance to the k-th nearest row there bounds its search radius.
4. The query then probes only the other cells whose bounding box lies within that radius.
5. A window function ranks each query's hits. If only aggregates over many neighbors are needed, the few hits from other
   cells are instead shuffled to the home cell in compressed bundles and aggregated with the many local hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from tabknn.functions.sqltext import literal, quote
from tabknn.kernels.bundles import RANGE_SCHEMA, bundled_by_range
from tabknn.kernels.layout import HOME, CellPartitioner
from tabknn.kernels.rows import CATEGORIES, CELL, GROUP, HASHES, NUMBERS, ROW
from tabknn.kernels.tiles import HITS, RADIUS, GROUP_FILTERS, TileSearch
from tabknn.kernels.totals import NeighborAggregator, homeward
from tabknn.operators.sampling import fraction_to_count
from tabknn.runtime import (
    SizedFrame,
    run_concurrently,
    as_dataframe,
    materialize,
    materialize_with_size,
    inherit_size,
)
from tabknn.search.cells import CellTree
from tabknn.search.metrics import Metric
from tabknn.search.packed import PackedCells, estimate_task_count

NEIGHBOR_PREFIX = "neighbor_"

# Up to this k, shuffling a query's hits is cheaper than shuffling the query to its home cell a second time.
_MAX_SHORT_LIST_LENGTH = 16
# Approximate neighbor count per range: a batch of queries that are shuffled to their home cell together and whose
# hits a task holds in memory at once.
_NEIGHBORS_PER_RANGE = 1 << 16


def expand_hits_per_k(hits: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Derive the hits for every k from a single search at the largest k, adding a ``k`` column."""
    k_values_sql = ", ".join(map(str, _ascending(ks)))
    return hits.selectExpr("*", f"explode(array({k_values_sql})) AS k").filter(
        "neighbor_rank <= k"
    )


class NeighborIndex:
    """A reusable index for neighbor searches over a table.

    Searches return *hits*. A hit represents ``n_rows`` indexed rows at distance ``dist`` from a query.

    Args:
        rows: the table to index. A ``SizedFrame`` is not materialized again.
        metric: the distance metric.
        tags: columns returned with each hit as ``neighbor_<column>``. Rows with different tags never share a hit.
        totals: pairs of a non-null numeric column and an aggregate function (``sum``, ``min`` or ``max``), computed
            over each hit's rows and returned as ``<column>_<function>``.
        scope: an integer SQL expression valid on both tables. A query matches only rows in the same scope.
        tags_are_unique: whether the caller guarantees that the tags uniquely identify a row, which avoids a shuffle.
        group: a non-null integer SQL expression valid on both tables. Unlike scopes, groups share the same cells.
        sees: with ``group``, whether a query matches rows in all ``other`` groups or only in ``lower`` ones.
    """

    def __init__(
        self,
        rows: DataFrame | SizedFrame,
        metric: Metric,
        tags: Sequence[str] = (),
        totals: Sequence[tuple[str, str]] = (),
        scope: str = "0",
        tags_are_unique: bool = False,
        group: str | None = None,
        sees: str = "other",
    ) -> None:
        if sees not in GROUP_FILTERS:
            raise ValueError(
                f"sees must be one of {tuple(GROUP_FILTERS)}, not {sees!r}"
            )
        source, rows = rows, as_dataframe(rows)
        self._spark = rows.sparkSession
        self._metric = metric
        self._formula = metric.formula(rows.schema)
        root_key_parts = ", ".join(
            f"string(bigint({part}))" for part in (scope, *metric.must_match)
        )
        group_exprs = {GROUP: f"bigint({group})"} if group else {}
        key_exprs = {CELL: f"concat_ws(':', {root_key_parts})", **group_exprs}
        self._placing = [f"{expr} AS {name}" for name, expr in key_exprs.items()]
        self._position = [CELL, NUMBERS, CATEGORIES, *group_exprs]
        self._sees = sees if group else None
        self._has_scopes = scope != "0"
        self._tags = [NEIGHBOR_PREFIX + column for column in tags]
        self._hits_are_rows = tags_are_unique
        self._totals = {
            "n_rows": "sum",
            **{f"{column}_{agg_func}": agg_func for column, agg_func in totals},
        }

        source_exprs = [
            "1L",
            *(f"double({quote(column)})" for column, _ in totals),
            *map(quote, tags),
        ]
        hit_exprs = dict(zip([*self._totals, *self._tags], source_exprs))
        dedup_keys = [quote(column) for column in (*self._position, *self._tags)]
        aliased_exprs = (f"{expr} AS {quote(name)}" for name, expr in hit_exprs.items())
        encoded = metric.encode(rows, *self._placing, *aliased_exprs)
        # Materialized rows are cheap to rescan, so deduplication is deferred until they are partitioned into cells.
        deferred_aggs = (
            self._totals
            if isinstance(source, SizedFrame) and not tags_are_unique
            else None
        )
        if not (tags_are_unique or deferred_aggs):
            encoded = encoded.groupBy(*dedup_keys).agg(*self._added_up())
        points = materialize_with_size(
            inherit_size(source, encoded.selectExpr("*", self._hashes(dedup_keys)))
        )
        self._hit = StructType(
            [
                StructField("dist", DoubleType()),
                *(points.frame.schema[n] for n in hit_exprs),
            ]
        )
        self._cells = CellTree(
            points,
            CellPartitioner(self._formula),
            metric.cell_size_factor,
            deferred_aggs,
        )

    def nearest(
        self,
        queries: DataFrame | SizedFrame,
        k: int,
        keep_cols: Sequence[str],
        margin: float = 0.0,
        radius: str | None = None,
    ) -> DataFrame:
        """Return each query's hits up to the distance of its ``k``-th nearest row plus ``margin``, including ties.

        ``keep_cols`` lists the query columns to return; the first is the query ID. A query that appears in several
        scopes gets the nearest rows across all of them. ``radius`` is an optional SQL expression over the queries
        that sets the maximum search distance.

        ``neighbor_rank`` is 1 plus the number of rows that are closer by more than ``margin``, so the hits for any
        smaller k are those with ``neighbor_rank <= k``.
        """
        return self._search(
            self._encode(queries, keep_cols, radius), k, keep_cols, margin, RADIUS
        )

    def nearest_lists(
        self, queries: DataFrame | SizedFrame, k: int, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return the hits of ``nearest``, unranked, as one unordered ``hits`` array per query with at least one hit.

        A single-cell index is broadcast to avoid shuffling the queries or their hits.
        """
        points = self._cells.points
        if points.n_cells != 1 or self._cells.n_levels or k < 1:
            hits = F.collect_list(F.struct(*map(quote, self._hit.names))).alias("hits")
            return (
                self.nearest(queries, k, keep_cols)
                .groupBy(*map(quote, keep_cols))
                .agg(hits)
            )
        queries, cells = self._encode(queries, keep_cols), PackedCells.shared_if_small(
            points.table, points.n_bytes
        )
        schema = StructType(
            [queries.frame.schema[name] for name in [*keep_cols, RADIUS]]
        )
        schema.add(HITS, ArrayType(self._hit))
        hit_lists = cells.apply(
            self._tile_search(keep_cols, k, 0.0),
            queries.on_all_cores(),
            queries.n_rows,
            schema,
        )
        return hit_lists.filter(f"size({HITS}) > 0").selectExpr(
            *map(quote, keep_cols), f"{HITS} AS hits"
        )

    def totals_by_k(
        self,
        queries: DataFrame | SizedFrame,
        ks: Sequence[int],
        keep_cols: Sequence[str],
        margin: float = 0.0,
    ) -> DataFrame:
        """Aggregate the hits of ``nearest`` for each ``k`` by query, k and tags. ``dist`` is the maximum distance."""
        ks = _ascending(ks)
        if ks[-1] <= _MAX_SHORT_LIST_LENGTH or self._has_scopes:
            hits = expand_hits_per_k(
                self.nearest(queries, ks[-1], keep_cols, margin), ks
            )
            grouped = hits.groupBy(*map(quote, [*keep_cols, "k", *self._tags]))
            totals = grouped.agg(F.expr("max(dist) AS dist"), *self._added_up())
            return totals.select(*map(quote, [*keep_cols, "k", *self._hit.names]))

        queries = self._encode(queries, keep_cols)
        agg_schema = StructType([StructField("k", IntegerType()), *self._hit])
        schema = StructType([queries.frame.schema[name] for name in keep_cols]).add(
            HITS, ArrayType(agg_schema)
        )
        agg_lists = self._add_up_at_home(
            queries,
            NeighborAggregator(self._tile_search(keep_cols, ks[-1], margin), ks),
            schema,
        )
        if self._tags:
            # A query's rows are compared downstream, and it is cheapest to shuffle them as one array before exploding.
            agg_lists = agg_lists.repartition(
                estimate_task_count(self._spark, queries.n_rows * len(ks)),
                quote(keep_cols[0]),
            )
        return _explode_hits(agg_lists, keep_cols)

    def nearly_nearest(
        self,
        queries: DataFrame | SizedFrame,
        k: int,
        keep_cols: Sequence[str],
        recall: float,
    ) -> DataFrame:
        """Approximate ``nearest``, guaranteeing that a fraction ``recall`` of each query's ``k`` rows are the nearest.

        A query probes other cells only up to the distance that covers that fraction of its home-cell hits, and the
        remaining neighbors come from its home cell. The recall is thus a lower bound for every query, on any data.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        n_approx = fraction_to_count(k, 1 - Fraction(str(recall)))
        probe_radius = f"if({RADIUS} < double('inf'), coalesce(get({HITS}, {k - n_approx - 1}).dist, {RADIUS}), {RADIUS})"
        return self._search(
            self._encode(queries, keep_cols), k, keep_cols, 0.0, probe_radius
        )

    def within(
        self, queries: DataFrame, radius: float, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per query with ``n_rows`` and the aggregates over all rows within ``radius``, inclusive."""
        encoded = self._encode(queries, keep_cols, literal(float(radius)))
        probes = self._cells.near(
            encoded.frame, encoded.n_rows, RADIUS, self._needed(keep_cols)
        )
        hit_lists = self._compare(probes, encoded, keep_cols, k=None)
        return (
            _explode_hits(hit_lists, keep_cols)
            .unionByName(
                encoded.frame.selectExpr(*map(quote, keep_cols), "0L AS n_rows"),
                allowMissingColumns=True,
            )
            .groupBy(*map(quote, keep_cols))
            .agg(*self._added_up())
        )

    def _added_up(self) -> list[Column]:
        return [
            F.expr(f"{agg_func}({quote(name)}) AS {quote(name)}")
            for name, agg_func in self._totals.items()
        ]

    def _hashes(self, key_cols: Sequence[str]) -> str:
        category_exprs = [
            f"get({CATEGORIES}, {i})"
            for i, _ in enumerate(self._formula.mismatch_weights)
        ]
        return f"array({', '.join(f'hash({expr})' for expr in [*category_exprs, ', '.join(key_cols)])}) AS {HASHES}"

    def _encode(
        self,
        queries: DataFrame | SizedFrame,
        keep_cols: Sequence[str],
        radius: str | None = None,
    ) -> SizedFrame:
        """Encode the queries in the kernels' input format. A ``SizedFrame`` is not materialized again."""
        rows = as_dataframe(queries)
        if not set(self._formula.narrow) <= set(
            self._metric.formula(rows.schema).narrow
        ):
            raise TypeError(
                "a feature that is a float in the indexed rows must be a float in the queries too"
            )
        radius_expr = f"coalesce(double({radius or 'NULL'}), double('inf')) AS {RADIUS}"
        encoded = self._metric.encode(
            rows, *map(quote, keep_cols), *self._placing, radius_expr
        )
        encoded = encoded.selectExpr("*", self._hashes([quote(keep_cols[0])]))
        return materialize_with_size(inherit_size(queries, encoded))

    def _search(
        self,
        queries: SizedFrame,
        k: int,
        keep_cols: Sequence[str],
        margin: float,
        probe_radius: str,
    ) -> DataFrame:
        """Return the ranked hits from each query's home cell and from other cells within ``probe_radius``.

        ``probe_radius`` is a SQL expression over the query's radius and home-cell hits.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if self._cells.n_levels == 0:
            hit_lists = self._compare(
                self._visits_home(queries, keep_cols), queries, keep_cols, k, margin
            )
        else:
            home_results = self._search_home(queries, k, margin)
            probe_queries = home_results.withColumn(RADIUS, F.expr(probe_radius)).drop(
                HITS
            )
            probes = self._visits_away(probe_queries, queries.n_rows, keep_cols, margin)
            remote_results = self._compare(probes, queries, keep_cols, k, margin)
            hit_lists = home_results.selectExpr(
                *map(quote, remote_results.columns)
            ).union(remote_results)
        return self._rank(hit_lists, queries.n_rows, keep_cols, k, margin)

    def _add_up_at_home(
        self, queries: SizedFrame, aggregator: NeighborAggregator, schema: StructType
    ) -> DataFrame:
        """Run ``aggregator`` in each home cell, over that cell's queries and their hits from other cells."""
        points = self._cells.points
        n_queries = queries.n_rows
        k = aggregator.search.k
        margin = aggregator.search.margin
        if self._cells.n_levels == 0:
            home_results = materialize(_with_row_id(queries.frame))
        else:
            home_results = self._search_home(queries, k, margin, lists_hits=False)

        range_rows = min(1 + _NEIGHBORS_PER_RANGE // k, points.bundle_rows)
        null_hits = F.lit(None).cast(ArrayType(self._hit)).alias(HITS)
        home_queries = home_results.select(
            *map(quote, [*aggregator.search.carried, ROW, *self._position, RADIUS]),
            null_hits,
        )
        bundles = home_queries.mapInArrow(
            partial(bundled_by_range, range_rows=range_rows), RANGE_SCHEMA
        )
        if self._cells.n_levels:
            probes = self._visits_away(home_results, n_queries, [ROW, HOME], margin)
            search = self._tile_search([ROW, HOME], k, margin)
            route_to_home = partial(homeward, range_rows=range_rows)
            bundles = bundles.union(
                points.apply(search, probes, n_queries, RANGE_SCHEMA, route_to_home)
            )
        return points.apply_by_range(
            aggregator, bundles, queries._replace(frame=home_results), schema
        )

    def _search_home(
        self, queries: SizedFrame, k: int, margin: float, lists_hits: bool = True
    ) -> DataFrame:
        """Search each query's home cell and return the query with that cell and an upper bound on its search radius.

        The result includes the home-cell hits if ``lists_hits`` is set, and a ``ROW`` ID otherwise.
        """

        def search() -> DataFrame:
            passthrough_cols = [
                column
                for column in queries.frame.columns
                if column not in (RADIUS, HASHES)
            ]
            results = self._compare(
                self._visits_home(queries, passthrough_cols),
                queries,
                passthrough_cols,
                k,
                margin,
                lists_hits,
            )
            return materialize(results if lists_hits else _with_row_id(results))

        return run_concurrently(self._spark, [search, lambda: self._cells.boxes])[0]

    def _visits_home(
        self, queries: SizedFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return one probe row per query, assigned to the cell that contains it."""
        return self._cells.home(
            queries.frame, queries.n_rows, self._needed(passthrough_cols)
        )

    def _visits_away(
        self,
        home_results: DataFrame,
        n_queries: int,
        passthrough_cols: Sequence[str],
        margin: float,
    ) -> DataFrame:
        """Return one probe row per query and non-home cell within its radius."""
        probe_queries = home_results.selectExpr(
            "*", self._hashes([quote(passthrough_cols[0])])
        )
        return self._cells.near(
            probe_queries,
            n_queries,
            f"{RADIUS} + {literal(margin)}",
            self._needed(passthrough_cols),
        )

    def _needed(self, passthrough_cols: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*passthrough_cols, *self._position, RADIUS]))

    def _compare(
        self,
        probes: DataFrame,
        queries: SizedFrame,
        passthrough_cols: Sequence[str],
        k: int | None,
        margin: float = 0.0,
        lists_hits: bool = True,
    ) -> DataFrame:
        """Search the points in each probe's cell, returning one row of passthrough columns and hits per probe."""
        schema = StructType(
            [queries.frame.schema[name] for name in [*passthrough_cols, RADIUS]]
        )
        search = self._tile_search(passthrough_cols, k, margin)
        if not lists_hits:
            return self._cells.points.apply(
                search.radii, probes, queries.n_rows, schema
            )
        return self._cells.points.apply(
            search, probes, queries.n_rows, schema.add(HITS, ArrayType(self._hit))
        )

    def _tile_search(
        self, passthrough_cols: Sequence[str], k: int | None, margin: float
    ) -> TileSearch:
        return TileSearch(
            self._formula,
            self._totals,
            self._tags,
            list(passthrough_cols),
            k,
            margin,
            self._sees,
        )

    def _rank(
        self,
        hit_lists: DataFrame,
        n_queries: int,
        keep_cols: Sequence[str],
        k: int,
        margin: float = 0.0,
    ) -> DataFrame:
        """Merge each query's per-cell hit lists, rank the hits by distance and keep those ranked ``k`` or better."""
        window_spec = f"PARTITION BY {quote(keep_cols[0])} ORDER BY dist"
        if self._hits_are_rows and not margin:
            # Single-row hits can have unbounded ties. Unlike a sliding window frame, rank() does not buffer them.
            rank = f"bigint(rank() OVER ({window_spec}))"
        else:
            tie_frame = f"{literal(margin)} PRECEDING" if margin else "CURRENT ROW"
            cumulative_count = (
                f"sum(n_rows) OVER ({window_spec} RANGE UNBOUNDED PRECEDING)"
            )
            rank = f"{cumulative_count} - sum(n_rows) OVER ({window_spec} RANGE {tie_frame}) + 1"
        partitioned = hit_lists.filter(f"size({HITS}) > 0").repartition(
            estimate_task_count(self._spark, n_queries), quote(keep_cols[0])
        )
        return (
            _explode_hits(partitioned, keep_cols)
            .selectExpr("*", f"{rank} AS neighbor_rank")
            .filter(f"neighbor_rank <= {k}")
        )


def _ascending(ks: Sequence[int]) -> list[int]:
    if min(ks) < 1:
        raise ValueError(f"every k must be at least 1, not {min(ks)}")
    return sorted(set(ks))


def _with_row_id(queries: DataFrame) -> DataFrame:
    return queries.withColumn(ROW, F.monotonically_increasing_id())


def _explode_hits(hit_lists: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return hit_lists.selectExpr(*map(quote, keep_cols), f"inline({HITS})")
