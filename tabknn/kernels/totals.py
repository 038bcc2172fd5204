"""Aggregates a query's hits in the task that finds most of them, to avoid shuffling long lists of hits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tabknn.kernels.bundles import (
    BUNDLE,
    bundled_by_range,
    coalesce_batches,
    unpack_bundles,
)
from tabknn.kernels.layout import HOME
from tabknn.kernels.rows import CELL, NUMBERS, ROW
from tabknn.kernels.tiles import (
    HITS,
    REDUCERS,
    TileSearch,
    factorize_tags,
    find_kth_positions,
    to_query_lists,
    argsort_by_query_and_distance,
    run_starts,
)

_INCOMING_HITS = "_brought"
_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class NeighborAggregator:
    """Aggregates each query's neighbors into one hit per value in ``ks`` and combination of tags.

    The input rows are bundles, sorted by range. Some contain the queries of that range, with null ``HITS``. The
    others, produced by ``homeward``, contain hits from other cells and are joined to the queries on ``ROW``.
    """

    search: TileSearch
    ks: Sequence[int]

    def __call__(
        self, cell: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        search = replace(self.search, carried=[*self.search.carried, _INCOMING_HITS])
        for result in search(
            cell,
            coalesce_batches(
                map(_attach_incoming_hits, _iter_ranges(batches)), _BUFFER_BYTES
            ),
        ):
            yield result.select(self.search.carried).append_column(
                HITS, self._totals([result[HITS], result[_INCOMING_HITS]])
            )

    def _totals(self, hit_columns: Sequence[pa.Array]) -> pa.Array:
        search = self.search
        n_queries = len(hit_columns[0])
        reducers = {"dist": "max", **search.totals}
        names = [*reducers, *search.tags]
        hits = {
            name: pa.concat_arrays(
                [column.flatten().field(name) for column in hit_columns]
            )
            for name in names
        }
        query_idx = np.concatenate(
            [
                np.repeat(np.arange(n_queries), column.value_lengths())
                for column in hit_columns
            ]
        )
        dist = hits["dist"].to_numpy()

        order = argsort_by_query_and_distance(query_idx, dist)
        radii = np.full((len(self.ks), n_queries), np.inf)
        ranked = query_idx[order], hits["n_rows"].to_numpy()[order]
        for k, radius in zip(self.ks, radii):
            queries_per_k, kth = find_kth_positions(*ranked, k)
            radius[queries_per_k] = dist[order[kth]]

        keys = query_idx
        if search.tags:
            keys = query_idx * len(query_idx) + factorize_tags(
                [hits[tag] for tag in search.tags]
            )
            order = order[np.argsort(keys[order], kind="stable")]
        queries_per_k, totals = [], []
        for k, radius in zip(self.ks, radii):
            selected = order[(dist - search.margin <= radius[query_idx])[order]]
            starts = run_starts(keys[selected])
            columns = [
                REDUCERS[agg].reduceat(hits[name].to_numpy()[selected], starts)
                for name, agg in reducers.items()
            ]
            columns += [hits[tag].take(selected[starts]) for tag in search.tags]
            queries_per_k.append(query_idx[selected[starts]])
            totals.append(
                pa.StructArray.from_arrays(
                    [np.full(len(starts), k, np.int32), *columns], ["k", *names]
                )
            )
        result_query_idx = np.concatenate(queries_per_k)
        order = np.argsort(result_query_idx, kind="stable")
        return to_query_lists(
            result_query_idx[order], pa.concat_arrays(totals).take(order), n_queries
        )


def homeward(
    found: Iterable[pa.RecordBatch], range_rows: int
) -> Iterator[pa.RecordBatch]:
    """Bundle the hits found in other cells for routing back to each query's ``HOME`` cell."""
    hit_batches = (
        pa.record_batch({CELL: rows[HOME], ROW: rows[ROW], HITS: rows[HITS]})
        for rows in found
    )
    return bundled_by_range(
        (
            rows.filter(rows[HITS].value_lengths().to_numpy() > 0)
            for rows in hit_batches
        ),
        range_rows,
    )


def _iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield the unpacked bundles, one range at a time."""
    bundles = (
        pair
        for batch in batches
        for pair in zip(batch[ROW].to_pylist(), unpack_bundles(batch[BUNDLE]))
    )
    return ([rows for _, rows in group] for _, group in groupby(bundles, itemgetter(0)))


def _attach_incoming_hits(bundles: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Return the queries of a range, each with a single list of all its hits from other cells."""
    queries = pa.concat_batches(
        [rows.drop_columns(HITS) for rows in bundles if NUMBERS in rows.schema.names]
    )
    queries = queries.sort_by(ROW)
    row_ids = [
        np.repeat(rows[ROW].to_numpy(), rows[HITS].value_lengths().fill_null(0))
        for rows in bundles
    ]
    query_idx = np.searchsorted(queries[ROW].to_numpy(), np.concatenate(row_ids))
    order = np.argsort(query_idx, kind="stable")
    names = bundles[0][HITS].type.value_type.names
    fields = [
        pa.concat_arrays([rows[HITS].flatten().field(name) for rows in bundles]).take(
            order
        )
        for name in names
    ]
    hits = pa.StructArray.from_arrays(fields, names)
    return queries.append_column(
        _INCOMING_HITS, to_query_lists(query_idx[order], hits, len(queries))
    )
