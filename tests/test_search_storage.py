"""Tests that searches avoid extra copies of materialized input and shuffle data in compressed bundles."""

import subprocess
import sys
from contextvars import copy_context
from pathlib import Path
from textwrap import dedent

import numpy as np
import pyarrow as pa
import pytest

from tabknn import runtime
from tabknn.kernels.bundles import BUNDLE, bundled, unpack_bundles
from tabknn.kernels.rows import (
    CATEGORIES,
    CELL,
    HASHES,
    NUMBERS,
    PACKED,
    deserialize_table,
)
from tabknn.kernels.tiles import HITS
from tabknn.plans import scoring
from tabknn.search.index import NeighborIndex
from tabknn.sources.tables import read_table
from tests import brute_force
from tests.conftest import create_session_with_limits
from tests.test_search import METRIC, QUERIES, ROWS
from tests.test_search_costs import neighbors as true_neighbors


def score_request_batch(spark, tables):
    return scoring.load_model(spark, tables).score(
        read_table(spark, tables, "fare_requests")
    )


def get_materialized_columns(job, *args):
    """Run a job and return the column names of every DataFrame it materializes."""
    materialized_dfs, context = [], copy_context()
    context.run(runtime._intermediate_frames.set, materialized_dfs)
    context.run(job, *args)
    return [set(df.columns) for df in materialized_dfs]


@pytest.mark.parametrize("limits", ["spark", "nested", "tight"])
def test_index_deduplicates_materialized_rows_and_preserves_aggregates(request, limits):
    session = request.getfixturevalue(limits)
    materialized = runtime.materialize_with_size(
        session.createDataFrame(ROWS).repartition(3)
    )
    index = NeighborIndex(
        materialized, METRIC, totals=[("label", "sum"), ("label", "max")]
    )
    n_points = sum(
        len(deserialize_table(cell[PACKED]))
        for cell in index._cells.points.table.collect()
    )
    assert n_points == len(ROWS.drop_duplicates(METRIC.features))

    actual = (
        index.totals_by_k(session.createDataFrame(QUERIES), [4], ["id"])
        .toPandas()
        .sort_values("id")
    )
    is_neighbor = true_neighbors(brute_force.distances(QUERIES, ROWS, METRIC), 4)
    labels = ROWS.label.to_numpy()
    assert list(actual.n_rows) == list(is_neighbor.sum(axis=1))
    assert list(actual.label_sum) == list(is_neighbor @ labels)
    assert list(actual.label_max) == list((is_neighbor * labels).max(axis=1))


def test_pre_shuffle_aggregation_merges_duplicates_but_not_hash_collisions():
    distinct_points = [
        ("0", 1.0, "a", 1),
        ("0", 2.0, "a", 1),
        ("0", 1.0, None, 1),
        ("0", 1.0, "a", None),
        ("1", 1.0, "a", 1),
    ]
    rows = [
        {CELL: c, NUMBERS: [x], CATEGORIES: [v], HASHES: [7], "tag": tag, "n_rows": 1}
        for c, x, v, tag in distinct_points
    ]
    (bundles,) = bundled([pa.RecordBatch.from_pylist(rows)] * 100, 3, {"n_rows": "sum"})
    assert bundles[CELL].to_pylist() == ["0", "0", "1"]
    assert [
        points["n_rows"].to_pylist() for points in unpack_bundles(bundles[BUNDLE])
    ] == [[100] * 3, [100], [100]]


def test_large_probe_sets_are_materialized_and_shuffled_in_bundles(spark):
    session = create_session_with_limits(
        spark, cell_rows=128, tile_queries=20, broadcast_bytes=0
    )
    materialized = runtime.materialize_with_size(session.createDataFrame(ROWS))
    index = NeighborIndex(materialized, METRIC)
    hit_dfs = []
    column_sets = get_materialized_columns(
        lambda: hit_dfs.append(index.nearest(materialized, 4, ["id"]))
    )
    assert [HITS in columns for columns in column_sets if NUMBERS in columns] == [True]
    actual = hit_dfs[0].groupBy("id").sum("n_rows").collect()
    is_neighbor = true_neighbors(brute_force.distances(ROWS, ROWS, METRIC), 4)
    assert sorted(actual) == list(enumerate(is_neighbor.sum(axis=1)))


def test_worker_releases_tile_memory():
    worker_script = """
        import mmap, pathlib
        import numpy as np, pyarrow as pa
        from tabknn.kernels.rows import CELL, by_cell

        def resident_after(n_tiles):
            def work(cell, batches):
                yield from [np.ones(8000) for _ in range(n_tiles)][::-100]

            kept = list(by_cell([pa.record_batch({CELL: ["0"]})], work, {}))
            n_pages = int(pathlib.Path("/proc/self/statm").read_text().split()[1])
            return n_pages * mmap.PAGESIZE - sum(tile.nbytes for tile in kept)

        print(-resident_after(1) + resident_after(2000))
    """
    rss_growth_bytes = subprocess.check_output(
        [sys.executable, "-c", dedent(worker_script)], cwd=Path(__file__).parents[1]
    )
    assert int(rss_growth_bytes) < 2000 * 64_000 / 4
