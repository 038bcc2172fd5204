"""Test that lower-bound pruning never drops a true neighbor at any magnitude. No Spark session is required."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabknn.kernels.layout import HOME, REACH, CellPartitioner, merge_bounding_boxes
from tabknn.kernels.rows import (
    CATEGORIES,
    CELL,
    HASHES,
    NUMBERS,
    PACKED,
    DistanceFormula,
    by_cell,
    serialize_table,
)
from tabknn.kernels.tiles import HITS, RADIUS, EncodedPoints, TiledPoints, TileSearch

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_encoded_batch(
    numbers: np.ndarray, codes: np.ndarray, **constants: object
) -> pa.RecordBatch:
    n = len(numbers)
    columns = {
        NUMBERS: pa.array(numbers.tolist(), pa.list_(pa.float64())),
        CATEGORIES: pa.array(codes.astype(str).tolist(), pa.list_(pa.string())),
        HASHES: np.c_[codes, np.arange(n)].tolist(),
        "id": np.arange(n),
    }
    constants = {CELL: "0", "n_rows": 1, **constants}
    return pa.record_batch(
        columns | {name: [value] * n for name, value in constants.items()}
    )


@st.composite
def searches(draw) -> tuple[DistanceFormula, pa.RecordBatch, pa.RecordBatch]:
    """Generate a distance formula, points and queries, grid-aligned to force ties and clustered at widely varying scales."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    norm = draw(st.sampled_from(["euclidean", "manhattan", "cosine"]))
    n_numeric = draw(st.sampled_from([0, 1, 3, 40]))
    weights = draw(
        st.lists(
            st.sampled_from([1.0, 0.3, 50.0]),
            min_size=0 if n_numeric else 1,
            max_size=3,
        )
    )
    n_points = draw(st.sampled_from([1, 7, 400]))
    magnitudes = st.sampled_from([1e-30, 1e-22, 1e-3, 0.1, 1e3, 1e9, 1e30])

    shape = n_points + 30, n_numeric
    numbers = rng.integers(-4, 5, shape) * draw(magnitudes) + (
        rng.random(shape) < 0.1
    ) * draw(magnitudes)
    float32_indices = (
        () if norm == "cosine" or draw(st.booleans()) else range(n_numeric)
    )
    if float32_indices:
        numbers = numbers.astype(np.float32).astype(np.float64)
    if norm == "cosine":
        numbers /= np.maximum(np.linalg.norm(numbers, axis=1, keepdims=True), 1e-300)
    batch = make_encoded_batch(
        numbers, rng.integers(0, 3, (len(numbers), len(weights))), **{RADIUS: np.inf}
    )
    n_features = n_numeric + len(weights)
    return (
        DistanceFormula(
            norm, float32_indices, weights, n_numeric / n_features, n_features
        ),
        batch[:n_points],
        batch[n_points:],
    )


def pairwise_distances(
    formula: DistanceFormula, cell: pa.RecordBatch, queries: pa.RecordBatch
) -> np.ndarray:
    points = EncodedPoints(cell, formula)
    return points.distances(
        points.block_of(queries), np.arange(len(queries))[:, None], np.arange(len(cell))
    )


@deterministic_settings
@given(
    searches(),
    st.sampled_from([1, 5, 50]),
    st.sampled_from([0.0, 1e-9]),
    st.booleans(),
    st.sampled_from([30, 999]),
)
def test_tile_search_matches_brute_force(case, k, margin, radius_is_known, tile_size):
    formula, cell, queries = case
    dist = pairwise_distances(formula, cell, queries)
    radii = (
        np.sort(dist, axis=1)[:, k - 1]
        if k <= len(cell)
        else np.full(len(queries), np.inf)
    )
    if radius_is_known:
        queries = queries.drop_columns(RADIUS).append_column(RADIUS, pa.array(radii))

    search = TileSearch(formula, {"n_rows": "sum"}, ["id"], ["id"], k, margin)
    with patch("tabknn.kernels.tiles._TILE_POINTS", tile_size):
        result = pa.Table.from_batches(
            by_cell([queries], search, {"0": serialize_table(pa.table(cell))})
        )
    assert result[RADIUS].to_pylist() == radii.tolist()
    for hits, row, radius in zip(result[HITS].to_pylist(), dist, radii):
        assert {hit["id"]: hit["dist"] for hit in hits} == {
            i: d for i, d in enumerate(row) if d <= radius + margin
        }


@deterministic_settings
@given(searches())
def test_routing_includes_cell_when_radius_equals_nearest_point_distance(case):
    formula, cell, queries = case
    partitioner = CellPartitioner(formula)
    n = len(queries)
    routing_cols = {
        REACH: pairwise_distances(formula, cell, queries).min(axis=1),
        HOME: ["elsewhere"] * n,
    }
    partial_boxes = pa.Table.from_pylist(
        [partitioner.box(chunk) for chunk in (cell[:1], cell[len(cell) > 1 :])]
    )
    box = pa.RecordBatch.from_pylist(
        [{CELL: "0/1", **merge_bounding_boxes(partial_boxes)}]
    )
    routed = partitioner.route(
        box,
        [
            pa.record_batch(
                dict(zip(queries.schema.names, queries.columns)) | routing_cols
            )
        ],
    )
    assert pa.Table.from_batches(routed)[CELL].to_pylist() == ["0/1"] * n


def test_routing_prunes_cell_when_category_is_in_range_but_absent():
    partitioner = CellPartitioner(DistanceFormula("euclidean", mismatch_weights=[1.0]))
    box = pa.RecordBatch.from_pylist(
        [
            {
                CELL: "0/1",
                **partitioner.box(
                    make_encoded_batch(np.zeros((2, 1)), np.array([[1], [9]]))
                ),
            }
        ]
    )
    queries = make_encoded_batch(
        np.zeros((2, 1)), np.array([[5], [9]]), **{REACH: 0.5, HOME: "elsewhere"}
    )
    assert pa.Table.from_batches(partitioner.route(box, [queries]))[
        "id"
    ].to_pylist() == [1]


def test_partitioner_bounds_cell_sizes_with_many_duplicate_points():
    rng = np.random.default_rng(0)
    numbers = rng.normal(size=(3000, 3)) * (np.arange(3000) % 3 > 0)[:, None]
    points = make_encoded_batch(numbers, np.zeros((3000, 0), int))
    partitioner = CellPartitioner(DistanceFormula("euclidean"))
    (partitioned,) = partitioner.place(
        partitioner.cuts(pa.table(points), capacity=64).to_batches()[0], [points]
    )
    _, sizes = np.unique(partitioned[CELL].to_pylist(), return_counts=True)
    assert 16 <= sizes.min() and sizes.max() <= 64


def test_by_cell_matches_serialized_tables_to_rows_across_batches():
    def append_table_value(table, batches):
        yield from (
            batch.append_column("x", [table and table["x"][0].as_py()] * len(batch))
            for batch in batches
        )

    payload_1, payload_2 = (serialize_table(pa.table({"x": [x]})) for x in (1, 2))
    rows = pa.record_batch(
        {
            CELL: list("aaaabcdd"),
            PACKED: [
                payload_1,
                payload_1,
                None,
                None,
                None,
                payload_1,
                payload_2,
                None,
            ],
        }
    )
    for batch_size in (1, 3, 8):
        output_batches = by_cell(
            (rows[offset : offset + batch_size] for offset in range(0, 8, batch_size)),
            append_table_value,
        )
        actual = [
            tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
        ]
        assert actual == [("a", 1), ("a", 1), ("b", None), ("d", 2)]


def test_skips_distance_computation_for_pairs_with_too_many_category_mismatches():
    rng = np.random.default_rng(0)
    formula = DistanceFormula("euclidean", (), [1.0] * 3, 2 / 5, 5)
    cell = make_encoded_batch(
        rng.random((3000, 2)) / 4, rng.integers(0, (4, 30, 600), (3000, 3))
    )
    points = TiledPoints(cell, formula)
    search = TileSearch(formula, {"n_rows": "sum"}, [], ["id"], None, 0.0)
    with patch.object(points.tiles[0], "least_distances", None):
        pairs = search._possible_pairs(
            points, points.block_of(cell[:50]), np.full(50, 0.3)
        )
    expected = np.argwhere(pairwise_distances(formula, cell, cell[:50]) <= 0.3)
    assert sorted(zip(pairs.query, pairs.point)) == list(map(tuple, expected))
