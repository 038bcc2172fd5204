"""Test the generic DataFrame operators on inputs small enough to verify by hand."""

import hashlib
import random
from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tabknn.operators import sampling, statistics
from tabknn.operators.cleaning import fill_defaults, deduplicate_by_key
from tabknn.operators.joins import (
    SALT_COLUMN,
    LookupTable,
    find_hot_keys,
    asof_join,
    cross_join_probes,
    salt_hot_keys,
    subtract,
)
from tabknn.operators.ordering import get_keys_at_positions, with_row_index
from tabknn.runtime import create_local_dataframe
from tests.compare import get_physical_plan


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def sort_by_seeded_hash(ids, seed=42):
    return sorted(ids, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())


def test_fill_defaults_preserves_types_and_valid_values(spark):
    rows = [(None, None, None), (nan, "", 1), (-inf, " a", 2), (0.5, "b", 3)]
    df = create_local_dataframe(spark, rows, "x float, s string, n int")
    filled_df = fill_defaults(df, {"x": 1, "s": "?", "absent": 0})
    assert filled_df.dtypes == df.dtypes
    assert collect_row_counts(filled_df) == Counter(
        [(1, "?", None), (1, "", 1), (1, " a", 2), (0.5, "b", 3)]
    )


def test_deduplicate_keeps_entire_first_row_and_prefilters_before_shuffle(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, 9), ("a", 2, 0), ("a", 1, 9), (None, 5, 5)],
        "key string, x int, y int",
    )
    deduplicated_df = deduplicate_by_key(df, ["key"], ["x", "y"])
    assert "Partial" in get_physical_plan(deduplicated_df)
    assert collect_row_counts(deduplicated_df) == Counter([("a", 1, 9), (None, 5, 5)])


def test_subtract_preserves_duplicates_of_unmatched_rows(either):
    df = create_local_dataframe(
        either, [(x,) for x in (1, 1, 2, 2, None, nan, 0.0)], "x double"
    )
    excluded_df = create_local_dataframe(
        either, [(x,) for x in (1, None, nan, -0.0, 7)], "x double"
    )
    assert collect_row_counts(subtract(df, excluded_df)) == {(2,): 2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either, how):
    df = either.range(300).selectExpr("if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key")
    lookup_df = either.range(80).selectExpr("id div 2 AS key", "id AS value")
    assert collect_row_counts(
        LookupTable(lookup_df, ["key"]).join(df, how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


def test_lookup_broadcasts_only_within_size_limit(spark, tight):
    default_plan, limited_plan = (
        get_physical_plan(LookupTable(s.range(5), ["id"]).join(s.range(50)))
        for s in (spark, tight)
    )
    assert "BroadcastHashJoin" in default_plan
    assert "BroadcastHashJoin" not in limited_plan


@pytest.mark.parametrize("n_keys", [0, 20, 3000])
def test_prune_pushes_down_filters_and_keeps_all_matches(spark, tmp_path, n_keys):
    spark.range(10_000).write.parquet(f"{tmp_path}/stored")
    lookup = LookupTable(spark.range(500, 500 + n_keys), ["id"])
    pruned_df = lookup.prune(spark.read.parquet(f"{tmp_path}/stored"))
    assert "PushedFilters: []" not in get_physical_plan(pruned_df)
    assert collect_row_counts(pruned_df) == collect_row_counts(lookup.table)


def test_salting_splits_only_the_hot_key(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    salted_df, replicated_df = salt_hot_keys(
        df, df.select("key").distinct(), ["key"], "id", rows_per_task=100
    )
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 150
    )
    assert replicated_df.count() == 2000 + 10


def test_find_hot_keys_increases_task_size_to_stay_within_key_limit(spark, monkeypatch):
    monkeypatch.setattr("tabknn.operators.joins._MOST_SALTED_KEYS", 10)
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id % 40) AS key")
    assert [
        row._n_salts
        for row in find_hot_keys(df, ["key"], rows_per_task=20).frame.collect()
    ] == [4]


def test_shuffle_join_does_not_materialize_large_side(tight):
    assert "Range (0, 50" in get_physical_plan(
        subtract(tight.range(50), tight.range(5))
    )


def test_asof_join_finds_latest_event_across_time_buckets(either):
    rng = random.Random(1)
    events = {(rng.choice("ab"), rng.randrange(-60, 60)): n for n in range(12)}
    queries = [
        (rng.choice("abc"), rng.choice([None, *range(-70, 70)])) for _ in range(150)
    ] + list(events)

    def get_latest_event(key, time):
        candidates = [
            (ts, value)
            for (k, ts), value in events.items()
            if k == key and time is not None and ts <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        create_local_dataframe(either, queries, "key string, time long"),
        create_local_dataframe(
            either,
            [(*key, value) for key, value in events.items()],
            "key string, at long, value int",
        ),
        "key",
        "time",
        "at",
        span=7,
    )
    assert collect_row_counts(joined_df) == Counter(
        (*row, *get_latest_event(*row)) for row in queries
    )


@pytest.mark.parametrize("n_probes", [0, 2, 10])
def test_cross_join_probes_returns_each_pair_once(either, n_probes):
    pairs_df = cross_join_probes(either.range(20), either.range(n_probes).toDF("probe"))
    assert collect_row_counts(pairs_df) == Counter(
        (row, probe) for row in range(20) for probe in range(n_probes)
    )


def test_get_keys_at_positions_handles_long_common_prefixes(either):
    ids = sorted(
        {
            "",
            "r",
            *(f"ride-2023-{n:09}" for n in range(60)),
            *("x" * n for n in range(12)),
        }
    )
    df = create_local_dataframe(either, zip(ids), "id string")
    positions = [0, 1, 30, len(ids) - 1]
    assert get_keys_at_positions(df, len(ids), "hex(id)", positions) == [
        ids[pos].encode().hex().upper() for pos in positions
    ]


def test_row_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_row_counts(with_row_index(session.range(500), "-id")) == Counter(
        (n, 499 - n) for n in range(500)
    )


def test_fraction_to_count_uses_decimal_arithmetic():
    assert [
        sampling.fraction_to_count(100, fraction) for fraction in (0, 0.29, 0.999, 1)
    ] == [0, 29, 99, 100]
    with pytest.raises(ValueError):
        sampling.fraction_to_count(100, 1.5)


@pytest.mark.parametrize(("n", "seed"), [(0, 42), (1, 42), (2, 42), (99, 42), (99, 7)])
def test_splits_follow_seeded_hash_order(either, n, seed):
    split = sampling.split_train_validation_test(
        either.range(n).repartition(3), seed=seed
    )
    split_names = (
        ["test"] * (n - 4 * n // 5)
        + ["validation"] * (4 * n // 5 - 3 * n // 5)
        + ["train"] * (3 * n // 5)
    )
    assert dict(split.rows.collect()) == dict(
        zip(sort_by_seeded_hash(range(n), seed), split_names)
    )
    assert Counter(split.sizes) == Counter(split_names)


def test_smaller_sample_is_prefix_of_larger_sample(either):
    for n in (5, 20, 100):
        sampled_rows = sorted(sampling.sample(either.range(40), n).collect())
        assert sampled_rows == list(enumerate(sort_by_seeded_hash(range(40))[:n], 1))


def test_statistics_handle_column_without_finite_values(spark):
    df = create_local_dataframe(spark, [(None,), (nan,), (inf,)], "x double")
    assert collect_row_counts(statistics.profile(df, ["x"])) == {
        ("x", 3, 3, None, None, None, None): 1
    }
    assert statistics.compute_quantile_bounds(df, ["x"], 4).isEmpty()
