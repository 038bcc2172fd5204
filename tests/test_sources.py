"""Tests for CSV validation and table storage. The malformed lines are synthetic."""

import gzip
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tabknn.plans.deliveries import scan_files
from tabknn.runtime import create_local_dataframe
from tabknn.sources.delimited import (
    WEATHER_LAYOUT,
    read_numbered_lines,
    read_lines,
    restore_files,
)
from tabknn.sources.store import (
    WHOLE,
    CommitLog,
    UpsertTable,
    StoredTable,
    read_stored_table,
)
from tests.conftest import create_session_with_limits

EXPECTED_REJECT_REASONS = {
    "40,A,1,1000,,1545003901,0.5,": None,
    ",,,,,,,": None,
    '+.5,"A",5.,-1E3,1e-60,-7,0,0': None,
    "temp,location,clouds,pressure,rain,time_stamp,humidity,wind": "header",
    "\t": "field_count",
    '40,"A, B",1,1000,0,1,0.5,1': "field_count",
    "x,A,1,1000,0,1.0,0.5,1": "bad_time",
    "40,A,1,1000,0,9223372036854775808,0.5,1": "bad_time",
    **{
        f"40,A,1,1000,0,1,0.5,{x}": "bad_number"
        for x in ("NaN", "1e39", " 1", "1f", "0x1p3", ".", "٣", "1 ")
    },
}


def test_validation_assigns_expected_reject_reasons(spark):
    lines_df = create_local_dataframe(
        spark, zip([*EXPECTED_REJECT_REASONS, "", "   "]), "raw_line string"
    )
    assert (
        dict(WEATHER_LAYOUT.judge(lines_df).select("raw_line", "reason").collect())
        == EXPECTED_REJECT_REASONS
    )


def test_fast_path_rejects_same_lines_as_full_validation(spark):
    numeric_strings = [
        "".join(parts)
        for parts in product(
            ["", "-", ".", "7", "9" * 18, "9" * 40, "e", ","], repeat=3
        )
    ]
    raw_lines = [
        *EXPECTED_REJECT_REASONS,
        *(f"{x},A,1,1,1,1,1,1" for x in numeric_strings),
        *(f"1,A,1,1,1,{x},1,1" for x in numeric_strings),
    ]
    lines_df = create_local_dataframe(spark, zip(raw_lines), "raw_line string")
    rejected_df = (
        WEATHER_LAYOUT.judge(lines_df)
        .filter("reason IS NOT NULL")
        .select("origin", "raw_line", "reason")
    )
    assert sorted(WEATHER_LAYOUT.bad_lines(lines_df).collect()) == sorted(
        rejected_df.collect()
    )


def test_fields_are_cast_by_position(spark):
    parsed_df = WEATHER_LAYOUT.judge(
        create_local_dataframe(spark, [('40, "A" ,1,1e3,,+5,.5,',)], "raw_line string")
    )
    assert parsed_df.drop("origin", "raw_line", "reason").collect() == [
        (40, ' "A" ', 1, 1000, None, 5, 0.5, None)
    ]


def test_reads_plain_and_gzip_files_with_file_names(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(b"one\r\ntwo")
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "d.csv.gz").write_bytes(gzip.compress("thrée\n".encode()))
    lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert lines == [
        ("a b+c%20.csv", "one"),
        ("a b+c%20.csv", "two"),
        ("older/d.csv.gz", "thrée"),
    ]


def test_archived_lines_round_trip_through_files(spark, tmp_path):
    file_names = [
        "rides.csv",
        "",
        "007",
        "_hidden",
        "a/b=c *é~%41+",
        "поездки" * 7,
        "поездки" * 70,
    ]
    lines = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in ((1, ' x,"y" '), (2, ""), (5_000_000, "\ufefffar"))
    ]
    restore_files(
        create_local_dataframe(
            spark, lines, "file_name string, line_no long, raw_line string"
        ),
        f"{tmp_path}/out",
    )
    assert sorted(read_lines(spark, f"{tmp_path}/out").collect()) == sorted(
        (name, text) for name, _, text in lines
    )


def test_all_readers_reject_lines_with_byte_order_mark(spark, tmp_path):
    valid_line = "40,A,1,1000,,1545003901,0.5,"
    (tmp_path / "plain.csv").write_text(f"{valid_line}\n\n{valid_line}")
    (tmp_path / "marked [1].csv").write_text(
        f"\ufeff{valid_line}\n{valid_line}\n\ufeff{valid_line}\n "
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"\ufeff{valid_line}".encode())
    )
    rejected_lines = sorted(
        WEATHER_LAYOUT.bad_lines(read_numbered_lines(spark, str(tmp_path)))
        .select("file_name", "line_no")
        .collect()
    )
    assert rejected_lines == [
        ("marked [1].csv", 1),
        ("marked [1].csv", 3),
        ("packed.csv.gz", 1),
    ]

    valid_df = scan_files(spark, WEATHER_LAYOUT, str(tmp_path), f"{tmp_path}/_aside")
    n_ignored, n_lines = 2, 8
    assert (
        read_stored_table(spark, f"{tmp_path}/_aside").count()
        == len(rejected_lines)
        == n_lines - n_ignored - valid_df.count()
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    lines = ["" if n % 7 == 0 else str(n) for n in range(1, 300)]
    for name in "ab":
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, line_no, text) for name in "ab" for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(read_numbered_lines(session, str(tmp_path)).collect()) == expected


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return StoredTable(spark, str(tmp_path), "id long")

    assert ids(open_table().read()) == []
    open_table().add("first", spark.range(2))
    with pytest.raises(PySparkException):
        open_table().add(
            "second",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"),
        )
    with pytest.raises(InterruptedError), CommitLog(spark, str(tmp_path)).writing(
        WHOLE, "second"
    ) as output_dir:
        spark.range(9).write.parquet(output_dir)
        raise InterruptedError
    assert ids(open_table().read()) == [0, 1]

    for load_id in ("first", "second", "second"):
        open_table().add(load_id, spark.range(5, 7))
    assert (
        ids(open_table().read())
        == ids(read_stored_table(spark, str(tmp_path)))
        == [0, 1, 5, 6]
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    table.replace("a", spark.range(2))
    snapshot_df = table.read()
    table.replace("b", spark.range(5, 6))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [5])
    table.replace("a", spark.range(2))
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize(("rewrite_bytes", "rewrites"), [(0, "04"), (10**9, "012345")])
def test_upsert_rewrites_large_table_only_when_deltas_reach_table_size(
    spark, tmp_path, rewrite_bytes, rewrites
):
    session = create_session_with_limits(spark, rewrite_bytes=rewrite_bytes)
    table = UpsertTable(
        session, str(tmp_path), "id long", ["id"], lambda df: df.distinct()
    )
    for load_id, (start, end) in enumerate(
        [(0, 5000), (0, 3), (0, 3), (0, 6000), (0, 3), (5998, 6002)]
    ):
        table.add(str(load_id), session.range(start, end))
    assert (
        "".join(
            commit.load
            for commit in CommitLog(spark, str(tmp_path)).history
            if commit.kind == WHOLE
        )
        == rewrites
    )
    assert ids(table.read()) == list(range(6002))
    if not rewrite_bytes:
        with pytest.raises(ValueError, match="changes to merge"):
            read_stored_table(spark, str(tmp_path))


@pytest.mark.parametrize("is_merged", [False, True])
def test_small_loads_are_compacted_into_few_folders(spark, tmp_path, is_merged):
    def open_table():
        session = create_session_with_limits(spark, kept_versions=2)
        if is_merged:
            return UpsertTable(
                session, str(tmp_path), "id long", ["id"], lambda df: df, trims=True
            )
        return StoredTable(session, str(tmp_path), "id long", trims=True)

    open_table().add("earlier-run", spark.range(1))
    table = open_table()
    for n in range(1, 50):
        previous_df = table.read()
        table.add(f"batch-{n}", spark.range(n, n + 1, numPartitions=1))
    assert (ids(previous_df), ids(open_table().read())) == (
        list(range(49)),
        list(range(50)),
    )
    assert len(CommitLog(spark, str(tmp_path)).current) == (1 if is_merged else 8)
    assert len(list(tmp_path.iterdir())) == (3 if is_merged else 9)
    assert open_table().has("batch-49") and open_table().has("earlier-run")


def test_invalid_load_id_and_missing_table_raise_errors(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredTable(spark, str(tmp_path), "id long").add("../up", spark.range(1))
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, str(tmp_path))
