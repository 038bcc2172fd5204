"""Recovery tests: jobs interrupted between write and commit produce the same tables when rerun."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tabknn.plans import deliveries, deliveries_sql, records, scoring, scoring_sql
from tabknn.sources import files
from tabknn.sources.delimited import RIDE_LAYOUT, WEATHER_LAYOUT, stream_files
from tabknn.sources.store import COMMIT_MARKER, read_stored_table
from tabknn.sources.tables import read_table
from tabknn.streaming import ingest, ingest_sql
from tests import made_up
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def stop_at(monkeypatch, tmp_path):
    """Return a function that fails the first commit under `tmp_path` whose path contains all given substrings."""
    original_touch = files.touch
    match_counter = itertools.count()

    def inject_failure(*substrings):
        def fail_once(spark, path):
            if (
                all(substring in path for substring in (str(tmp_path), *substrings))
                and next(match_counter) == 0
            ):
                raise InterruptedError("stopped for the test")
            original_touch(spark, path)

        monkeypatch.setattr(files, "touch", fail_once)

    return inject_failure


@pytest.fixture
def resumed(stop_at, odd_tables):
    """Return a function that fails a streaming job's second commit to a table, restarts it and checks the result."""

    def assert_recovers(make_job, stream, table_name, expected_sql):
        stop_at(f"/{table_name}/", ".batch-1.")
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            make_job().run(stream)
        assert_tables_equal(make_job().run(stream), run_sql(expected_sql, odd_tables))

    return assert_recovers


def test_ride_file_ingest_resumes(spark, odd_tables, tmp_path, resumed):
    stream = stream_files(spark, deliveries.restored(spark, odd_tables, RIDE_LAYOUT), 2)
    expected_sql = ingest_sql.STREAM_RIDE_FILE_INGEST
    resumed(
        lambda: ingest.RideFileIngest(spark, str(tmp_path)),
        stream,
        "quarantine",
        expected_sql,
    )


def test_ride_upsert_resumes(spark, odd_tables, tmp_path, resumed):
    def make_job():
        upsert = ingest.RideUpsert(spark, str(tmp_path))
        upsert.start_from(read_table(spark, odd_tables, "cab_rides"))
        return upsert

    stream = stream_files(spark, deliveries.restored(spark, odd_tables, RIDE_LAYOUT), 1)
    resumed(make_job, stream, "rides", ingest_sql.RIDE_TABLE_UPSERT)


def test_weather_upsert_resumes(spark, odd_tables, tmp_path, resumed):
    def make_job():
        upsert = ingest.WeatherUpsert(spark, str(tmp_path))
        upsert.start_from(records.dedup_weather(spark, odd_tables))
        return upsert

    stream = stream_files(
        spark, deliveries.restored(spark, odd_tables, WEATHER_LAYOUT), 1
    )
    resumed(make_job, stream, "lookup", ingest_sql.WEATHER_LOOKUP_UPSERT)


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for n_files, (file_name, mtime) in enumerate(
        [("new.csv", made_up.MONDAY), ("old.csv", 1)], 1
    ):
        (input_dir / file_name).write_text(made_up.csv_line(made_up.SAMPLE_RIDE))
        os.utime(input_dir / file_name, (mtime, mtime))
        result_df = ingest.RideFileIngest(spark, f"{tmp_path}/job").catch_up(
            str(input_dir)
        )
        assert [row.n_rides for row in result_df.collect()] == [1] * n_files


def test_prepare_records_is_idempotent_after_failed_commit(
    spark, odd_tables, tmp_path, stop_at
):
    input_dir = deliveries.restore_input_folder(spark, odd_tables)
    stop_at("/records/")
    with pytest.raises(InterruptedError):
        deliveries.prepare_records(spark, input_dir, str(tmp_path))
    for _ in range(2):
        records_df = deliveries.prepare_records(spark, input_dir, str(tmp_path))
    assert_tables_equal(
        records_df, run_sql(deliveries_sql.PREPARE_RECORDS_JOB, odd_tables)
    )
    expected_quarantine = run_sql(
        deliveries_sql.CSV_QUARANTINE, odd_tables
    ).drop_columns("line_no")
    assert_tables_equal(
        read_stored_table(spark, f"{tmp_path}/quarantine"), expected_quarantine
    )
    assert len(list(tmp_path.glob(f"*/*/{COMMIT_MARKER}"))) == 2


def test_strict_load_adds_only_new_and_repaired_files(spark, tmp_path):
    def run_load():
        report_df = deliveries.load_valid_files(
            spark, str(tmp_path), f"{tmp_path}/tables"
        )
        return dict(report_df.select("file_name", "n_loaded").collect())

    ride_line = made_up.csv_line(made_up.SAMPLE_RIDE)
    (tmp_path / "weather.csv").write_text(made_up.csv_line(made_up.SAMPLE_READING))
    (tmp_path / "rides-1.csv").write_text(f"{ride_line}\n{ride_line}")
    (tmp_path / "rides[2].csv").write_text(f"{ride_line}\ncut short")
    assert run_load() == {"weather.csv": 1, "rides-1.csv": 2, "rides[2].csv": 0}
    (tmp_path / "rides[2].csv").write_text(ride_line)
    assert run_load() == {"weather.csv": 1, "rides-1.csv": 2, "rides[2].csv": 1}


def test_strict_load_distinguishes_same_file_name_across_subfolders(spark, tmp_path):
    (tmp_path / "weather.csv").touch()
    for day in (1, 2):
        (tmp_path / f"rides/day{day}").mkdir(parents=True)
        (tmp_path / f"rides/day{day}/c00.csv").write_text(
            f"{made_up.csv_line(made_up.SAMPLE_RIDE)}\n" * day
        )
        report_df = deliveries.load_valid_files(
            spark, str(tmp_path), f"{tmp_path}/tables"
        )
    assert dict(report_df.select("file_name", "n_loaded").collect()) == {
        "rides/day1/c00.csv": 1,
        "rides/day2/c00.csv": 2,
    }


def test_rescoring_does_not_duplicate_predictions(spark, odd_tables, tmp_path):
    requests_df, *history_dfs = (
        read_table(spark, odd_tables, t)
        for t in ("fare_requests", "cab_rides", "weather_readings")
    )
    scoring.score_requests(
        requests_df.filter("request_id < 40"), *history_dfs, str(tmp_path)
    )
    predictions_df = scoring.score_requests(requests_df, *history_dfs, str(tmp_path))
    assert_tables_equal(
        predictions_df, run_sql(scoring_sql.SCORE_REQUESTS_JOB, odd_tables)
    )


def test_model_load_requires_complete_save(spark, odd_tables, tmp_path, stop_at):
    model = scoring.load_model(spark, odd_tables, k=3, scaling="zscore")
    path = str(tmp_path)
    stop_at(".model.")
    with pytest.raises(InterruptedError):
        model.save(path)
    with pytest.raises(
        scoring.IncompleteModelError, match="no completely written model"
    ):
        scoring.FareModel.load(spark, path)

    model.save(path)
    loaded_model = scoring.FareModel.load(spark, path)
    assert (loaded_model.k, loaded_model.scaler) == (3, model.scaler)
    assert_tables_equal(loaded_model.records, model.records)

    version_dir = next(Path(path).glob(f"*/{COMMIT_MARKER}")).parent
    max(version_dir.glob("records/*.parquet"), key=os.path.getsize).unlink()
    with pytest.raises(scoring.IncompleteModelError):
        scoring.FareModel.load(spark, path)
