"""End-to-end tests of the CLI commands against files on disk."""

from pathlib import Path
from shutil import copy

import pytest

from tabknn.cli import main
from tabknn.sources.store import read_stored_table
from tests import made_up


@pytest.fixture(scope="module")
def inputs(tmp_path_factory, lone_tables):
    """Create CSV inputs with ten rides priced at twice their distance, plus single-file Parquet directories."""
    input_dir = tmp_path_factory.mktemp("inputs")
    rides = [
        made_up.SAMPLE_RIDE | {"id": f"r{n}-x", "distance": n, "price": 2 * n}
        for n in range(10)
    ]
    for name, rows in {"cab_rides": rides, "weather": [made_up.SAMPLE_READING]}.items():
        lines = map(made_up.csv_line, rows)
        (input_dir / "csv" / name).mkdir(parents=True)
        (input_dir / "csv" / name / "day-1.csv").write_text(
            "\n".join([*lines, "cut short"])
        )
    for name in ("cab_rides", "weather_readings", "fare_requests"):
        (input_dir / name).mkdir()
        copy(Path(lone_tables, f"{name}.parquet"), input_dir / name)
    return input_dir


@pytest.fixture
def run(spark, inputs, lone_tables, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""
    paths = {
        "csv": inputs / "csv",
        "rides": inputs / "cab_rides",
        "readings": inputs / "weather_readings",
    }
    paths |= {
        "requests": inputs / "fare_requests",
        "tables": lone_tables,
        "out": tmp_path,
    }

    def run_command(command):
        main([arg.format(**paths) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_evaluate_respects_cli_options(spark, run, tmp_path, caplog):
    stdout = run(
        "evaluate {csv} {out} --subset-share 0.9 --train-share 0.5 --seed 1 --k 2 7 --preview-rows 3"
    )
    assert "|2|2|10|9|4|5|" in stdout and "|7|4|10|9|4|5|" in stdout
    assert "9 of 10 records used: 4 train, 5 test" in caplog.text
    counts = [
        read_stored_table(spark, f"{tmp_path}/{name}").count()
        for name in ("report", "stages", "quarantine")
    ]
    assert counts == [2, 2 * 4 * 3, 2]


def test_saved_model_serves_batch_and_streaming_requests(run):
    run("fit {rides} {readings} {out}/model")
    assert "|1|scored|1|12.5|" in run("serve {out}/model {requests} {out}/answers")
    assert "|1|scored|1|12.5|" in run(
        "stream-answers {out}/model {requests} {out}/streamed"
    )


def test_rejects_input_directory_without_rides(run):
    with pytest.raises(FileNotFoundError, match="'rides'"):
        run("evaluate {readings} {out}")


def test_rejects_unknown_feature(run):
    with pytest.raises(SystemExit):
        run("classify {rides} {readings} speed=3")
