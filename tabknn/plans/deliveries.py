"""CSV ingestion: typed parsing, a quarantine for invalid lines, all-or-nothing file loads and the records table."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions.clock import EpochTimeConfig
from tabknn.operators.joins import LookupTable
from tabknn.plans.records import (
    RECORD_COLUMNS,
    RIDE_CLOCK,
    WeatherLookup,
    build_records,
)
from tabknn.runtime import run_concurrently, materialize, new_work_folder
from tabknn.sources import files
from tabknn.sources.delimited import (
    QUARANTINE_SCHEMA,
    RIDE_LAYOUT,
    WEATHER_LAYOUT,
    CsvLayout,
    get_valid_rows,
    read_lines,
    restore_files,
)
from tabknn.sources.store import StoredTable, write_stored
from tabknn.sources.tables import read_table

_FILE_NAME_KEYWORDS = {RIDE_LAYOUT: "rides", WEATHER_LAYOUT: "weather"}


def restored(
    spark: SparkSession, data_dir: str, layout: CsvLayout, folder: str | None = None
) -> str:
    """Restore one source's original CSV files from its archived lines and return their folder."""
    folder = folder or new_work_folder(spark, f"{layout.origin}-files")
    restore_files(read_table(spark, data_dir, f"{layout.origin}_lines"), folder)
    return folder


def restore_input_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived ride and weather files into a new input folder."""
    input_folder = new_work_folder(spark, "inbox")
    folders = {
        layout: f"{input_folder}/{keyword}"
        for layout, keyword in _FILE_NAME_KEYWORDS.items()
    }
    run_concurrently(
        spark,
        [
            partial(restored, spark, data_dir, layout, folder)
            for layout, folder in folders.items()
        ],
    )
    return input_folder


class InputFolder:
    """An input folder whose files and subfolders have ``rides`` or ``weather`` in their names.

    The folder is listed once, so all steps of a job see the same files.

    Attributes:
        paths: the file and subfolder paths for each layout.
        judged: all lines for each layout, parsed and validated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.paths = {
            layout: files.list_paths_containing(spark, folder, keyword)
            for layout, keyword in _FILE_NAME_KEYWORDS.items()
        }
        line_dfs = run_concurrently(
            spark,
            [
                partial(read_lines, spark, folder, paths)
                for paths in self.paths.values()
            ],
        )
        self._lines = dict(zip(self.paths, line_dfs))
        self.judged = {
            layout: layout.judge(lines_df) for layout, lines_df in self._lines.items()
        }

    def run_name(self, settings: object) -> str:
        """Return a fingerprint that is stable as long as the input files and settings are unchanged."""
        input_files = [
            sorted(lines_df.inputFiles()) for lines_df in self.judged.values()
        ]
        return files.compute_fingerprint(
            self._spark,
            self.paths[RIDE_LAYOUT] + self.paths[WEATHER_LAYOUT],
            (input_files, settings),
        )

    def records(self, ride_time_config: EpochTimeConfig = RIDE_CLOCK) -> DataFrame:
        """Build labeled records from the valid lines."""
        weather_lookup = WeatherLookup.of(
            get_valid_rows(self.judged[WEATHER_LAYOUT]), ride_time_config
        )
        return build_records(
            get_valid_rows(self.judged[RIDE_LAYOUT]), weather_lookup
        ).select(*RECORD_COLUMNS)

    def quarantine(self, path: str, run_id: str) -> None:
        """Write the invalid ride and weather lines to a quarantine table."""
        invalid_df = RIDE_LAYOUT.bad_lines(self._lines[RIDE_LAYOUT]).union(
            WEATHER_LAYOUT.bad_lines(self._lines[WEATHER_LAYOUT])
        )
        StoredTable(self._spark, path, QUARANTINE_SCHEMA).replace(run_id, invalid_df)


def prepare_records(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    ride_time_config: EpochTimeConfig = RIDE_CLOCK,
) -> DataFrame:
    """Ingest an input folder into the ``records`` and ``quarantine`` tables, and return the stored records.

    The job is idempotent: a rerun on unchanged files writes only what an interrupted run left unfinished.
    """
    inputs = InputFolder(spark, input_folder)
    run_id, records_df = run_concurrently(
        spark,
        [
            partial(inputs.run_name, ride_time_config),
            partial(inputs.records, ride_time_config),
        ],
    )
    write_records = partial(
        write_stored, records_df, f"{output_folder}/records", run_id
    )
    return run_concurrently(
        spark,
        [
            write_records,
            partial(inputs.quarantine, f"{output_folder}/quarantine", run_id),
        ],
    )[0]


def quarantine_bad_lines(
    ride_lines: DataFrame, weather_lines: DataFrame, table_path: str
) -> DataFrame:
    """Write invalid lines, with their line numbers, to a quarantine table for repair, and return that table."""
    invalid_df = RIDE_LAYOUT.bad_lines(ride_lines).unionByName(
        WEATHER_LAYOUT.bad_lines(weather_lines), allowMissingColumns=True
    )
    return write_stored(
        invalid_df.select("origin", "file_name", "line_no", "raw_line", "reason"),
        table_path,
    )


def load_valid_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Append each fully valid file that is not yet loaded to the ``ride`` or ``weather`` table.

    Files are identified by their path relative to the input folder, so equal names in different subfolders do not
    collide. Returns each file's valid and invalid line counts, its ``accepted`` flag and its row count in the table.
    """
    inputs = InputFolder(spark, input_folder)

    def load_source(layout: CsvLayout) -> DataFrame:
        validated_df = inputs.judged[layout]
        table = StoredTable(
            spark,
            f"{output_folder}/{layout.origin}",
            get_valid_rows(validated_df).schema,
        )
        file_status_df = materialize(
            validated_df.groupBy("origin", "file_name")
            .agg(
                F.expr("count_if(reason IS NULL) AS n_good"),
                F.expr("count(reason) AS n_bad"),
            )
            .selectExpr("*", "n_bad = 0 AS accepted")
        )
        loaded_files = table.read().select("file_name").distinct()
        pending_files = LookupTable(
            file_status_df.filter("accepted")
            .select("file_name")
            .subtract(loaded_files),
            ["file_name"],
        )
        if pending_files.n_rows:
            table.add(
                uuid.uuid4().hex,
                pending_files.join(get_valid_rows(validated_df), "left_semi"),
            )
        loaded_counts = (
            table.read().groupBy("file_name").agg(F.expr("count(*) AS n_loaded"))
        )
        return (
            file_status_df.join(loaded_counts, "file_name", "left")
            .select(*file_status_df.columns, "n_loaded")
            .fillna({"n_loaded": 0})
        )

    ride_report, weather_report = run_concurrently(
        spark, [partial(load_source, RIDE_LAYOUT), partial(load_source, WEATHER_LAYOUT)]
    )
    return ride_report.union(weather_report)


def scan_files(
    spark: SparkSession, layout: CsvLayout, folder: str, quarantine_path: str
) -> DataFrame:
    """Parse the valid lines under a folder into typed rows with their file name, and quarantine the invalid lines."""
    lines_df = read_lines(spark, folder)
    StoredTable(spark, quarantine_path, QUARANTINE_SCHEMA).replace(
        uuid.uuid4().hex, layout.bad_lines(lines_df)
    )
    return get_valid_rows(layout.judge(lines_df))


def scan_rides_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``scan_files`` on the archived ride files."""
    rides_df = scan_files(
        spark,
        RIDE_LAYOUT,
        restored(spark, data_dir, RIDE_LAYOUT),
        new_work_folder(spark, "quarantine"),
    )
    return rides_df.drop("product_id")


def scan_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``scan_files`` on the archived weather files."""
    return scan_files(
        spark,
        WEATHER_LAYOUT,
        restored(spark, data_dir, WEATHER_LAYOUT),
        new_work_folder(spark, "quarantine"),
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quarantine_bad_lines`` on the archived files, returning each unparsable line with its position and reason."""
    archived_dfs = (
        read_table(spark, data_dir, name) for name in ("ride_lines", "weather_lines")
    )
    return quarantine_bad_lines(*archived_dfs, new_work_folder(spark, "quarantine"))


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_valid_files`` on the archived files, rejecting any file that contains an invalid line."""
    return load_valid_files(
        spark,
        restore_input_folder(spark, data_dir),
        new_work_folder(spark, "strict-load"),
    )


def prepare_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``prepare_records`` on the archived files."""
    return prepare_records(
        spark, restore_input_folder(spark, data_dir), new_work_folder(spark, "prepared")
    )
