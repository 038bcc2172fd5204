"""Streaming CSV ingestion jobs that append incoming rows or upsert them into the ride and weather tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.plans.deliveries import restored
from tabknn.plans.records import (
    IS_PRICED,
    DEDUPED_READING_SCHEMA,
    READING_DEDUP_ORDER,
    RIDE_COLUMNS,
    RIDE_DEDUP_ORDER,
    WEATHER_JOIN_KEY,
    bucket_readings,
    dedup_weather,
)
from tabknn.runtime import run_concurrently, new_work_folder
from tabknn.sources.delimited import (
    QUARANTINE_SCHEMA,
    RIDE_LAYOUT,
    WEATHER_LAYOUT,
    CsvLayout,
    get_valid_rows,
    read_batch_lines,
    stream_files,
)
from tabknn.sources.store import StoredTable
from tabknn.sources.tables import read_table
from tabknn.streaming.job import REPLAY_BATCHES, StreamJob, files_per_batch

DELIVERED_RIDE_SCHEMA = (
    "distance float, cab_type string, time_stamp bigint, destination string, source string, "
    "price double, surge_multiplier double, id string, name string, file_name string"
)
_INITIAL_LOAD = "start"


class CsvIngestJob(StreamJob):
    """Ingests CSV files from ``stream_files``, writing valid rows to ``table`` and invalid lines to ``quarantine``."""

    layout: CsvLayout
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = self.appended_table("quarantine", QUARANTINE_SCHEMA)

    def table_rows(self, valid_df: DataFrame) -> DataFrame:
        """Transform valid input rows into the rows to write to the table."""
        return valid_df

    def process(self, batch: DataFrame, load: str) -> None:
        lines = read_batch_lines(batch)
        valid_df = get_valid_rows(self.layout.judge(lines))
        invalid_df = self.layout.bad_lines(lines)
        writes = {self.table: self.table_rows(valid_df), self.quarantine: invalid_df}
        run_concurrently(
            self.spark,
            [partial(table.add, load, rows) for table, rows in writes.items()],
        )

    def catch_up(self, input_dir: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Ingest the unprocessed files in ``input_dir`` in at most ``n_batches`` micro-batches."""
        batch_size = files_per_batch(
            self.spark.read.text(input_dir, recursiveFileLookup=True), n_batches
        )
        return self.run(stream_files(self.spark, input_dir, batch_size))


class RideFileIngest(CsvIngestJob):
    """Appends every incoming ride exactly once and reports per-file statistics."""

    layout = RIDE_LAYOUT

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = self.appended_table("rides", DELIVERED_RIDE_SCHEMA)

    def result(self) -> DataFrame:
        lines = self.table.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            F.expr("count_if(reason IS NULL) AS n_rides"),
            F.expr(f"count_if({IS_PRICED}) AS n_priced"),
            F.expr("count(reason) AS n_bad"),
            F.expr("min(time_stamp) AS first_time"),
            F.expr("max(time_stamp) AS last_time"),
        )


class RideUpsert(CsvIngestJob):
    """Upserts rides by id, keeping the latest version: greatest file name, then highest timestamp and values.

    Incoming rows take precedence over rows from the initial load. The result does not depend on load order.
    """

    layout = RIDE_LAYOUT

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{DELIVERED_RIDE_SCHEMA}, was_stored boolean"
        self.table = self.merged_table("rides", schema, ["id"], self._latest)

    def start_from(self, rides: DataFrame) -> None:
        """Write the initial load, unless it has already been committed."""
        rides_with_id = rides.filter("id != ''")
        self.table.add(
            _INITIAL_LOAD,
            rides_with_id.selectExpr(
                "*", "string(NULL) AS file_name", "true AS was_stored"
            ),
        )

    def table_rows(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.filter("id != ''").selectExpr("*", "false AS was_stored")

    def result(self) -> DataFrame:
        outcome = "CASE WHEN NOT was_stored THEN 'inserted' WHEN file_name IS NULL THEN 'kept' ELSE 'replaced' END"
        return self.table.read().selectExpr(
            *RIDE_COLUMNS, "file_name", f"{outcome} AS outcome"
        )

    @staticmethod
    def _latest(rides: DataFrame) -> DataFrame:
        latest = F.expr(
            f"max(struct(file_name, {', '.join(RIDE_DEDUP_ORDER)})) AS winner"
        )
        return (
            rides.groupBy("id")
            .agg(latest, F.expr("max(was_stored) AS was_stored"))
            .selectExpr("*", "winner.*")
        )


class WeatherUpsert(CsvIngestJob):
    """Keeps the earliest reading per location and time-of-week bucket, even if readings arrive out of order."""

    layout = WEATHER_LAYOUT

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{DEDUPED_READING_SCHEMA}, is_delivered boolean, was_stored boolean"
        self.table = self.merged_table("lookup", schema, WEATHER_JOIN_KEY, self._first)

    def start_from(self, deduped_readings: DataFrame) -> None:
        """Write the initial load, unless it has already been committed."""
        self.table.add(
            _INITIAL_LOAD,
            deduped_readings.selectExpr(
                "*", "false AS is_delivered", "true AS was_stored"
            ),
        )

    def table_rows(self, valid_df: DataFrame) -> DataFrame:
        return bucket_readings(valid_df).selectExpr(
            "*", "true AS is_delivered", "false AS was_stored"
        )

    def result(self) -> DataFrame:
        outcome = "CASE WHEN NOT was_stored THEN 'inserted' WHEN is_delivered THEN 'replaced' ELSE 'kept' END"
        return self.table.read().selectExpr(
            *WEATHER_JOIN_KEY, *READING_DEDUP_ORDER, f"{outcome} AS outcome"
        )

    @staticmethod
    def _first(readings: DataFrame) -> DataFrame:
        earliest = F.expr(
            f"min(struct({', '.join(READING_DEDUP_ORDER)}, is_delivered)) AS winner"
        )
        merged_df = readings.groupBy(*WEATHER_JOIN_KEY).agg(
            earliest, F.expr("max(was_stored) AS was_stored")
        )
        return merged_df.selectExpr("*", "winner.*")


def stream_ride_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived ride files into a table; report ride count, invalid line count and time range per file."""
    return RideFileIngest(spark, new_work_folder(spark, "ride-ingest")).catch_up(
        restored(spark, data_dir, RIDE_LAYOUT)
    )


def ride_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived ride files into the ride table; return one row per id with its upsert outcome."""
    job = RideUpsert(spark, new_work_folder(spark, "ride-upsert"))
    seed_table = partial(job.start_from, read_table(spark, data_dir, "cab_rides"))
    input_dir, _ = run_concurrently(
        spark, [partial(restored, spark, data_dir, RIDE_LAYOUT), seed_table]
    )
    return job.catch_up(input_dir)


def weather_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived weather files into the lookup table; return one row per bucket with its upsert outcome."""
    job = WeatherUpsert(spark, new_work_folder(spark, "weather-upsert"))
    seed_table = partial(job.start_from, dedup_weather(spark, data_dir))
    input_dir, _ = run_concurrently(
        spark, [partial(restored, spark, data_dir, WEATHER_LAYOUT), seed_table]
    )
    return job.catch_up(input_dir)
