"""Fare table schemas, and batch and streaming Parquet readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

RIDE_SCHEMA = (
    "distance float, cab_type string, time_stamp bigint, destination string, source string, "
    "price double, surge_multiplier double, id string, product_id string, name string"
)
WEATHER_SCHEMA = (
    "temp float, location string, clouds float, pressure float, rain float, "
    "time_stamp bigint, humidity float, wind float"
)
REQUEST_SCHEMA = (
    "request_id bigint, distance float, cab_type string, time_stamp bigint, destination string, source string, "
    "surge_multiplier double, product_id string, name string"
)

# Explicit schemas avoid an extra Spark job for schema inference.
_SCHEMAS = {
    "cab_rides": RIDE_SCHEMA,
    "withdrawn_rides": RIDE_SCHEMA,
    "weather_readings": WEATHER_SCHEMA,
    "fare_requests": REQUEST_SCHEMA,
    "ride_lines": "file_name string, line_no bigint, raw_line string",
    "weather_lines": "file_name string, line_no bigint, raw_line string",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def stream_parquet(
    spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive under a folder."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
