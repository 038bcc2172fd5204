"""Build the labeled training records for all fare models from raw fare quotes and weather readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabknn.functions.clock import EpochTimeConfig
from tabknn.functions.values import is_finite
from tabknn.operators import sampling
from tabknn.operators.cleaning import fill_defaults, deduplicate_by_key
from tabknn.operators.joins import LookupTable, subtract
from tabknn.runtime import SizedFrame, materialize_with_size
from tabknn.search.metrics import MixedMetric
from tabknn.sources.tables import read_table

RIDE_COLUMNS = (
    "distance",
    "cab_type",
    "time_stamp",
    "destination",
    "source",
    "price",
    "surge_multiplier",
    "id",
    "name",
)
MEASURES = ("temp", "clouds", "pressure", "rain", "humidity", "wind")
BUCKET_COLUMNS = ("day", "hour", "slot")
WEATHER_JOIN_KEY = ("location", *BUCKET_COLUMNS)
MEASURE_SCHEMA = ", ".join(f"{name} float" for name in MEASURES)
DEDUPED_READING_SCHEMA = f"location string, day string, hour int, slot int, time_stamp bigint, {MEASURE_SCHEMA}"

RIDE_FEATURES = (
    "distance",
    "cab_type",
    "day",
    "hour",
    "destination",
    "source",
    "surge_multiplier",
    "name",
)
FEATURES = (*RIDE_FEATURES, *MEASURES)
NUMERIC_FEATURES = ("distance", "hour", "surge_multiplier", *MEASURES)
TEXT_FEATURES = ("cab_type", "day", "destination", "source", "name")
RECORD_COLUMNS = ("id", *FEATURES, "label")
FARE_METRIC = MixedMetric(NUMERIC_FEATURES, TEXT_FEATURES)

# Defaults for missing values. A price of -1 is the sentinel for an unpriced ride.
FILL_DEFAULTS = {
    "price": -1,
    "surge_multiplier": 1,
    **dict.fromkeys(("distance", "hour", *MEASURES), 0),
    **dict.fromkeys(("id", "location", *TEXT_FEATURES), ""),
}
IS_PRICED = f"({is_finite('price')} AND price > -1)"

# Sort orders for deduplication: the first row per ride id, or the first reading per bucket, is kept.
RIDE_DEDUP_ORDER = (
    "time_stamp",
    "distance",
    "cab_type",
    "destination",
    "source",
    "price",
    "surge_multiplier",
    "name",
)
READING_DEDUP_ORDER = ("time_stamp", *MEASURES)

RIDE_CLOCK = EpochTimeConfig(unit="ms")
WEATHER_CLOCK = EpochTimeConfig(unit="s")
# Settings that produced earlier results: ride timestamps parsed as seconds, with one-hour buckets.
LEGACY_RIDE_CLOCK = EpochTimeConfig(unit="s", slot_minutes=60)


def get_priced_rides(rides_df: DataFrame) -> DataFrame:
    """Filter to rides that have a price and fill their other missing values with defaults."""
    return fill_defaults(
        rides_df.filter(IS_PRICED).select(*RIDE_COLUMNS), FILL_DEFAULTS
    )


def deduplicate_rides(rides_df: DataFrame) -> DataFrame:
    """Keep the earliest row per ride id, dropping rows with no id or timestamp. Defaults must already be filled."""
    return deduplicate_by_key(
        rides_df.filter("id != '' AND time_stamp IS NOT NULL"), ["id"], RIDE_DEDUP_ORDER
    )


def bucket_readings(
    readings_df: DataFrame, time_config: EpochTimeConfig = WEATHER_CLOCK
) -> DataFrame:
    """Drop readings with no timestamp, fill missing values and add the weekly bucket columns."""
    filled_df = fill_defaults(
        readings_df.filter("time_stamp IS NOT NULL"), FILL_DEFAULTS
    )
    return filled_df.selectExpr(
        "location", *time_config.weekly_bucket("time_stamp"), *READING_DEDUP_ORDER
    )


def deduplicate_readings(
    readings_df: DataFrame, time_config: EpochTimeConfig = WEATHER_CLOCK
) -> DataFrame:
    """Keep the earliest reading per location and weekly bucket."""
    return deduplicate_by_key(
        bucket_readings(readings_df, time_config), WEATHER_JOIN_KEY, READING_DEDUP_ORDER
    )


class WeatherLookup:
    """Weather lookup table keyed by location and weekly bucket. Trips are bucketed using ``trip_time_config``."""

    def __init__(
        self,
        deduped_readings_df: DataFrame,
        trip_time_config: EpochTimeConfig = RIDE_CLOCK,
    ) -> None:
        self._clock = trip_time_config
        renamed_df = deduped_readings_df.selectExpr(
            "location AS source",
            *BUCKET_COLUMNS,
            "time_stamp AS reading_time",
            *MEASURES,
        )
        self._lookup = LookupTable(renamed_df, ["source", *BUCKET_COLUMNS])
        self.n_readings = self._lookup.n_rows

    @classmethod
    def of(
        cls, readings_df: DataFrame, trip_time_config: EpochTimeConfig = RIDE_CLOCK
    ) -> WeatherLookup:
        """Build the lookup from raw readings, using the same buckets as the trips."""
        return cls(
            deduplicate_readings(
                readings_df, replace(trip_time_config, unit=WEATHER_CLOCK.unit)
            ),
            trip_time_config,
        )

    @property
    def kept_readings(self) -> DataFrame:
        """The deduplicated readings, from which this lookup can be rebuilt."""
        return self._lookup.table.withColumnsRenamed(
            {"source": "location", "reading_time": "time_stamp"}
        )

    def attach(self, trips_df: DataFrame, how: str = "inner") -> DataFrame:
        """Bucket default-filled trips and join the ``reading_time`` and measures for their pickup location."""
        return self._lookup.join(
            trips_df.selectExpr("*", *self._clock.weekly_bucket("time_stamp")), how
        )


def build_records(rides_df: DataFrame, weather: WeatherLookup) -> DataFrame:
    """Build one record per priced ride id with matching weather: ``RECORD_COLUMNS`` plus the ride's ``time_stamp``."""
    return weather.attach(deduplicate_rides(get_priced_rides(rides_df))).selectExpr(
        "id", *FEATURES, "price AS label", "time_stamp"
    )


def load_weather(
    spark: SparkSession, data_dir: str, trip_time_config: EpochTimeConfig = RIDE_CLOCK
) -> WeatherLookup:
    """Build the weather lookup from the readings in ``data_dir``."""
    return WeatherLookup.of(
        read_table(spark, data_dir, "weather_readings"), trip_time_config
    )


def load_records(
    spark: SparkSession, data_dir: str, ride_time_config: EpochTimeConfig = RIDE_CLOCK
) -> SizedFrame:
    """Build the records from ``data_dir`` and materialize them for jobs that read them more than once."""
    return materialize_with_size(
        build_records(
            read_table(spark, data_dir, "cab_rides"),
            load_weather(spark, data_dir, ride_time_config),
        )
    )


def load_split(spark: SparkSession, data_dir: str) -> sampling.DatasetSplit:
    """Load the records from ``data_dir`` and apply the standard split: 80% ``train`` and 20% ``test``."""
    return sampling.split_train_test(load_records(spark, data_dir))


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weather readings with missing measures and locations filled with defaults."""
    return fill_defaults(read_table(spark, data_dir, "weather_readings"), FILL_DEFAULTS)


def filter_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ride rows that have a price, with other missing values filled with defaults."""
    return get_priced_rides(read_table(spark, data_dir, "cab_rides"))


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride rows that are not in ``withdrawn_rides``, matching on all columns."""
    return subtract(
        read_table(spark, data_dir, "cab_rides"),
        read_table(spark, data_dir, "withdrawn_rides"),
    )


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, hour, half-hour slot and row count for each distinct ride and weather timestamp."""

    def count_and_bucket(
        origin: str, table_name: str, time_config: EpochTimeConfig
    ) -> DataFrame:
        counts_df = (
            read_table(spark, data_dir, table_name)
            .filter("time_stamp IS NOT NULL")
            .groupBy("time_stamp")
            .count()
        )
        return counts_df.selectExpr(
            f"'{origin}' AS origin",
            "time_stamp",
            *time_config.weekly_bucket("time_stamp"),
            "count AS n_rows",
        )

    return count_and_bucket("ride", "cab_rides", RIDE_CLOCK).union(
        count_and_bucket("weather", "weather_readings", WEATHER_CLOCK)
    )


def dedup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one whole reading per location and weekly bucket, so the weather join cannot fan out rides."""
    return deduplicate_readings(read_table(spark, data_dir, "weather_readings"))


def join_ride_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each priced ride row to the deduplicated reading for its pickup location and weekly bucket."""
    joined_df = load_weather(spark, data_dir).attach(filter_priced(spark, data_dir))
    return joined_df.select(
        "id",
        "source",
        "time_stamp",
        "price",
        *BUCKET_COLUMNS,
        "reading_time",
        *MEASURES,
    )


def labeled_records(
    spark: SparkSession, data_dir: str, ride_time_config: EpochTimeConfig = RIDE_CLOCK
) -> DataFrame:
    """Return one record per priced ride: its id, eight ride features, six weather features and the price as label."""
    weather = load_weather(spark, data_dir, ride_time_config)
    return build_records(read_table(spark, data_dir, "cab_rides"), weather).select(
        *RECORD_COLUMNS
    )


def legacy_clock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the records with the legacy time settings, for comparison with earlier results."""
    return labeled_records(spark, data_dir, LEGACY_RIDE_CLOCK)
