"""Predict fares for new requests, using a freshly fitted or saved model, and impute prices for unpriced rides."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.models.knn import KnnRegressor
from tabknn.operators.cleaning import fill_defaults, deduplicate_by_key
from tabknn.operators.joins import LookupTable
from tabknn.operators.scaling import TIE_MARGIN, Scaler
from tabknn.plans.neighbors import DEFAULT_K
from tabknn.plans.records import (
    FILL_DEFAULTS,
    FARE_METRIC,
    FEATURES,
    IS_PRICED,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    WeatherLookup,
    build_records,
    deduplicate_rides,
)
from tabknn.runtime import (
    SizedFrame,
    run_concurrently,
    create_local_dataframe,
    materialize,
    materialize_with_size,
    measure_stored,
    new_work_folder,
)
from tabknn.sources.store import WHOLE, CommitLog, StoredTable
from tabknn.sources.tables import read_table

SCORING_K = 10
RESPONSE_SCHEMA = "request_id bigint, status string, n_neighbors bigint, prediction double, low_price double, high_price double"
_MODEL_PARTS = ("records", "weather", "settings")
_SETTINGS_SCHEMA = "k int, n_records bigint, n_readings bigint, origins map<string, double>, units map<string, double>"


class IncompleteModelError(RuntimeError):
    """Raised when a saved model is missing, was only partially written, or has lost rows since it was saved."""


@dataclass(frozen=True)
class FareModel:
    """A kNN fare model consisting of labeled records, the weather lookup, k and an optional scaler.

    ``n_bytes`` is the size of the records if they are already materialized, so they can be indexed without a copy.
    """

    records: DataFrame
    n_records: int
    weather: WeatherLookup
    k: int
    scaler: Scaler | None = None
    n_bytes: int | None = None

    @classmethod
    def fit(
        cls,
        rides_df: DataFrame,
        readings_df: DataFrame,
        k: int = SCORING_K,
        scaling: str | None = None,
    ) -> FareModel:
        """Fit a model on raw rides and readings. ``scaling`` names a scaling method supported by ``Scaler``."""
        weather = WeatherLookup.of(readings_df)
        records_df, n_records, n_bytes = materialize_with_size(
            build_records(rides_df, weather).select(*RECORD_COLUMNS)
        )
        scaler = Scaler.fit(records_df, NUMERIC_FEATURES, scaling) if scaling else None
        return cls(records_df, n_records, weather, k, scaler, n_bytes)

    def save(self, path: str) -> None:
        """Write a new model version under ``path``. ``load`` returns the previous version until the write commits."""
        spark = self.records.sparkSession
        scaler_params = (
            (self.scaler.origins, self.scaler.units) if self.scaler else (None, None)
        )
        settings_df = create_local_dataframe(
            spark,
            [(self.k, self.n_records, self.weather.n_readings, *scaler_params)],
            _SETTINGS_SCHEMA,
        )
        parts = zip(
            _MODEL_PARTS, (self.records, self.weather.kept_readings, settings_df)
        )
        with CommitLog(spark, path).writing(WHOLE, "model") as version_dir:
            run_concurrently(
                spark,
                [
                    partial(df.write.parquet, f"{version_dir}/{name}")
                    for name, df in parts
                ],
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FareModel:
        """Load the latest committed version under ``path``. The source rides and readings are not required."""
        versions = CommitLog(spark, path).current
        if not versions:
            raise IncompleteModelError(f"no completely written model at {path}")
        try:
            read_tasks = [
                partial(spark.read.parquet, f"{versions[-1].folder}/{part}")
                for part in _MODEL_PARTS
            ]
            records_df, readings_df, settings_df = run_concurrently(spark, read_tasks)
        except AnalysisException as error:
            raise IncompleteModelError(
                f"a part of the model at {path} is missing"
            ) from error
        validation_tasks = [
            partial(measure_stored, records_df),
            readings_df.count,
            settings_df.first,
        ]
        (_, n_records, n_bytes), n_readings, settings = run_concurrently(
            spark, validation_tasks
        )
        if settings is None or (n_records, n_readings) != (
            settings.n_records,
            settings.n_readings,
        ):
            raise IncompleteModelError(
                f"the model at {path} does not hold the rows that were saved"
            )
        scaler = Scaler(settings.origins, settings.units) if settings.units else None
        return cls(
            records_df,
            n_records,
            WeatherLookup(readings_df),
            settings.k,
            scaler,
            n_bytes,
        )

    @cached_property
    def _regressor(self) -> KnnRegressor:
        margin = TIE_MARGIN if self.scaler else 0.0
        scaled_df = self._scaled(self.records)
        records = (
            scaled_df
            if self.n_bytes is None
            else SizedFrame(scaled_df, self.n_records, self.n_bytes)
        )
        return KnnRegressor(records, FARE_METRIC, margin=margin, extremes=True)

    def _scaled(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(df) if self.scaler else df

    def predict(self, trips_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        """Predict fares with ``KnnRegressor.predict``. Trips must have all fourteen features, unscaled."""
        return self._regressor.predict(
            self._scaled(trips_df), [self.k], passthrough_columns
        )

    def trips(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per ``request_id`` with its features and ``status``.

        The status is ``scored``, or the reason it cannot be scored: ``no_time``, ``no_weather`` or ``no_model``.
        """
        status_expr = f"""CASE
            WHEN time_stamp IS NULL THEN 'no_time'
            WHEN reading_time IS NULL THEN 'no_weather'
            ELSE '{"scored" if self.n_records else "no_model"}'
        END"""
        trips_df = self.weather.attach(
            fill_defaults(_deduplicate_requests(requests_df), FILL_DEFAULTS), "left"
        )
        return trips_df.selectExpr("request_id", f"{status_expr} AS status", *FEATURES)

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Return one response per ``request_id``, with the ``RESPONSE_SCHEMA`` columns and the scaled features."""
        setup_tasks = [
            lambda: materialize(self.trips(requests_df)),
            lambda: self._regressor,
        ]
        trips_df, _ = run_concurrently(requests_df.sparkSession, setup_tasks)
        predictions_df = self.predict(
            trips_df.filter("status = 'scored'"), ["request_id"]
        ).selectExpr(
            "request_id",
            "n_neighbors",
            "prediction",
            "low_label AS low_price",
            "high_label AS high_price",
        )
        return self._scaled(trips_df).join(predictions_df, "request_id", "left")


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(requests_df, ["request_id"], requests_df.columns)


def append_responses(
    model: FareModel, requests_df: DataFrame, response_table: StoredTable, load_id: str
) -> None:
    """Score the requests that are not yet in the response table and append the results."""
    if response_table.has(load_id):
        return
    pending_df = _deduplicate_requests(requests_df)
    if not response_table.is_new:
        request_lookup = LookupTable(pending_df, ["request_id"])
        existing_ids_df = request_lookup.join(
            request_lookup.prune(response_table.read().select("request_id")),
            "left_semi",
        )
        pending_df = request_lookup.table.join(
            existing_ids_df, "request_id", "left_anti"
        )
    response_table.add(load_id, model.score(pending_df))


def score_requests(
    requests_df: DataFrame,
    rides_df: DataFrame,
    readings_df: DataFrame,
    table_path: str,
    k: int = SCORING_K,
) -> DataFrame:
    """Fit on all rides and readings, score the requests and return the response table. Reruns add no duplicates."""
    response_table = StoredTable(requests_df.sparkSession, table_path, RESPONSE_SCHEMA)
    append_responses(
        FareModel.fit(rides_df, readings_df, k),
        requests_df,
        response_table,
        uuid.uuid4().hex,
    )
    return response_table.read()


def load_model(
    spark: SparkSession, data_dir: str, k: int = SCORING_K, scaling: str | None = None
) -> FareModel:
    """Fit a model on all records built from the tables in ``data_dir``."""
    rides_df = read_table(spark, data_dir, "cab_rides")
    readings_df = read_table(spark, data_dir, "weather_readings")
    return FareModel.fit(rides_df, readings_df, k, scaling)


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predicted fare and neighbor price range, or the reason it could not be scored."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("fare_requests", "cab_rides", "weather_readings")
    )
    return score_requests(*input_dfs, new_work_folder(spark, "answers"))


def knn_model_save_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a min-max scaled model, then score the trip requests using only the reloaded model.

    ``out_of_range`` flags requests with a numeric feature outside the range of the training data.
    """
    path = new_work_folder(spark, "model")
    load_model(spark, data_dir, scaling="range").save(path)
    responses_df = FareModel.load(spark, path).score(
        read_table(spark, data_dir, "fare_requests")
    )
    out_of_range_expr = " OR ".join(
        f"{feature} NOT BETWEEN 0 AND 1" for feature in NUMERIC_FEATURES
    )
    return responses_df.filter("status = 'scored'").selectExpr(
        "request_id",
        "n_neighbors",
        "prediction",
        f"{out_of_range_expr} AS out_of_range",
    )


def knn_fill_missing_prices(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Impute a fare for each ride id that has no priced row, using a model fitted on the priced records."""
    rides_df = read_table(spark, data_dir, "cab_rides")
    model = load_model(spark, data_dir, k)
    candidates_df = deduplicate_rides(
        fill_defaults(rides_df.filter(f"NOT {IS_PRICED}"), FILL_DEFAULTS)
    )
    unpriced_df = candidates_df.join(
        rides_df.filter(IS_PRICED).select("id").distinct(), "id", "left_anti"
    )
    predictions_df = model.predict(model.weather.attach(unpriced_df), ["id", "name"])
    return predictions_df.select(
        "id", "name", F.col("prediction").alias("estimated_price"), "n_neighbors"
    )
