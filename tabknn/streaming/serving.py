"""Streaming inference with a static model whose index is built once: request scoring and daily error monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.models.knn import KnnRegressor
from tabknn.models.validation import ERROR_CENTS, ID_LABEL_COLUMNS
from tabknn.plans.neighbors import DEFAULT_K
from tabknn.plans.records import FARE_METRIC, RIDE_CLOCK, load_split
from tabknn.plans.scoring import (
    RESPONSE_SCHEMA,
    FareModel,
    append_responses,
    load_model,
)
from tabknn.runtime import run_concurrently, new_work_folder
from tabknn.sources.tables import read_table
from tabknn.streaming.job import StreamJob, replay


class RequestScoringJob(StreamJob):
    """Scores a stream of trip requests, writing one response per request even if it is duplicated or arrives late."""

    def __init__(self, spark: SparkSession, folder: str, model: FareModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self.table = self.appended_table("answers", RESPONSE_SCHEMA)

    def process(self, batch: DataFrame, load: str) -> None:
        append_responses(self._model, batch, self.table, load)

    def result(self) -> DataFrame:
        return self.table.read()


class ErrorMonitor(StreamJob):
    """Tracks the model's daily fare error over a stream of labeled records that include the ride's ``time_stamp``."""

    _SCHEMA = "day_start bigint, n_test bigint, total_cents double, max_cents double"

    def __init__(
        self, spark: SparkSession, folder: str, model: KnnRegressor, k: int = DEFAULT_K
    ) -> None:
        super().__init__(spark, folder)
        self._model, self._k = model, k
        self.table = self.merged_table(
            "daily-errors", self._SCHEMA, ["day_start"], self._per_day
        )

    def process(self, batch: DataFrame, load: str) -> None:
        batch_with_day = batch.selectExpr(
            "*", f"{RIDE_CLOCK.day_start('time_stamp')} AS day_start"
        )
        errors = self._model.predict(
            batch_with_day, [self._k], [*ID_LABEL_COLUMNS, "day_start"]
        ).selectExpr(
            "day_start",
            "1L AS n_test",
            f"{ERROR_CENTS} AS total_cents",
            f"{ERROR_CENTS} AS max_cents",
        )
        self.table.add(load, errors)

    def result(self) -> DataFrame:
        daily_errors = self.table.read()
        dollar_metrics = (
            "total_cents / n_test / 100 AS mae",
            "max_cents / 100 AS max_error",
        )
        return daily_errors.selectExpr("day_start", "n_test", *dollar_metrics)

    @staticmethod
    def _per_day(errors: DataFrame) -> DataFrame:
        return errors.groupBy("day_start").agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(total_cents) AS total_cents"),
            F.expr("max(max_cents) AS max_cents"),
        )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trip requests as a stream and score each once with a model fitted on all records."""
    requests, model = run_concurrently(
        spark,
        [
            partial(replay, read_table(spark, data_dir, "fare_requests")),
            partial(load_model, spark, data_dir),
        ],
    )
    responses = RequestScoringJob(spark, new_work_folder(spark, "answers"), model).run(
        requests
    )
    return responses.select("request_id", "status", "n_neighbors", "prediction")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test set as a stream, score it with a model fitted on the training set, and track the daily error."""
    split = load_split(spark, data_dir)
    test_stream, model = run_concurrently(
        spark,
        [
            partial(replay, split["test"]),
            partial(KnnRegressor, split.measured("train"), FARE_METRIC),
        ],
    )
    return ErrorMonitor(spark, new_work_folder(spark, "error-monitor"), model).run(
        test_stream
    )
