"""End-to-end evaluation job: read ride and weather CSV files and report the KNN fare prediction error for each k."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabknn.functions.clock import EpochTimeConfig
from tabknn.models.validation import sweep_k
from tabknn.operators import sampling
from tabknn.plans.deliveries import InputFolder, restore_input_folder
from tabknn.plans.neighbors import K_VALUES
from tabknn.plans.previews import PREVIEW_ROWS, preview_stages
from tabknn.plans.records import FARE_METRIC, RIDE_CLOCK
from tabknn.plans.splits import DEFAULT_SUBSET_FRACTION, TRAIN_FRACTION
from tabknn.runtime import run_concurrently, materialize_with_size, new_work_folder
from tabknn.sources.store import write_stored

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationSettings:
    """Configuration for an evaluation run.

    Attributes:
        subset_share: fraction of the records to use, taken in ascending id order; 1 uses all records.
        train_share: fraction of the subset used for training.
        seed: seed for the train/test split.
        ks: values of k (number of neighbors) to evaluate.
        preview_rows: number of rows to preview per stage; 0 disables previews.
        ride_clock: how ride timestamps are parsed and bucketed.
    """

    subset_share: float = DEFAULT_SUBSET_FRACTION
    train_share: float = TRAIN_FRACTION
    seed: int = sampling.DEFAULT_SEED
    ks: tuple[int, ...] = K_VALUES
    preview_rows: int = PREVIEW_ROWS
    ride_clock: EpochTimeConfig = RIDE_CLOCK

    def __post_init__(self) -> None:
        if not (0 <= self.subset_share <= 1 and 0 <= self.train_share <= 1):
            raise ValueError("shares must lie between 0 and 1")
        if not self.ks or min(self.ks) < 1:
            raise ValueError("give at least one k, and none below 1")


def evaluate_fares(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: EvaluationSettings,
) -> DataFrame:
    """Evaluate the fare model on an input folder and return the persisted report of row counts and MAE per k.

    Writes the tables ``report``, ``stages`` (stage previews, which are also logged) and ``quarantine`` (invalid lines).
    """
    source = InputFolder(spark, input_folder)

    def quarantine_invalid_lines() -> str:
        name = source.run_name(settings)
        source.quarantine(f"{output_folder}/quarantine", name)
        return name

    run_name, records = run_concurrently(
        spark,
        [
            quarantine_invalid_lines,
            lambda: materialize_with_size(source.records(settings.ride_clock)),
        ],
    )
    subset = (
        records
        if settings.subset_share == 1
        else materialize_with_size(
            sampling.take_fraction_by_id(records, settings.subset_share)
        )
    )
    split = sampling.split_train_test(subset, settings.train_share, settings.seed)
    log.info(
        "%(subset)d of %(records)d records used: %(train)d train, %(test)d test",
        {"subset": subset.n_rows, "records": records.n_rows, **split.sizes},
    )

    def write_output(table_name: str, df: DataFrame) -> DataFrame:
        return write_stored(df, f"{output_folder}/{table_name}", run_name)

    def write_and_log_previews() -> None:
        if settings.preview_rows:
            stages_pdf = write_output(
                "stages", preview_stages(split, settings.ks, settings.preview_rows)
            ).toPandas()
            preview_text = stages_pdf.sort_values(["k", "stage", "row_no"]).to_string(
                index=False, na_rep=""
            )
            log.info("first rows of each stage:\n%s", preview_text)

    def write_report() -> DataFrame:
        count_exprs = f"{records.n_rows}L AS n_records", f"{subset.n_rows}L AS n_subset"
        errors_df = sweep_k(split, FARE_METRIC, settings.ks)
        return write_output(
            "report",
            errors_df.selectExpr(
                "k", "effective_k", *count_exprs, "n_train", "n_test", "mae"
            ),
        )

    return run_concurrently(spark, [write_report, write_and_log_previews])[0]


def _evaluate_archive(
    spark: SparkSession, data_dir: str, settings: EvaluationSettings
) -> DataFrame:
    return evaluate_fares(
        spark,
        restore_input_folder(spark, data_dir),
        new_work_folder(spark, "evaluation"),
        settings,
    )


def fare_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fare model on all records in the archived input files."""
    return _evaluate_archive(spark, data_dir, EvaluationSettings(subset_share=1)).drop(
        "n_subset"
    )


def fare_evaluation_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fare model with default settings, on a 1% subset of the records in the archived input files."""
    return _evaluate_archive(spark, data_dir, EvaluationSettings())
