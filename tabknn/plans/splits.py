"""Deterministic samples, subsets and splits of the rides and records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabknn.operators import sampling
from tabknn.plans.records import (
    RECORD_COLUMNS,
    labeled_records,
    load_records,
    load_split,
)
from tabknn.runtime import create_local_dataframe
from tabknn.sources.tables import read_table

DEFAULT_SUBSET_FRACTION = 0.01
TRAIN_FRACTION = 0.8


def sample_exact(
    spark: SparkSession, data_dir: str, n: int = 500, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` raw ride rows without replacement, numbered in sampling order."""
    return sampling.sample(read_table(spark, data_dir, "cab_rides"), n, seed)


def subset_fraction(
    spark: SparkSession, data_dir: str, fraction: float = DEFAULT_SUBSET_FRACTION
) -> DataFrame:
    """Return an exact ``fraction`` of the records as a development subset, taking the lowest ids."""
    return sampling.take_fraction_by_id(load_records(spark, data_dir), fraction).select(
        *RECORD_COLUMNS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into exactly 80% ``train`` and 20% ``test``, returning each record's assignment."""
    return load_split(spark, data_dir).rows.select("id", "split", "label")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into 60% ``train``, 20% ``validation`` and the same 20% ``test`` as ``train_test_split``."""
    return sampling.split_train_validation_test(
        load_records(spark, data_dir)
    ).rows.select("id", "split", "label")


def split_summary(
    spark: SparkSession,
    data_dir: str,
    fractions: Sequence[float] = (DEFAULT_SUBSET_FRACTION, 0.1, 1.0),
) -> DataFrame:
    """Report the train and test set sizes for each subset fraction, to help size an evaluation before running it."""
    n_records = labeled_records(spark, data_dir).count()
    summary_rows = []
    for fraction in fractions:
        n_subset = sampling.fraction_to_count(n_records, fraction)
        n_train = sampling.fraction_to_count(n_subset, TRAIN_FRACTION)
        summary_rows.append(
            (fraction, n_records, n_subset, n_train, n_subset - n_train)
        )
    schema = "subset_share double, n_records bigint, n_subset bigint, n_train bigint, n_test bigint"
    return create_local_dataframe(spark, summary_rows, schema)
