"""Text quality scoring with a positive-unlabelled (PU) classifier trained on trusted and unlabelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm.expressions import text_or_empty
from tabknn.llm.frames import configure_arrow_batch_size
from tabknn.llm.kernels import pu_learning
from tabknn.llm.kernels.arrays import lengths_to_offsets, iter_text_blocks
from tabknn.llm.kernels.pu_learning import (
    Examples,
    SparseInputs,
    PuModel,
    SumAggregator,
)
from tabknn.llm.kernels.style import N_FEATURES, style_features
from tabknn.runtime import Limits, SizedFrame, materialize_with_size

_FEATURES_SCHEMA = "key bigint, shares array<double>, n_words bigint"
_INPUTS_SCHEMA = "key bigint, columns array<int>, values array<double>"
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies text using only style features; see ``kernels.style``. Null texts and texts without words score 0."""

    model: PuModel

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        sample_rows: int = 20_000,
        text_column: str = "text",
    ) -> QualityClassifier:
        """Fit the classifier by minimizing the non-negative positive-unlabelled risk.

        Training uses all unlabelled texts, and both tables are deduplicated by text. If either table contains no
        words, the result is a neutral model that scores 0.5 for any text with words.

        Args:
            prior: the fraction of distinct unlabelled texts that are high quality. Estimated by default.
            sample_rows: the maximum number of trusted texts to train on. Sampling is hash-based, so it does not
                depend on the partitioning.
        """
        configure_arrow_batch_size(unlabelled.sparkSession)
        text = text_or_empty(text_column).alias("text")
        positives = _sample_examples(trusted.select(text), sample_rows)
        if not len(positives.shares):
            return cls(pu_learning.neutral_model(N_FEATURES))
        initial_model = pu_learning.init_model(positives)
        unlabelled_inputs = _materialize_inputs(unlabelled.select(text), initial_model)
        if not unlabelled_inputs.n_rows:
            return cls(pu_learning.neutral_model(N_FEATURES))
        with _sum_aggregator(unlabelled_inputs) as aggregator:
            return cls(pu_learning.fit(initial_model, positives, aggregator, prior))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1, computed from each row's full text. Requires no shuffle."""
        return docs.withColumn("score", self._score(text_or_empty(text_column)))

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.filter(self._score(text_or_empty(text_column)) >= min_score)

    def _score(self, text: Column) -> Column:
        model = self.model

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            scores = (
                model.score(Examples(*style_features(block["text"])))
                for block in blocks
            )
            return pa.array(np.concatenate([[], *scores]))

        return score_quality(text)


def _materialize_inputs(texts: DataFrame, model: PuModel) -> SizedFrame:
    """Materialize model inputs for distinct texts with words. Identical inputs are merged and counted in ``n``."""

    def compute_inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            examples = Examples(*style_features(block["text"]))
            offsets, columns, values, _ = SparseInputs.of(model.inputs(examples))
            lists = (
                pa.ListArray.from_arrays(offsets, flat)
                for flat in (columns.astype(np.int32), values)
            )
            yield pa.record_batch(
                [block["key"], *lists], ["key", "columns", "values"]
            ).filter(examples.n_words > 0)

    inputs = (
        texts.withColumn("key", F.xxhash64("text"))
        .mapInArrow(compute_inputs, _INPUTS_SCHEMA)
        .distinct()
    )
    return materialize_with_size(
        inputs.groupBy("columns", "values").agg(
            F.min("key").alias("key"), F.count("*").alias("n")
        )
    )


@contextmanager
def _sum_aggregator(stored: SizedFrame) -> Iterator[SumAggregator]:
    """Yield an aggregator that sums a vector-valued function over all materialized inputs.

    Small inputs are collected to the driver once; otherwise each sum runs as a Spark job.
    """
    spark = stored.frame.sparkSession
    if stored.n_bytes <= Limits.of(spark).broadcast_bytes:
        inputs = _to_sparse_inputs(
            pa.concat_batches(stored.frame.toArrow().sort_by("key").to_batches())
        )
        yield lambda map_fn: map_fn(inputs)
        return

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(tuple(_to_sparse_inputs(batch)))]})
            for batch in batches
        )

    n_tasks = max(spark.sparkContext.defaultParallelism, stored.n_bytes // _TASK_BYTES)
    blocks = (
        stored.frame.coalesce(n_tasks)
        .mapInArrow(serialize, "block binary")
        .rdd.persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield lambda map_fn: blocks.map(
            lambda row: map_fn(SparseInputs(*pickle.loads(row.block)))
        ).reduce(np.add)
    finally:
        blocks.unpersist()


def _to_sparse_inputs(batch: pa.RecordBatch) -> SparseInputs:
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    offsets = lengths_to_offsets(batch["values"].value_lengths().to_numpy())
    return SparseInputs(offsets, columns.astype(np.intp), values, batch["n"].to_numpy())


def _sample_examples(texts: DataFrame, n_rows: int) -> Examples:
    """Sample the distinct texts with the lowest hashes and extract features for only those, without shuffling text."""
    keyed = texts.withColumn("key", F.xxhash64("text"))
    keys = materialize_with_size(keyed.select("key").distinct())
    # Hashes are uniform, so this fraction of the hash range contains more than enough keys and no task has to sort
    # all of them.
    fraction = (2 * n_rows + 100) / max(keys.n_rows, 1)
    sampled_keys = (
        keys.frame.filter(F.col("key") <= (fraction - 0.5) * 2.0**64)
        .orderBy("key")
        .limit(n_rows)
    )
    features = keyed.join(F.broadcast(sampled_keys), "key").mapInArrow(
        _extract_features, _FEATURES_SCHEMA
    )
    feature_table = features.filter("n_words > 0").distinct().toArrow().sort_by("key")
    shares = (
        feature_table["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return Examples(shares, feature_table["n_words"].to_numpy())


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shares, n_words = style_features(block["text"])
        lists = pa.ListArray.from_arrays(
            N_FEATURES * np.arange(len(block) + 1), shares.ravel()
        )
        yield pa.record_batch(
            {"key": block["key"], "shares": lists, "n_words": n_words}
        )
