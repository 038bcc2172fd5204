"""Mixes sources to target weights by upsampling or downsampling their documents. Sizes are word counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm.expressions import column, text_or_empty, uniform, words
from tabknn.llm.frames import unused_column_name, with_lookup_columns
from tabknn.operators.ordering import with_row_index
from tabknn.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightingFn:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = (
        F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))
        if weights
        else F.lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightingFn:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    weight = F.lit([float(value) for value in cycle])[F.col("position") % len(cycle)]
    order = "(source IS NULL, source)"
    return (
        lambda sources: with_row_index(sources, order)
        .withColumn("weight", weight)
        .drop("position")
    )


def document_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Select the columns needed for mixing: ``doc_id``, ``source``, ``size`` and the sampling key ``ticket``."""
    return docs.select(
        column(id_column).alias("doc_id"),
        column(source_column).alias("source"),
        F.size(words(text_or_empty(text_column))).cast("bigint").alias("size"),
        _sampling_key(id_column, text_column).alias("ticket"),
    )


@dataclass(frozen=True)
class MixturePlan:
    """The sampling rate for each source.

    A document is emitted floor(rate) times, plus once more if its hash falls below the fractional part of the rate.
    Sampling is therefore deterministic regardless of partitioning, and identical rows get the same number of copies.
    A null source is treated like any other. A source with no words or no positive weight has rate 0; in other sources,
    empty documents are sampled like the rest.

    Attributes:
        sources: one row per ``source``, with ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.
    """

    sources: DataFrame

    @classmethod
    def fit(
        cls,
        sizes: DataFrame,
        weighting: WeightingFn,
        share: float = 1.0,
        max_rate: float = 3.0,
        seeds: range = range(16),
    ) -> MixturePlan:
        """Compute the rates from the output of ``document_sizes``, which is read twice and should be materialized.

        Args:
            share: the size of the mix relative to the whole corpus. The mix is smaller if every source is capped.
            max_rate: the cap on a source's rate. A capped source's shortfall is redistributed by weight.
            seeds: candidate seeds; each source uses the one whose sample size is closest to its target. With a single
                seed, a few long documents can push a small source far from its target.
        """
        sources = materialize(
            weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        size = F.col("source_size")
        weight = F.col("weight")
        level = _solve_water_filling(sources, share, max_rate)
        rate = F.when(
            (size > 0) & (weight > 0), F.least(weight * level / size, F.lit(max_rate))
        ).otherwise(0.0)
        source_rates = sources.withColumns({"rate": rate, "target": rate * size})

        joined = with_lookup_columns(
            sizes,
            source_rates,
            {"source": F.col("source")},
            lambda source: {"planned": source},
        )
        rate = F.col("planned.rate")
        sampled_sizes = {
            seed: F.sum(F.col("size") * _num_copies(rate, F.lit(seed), F.col("ticket")))
            for seed in seeds
        }
        errors = (
            F.struct(
                F.abs(sampled_sizes[seed] - F.col("planned.target")),
                F.lit(seed).alias("seed"),
            )
            for seed in seeds
        )
        best = F.array_min(F.array(*errors))
        return cls(
            materialize(
                joined.groupBy("planned")
                .agg(best["seed"].alias("seed"))
                .select("planned.*", "seed")
            )
        )

    def allot(self, sizes: DataFrame) -> DataFrame:
        """Add the ``copies``, ``source_size`` and ``target`` columns to the output of ``document_sizes``."""

        def build_allocation_columns(source: Column) -> dict[str, Column]:
            copies = _num_copies(source["rate"], source["seed"], F.col("ticket"))
            return {
                "copies": copies,
                "source_size": source["source_size"],
                "target": source["target"],
            }

        return with_lookup_columns(
            sizes, self.sources, {"source": F.col("source")}, build_allocation_columns
        )

    def emit(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> DataFrame:
        """Return each row unchanged, repeated by its allocated number of copies."""
        copies_column = unused_column_name(docs, "copies")
        sampling_key = _sampling_key(id_column, text_column)
        with_copies = with_lookup_columns(
            docs,
            self.sources,
            {"source": column(source_column)},
            lambda source: {
                copies_column: _num_copies(source["rate"], source["seed"], sampling_key)
            },
        )
        return with_copies.withColumn(
            copies_column, F.explode(F.array_repeat(F.lit(0), F.col(copies_column)))
        ).drop(copies_column)


def _sampling_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(column(id_column), text_or_empty(text_column))


def _num_copies(rate: Column, seed: Column, sampling_key: Column) -> Column:
    return F.floor(rate).cast("int") + (
        uniform(seed, sampling_key) < rate - F.floor(rate)
    ).cast("int")


def _solve_water_filling(sources: DataFrame, share: float, max_rate: float) -> float:
    """Find the level (words per unit of weight) at which capped and uncapped sources add up to the target mix size.

    Each iteration caps the sources that reach ``max_rate`` at the current level, which can only raise the level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level, n_capped = 0.0, -1
    while True:
        reaches_cap = weight * level >= size * max_rate
        is_capped = (weight > 0) & reaches_cap
        is_uncapped = (weight > 0) & ~reaches_cap
        total_size, capped_size, uncapped_weight, new_n_capped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return math.inf
        if new_n_capped <= n_capped:
            return level
        level = (share * total_size - max_rate * (capped_size or 0)) / uncapped_weight
        n_capped = new_n_capped
