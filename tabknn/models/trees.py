"""Random forest regression over numeric and categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.operators.joins import LookupTable
from tabknn.runtime import materialize

# Pseudo-count that shrinks each category's mean toward the global mean.
_SMOOTHING_WEIGHT = 10


class TreeRegressor:
    """Predicts ``label`` with an MLlib random forest, training every tree on all rows (no bootstrapping).

    Categorical features are target-encoded as the difference between the category's mean label and the global mean.
    Trees can then split them as numeric features regardless of cardinality, and unseen categories are encoded as 0.
    """

    def __init__(
        self,
        train: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        n_trees: int = 8,
        max_depth: int = 8,
        seed: int = 42,
    ) -> None:
        self._numeric = list(numeric)
        self._categorical = list(categorical)
        (global_mean,) = train.selectExpr("avg(label)").first()
        if global_mean is None:
            raise ValueError("there are no labeled rows to train on")
        category_keys = (
            ", ".join(self._key(i) for i, _ in enumerate(categorical)) or "''"
        )
        effect = F.expr(
            f"round(sum(label - {literal(global_mean)}) / (count(*) + {_SMOOTHING_WEIGHT}), 6) AS _effect"
        )
        effects = (
            train.selectExpr("label", f"explode(array({category_keys})) AS _value")
            .groupBy("_value")
            .agg(effect)
        )
        self._effects = LookupTable(effects, ["_value"])

        forest = RandomForestRegressor(
            featuresCol="_features",
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.7",
            bootstrap=False,
            seed=seed,
        )
        self.model = forest.fit(
            materialize(self._with_vector(train).select("_features", "label"))
        )

    def predict(self, queries: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.model.transform(self._with_vector(queries)).drop("_features")

    def _key(self, position: int) -> str:
        return f"concat_ws(':', '{position}', string({quote(self._categorical[position])}))"

    def _with_vector(self, df: DataFrame) -> DataFrame:
        encoded = df
        feature_exprs = [f"double({quote(name)})" for name in self._numeric]
        for i, _ in enumerate(self._categorical):
            joined = self._effects.join(
                encoded.withColumn("_value", F.expr(self._key(i))), "left"
            )
            encoded = joined.withColumnRenamed("_effect", f"_effect{i}")
            feature_exprs.append(f"coalesce(_effect{i}, 0D)")
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
            "_features"
        )
        return encoded.select(*map(quote, df.columns), vector)
