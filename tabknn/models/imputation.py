"""KNN imputation of missing numeric values from the most similar complete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.functions.values import finite_or_null
from tabknn.operators.scaling import TIE_MARGIN, Scaler
from tabknn.runtime import materialize
from tabknn.search.index import NeighborIndex
from tabknn.search.metrics import MixedMetric

# Donors are indexed once per observed missingness pattern, and the number of possible patterns doubles per column.
_MAX_COLUMNS = 12


def impute(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Replace each null, NaN or infinite value in ``columns`` with the column's mean over the row's neighbors.

    Donors are the rows with no missing values. A row's neighbors are its ``k`` nearest donors, including ties, by
    Euclidean distance over its non-missing columns, each scaled by the donors' standard deviation. Imputed values are
    never used to impute others, and missing values stay null if there are no donors. The columns are cast to double,
    and ``n_missing`` and ``n_neighbors`` are added.
    """
    if not 0 < len(columns) <= _MAX_COLUMNS:
        raise ValueError(f"from 1 to {_MAX_COLUMNS} columns can be imputed together")
    names = [quote(column) for column in columns]
    axes = [f"_axis{i}" for i, _ in enumerate(columns)]
    cleaned = df.withColumns(
        {
            column: F.expr(finite_or_null(f"double({quote(column)})"))
            for column in columns
        }
    )
    missing_mask = " + ".join(
        f"if({name} IS NULL, {1 << i}, 0)" for i, name in enumerate(names)
    )
    materialized = materialize(
        cleaned.selectExpr(
            "*", f"{missing_mask} AS _gaps", "monotonically_increasing_id() AS _row_no"
        )
    )
    donors = materialized.filter("_gaps = 0")
    incomplete = materialized.filter("_gaps > 0")
    patterns = sorted(
        row._gaps for row in incomplete.select("_gaps").distinct().collect()
    )
    scaler = Scaler.fit(donors, columns, "zscore")

    def with_scaled_features(input_df: DataFrame) -> DataFrame:
        scaled = scaler.transform(
            input_df.withColumns(
                {f"_value{i}": F.col(name) for i, name in enumerate(names)}
            )
        )
        masked_features = (
            f"if(_gaps & {1 << i} = 0, {name}, 0) AS {axes[i]}"
            for i, name in enumerate(names)
        )
        return scaled.selectExpr("*", *masked_features)

    donors_by_pattern = with_scaled_features(
        donors.withColumn("_gaps", F.explode(F.lit(patterns).cast("array<int>")))
    )
    totals = [(f"_value{i}", "sum") for i, _ in enumerate(columns)]
    index = NeighborIndex(
        donors_by_pattern, MixedMetric(axes), totals=totals, scope="_gaps"
    )
    hits = index.nearest(with_scaled_features(incomplete), k, ["_row_no"], TIE_MARGIN)
    means = (
        F.expr(f"sum({value}_sum) / sum(n_rows) AS {value}") for value, _ in totals
    )
    estimates = hits.groupBy("_row_no").agg(
        F.expr("sum(n_rows) AS n_neighbors"), *means
    )
    filled_columns = {
        column: F.coalesce(name, value)
        for column, name, (value, _) in zip(columns, names, totals)
    }
    imputed = incomplete.join(estimates, "_row_no", "left").withColumns(filled_columns)
    count_exprs = (
        "bit_count(_gaps) AS n_missing",
        "coalesce(n_neighbors, 0) AS n_neighbors",
    )
    return imputed.unionByName(donors, allowMissingColumns=True).selectExpr(
        *map(quote, df.columns), *count_exprs
    )
