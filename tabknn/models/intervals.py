"""Prediction intervals with a known coverage probability, using split conformal prediction."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote
from tabknn.operators.joins import LookupTable
from tabknn.operators.statistics import add_running_totals


def with_conformal_margins(
    df: DataFrame,
    calibration: DataFrame,
    error_column: str,
    by: Sequence[str],
    coverage: float,
) -> DataFrame:
    """Add a ``margin`` that each row's error exceeds with probability at most 1 - ``coverage``.

    For n calibration rows, the margin is the ceil(coverage * (n + 1))-th smallest value of ``error_column``. Each row
    uses its group's margin, falling back to the global margin if the group is too small. ``n_calibration`` is the n
    that was used. Both columns are null if the whole calibration set is too small.
    """
    keys, (numerator, denominator) = [quote(key) for key in by], Fraction(
        str(coverage)
    ).as_integer_ratio()
    pool_expr = f"explode(array(to_json(struct({', '.join(keys)})), 'all')) AS _pool"
    errors = calibration.selectExpr(pool_expr, f"{quote(error_column)} AS _error")
    counts = errors.groupBy("_pool", "_error").agg(F.expr("count(*) AS n"))
    candidates = add_running_totals(counts, ["_pool"], "_error", ["n"]).filter(
        f"n_up_to * {denominator} >= (n_total + 1) * {numerator}"
    )
    min_margin = F.expr(
        "min(struct(_error AS margin, n_total AS n_calibration)) AS _found"
    )
    margins = LookupTable(candidates.groupBy("_pool").agg(min_margin), ["_pool"])

    joined = margins.join(
        df.withColumn("_pool", F.to_json(F.struct(*keys))), "left"
    ).withColumnRenamed("_found", "_own")
    global_margin = (
        margins.table.filter("_pool = 'all'").agg(F.first("_found")).scalar()
    )
    return joined.withColumn("_own", F.coalesce("_own", global_margin)).select(
        *map(quote, df.columns), "_own.*"
    )
