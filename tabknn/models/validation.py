"""Evaluation of KNN regression by holdout split, cross-validation, backtesting or sampling.

Rows must have a unique ``id`` and a ``label``. Labels and predictions are rounded to cents before they are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal
from tabknn.functions.values import abs_diff_cents, hash_fraction
from tabknn.models.knn import KnnRegressor
from tabknn.operators import sampling
from tabknn.operators.joins import LookupTable
from tabknn.operators.ordering import with_row_index
from tabknn.runtime import (
    SizedFrame,
    create_local_dataframe,
    materialize,
    materialize_with_size,
)
from tabknn.search.metrics import Metric

ID_LABEL_COLUMNS = ("id", "label")
ERROR_CENTS = abs_diff_cents("label", "prediction")

_INITIAL_SAMPLE_SIZE = 4000
_N_STANDARD_ERRORS = 4


def mae() -> Column:
    """Return the aggregate column ``mae``, the mean absolute error between ``label`` and ``prediction``."""
    return F.expr(f"avg({ERROR_CENTS}) / 100 AS mae")


def error_cents(
    model: KnnRegressor, held_out: DataFrame | SizedFrame, ks: Sequence[int]
) -> dict[int, float]:
    """Return the total absolute error in cents for each k. Whole cents sum exactly, so ties can be detected."""
    totals = (
        model.predict(held_out, ks, ID_LABEL_COLUMNS)
        .groupBy("k")
        .agg(F.expr(f"sum({ERROR_CENTS})"))
    )
    return dict(totals.collect())


def sizes_by_k(split: sampling.DatasetSplit, ks: Sequence[int]) -> DataFrame:
    """Return one row per ``k`` with ``effective_k`` (capped at the training set size), ``n_train`` and ``n_test``."""
    n_train = split.sizes["train"]
    n_test = split.sizes["test"]
    rows = [(k, min(k, n_train), n_train, n_test) for k in sorted(set(ks))]
    return create_local_dataframe(
        split.rows.sparkSession,
        rows,
        "k int, effective_k int, n_train bigint, n_test bigint",
    )


def sweep_k(
    split: sampling.DatasetSplit, metric: Metric, ks: Sequence[int], margin: float = 0.0
) -> DataFrame:
    """Return ``sizes_by_k`` with the test ``mae`` and ``n_tied``, the count of test rows with more than k neighbors."""
    model = KnnRegressor(split.measured("train"), metric, margin=margin)
    predictions = model.predict(split.measured("test"), ks, ID_LABEL_COLUMNS)
    errors = predictions.groupBy("k").agg(
        F.expr("count_if(n_neighbors > k) AS n_tied"), mae()
    )
    return (
        sizes_by_k(split, ks)
        .join(F.broadcast(errors), "k", "left")
        .fillna({"n_tied": 0})
    )


def select_k(
    split: sampling.DatasetSplit, metric: Metric, ks: Sequence[int]
) -> DataFrame:
    """Return the validation MAE of each k and the test MAE of only the ``chosen`` k. Empty if any split is empty."""
    report = []
    if all(split.sizes.values()):
        model = KnnRegressor(split.measured("train"), metric)
        errors = error_cents(model, split.measured("validation"), ks)
        best_k = min(sorted(errors), key=errors.get)
        test_mae = (
            error_cents(model, split.measured("test"), [best_k])[best_k]
            / 100
            / split.sizes["test"]
        )
        for k, cents in sorted(errors.items()):
            report.append(
                (
                    k,
                    cents / 100 / split.sizes["validation"],
                    k == best_k,
                    test_mae if k == best_k else None,
                )
            )
    return create_local_dataframe(
        split.rows.sparkSession,
        report,
        "k int, validation_mae double, chosen boolean, test_mae double",
    )


def cross_validate(
    dataset: SizedFrame,
    metric: Metric,
    ks: Sequence[int],
    n_folds: int,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return the out-of-fold ``mae`` for each non-empty ``fold`` and ``k``. All folds share one index."""
    with_folds = sampling.assign_folds(dataset.frame, n_folds, seed)
    model = KnnRegressor(with_folds, metric, group="fold", sees="other")
    errors = (
        model.predict(
            dataset._replace(frame=with_folds), ks, [*ID_LABEL_COLUMNS, "fold"]
        )
        .groupBy("fold", "k")
        .agg(mae())
    )

    sizes = [len(range(fold, dataset.n_rows, n_folds)) for fold in range(n_folds)]
    report = [
        (fold, k, dataset.n_rows - size, size)
        for fold, size in enumerate(sizes)
        if size
        for k in sorted(set(ks))
    ]
    folds = create_local_dataframe(
        with_folds.sparkSession,
        report,
        "fold int, k int, n_train bigint, n_test bigint",
    )
    return folds.join(F.broadcast(errors), ["fold", "k"], "left")


def backtest(df: DataFrame, metric: Metric, k: int, period_column: str) -> DataFrame:
    """Return ``n_train``, ``n_test`` and ``mae`` for each value of ``period_column``, training on all earlier periods.

    All periods share one search, in which a row can only match rows from earlier periods. To keep those from being a
    small fraction of the rows searched, the earliest eighth of the rows is indexed again as a separate scope, then the
    earliest eighth of that, and so on. Each period uses the smallest scope that contains all earlier periods.
    """
    sizes = df.groupBy(period_column).agg(F.expr("count(*) AS n_test"))
    period_counts = materialize(
        _with_cumulative_train_count(with_row_index(sizes, period_column, "_no"))
    )
    (n_rows,) = period_counts.selectExpr("coalesce(sum(n_test), 0)").first()

    def smallest_scope_sql(n_earliest: str) -> str:
        return f"(length(bin({n_rows}L div greatest({n_earliest}, 1))) - 1) div 3"

    scopes = (
        f"{smallest_scope_sql('n_train')} AS _scope",
        f"{smallest_scope_sql('n_train + n_test')} AS _last_scope",
    )
    numbered = LookupTable(
        period_counts.selectExpr(period_column, "_no", *scopes), [period_column]
    ).join(df)
    train_df = numbered.withColumn(
        "_scope", F.expr("explode(sequence(0, _last_scope))")
    )
    model = KnnRegressor(train_df, metric, scope="_scope", group="_no", sees="lower")
    errors = (
        model.predict(
            numbered.filter("_no > 0"), [k], [*ID_LABEL_COLUMNS, period_column]
        )
        .groupBy(period_column)
        .agg(mae())
    )
    return period_counts.join(errors, period_column, "left").select(
        period_column, "n_train", "n_test", "mae"
    )


def _with_cumulative_train_count(periods: DataFrame) -> DataFrame:
    """Add ``n_train``, the sum of ``n_test`` over all earlier periods, to the numbered periods.

    As in a Fenwick tree, periods are aggregated into blocks of 1, 2, 4, ... periods, each keyed by the period that
    follows it. Every prefix sum combines only a few blocks, so no single task has to process all periods.
    """
    periods, n_periods, _ = materialize_with_size(periods)
    widths = f"array({', '.join(f'{1 << bit}L' for bit in range(n_periods.bit_length() or 1))})"
    # For example, period 5 (binary 101) belongs to blocks 6 and 8, and its prefix consists of blocks 4 and 5.
    containing_blocks = f"explode(transform(filter({widths}, width -> _no & width = 0), width -> _no - _no % width + width))"
    prefix_blocks = f"explode(transform(filter({widths}, width -> _no & width > 0), width -> _no - _no % width))"
    blocks = (
        periods.selectExpr("n_test", f"{containing_blocks} AS _block")
        .groupBy("_block")
        .agg(F.expr("sum(n_test) AS _size"))
    )
    prefix_sizes = periods.selectExpr("_no", f"{prefix_blocks} AS _block").join(
        blocks, "_block"
    )
    totals = prefix_sizes.groupBy("_no").agg(F.expr("sum(_size) AS n_train"))
    return periods.join(totals, "_no", "left").fillna({"n_train": 0})


def estimate_mae(
    split: sampling.DatasetSplit, metric: Metric, ks: Sequence[int], tolerance: float
) -> dict[int, float]:
    """Estimate the test ``mae`` of each k by predicting a weighted sample of the test rows from all training rows.

    A row's inclusion probability grows with the distance of its label from the mean, so rare large errors are not
    missed. The sample grows, up to the full test set, until four standard errors are within the relative ``tolerance``
    or one cent. The sample size depends on the variance of the errors, not on the size of the table.
    """
    test, n_test = split["test"], split.sizes["test"]
    if not (n_test and split.sizes["train"]):
        return {}
    model = KnnRegressor(split["train"], metric)
    label_mean, label_stddev = test.selectExpr(
        "round(avg(label), 2)", "round(stddev_pop(label), 2) + 0.01D"
    ).first()
    size_measure = (
        f"(1 + abs(label - {literal(label_mean)}) / {literal(label_stddev / 2)})"
    )
    (mean_size,) = test.selectExpr(f"round(avg({size_measure}), 9)").first()

    n_samples = _INITIAL_SAMPLE_SIZE
    while True:
        probability = (
            "1D"
            if n_samples >= n_test
            else f"least(1D, {size_measure} * {literal(n_samples / n_test / mean_size)})"
        )
        predictions = model.predict(
            test.filter(f"{hash_fraction('id')} < {probability}"), ks, ID_LABEL_COLUMNS
        )
        sample = predictions.selectExpr(
            "k",
            f"{ERROR_CENTS} / 100 AS error",
            f"{size_measure} AS size",
            f"{probability} AS chance",
        )
        estimates = [
            (k, ratio * mean_size, std_error / n_test)
            for k, ratio, std_error in _estimate_error_ratio(sample).collect()
        ]
        if all(
            _N_STANDARD_ERRORS * std_error <= max(tolerance * estimate, 0.01)
            for _, estimate, std_error in estimates
        ):
            return {k: round(estimate, 6) for k, estimate, _ in estimates}
        n_samples *= 4


def _estimate_error_ratio(sample: DataFrame) -> DataFrame:
    """Return, per k, the ratio estimate of total error to total size and the standard error of the implied total."""
    ratio = "(sum(error / chance) / sum(size / chance))"

    def weighted_sum(term: str) -> str:
        return f"sum((1 - chance) / (chance * chance) * {term})"

    # Expand the weighted sum of (error - ratio * size) squared so that it can be computed in a single pass.
    cross_term = f"2 * {ratio} * {weighted_sum('error * size')}"
    size_term = f"pow({ratio}, 2) * {weighted_sum('size * size')}"
    variance = (
        f"nanvl({weighted_sum('error * error')} - {cross_term} + {size_term}, 0D)"
    )
    return sample.groupBy("k").agg(
        F.expr(ratio), F.expr(f"sqrt(greatest({variance}, 0D))")
    )
