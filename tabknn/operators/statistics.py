"""Statistics computed over many columns in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import finite_or_null
from tabknn.runtime import materialize

# Aggregates are SQL templates in which {x} is the column placeholder.
SUMMARY_AGGREGATES = {
    "min_value": "min({x})",
    "max_value": "max({x})",
    "mean_value": "avg({x})",
    "std_dev": "stddev_pop({x})",
}


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    name_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of aggregates per group and numeric column, with the column's name in ``name_column``.

    Values are cast to double, and NaN and infinite values are treated as null. Also supports streaming DataFrames.
    """
    value_columns = [f"_value{i}" for i, _ in enumerate(columns)]
    values_df = rows.selectExpr(
        "*",
        *(
            f"{finite_or_null(f'double({quote(column)})')} AS {value_column}"
            for column, value_column in zip(columns, value_columns)
        ),
    )
    struct_exprs = ", ".join(
        f"struct({literal(column)} AS {quote(name_column)}, "
        + ", ".join(
            f"{template.format(x=value_column)} AS {quote(alias)}"
            for alias, template in aggregates.items()
        )
        + ")"
        for column, value_column in zip(columns, value_columns)
    )
    keys = [quote(key) for key in by]
    return (
        values_df.groupBy(*keys)
        .agg(F.expr(f"array({struct_exprs}) AS _entries"))
        .selectExpr(*keys, "inline(_entries)")
    )


def profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, missing count, min, max, mean and population standard deviation."""
    count_aggregates = {"n_rows": "count(*)", "n_missing": "count(*) - count({x})"}
    return aggregate_per_column(
        rows, columns, count_aggregates | SUMMARY_AGGREGATES, "column_name"
    )


def compute_quantile_bounds(
    rows: DataFrame, columns: Sequence[str], n_bands: int, relative_error: float = 0.001
) -> DataFrame:
    """Return approximate quantiles that split each column into equal-frequency bands, within ``relative_error`` in rank."""
    probabilities = ", ".join(literal(i / n_bands) for i in range(1, n_bands))
    percentile_expr = (
        f"approx_percentile({{x}}, array({probabilities}), {round(1 / relative_error)})"
    )
    return (
        aggregate_per_column(
            rows,
            columns,
            {"n_values": "count({x})", "bounds": percentile_expr},
            "column_name",
        )
        .selectExpr("*", "posexplode(bounds) AS (position, lower_bound)")
        .selectExpr("column_name", "position + 1 AS cut_no", "n_values", "lower_bound")
    )


def compute_correlations(
    rows: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the Pearson ``correlation`` of each ``feature`` with the target per group, or null if either is constant."""
    y = f"double({quote(target)})"
    both_vary = f"min({{x}}) < max({{x}}) AND min({y}) < max({y})"
    pearson_expr = (
        f"try_divide(covar_pop({{x}}, {y}), stddev_pop({{x}}) * stddev_pop({y}))"
    )
    aggregates = {
        "n_rows": "count(*)",
        "correlation": f"if({both_vary}, nanvl({pearson_expr}, NULL), NULL)",
    }
    return aggregate_per_column(rows, features, aggregates, "feature", by)


def compute_group_centroids(
    rows: DataFrame,
    by: Sequence[str],
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Return one row per group with ``n_rows``, the mean of each numeric column and the mode of each text column.

    Ties resolve to the smallest string. Values are exploded into rows and counted, because the built-in ``mode``
    aggregate would hold all of a group's distinct values in one task.
    """
    keys = [quote(key) for key in by]
    quoted_numeric = [quote(name) for name in numeric_columns]
    quoted_text = [quote(name) for name in text_columns if name not in by]
    value_counts = (
        rows.selectExpr(
            *keys,
            *quoted_numeric,
            f"posexplode(array({', '.join(quoted_text) or 'NULL'})) AS (_position, _value)",
        )
        .groupBy(*keys, "_position", "_value")
        .agg(
            F.expr("count(*) AS _n"),
            *(F.expr(f"sum(double({x})) AS {x}") for x in quoted_numeric),
        )
    )
    dedup_filter = "FILTER (WHERE _position = 0)"
    mode_expr = "min_by(_value, struct(-_n, _value))"
    return value_counts.groupBy(*keys).agg(
        F.expr(f"sum(_n) {dedup_filter} AS n_rows"),
        *(
            F.expr(f"sum({x}) {dedup_filter} / sum(_n) {dedup_filter} AS {x}")
            for x in quoted_numeric
        ),
        *(
            F.expr(f"{mode_expr} FILTER (WHERE _position = {i}) AS {name}")
            for i, name in enumerate(quoted_text)
        ),
    )


def compute_mean_pairwise_terms(
    left: DataFrame,
    right: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Compute each feature's ``mean_term`` over all left-right row pairs without a cross join.

    For a numeric feature this is the mean squared difference, which equals the sum of the two variances plus the
    squared difference of the means. For a text feature it is the fraction of mismatched pairs, derived from the value
    counts. The result is empty if either side is empty.
    """
    features = [quote(name) for name in (*numeric_columns, *text_columns)]
    combined_df = left.selectExpr(*features, "true AS _is_left").union(
        right.selectExpr(*features, "false AS _is_left")
    )
    left_value = "if(_is_left, {x}, NULL)"
    right_value = "if(_is_left, NULL, {x})"
    mean_squared_diff = f"var_pop({left_value}) + var_pop({right_value}) + pow(avg({left_value}) - avg({right_value}), 2)"
    numeric_df = aggregate_per_column(
        combined_df,
        numeric_columns,
        {"mean_term": f"({mean_squared_diff}) * int(min({{x}}) < max({{x}}))"},
        "feature",
    )

    stack_args = ", ".join(
        f"{literal(name)}, string({quote(name)})" for name in text_columns
    )
    value_counts = (
        combined_df.selectExpr(
            "_is_left", f"stack({len(text_columns)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("feature", "value")
        .agg(
            F.expr("double(count_if(_is_left)) AS n_left"),
            F.expr("double(count_if(NOT _is_left)) AS n_right"),
        )
    )
    mismatch_rate = F.expr(
        "1 - try_divide(sum(n_left * n_right), sum(n_left) * sum(n_right)) AS mean_term"
    )
    text_df = (
        value_counts.groupBy("feature")
        .agg(mismatch_rate)
        .selectExpr("feature", "'text' AS kind", "mean_term")
    )
    return (
        numeric_df.selectExpr("feature", "'numeric' AS kind", "mean_term")
        .union(text_df)
        .filter("mean_term IS NOT NULL")
    )


def add_running_totals(
    counts_df: DataFrame, by: Sequence[str], order_column: str, totals: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum ``<column>_up_to`` and a group total ``<column>_total`` for each column in ``totals``.

    ``counts_df`` has one row per non-null group and numeric ``order_column`` value. Sums are computed within narrow
    buckets of ``order_column`` and then across buckets, so no single task processes all of a group's values.
    """
    keys = ", ".join(map(quote, by))
    bucketed_df = materialize(
        counts_df.selectExpr("*", f"rint({quote(order_column)} * 16) AS _band")
    )
    bucket_sums = bucketed_df.groupBy(*map(quote, by), "_band").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in totals)
    )
    offsets_df = bucket_sums.selectExpr(
        *map(quote, by),
        "_band",
        *(
            f"sum({name}) OVER (PARTITION BY {keys} ORDER BY _band) - {name} AS {name}_up_to"
            for name in totals
        ),
        *(f"sum({name}) OVER (PARTITION BY {keys}) AS {name}_total" for name in totals),
    )
    bucket_window = f"OVER (PARTITION BY {keys}, _band ORDER BY {quote(order_column)})"
    running_totals = {
        f"{name}_up_to": F.expr(f"{name}_up_to + sum({name}) {bucket_window}")
        for name in totals
    }
    return bucketed_df.join(offsets_df, [*by, "_band"]).withColumns(running_totals)


def drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Measure each feature's distribution drift between two DataFrames, from 0 to 1. Empty if either input is empty.

    ``drift`` is the Kolmogorov-Smirnov statistic for numeric features and the total variation distance for text
    features. ``n_outside`` counts current rows that fall outside the reference range or have an unseen text value.
    Numeric values must be finite.
    """
    stack_args = [
        f"{literal(name)}, double({quote(name)}), string(NULL)"
        for name in numeric_columns
    ]
    stack_args += [
        f"{literal(name)}, double(NULL), string({quote(name)})" for name in text_columns
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, text)"
    )
    combined_df = reference_df.selectExpr(stack_expr, "true AS is_known").union(
        current_df.selectExpr(stack_expr, "false")
    )
    count_exprs = F.expr("count_if(is_known) AS known"), F.expr(
        "count_if(NOT is_known) AS new"
    )
    value_counts = materialize(
        combined_df.groupBy("feature", "number", "text").agg(*count_exprs)
    )

    def summarize_drift(
        rows: DataFrame, kind: str, metric_expr: str, is_outside: str
    ) -> DataFrame:
        grouped = rows.filter("known_total > 0 AND new_total > 0").groupBy(
            "feature", "known_total", "new_total"
        )
        metrics_df = grouped.agg(
            F.expr(f"{metric_expr} AS drift"),
            F.expr(f"sum(if({is_outside}, new, 0)) AS n_outside"),
        )
        size_exprs = "known_total AS n_known", "new_total AS n_new"
        return metrics_df.selectExpr(
            "feature",
            f"'{kind}' AS kind",
            *size_exprs,
            "least(drift, 1) AS drift",
            "n_outside",
        )

    numeric_counts = add_running_totals(
        value_counts.filter("number IS NOT NULL"),
        ["feature"],
        "number",
        ["known", "new"],
    )
    ks_statistic = "max(abs(known_up_to / known_total - new_up_to / new_total))"
    text_counts = value_counts.filter("number IS NULL")
    text_totals = text_counts.groupBy("feature").agg(
        F.expr("sum(known) AS known_total"), F.expr("sum(new) AS new_total")
    )
    total_variation = "sum(abs(known / known_total - new / new_total)) / 2"
    return summarize_drift(
        numeric_counts,
        "numeric",
        ks_statistic,
        "known = 0 AND known_up_to IN (0, known_total)",
    ).union(
        summarize_drift(
            text_counts.join(F.broadcast(text_totals), "feature"),
            "text",
            total_variation,
            "known = 0",
        )
    )
