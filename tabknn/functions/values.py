"""SQL expressions for missing values, rounding, bucketing, hashing and short ids."""

from __future__ import annotations

from collections.abc import Mapping

from tabknn.functions.sqltext import literal


def is_finite(value: str) -> str:
    """Return true for a finite number and false for null, NaN or infinity."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def floor_div(value: str, divisor: int) -> str:
    """Apply integer floor division, which is exact for every 64-bit integer."""
    return (
        f"({value})"
        if divisor == 1
        else f"(({value}) div {divisor} - if(({value}) % {divisor} < 0, 1, 0))"
    )


def round_half_even(value: str, places: int) -> str:
    """Scale by a power of ten, round half to even and scale back, all in double precision.

    Unlike ``bround``, this rounds the binary value, so 1.015 gives 1.01.
    """
    scale = literal(10.0**places)
    return f"(rint(({value}) * {scale}) / {scale})"


def rounded_mean(total: str, count: str) -> str:
    """Return the mean rounded to cents, or null if the count is 0. The total is scaled before the division."""
    return f"(rint(try_divide(({total}) * 100D, {count})) / 100D)"


def abs_diff_cents(left: str, right: str) -> str:
    """Return the absolute difference of two amounts in whole cents, so that sums are exact in any order."""
    return f"abs(rint(({left}) * 100D) - rint(({right}) * 100D))"


def bucketize(
    value: str, lower_bounds: Mapping[str, float], sql_type: str = "double"
) -> str:
    """Return the label of the bucket with the highest lower bound at or below the value, or null if there is none.

    Bounds are cast to ``sql_type`` first, so that a float 0.01 falls in a bucket that starts at 0.01.
    """
    bounds_desc = sorted(lower_bounds.items(), key=lambda item: item[1], reverse=True)
    cases = " ".join(
        f"WHEN {value} >= cast({literal(bound)} AS {sql_type}) THEN {literal(label)}"
        for label, bound in bounds_desc
    )
    return f"CASE WHEN isnan({value}) THEN NULL {cases} END"


def hash_fraction(*values: str) -> str:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return f"(pmod(xxhash64({', '.join(values)}), {2**52}) / {2**52})"


def short_id(value: str) -> str:
    """Return the part of an id before its first hyphen."""
    return f"substring_index({value}, '-', 1)"
