"""Column expressions for texts and ids, shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabknn.functions.sqltext import quote

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quote(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column(name), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array from a single string literal. ``lit`` would make one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def range_bucket(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are less than an integer value, using binary search. Null maps to 0."""
    if not bounds:
        return F.lit(0)
    bounds_array = array_literal(bounds, "bigint")
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def search_step(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, n_below + step - 1) < value, n_below + step
        ).otherwise(n_below)

    return F.aggregate(steps, F.lit(0), search_step)


def uniform(*seeds: Column) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def is_held_out(row_id: Column, folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of ``folds``, which is not trained on. False for a null id."""
    return (F.crc32(row_id.cast("string")) % folds).eqNullSafe(1)
