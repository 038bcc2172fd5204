"""Distance metrics between two rows whose features are given as equal-length lists of SQL expressions.

Terms are summed in list order and never rounded, because ties between neighbors depend on bit-exact results.
Subtracting two floats uses 32-bit precision; cast them to double first for 64-bit differences.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tabknn.functions.sqltext import literal


def _total(terms: Iterable[str]) -> str:
    return "(" + (" + ".join(terms) or "0D") + ")"


def length(values: Sequence[str]) -> str:
    """Return the Euclidean (L2) norm of a vector."""
    return f"sqrt{dot(values, values)}"


def dot(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the dot product."""
    return _total(
        f"double({a}) * double({b})" for a, b in zip(left, right, strict=True)
    )


def euclidean(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the Euclidean (L2) distance."""
    return length([f"{a} - {b}" for a, b in zip(left, right, strict=True)])


def manhattan(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the Manhattan (L1) distance."""
    return _total(f"abs(double({a} - {b}))" for a, b in zip(left, right, strict=True))


def cosine(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the cosine distance (1 - cosine similarity), or null if either vector has zero norm."""
    return f"(1D - try_divide({dot(left, right)}, {length(left)} * {length(right)}))"


def hamming_distance(
    left: Sequence[str], right: Sequence[str], weights: Sequence[float] | None = None
) -> str:
    """Return the number of mismatched values, or the sum of their weights, using null-safe equality."""
    weights = [1.0] * len(left) if weights is None else weights
    return _total(
        f"if({a} <=> {b}, 0D, {literal(w)})"
        for a, b, w in zip(left, right, weights, strict=True)
    )


def mismatch_ratio(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the fraction of mismatched values, from 0 to 1."""
    return f"({hamming_distance(left, right)} / {len(left)})"
