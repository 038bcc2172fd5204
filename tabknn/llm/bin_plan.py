"""Plans a bin packing from a histogram of item lengths, with a running time independent of the item counts.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """``count`` identical bins, whose ``content`` maps each item length to its number of items per bin."""

    content: Counter[int]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins guaranteed to be part of an optimal packing, then pack the remainder by best-fit decreasing."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"all lengths must be from 1 to {capacity}")
    fixed, remainder = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter[int]]:
    """Return the bins of up to three items that dominate all other packings of one of them, and the remaining items.

    Removing items only removes alternatives, so a dominant set is fixed as many times as its item counts allow.
    """
    remaining, fixed, n_fixed = +Counter(histogram), [], -1
    while n_fixed < len(fixed):
        n_fixed = len(fixed)
        items = _representative_items(remaining)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                content := Counter(_find_dominant_set(length, items, capacity))
            ):
                count = min(remaining[item] // n for item, n in content.items())
                fixed.append(BinGroup(content, count))
                remaining -= Counter({item: n * count for item, n in content.items()})
                items = _representative_items(remaining)
    return fixed, remaining


def _representative_items(remaining: Counter[int]) -> list[int]:
    """Return the items in ascending order, capped at four per length because the dominance checks use no more."""
    return [
        length for length in sorted(remaining) for _ in range(min(remaining[length], 4))
    ]


def _find_dominant_set(length: int, items: list[int], capacity: int) -> tuple[int, ...]:
    """Return the bin content that dominates all others with an item of this length, or ``()`` if none is proven to."""
    residual = capacity - length
    candidates = items[: bisect_right(items, residual)]
    if length <= residual:
        candidates.remove(length)
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if (
        largest == residual
        or len(candidates) == 1
        or candidates[0] + candidates[1] > residual
    ):
        return length, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= residual:
        return ()

    # At most two more items fit. Pick the pair with the largest total, breaking ties by the largest item.
    partner_counts = (
        (item, bisect_right(candidates, residual - item, hi=i))
        for i, item in enumerate(candidates)
    )
    total, larger, smaller = max(
        (item + candidates[n - 1], item, candidates[n - 1])
        for item, n in partner_counts
        if n
    )
    if largest >= total:
        return length, largest
    alternatives = candidates[bisect_right(candidates, smaller) :][:2]
    if larger == largest and (len(alternatives) < 2 or sum(alternatives) > residual):
        return length, larger, smaller
    return ()


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, longest first, into the fullest bin that has room for it. Identical bins are filled together."""

    def residual_capacity(bins: BinGroup) -> int:
        return capacity - sum(length * n for length, n in bins.content.items())

    sorted_groups: list[BinGroup] = []
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            index = bisect_left(sorted_groups, length, key=residual_capacity)
            bins = (
                sorted_groups.pop(index)
                if index < len(sorted_groups)
                else BinGroup(Counter(), n_items)
            )
            per_bin = min(residual_capacity(bins) // length, n_items)
            n_filled = min(bins.count, n_items // per_bin)
            insort(
                sorted_groups,
                BinGroup(bins.content + Counter({length: per_bin}), n_filled),
                key=residual_capacity,
            )
            if bins.content and n_filled < bins.count:
                insort(
                    sorted_groups,
                    BinGroup(bins.content, bins.count - n_filled),
                    key=residual_capacity,
                )
            n_items -= per_bin * n_filled
    return sorted_groups
