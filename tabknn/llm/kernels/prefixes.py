"""Prefix-filter signatures from token combinations: any two similar sets are guaranteed to share a signature.

The scheme follows Wang et al., "Local similarity search for unstructured text" (2016). Tokens (here, shingles) are
sorted by ascending document frequency and split into classes: a rare token is a signature by itself, frequent tokens
are combined in pairs, and very frequent tokens in triples. Combinations are formed within hash groups, whose number
grows with the set size, so the signature count grows only linearly. If a set has n tokens in a group of class k, any
set that shares no signature with it is missing at least n - k + 1 of them. The prefix is extended until this coverage
exceeds the number of tokens that a similar set can be missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabknn.llm.kernels.arrays import lengths_to_offsets, run_starts, concat_ranges
from tabknn.llm.kernels.shingles import ShingleCounts, Shingles, counting_key

POSTING_SCHEMA = "doc_id bigint, shingles array<bigint>, signatures array<bigint>, reaches array<int>"

# Document frequency limits: tokens above the first are combined in pairs, and tokens above the second in triples.
CLASS_LIMITS = (16, 4096)
# A set of at least 2 ** level tokens has 2 ** (level - this) groups per class. Smaller sets use single tokens only.
_FIRST_GROUPED_LEVEL = 3


def min_required_overlap(
    sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the minimum number of tokens that a set of each size shares with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def flag_candidates(shingle_counts: ShingleCounts, threshold: Fraction) -> pa.Table:
    """Return the block header with ``may_link``: whether a text's prefix has a token that occurs in another text."""
    sizes = shingle_counts.header["n_shingles"].to_numpy()
    may_link = (sizes > 0) & (
        sizes - shingle_counts.n_own >= min_required_overlap(sizes, threshold)
    )
    return shingle_counts.header.drop_columns("n_alone").append_column(
        "may_link", pa.array(may_link)
    )


def to_shingle_sets(shingles: Shingles) -> pa.ListArray:
    """Return the sorted, deduplicated shingle hashes of each text."""
    sorted_hashes = (
        np.sort(shingles.hashes[start:end].view(np.int64))
        for start, end in pairwise(shingles.offsets)
    )
    sets = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(hashes) for hashes in sets]), np.concatenate(sets)
    )


def build_postings(
    shingle_counts: ShingleCounts, threshold: Fraction, class_limits: tuple[int, int]
) -> pa.Table:
    """Build ``POSTING_SCHEMA`` rows for a block whose header has ``doc_id`` and the shingle sets in ``shingles``."""
    sets = shingle_counts.header["shingles"].combine_chunks()
    tokens = sets.flatten().to_numpy().view(np.uint64)
    doc_freqs = shingle_counts.counts[
        np.unique(counting_key(tokens), return_inverse=True)[1]
    ]
    per_doc = [
        np.concatenate(
            list(
                signatures(
                    tokens[start:end], doc_freqs[start:end], threshold, class_limits
                )
            ),
            axis=1,
        )
        for start, end in pairwise(sets.offsets.to_pylist())
    ]
    offsets, (hashes, bounds) = lengths_to_offsets(
        [doc.shape[1] for doc in per_doc]
    ), np.concatenate(per_doc, axis=1)
    return pa.table(
        {
            "doc_id": shingle_counts.header["doc_id"],
            "shingles": sets,
            "signatures": pa.ListArray.from_arrays(offsets, hashes),
            "reaches": pa.ListArray.from_arrays(offsets, bounds.astype(np.int32)),
        }
    )


def signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, int] = CLASS_LIMITS,
) -> Iterator[np.ndarray]:
    """Yield one set's signatures in chunks, with hashes in row 0 and overlap bounds (``reaches``) in row 1.

    Each bound is the maximum overlap with any set for which that signature is the first shared one. Two sets are
    matched at the size level of the smaller, so a set emits signatures at every level that a smaller match could have.
    """
    order = np.lexsort((tokens, doc_freqs))
    tokens, doc_freqs, size = tokens[order], doc_freqs[order], len(tokens)
    min_overlap = min_required_overlap(size, threshold)
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        n_groups = 1 << max(level - _FIRST_GROUPED_LEVEL, 0)
        classes = 1 + np.searchsorted(class_limits, doc_freqs) * (
            level >= _FIRST_GROUPED_LEVEL
        )
        groups = classes * n_groups + (tokens & np.uint64(n_groups - 1)).astype(
            np.int64
        )
        group_order = np.argsort(groups, kind="stable")
        positions = np.argsort(group_order)
        rank_in_group = positions - np.searchsorted(groups[group_order], groups)
        adds_coverage = rank_in_group >= classes - 1
        max_overlap = size - (np.cumsum(adds_coverage) - adds_coverage)
        for k in (1, 2, 3):
            last_idx = np.flatnonzero(
                adds_coverage
                & (classes == k)
                & (max_overlap >= min_overlap)
                & (doc_freqs > 1)
            )
            hashes, member_idx = tokens[last_idx], last_idx
            for _ in range(k - 1):
                n_choices = rank_in_group[member_idx]
                member_idx = group_order[
                    concat_ranges(positions[member_idx] - n_choices, n_choices)
                ]
                last_idx = np.repeat(last_idx, n_choices)
                hashes = np.repeat(hashes, n_choices) + tokens[member_idx]
            # Single tokens sort first and have the same coverage at every level, so the lowest level emits them all.
            if k > 1 or level == min_overlap.bit_length() - 1:
                yield np.stack(
                    [
                        (hashes + np.uint64(level * (k > 1))).view(np.int64),
                        max_overlap[last_idx],
                    ]
                )
