"""Probes a block of build-side sets by signature, verifying only as many pairs as needed to merge their groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tabknn.llm.kernels.arrays import (
    lengths_to_offsets,
    run_starts,
    segment_sums,
    concat_ranges,
)

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_INITIAL_CANDIDATES = 4


class SignatureIndex:
    """An inverted index from signatures to a block's build-side sets, which also tracks the groups merged so far."""

    def __init__(self, rows: pa.RecordBatch, threshold: Fraction) -> None:
        self._threshold = threshold
        self._ids = rows["doc_id"].to_numpy()
        self._groups = rows["group"].to_numpy().copy()
        self._merged_into = {}
        self._tokens = rows["shingles"].flatten().to_numpy()
        self._sizes = rows["shingles"].value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._sizes)
        signatures = rows["signatures"].flatten().to_numpy()
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._reaches = rows["reaches"].flatten().to_numpy()[order]
        self._holders = np.repeat(
            np.arange(len(rows), dtype=np.int32), rows["signatures"].value_lengths()
        )[order]

    def links(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Return one link from each probe row to every other group that contains a similar indexed set."""
        edges = []
        for doc_id, group, *lists in zip(
            *probes.select(["doc_id", "group", "shingles", "signatures", "reaches"])
        ):
            tokens, signatures, overlap_bounds = (
                values.values.to_numpy() for values in lists
            )
            candidates = self._candidates(len(tokens), signatures, overlap_bounds)
            edges += (
                {"a": doc_id, "b": match_id}
                for match_id in self._partners(group.as_py(), tokens, candidates)
            )
        return pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)

    def _candidates(
        self, size: int, signatures: np.ndarray, overlap_bounds: np.ndarray
    ) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._signatures, signatures, side)
            for side in ("left", "right")
        )
        hits = concat_ranges(starts, ends - starts)
        row_idx = self._holders[hits]
        bounds = np.minimum(
            self._reaches[hits], np.repeat(overlap_bounds, ends - starts)
        )
        return np.flatnonzero(
            np.bincount(row_idx[self._suffices(bounds, size + self._sizes[row_idx])])
        )

    def _partners(
        self, group: int, tokens: np.ndarray, candidates: np.ndarray
    ) -> Iterator[int]:
        """Yield matching document IDs. Candidates are verified in growing batches, as one match prunes its group."""
        while group in self._merged_into:
            group = self._merged_into[group]
        batch_size = _INITIAL_CANDIDATES
        while len(candidates := candidates[self._groups[candidates] != group]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            candidate_tokens = self._tokens[
                concat_ranges(self._starts[batch], self._sizes[batch])
            ]
            is_shared = (
                tokens.take(np.searchsorted(tokens, candidate_tokens), mode="clip")
                == candidate_tokens
            )
            overlaps = segment_sums(is_shared, lengths_to_offsets(self._sizes[batch]))
            for match_idx in batch[
                self._suffices(overlaps, len(tokens) + self._sizes[batch])
            ]:
                if (match_group := self._groups[match_idx]) != group:
                    self._groups[self._groups == max(group, match_group)] = min(
                        group, match_group
                    )
                    self._merged_into[max(group, match_group)] = group = min(
                        group, match_group
                    )
                    yield self._ids[match_idx]

    def _suffices(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (numerator + denominator) * overlaps.astype(
            np.int64
        ) >= numerator * total_sizes


def link_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the links between postings sorted by ``seat``: ``2 * block`` for build rows, plus one for probe rows.

    Only one block's build side is held in memory. The probe side is streamed, so it can be any size.
    """
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise([*run_starts(batch["seat"].to_numpy()), len(batch)])
    )
    for sort_key, chunks in groupby(runs, key=lambda run: run["seat"][0].as_py()):
        if sort_key % 2 == 0:
            build_rows = pa.concat_batches(list(chunks))
        else:
            yield from map(SignatureIndex(build_rows, threshold).links, chunks)
