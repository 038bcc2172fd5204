"""A context-mixing language model, vectorized over a block of texts or word counts.

A text is a sequence of tokens, each followed by a space, and each byte is encoded as binary decisions under a fixed
prefix code. Four predictors look up a decision's bit counts in a hashed context. Their log odds are mixed with weights
gated by the counts of the two highest-order contexts and by whether those contexts are deterministic. An adaptive
probability map then refines the result.

The first byte of a token is predicted from the previous word, and the other bytes from the word's own prefix. A text's
cost is therefore a sum over its words and its *word starts*, each a whole word plus the first byte of the next.
Duplicate word starts and word prefixes are computed once and weighted by frequency.

Each context has its own counts, keyed by a 64-bit hash. Events are partitioned by their three preceding bytes, so a
partition holds all counts for its contexts of three or more bytes. Shorter contexts, whose number is bounded by the
alphabet size, are shared by all partitions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tabknn.llm.kernels.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    dense_rank,
    segment_sums,
    mix64,
    concat_ranges,
    chunk_slices,
)
from tabknn.llm.kernels.records import summed
from tabknn.llm.kernels.tokens import Tokens, running_hashes, word_hashes

N_PREDICTORS = 4

_SPACE = 0x20
# An event's second field packs its byte, the four preceding bytes, its position in the word and this word-start flag.
_WORD_START_FLAG = 1 << 44
# Bytes by descending frequency in lowercased European prose. The order only shortens the code, which reduces the work.
_COMMON_BYTES = b" etnaiorshdlcu\xc3mgfpwby,.vkzqjx"
_PSEUDO_COUNT = np.float32(0.25)
# A context's confidence level is the base-4 logarithm of its count.
_N_LEVELS = 8
_N_GATES = 2 * (2 * _N_LEVELS) ** 2
_MAX_LOG_ODDS = 15
_N_MAP_CELLS = 2 * 256 * (2 * _MAX_LOG_ODDS + 1)
# Prior strength of the initial weights and map, and the decay factor applied to the curvature at each update.
_PRIOR, _MEMORY = 8.0, 0.995
_LARGEST_WEIGHT_STEP = 0.25
_LARGEST_SHIFT_STEP = 0.1
_FIRST_STEP_EVENTS, _STEP_EVENTS = 256, 8192


def _build_huffman_code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a Huffman code and return each byte's decision offsets, plus each decision's tree node (root 0) and bit."""
    heap = [
        (1 / (_COMMON_BYTES.index(byte) + 2) if byte in _COMMON_BYTES else 5e-4, [byte])
        for byte in range(256)
    ]
    heapq.heapify(heap)
    paths = [[] for _ in range(256)]
    while len(heap) > 1:
        children = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, symbols) in enumerate(children):
            for byte in symbols:
                paths[byte].insert(0, (len(heap), bit))
        heapq.heappush(
            heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
        )
    nodes, bits = np.array([step for path in paths for step in path]).T
    return (
        lengths_to_offsets([len(path) for path in paths]),
        nodes.copy(),
        bits.astype(np.float32),
    )


_CODE_OFFSETS, _CODE_NODES, _CODE_BITS = _build_huffman_code()


class ByteEvents(NamedTuple):
    """Bytes to predict, with one row of context hashes per predictor and a flag for bytes that start a word."""

    contexts: np.ndarray
    byte: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, records: np.ndarray) -> ByteEvents:
        """Decode events from word-start records or ``InWordEvents`` records."""
        word_key, packed = records[:2]
        history = packed >> 8 & 0xFFFFFFFF
        position = (packed >> 40 & 15) << 48
        at_word_start = packed >= _WORD_START_FLAG
        contexts = (
            (history & 0, history & 0xFF | position),
            (history & 0xFFFF, history & 0xFFFFFF),
            (history & 0xFFFFFF, history | position),
            (word_key, word_key),
        )
        salted = (
            np.where(at_word_start, ~start_ctx, in_word_ctx) ^ n << 56
            for n, (start_ctx, in_word_ctx) in enumerate(contexts)
        )
        return cls(
            np.stack([mix64(context).view(np.int64) for context in salted]),
            packed.astype(np.uint8),
            at_word_start,
        )

    def take(self, rows: slice | np.ndarray) -> ByteEvents:
        """Return the events at the given rows."""
        return ByteEvents(
            np.stack([row[rows] for row in self.contexts]),
            self.byte[rows],
            self.opens[rows],
        )

    def is_short(self, predictor: int) -> np.ndarray:
        """Return a mask of the events whose context for this predictor is shorter than three bytes."""
        return self.opens >= predictor

    def counted(
        self, predictor: int, rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Aggregate the selected events into (context, byte, total weight) records for one predictor."""
        return summed(
            np.stack([self.contexts[predictor][rows], self.byte[rows], weights[rows]])
        )


def partition_events(records: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition id of each event record."""
    return (
        mix64(records[1] & (_WORD_START_FLAG | 0xFFFFFF00)) % np.uint64(n_partitions)
    ).astype(np.int64)


def is_word_start(records: np.ndarray) -> np.ndarray:
    """Return a mask of the word-start events. They share no contexts with in-word events."""
    return records[1] >= _WORD_START_FLAG


def extract_word_starts(
    tokens: Tokens, keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct word-start records and each token's index into them.

    Words are identified by ``keys``, which default to their hashes. A text's first token follows an empty word.
    """
    keys = word_hashes(tokens.words).view(np.int64) if keys is None else keys
    data, offsets = to_byte_buffer(tokens.words)
    lengths = np.diff(offsets)
    first_bytes = np.where(
        lengths > 0, np.append(data, np.uint8(0))[offsets[:-1]], _SPACE
    )
    suffixes = _WORD_START_FLAG | _pack_preceding_bytes(data, offsets[1:], lengths) << 8
    inverse, distinct = dense_rank(
        np.roll(tokens.codes, 1).astype(np.int64) << 8 | first_bytes.take(tokens.codes)
    )
    prev_codes = distinct >> 8
    return (
        np.stack([keys.take(prev_codes), suffixes.take(prev_codes) | distinct & 0xFF]),
        inverse,
    )


class InWordEvents:
    """The distinct in-word events of an array of words, exposed as ``records``."""

    def __init__(self, words: pa.Array) -> None:
        data, self._offsets = to_byte_buffer(words)
        lengths = np.diff(self._offsets)
        position = concat_ranges(np.zeros_like(lengths), lengths)
        cumulative_hashes = running_hashes(data, position)
        prefix_hashes = cumulative_hashes[1:] - np.repeat(
            cumulative_hashes[self._offsets[:-1]], lengths
        )
        next_bytes = np.roll(data, -1)
        next_bytes[self._offsets[1:][lengths > 0] - 1] = _SPACE
        self._inner, distinct = pd.factorize(prefix_hashes ^ next_bytes)
        byte_idx = np.empty(len(distinct), np.int64)
        byte_idx[self._inner] = np.arange(len(data))

        history = _pack_preceding_bytes(data, byte_idx + 1, position[byte_idx] + 1)
        capped_position = np.minimum(position[byte_idx], 15)
        self.records = np.stack(
            [
                prefix_hashes[byte_idx].view(np.int64),
                capped_position << 40 | history << 8 | next_bytes[byte_idx],
            ]
        )

    def spread(self, word_counts: np.ndarray) -> np.ndarray:
        """Convert per-word counts to per-event counts."""
        return np.bincount(
            self._inner, np.repeat(word_counts, np.diff(self._offsets))
        ).astype(np.int64)

    def collect(self, event_costs: np.ndarray) -> np.ndarray:
        """Sum per-event costs into per-word costs."""
        return segment_sums(event_costs[self._inner], self._offsets)


def _pack_preceding_bytes(
    data: np.ndarray, ends: np.ndarray, n_available: np.ndarray
) -> np.ndarray:
    """Pack up to four bytes before each end offset into an integer, with the most recent byte least significant."""
    windows = np.ndarray(
        len(data) + 1, ">u4", np.concatenate([np.zeros(4, np.uint8), data]), strides=1
    )
    return windows[ends].astype(np.int64) & ((1 << 8 * np.minimum(n_available, 4)) - 1)


class BitCounts:
    """Zero and one counts for each decision in each context, built from distinct (context, byte, count) records.

    Attributes:
        paths: each record's decision counts, stored contiguously so that one lookup serves all decisions of its byte.
    """

    def __init__(self, counted: np.ndarray) -> None:
        contexts, byte, weights = counted
        n_decisions, nodes, bits = _encode_decisions(byte)
        key_idx, keys = pd.factorize(np.repeat(contexts, n_decisions) + nodes)
        counts = np.bincount(
            2 * key_idx + (bits > 0), np.repeat(weights, n_decisions), 2 * len(keys) + 2
        )
        # The complex view fetches both counts of a decision in one memory access. The last entry is for unseen keys.
        self._keys = pd.Index(keys)
        self._pairs = counts.astype(np.float32).view(np.complex64)
        self.paths = self._pairs.take(key_idx)
        self._records = pd.Index(contexts + byte)
        self._path_starts = np.append(lengths_to_offsets(n_decisions)[:-1], -1)

    def path_starts(self, keys: np.ndarray) -> np.ndarray:
        """Return the offset in ``paths`` for each ``context + byte`` key, or -1 if that pair was never seen."""
        return self._path_starts[self._records.get_indexer(keys)] if len(keys) else keys

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each ``context + node`` key, as the real and imaginary parts."""
        return self._pairs[self._keys.get_indexer(keys)]


def short_context_counts(records: np.ndarray) -> np.ndarray:
    """Aggregate event counts into short-context records for the ``BitCounts`` shared by all partitions."""
    events = ByteEvents.of(records)
    return np.hstack(
        [events.counted(n, events.is_short(n), records[2]) for n in range(N_PREDICTORS)]
    )


class PartitionCounts:
    """All counts needed to predict one partition's events: the shared counts plus the partition-local ones."""

    def __init__(self, shared: BitCounts, records: np.ndarray) -> None:
        events = ByteEvents.of(records)
        self._shared = shared
        self._own = [
            BitCounts(events.counted(n, ~events.is_short(n), records[2]))
            for n in range(N_PREDICTORS)
        ]
        paths = [counts.paths for counts in (shared, *self._own)]
        # A byte with no path first reads an arbitrary index, so the array must be non-empty even without any counts.
        self._paths = np.concatenate([*paths, np.zeros(1, np.complex64)])
        self._own_starts = np.cumsum([len(path_counts) for path_counts in paths])

    def seen(
        self, events: ByteEvents, n_decisions: np.ndarray, nodes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each predictor's bit counts for the first ``n_decisions`` decisions of each event, at ``nodes``."""
        event_offsets = lengths_to_offsets(n_decisions)[:-1]
        event_idx = np.repeat(np.arange(len(n_decisions)), n_decisions)
        depths = np.arange(len(nodes)) - event_offsets.take(event_idx)
        for n, (local, contexts) in enumerate(zip(self._own, events.contexts)):
            keys = contexts + events.byte
            is_short = events.is_short(n)
            starts = np.empty_like(contexts)
            starts[is_short], starts[~is_short] = self._shared.path_starts(
                keys[is_short]
            ), local.path_starts(keys[~is_short])
            bit_counts = self._paths.take(
                (starts + ~is_short * self._own_starts[n]).take(event_idx) + depths,
                mode="clip",
            )
            for table, is_unseen in (
                (self._shared, (starts < 0) & is_short),
                (local, (starts < 0) & ~is_short),
            ):
                if is_unseen.any():
                    decision_idx = concat_ranges(
                        event_offsets[is_unseen], n_decisions[is_unseen]
                    )
                    bit_counts[decision_idx] = table.get(
                        contexts[event_idx[decision_idx]] + nodes[decision_idx]
                    )
            yield bit_counts


def _encode_decisions(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_decisions = np.diff(_CODE_OFFSETS)[byte]
    decision_idx = concat_ranges(_CODE_OFFSETS[byte], n_decisions)
    return n_decisions, _CODE_NODES[decision_idx], _CODE_BITS[decision_idx]


class _Prediction(NamedTuple):
    n_decisions: np.ndarray
    bits: np.ndarray
    inputs: list[np.ndarray]
    gate: np.ndarray
    mixed: np.ndarray
    cell: np.ndarray
    refined: np.ndarray


@dataclass
class Mixer:
    """Gated mixing weights and an adaptive probability map, with their curvatures, trained by online Newton steps."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full((_N_GATES, N_PREDICTORS), 1 / N_PREDICTORS)
    )
    curvature: np.ndarray = field(
        default_factory=lambda: np.zeros((_N_GATES, N_PREDICTORS, N_PREDICTORS))
    )
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(_N_MAP_CELLS))
    shift_curvature: np.ndarray = field(default_factory=lambda: np.zeros(_N_MAP_CELLS))

    def learn(
        self, counts: PartitionCounts, events: ByteEvents, weights: np.ndarray
    ) -> None:
        """Train on weighted events in shuffled minibatches, using leave-one-out predictions."""
        # Split frequent events into several samples, as their full weight in one step would destabilize the mixer.
        n_splits = np.ceil(np.sqrt(weights) / 2).astype(np.int64)
        event_idx = np.repeat(np.arange(len(weights)), n_splits)
        weights = weights / n_splits
        for minibatch in _growing_minibatches(len(event_idx)):
            rows = event_idx[minibatch]
            pred = self._predict(counts, events.take(rows), leave_out=True)
            decision_weights = np.repeat(weights[rows], pred.n_decisions)
            error, hessian = _log_likelihood_derivatives(
                pred.mixed, pred.bits, decision_weights
            )
            self.curvature *= _MEMORY
            for i, row in enumerate(pred.inputs):
                for j in range(i + 1):
                    self.curvature[:, i, j] += np.bincount(
                        pred.gate, hessian * (row * pred.inputs[j]), _N_GATES
                    )
                    self.curvature[:, j, i] = self.curvature[:, i, j]
            gradient = np.stack(
                [np.bincount(pred.gate, error * row, _N_GATES) for row in pred.inputs],
                axis=1,
            )
            step = _solve_newton_step(self.curvature, gradient)
            self.weights += step / np.maximum(
                1, np.abs(step).max(axis=1, keepdims=True) / _LARGEST_WEIGHT_STEP
            )

            error, hessian = _log_likelihood_derivatives(
                pred.refined, pred.bits, decision_weights
            )
            self.shift_curvature = _MEMORY * self.shift_curvature + np.bincount(
                pred.cell, hessian, _N_MAP_CELLS
            )
            step = np.bincount(pred.cell, error, _N_MAP_CELLS) / (
                self.shift_curvature + _PRIOR
            )
            self.shifts += step.clip(-_LARGEST_SHIFT_STEP, _LARGEST_SHIFT_STEP)

    def costs(self, counts: PartitionCounts, events: ByteEvents) -> np.ndarray:
        """Return the cost of each event in bits."""
        costs = np.empty(len(events.byte))
        for rows in chunk_slices(len(costs), _STEP_EVENTS):
            pred = self._predict(counts, events.take(rows))
            log_loss = np.log(1 + np.exp(pred.refined * (1 - 2 * pred.bits)))
            costs[rows] = segment_sums(
                log_loss, lengths_to_offsets(pred.n_decisions)
            ) / np.log(2)
        return costs

    def evidence(self) -> np.ndarray:
        """Return the learned state as a vector of statistics that can be summed across mixers."""
        weight_stats = np.einsum(
            "gij,gj->gi", self.curvature, self.weights - 1 / N_PREDICTORS
        )
        shift_stats = self.shifts * self.shift_curvature
        return np.concatenate(
            [weight_stats, self.curvature, shift_stats, self.shift_curvature], axis=None
        )

    @classmethod
    def from_evidence(cls, evidence: np.ndarray) -> Mixer:
        """Build the precision-weighted average of several mixers from the sum of their ``evidence`` vectors."""
        sizes = [_N_GATES * N_PREDICTORS, _N_GATES * N_PREDICTORS**2, _N_MAP_CELLS]
        weight_stats, curvature, shift_stats, shift_curvature = np.split(
            evidence, np.cumsum(sizes)
        )
        curvature = curvature.reshape(_N_GATES, N_PREDICTORS, N_PREDICTORS)
        weights = 1 / N_PREDICTORS + _solve_newton_step(
            curvature, weight_stats.reshape(_N_GATES, N_PREDICTORS)
        )
        return cls(
            weights,
            curvature,
            shift_stats / (shift_curvature + _PRIOR),
            shift_curvature,
        )

    def _predict(
        self, counts: PartitionCounts, events: ByteEvents, leave_out: bool = False
    ) -> _Prediction:
        n_decisions, nodes, bits = _encode_decisions(events.byte)
        at_word_start = np.repeat(events.opens.astype(np.int64), n_decisions)
        inputs, gate = [], at_word_start
        for n, bit_counts in enumerate(counts.seen(events, n_decisions, nodes)):
            zeros = bit_counts.real + _PSEUDO_COUNT
            ones = bit_counts.imag + _PSEUDO_COUNT
            if leave_out:
                zeros, ones = zeros - (1 - bits), ones - bits
            inputs.append(np.log(ones / zeros))
            if n >= N_PREDICTORS - 2:
                exponent = ((zeros + ones + 3).view(np.int32) >> 23) - 127
                gate = gate * _N_LEVELS + np.minimum(exponent >> 1, _N_LEVELS - 1)
                gate = 2 * gate + (np.minimum(zeros, ones) < 1)
        mixed = sum(
            weights.take(gate) * row
            for weights, row in zip(self.weights.T.astype(np.float32), inputs)
        )
        mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        cell = (
            (mixed + (_MAX_LOG_ODDS + 0.5)).astype(np.int64) << 9
            | at_word_start << 8
            | nodes
        )
        refined = mixed + self.shifts.astype(np.float32).take(cell)
        return _Prediction(n_decisions, bits, inputs, gate, mixed, cell, refined)


def _growing_minibatches(n_events: int) -> Iterator[np.ndarray]:
    order = np.random.default_rng(0).permutation(n_events)
    start = 0
    while start < n_events:
        size = min(_FIRST_STEP_EVENTS + start // 8, _STEP_EVENTS)
        yield order[start : start + size]
        start += size


def _log_likelihood_derivatives(
    log_odds: np.ndarray, bits: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first derivative and the negated second derivative of the weighted log likelihood."""
    prob = 1 / (1 + np.exp(-log_odds))
    return weights * (bits - prob), weights * (prob * (1 - prob))


def _solve_newton_step(curvature: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    # Scale the ridge term with the curvature so that collinear predictors stay solvable at any corpus size.
    ridge = _PRIOR + 1e-5 * np.trace(curvature, axis1=1, axis2=2)
    return np.linalg.solve(
        curvature + ridge[:, None, None] * np.eye(N_PREDICTORS), gradient[..., None]
    )[..., 0]
