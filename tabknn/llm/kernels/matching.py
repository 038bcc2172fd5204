"""The language model's match model, which predicts whole words where the bit predictors see only a few bytes.

Two models are tried before a token falls back to byte-level prediction: a bigram model of the words that repeatedly
followed the previous word in training, and then a cache model of the words seen so far in the text. The cache adapts as
the text is read. A token's probability is the sum over all three components, so the distribution stays normalized.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabknn.llm.kernels.arrays import dense_rank, mix64, concat_ranges
from tabknn.llm.kernels.records import hash_keys, summed
from tabknn.llm.kernels.tokens import Tokens, word_hashes

# Number of tokens after which the cache model has the same weight as the bit predictors.
_TEXT_PRIOR = 1000
# Sentinels in place of the second word's hash: they mark a word's unigram count and the portion its bigrams account for.
_TOTAL, _RECALLED = 1, 2
_NEAR_RANK_BITS = 12


class Bigrams:
    """A block's distinct bigrams, as records of both words' ``keys``, which default to their hashes.

    A text's first token follows an empty word.
    """

    def __init__(self, tokens: Tokens, keys: np.ndarray | None = None) -> None:
        self._tokens = tokens
        self._hashes = (
            word_hashes(tokens.words).view(np.int64) if keys is None else keys
        )
        shift = len(tokens.words).bit_length()
        self._numbers, pairs = dense_rank(
            np.roll(tokens.codes, 1).astype(np.int64) << shift | tokens.codes
        )
        self._pairs = self._hashes.take(
            np.stack([pairs >> shift, pairs & (1 << shift) - 1])
        )

    def counted(self) -> np.ndarray:
        """Return the bigrams with their counts in this block."""
        return np.vstack([self._pairs, np.bincount(self._numbers)])

    def asked(self, n_known: int = 0) -> np.ndarray:
        """Return the keys to look up in the training counts: the bigrams, then two per word after ``n_known``."""
        word_keys = self._hashes[n_known:]
        return np.hstack(
            [
                self._pairs,
                _keys_with_marker(word_keys, _TOTAL),
                _keys_with_marker(word_keys, _RECALLED),
            ]
        )

    def costs(self, counts: np.ndarray, byte_level_costs: np.ndarray) -> np.ndarray:
        """Return each token's cost in bits, given the counts for the ``asked`` keys and its byte-level cost in bits.

        Bigram counts are discounted by one, so a training text gains no probability from bigrams unique to it.
        """
        tokens = self._tokens
        n_pairs = self._pairs.shape[1]
        unigram_counts, bigram_totals = counts[n_pairs:].reshape(2, -1)
        prev_codes = np.roll(tokens.codes, 1).astype(np.int64)
        bigram_probs = (counts - 1).clip(0).take(self._numbers) / (
            unigram_counts + 1
        ).take(prev_codes)
        backoff_weights = (1 - bigram_totals / (unigram_counts + 1)).take(
            prev_codes
        ) / (_positions_in_runs(np.diff(tokens.offsets)) + _TEXT_PRIOR)
        with np.errstate(divide="ignore"):
            match_log_probs = np.log2(
                bigram_probs + backoff_weights * _count_prior_occurrences(tokens)
            )
        return -np.logaddexp2(
            match_log_probs, np.log2(backoff_weights * _TEXT_PRIOR) - byte_level_costs
        )


class BigramCounts:
    """A lookup table of the bigram counts in one partition."""

    def __init__(self, records: np.ndarray) -> None:
        self._keys = pd.Index(hash_keys(records))
        self._counts = np.append(records[2], 0)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is missing."""
        return self._counts[self._keys.get_indexer(hash_keys(keys))]


def partition_bigrams(records: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each bigram's partition id. Hashing both words spreads a frequent word across all partitions.

    A word's successors of similar rank stay in the same partition, as they compress better that way.
    """
    hashes = mix64(records[0] + (records[1] >> _NEAR_RANK_BITS << 32)) >> np.uint64(32)
    return hashes.view(np.int64) * n_partitions >> 32


def unigram_records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return word counts in the same record format as the bigram counts."""
    return np.vstack([_keys_with_marker(keys, _TOTAL), counts])


def prune_singleton_bigrams(records: np.ndarray) -> np.ndarray:
    """Drop singleton bigrams from a partition's final counts and append each word's total discounted bigram count."""
    retained = records.compress((records[2] > 1) | (records[1] == _TOTAL), axis=1)
    word_keys, _, counts = retained[:, retained[1] != _TOTAL]
    return np.hstack(
        [
            retained,
            summed(np.vstack([_keys_with_marker(word_keys, _RECALLED), counts - 1])),
        ]
    )


def _keys_with_marker(word_keys: np.ndarray, marker: int) -> np.ndarray:
    return np.stack([word_keys, np.full_like(word_keys, marker)])


def _count_prior_occurrences(tokens: Tokens) -> np.ndarray:
    """Count each token's earlier occurrences in the same text."""
    lengths = np.diff(tokens.offsets)
    positions = np.arange(len(tokens.codes), dtype=np.int32)
    sort_keys = tokens.codes.astype(np.int64) << 32 | positions
    sort_keys.sort()
    order = sort_keys & 0xFFFFFFFF
    sorted_codes = (sort_keys >> 32).astype(np.int32)
    text_idx = np.repeat(
        np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))), lengths
    ).take(order)
    is_first = (sorted_codes != np.roll(sorted_codes, 1)) | (
        text_idx != np.roll(text_idx, 1)
    )
    prior_counts = np.empty_like(positions)
    prior_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return prior_counts


def _positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros_like(lengths), lengths)
