"""Tokenizes blocks of texts and encodes the words as integers."""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabknn.llm.kernels.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from tabknn.llm.kernels.records import pack, unpack

# Lower values are reserved for the hash of the empty word and for sentinels used in place of a word.
_FIRST_RANK = 8


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, split on ASCII whitespace with A-Z lowercased. Each text ends with an empty token.

    Attributes:
        words: the distinct tokens.
        codes: the index into ``words`` of every token in the block.
        offsets: the start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize an array of non-null texts."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = split.flatten().dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        split.offsets.to_numpy().astype(np.int64),
    )


def running_hashes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return cumulative sums of the hash of each (byte, position in word). Differences give word prefix hashes."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return prefix_sums


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. The empty word hashes to 0."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    return np.diff(
        running_hashes(data, concat_ranges(np.zeros_like(lengths), lengths))[offsets]
    )


class RankEncoder:
    """Encodes frequent words by frequency rank during shuffles, because hashes do not compress.

    Attributes:
        words: the words, indexed by rank.
    """

    def __init__(self, words_by_frequency: pa.Array) -> None:
        self.words = pa.concat_arrays(
            [pa.array([""] * _FIRST_RANK), words_by_frequency.cast(pa.string())]
        )
        self._hashes = np.append(
            np.arange(_FIRST_RANK), word_hashes(words_by_frequency).view(np.int64)
        )
        self._ascending, self._ranks = np.unique(self._hashes, return_index=True)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's key: its rank if it is frequent, otherwise its hash."""
        keys = word_hashes(words).view(np.int64)
        order = np.argsort(keys)
        hashes = keys[order]
        indices = np.searchsorted(self._ascending[:-1], hashes)
        keys[order] = np.where(
            self._ascending[indices] == hashes, self._ranks[indices], hashes
        )
        return keys

    def ordered(self, tokens: Tokens) -> tuple[Tokens, np.ndarray]:
        """Return the tokens with their dictionary sorted by key (ranks before hashes), and the sorted keys."""
        keys = self.of(tokens.words)
        order = np.argsort(keys.view(np.uint64))
        new_codes = np.empty(len(keys), np.int32)
        new_codes[order] = np.arange(len(keys))
        return (
            Tokens(
                tokens.words.take(order), new_codes.take(tokens.codes), tokens.offsets
            ),
            keys[order],
        )

    def is_rank(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that are ranks rather than hashes."""
        return keys.view(np.uint64) < len(self._hashes)

    def expanded(self, records: np.ndarray, n_fields: int) -> np.ndarray:
        """Decode ranks back to hashes in the first ``n_fields`` fields of the records."""
        keys = records[:n_fields]
        return np.vstack(
            [
                np.where(
                    self.is_rank(keys), self._hashes.take(keys, mode="clip"), keys
                ),
                records[n_fields:],
            ]
        )


class TokenBlock(NamedTuple):
    """Texts as ``RankEncoder.ordered`` tokens. Lookups for the first ``n_shared`` words are shared across blocks."""

    doc_ids: list[int | None]
    tokens: Tokens
    keys: np.ndarray
    n_shared: int

    @classmethod
    def of_texts(
        cls, doc_ids: pa.Array, texts: pa.Array, encoder: RankEncoder
    ) -> TokenBlock:
        """Build a block from texts, marking all its frequent words as shared."""
        tokens, keys = encoder.ordered(tokenize(texts))
        return cls(
            doc_ids.to_pylist(), tokens, keys, np.count_nonzero(encoder.is_rank(keys))
        )

    @classmethod
    def of_ranks(cls, ranks: np.ndarray, encoder: RankEncoder) -> TokenBlock:
        """Build a block with no texts, used to look up the given frequent words once for all other blocks."""
        return cls(
            [],
            Tokens(
                encoder.words.take(ranks), np.zeros(0, np.int32), np.zeros(1, np.int64)
            ),
            ranks,
            0,
        )

    def packed(self, encoder: RankEncoder) -> bytes:
        """Serialize and compress the block. Only unranked words are stored as text."""
        words, codes, offsets = self.tokens
        ranks = self.keys[encoder.is_rank(self.keys)]
        word_bytes, word_offsets = to_byte_buffer(words[len(ranks) :])
        arrays = [
            pack(values[None])
            for values in (
                np.diff(ranks, prepend=0),
                word_bytes,
                np.diff(word_offsets),
                codes,
            )
        ]
        return pickle.dumps((self.doc_ids, offsets, self.n_shared, arrays))

    @classmethod
    def unpacked(cls, data: bytes, encoder: RankEncoder) -> TokenBlock:
        """Deserialize a block produced by ``packed``."""
        doc_ids, offsets, n_shared, arrays = pickle.loads(data)
        rank_deltas, word_bytes, lengths, codes = (
            unpack(packed)[0] for packed in arrays
        )
        ranks = np.cumsum(rank_deltas)
        rare_words = to_binary_array(
            word_bytes.astype(np.uint8), lengths_to_offsets(lengths)
        ).view(pa.string())
        tokens = Tokens(
            pa.concat_arrays([encoder.words.take(ranks), rare_words]),
            codes.astype(np.int32),
            offsets,
        )
        return cls(
            doc_ids,
            tokens,
            np.append(ranks, word_hashes(rare_words).view(np.int64)),
            n_shared,
        )
