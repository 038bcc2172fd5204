"""Writing style features that are independent of a text's topic and largely insensitive to its length and language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabknn.llm.kernels.arrays import to_byte_buffer, run_starts, segment_sums, mix64
from tabknn.llm.kernels.tokens import tokenize

# Byte classes whose ratios are used as features. The last class is the UTF-8 continuation bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
    bytes([*range(9), *range(14, 32), 127]),
    bytes(range(0x80, 0xC0)),
)
_SHORT_WORD, _LONG_WORD = 3, 20
# Lookback window sizes: a word counts as a repeat if it also occurs within this many preceding words.
_REPEAT_DISTANCES = (1, 2, 32)

N_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_DISTANCES) + 5


def style_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ratio features and a word count for each full text. A text without words gets all zeros.

    The features are the ratios of each byte class, of short, long and non-alphabetic words, of nearby repeated words,
    of repeated word trigrams, and of repeats of the most frequent word.
    """
    data, bounds = to_byte_buffer(texts)
    class_map = np.array(
        [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
        float,
    )
    byte_counts = (
        np.array(
            [
                np.bincount(data[start:end], minlength=256)
                for start, end in pairwise(bounds)
            ]
        )
        @ class_map
    )

    vocab, codes, offsets = tokenize(texts)
    n_words = np.diff(offsets) - 1
    lengths = pc.utf8_length(vocab).to_numpy()
    has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(zero_copy_only=False)
    masks = [
        (mask & (lengths > 0))[codes]
        for mask in (lengths <= _SHORT_WORD, lengths >= _LONG_WORD, ~has_letter)
    ]

    # Sorting by (text, word, position) makes equal words of a text adjacent and preserves each text's offsets.
    text_idx = np.repeat(np.arange(len(texts)), n_words + 1)
    positions = np.arange(len(codes))
    position_bits = (len(codes) + max(_REPEAT_DISTANCES)).bit_length()
    sorted_keys = np.sort((text_idx * len(vocab) + codes) << position_bits | positions)
    distance = np.diff(sorted_keys, prepend=-1 << position_bits)
    masks += [distance <= max_distance for max_distance in _REPEAT_DISTANCES]
    runs = run_starts(sorted_keys >> position_bits)
    max_repeats = (
        np.maximum.reduceat(
            np.diff(runs, append=len(codes)), np.searchsorted(runs, offsets[:-1])
        )
        - 1
    )

    trigrams = mix64(
        codes.astype(np.int64) << 42
        ^ np.roll(codes, 1).astype(np.int64) << 21
        ^ np.roll(codes, 2)
    )
    trigrams = np.where(
        positions - offsets[text_idx] < 2,
        positions,
        (trigrams >> np.uint64(16)).astype(np.int64),
    )
    masks.append(np.diff(np.sort(text_idx << 48 | trigrams), prepend=-1) == 0)

    word_counts = np.column_stack(
        [*(segment_sums(mask, offsets) for mask in masks), max_repeats]
    )
    ratios = np.hstack(
        [
            byte_counts / np.diff(bounds).clip(1)[:, None],
            word_counts / n_words.clip(1)[:, None],
        ]
    )
    return ratios * (n_words > 0)[:, None], n_words
