"""Encodes texts with a pretrained tokenizer and splits the token ids into pieces."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tabknn.llm.kernels.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A separator and a word from the Latin, Greek and Cyrillic blocks, on which all Unicode versions in use agree.
_SIMPLE_WORD_PATTERN = r"^[ \n][!-~\x{a1}-\x{52f}]+$"
_MAX_SIMPLE_WORD_BYTES = 100
_WORDS_PER_CALL = 4096
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class TokenEncoder:
    """Produces the same ids as ``tokenizers`` without adding special tokens, several times faster where possible.

    In byte-level BPE, no token spans a word and the whitespace after it. The fast path splits texts at those
    boundaries and encodes each distinct chunk of a block once, using ``tiktoken`` with the same merges for simple words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._merger is None:
            ids, lengths = self._encode_each(texts)
            return ids, lengths_to_offsets(lengths)
        chunks, text_offsets = _split_at_whitespace(texts)
        distinct = chunks.dictionary.cast(pa.string())
        codes = chunks.indices.to_numpy()
        is_short = pc.less(pc.binary_length(distinct), _MAX_SIMPLE_WORD_BYTES)
        simple_mask = pc.and_(
            is_short, pc.match_substring_regex(distinct, _SIMPLE_WORD_PATTERN)
        )
        for token in self._added:
            simple_mask = pc.and_not(simple_mask, pc.match_substring(distinct, token))
        encoded = self._encode_joined(distinct.filter(simple_mask)), self._encode_each(
            distinct.filter(pc.invert(simple_mask))
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        is_simple = simple_mask.to_numpy(zero_copy_only=False)
        chunk_idx = (
            np.where(
                is_simple, is_simple.cumsum(), is_simple.sum() + (~is_simple).cumsum()
            )[codes]
            - 1
        )
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[chunk_idx], lengths[chunk_idx]
                )
            ],
            lengths_to_offsets(lengths[chunk_idx])[text_offsets],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(words)
        byte_ranges = pairwise([*offsets[::_WORDS_PER_CALL], offsets[-1]])
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(data[start:end].tobytes().decode())
                for start, end in byte_ranges
            ]
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and then merges bytes in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options.append(pre_tokenizer["add_prefix_space"])
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            any(map(str.isspace, token["content"])),
        ]
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    return (
        pre_tokenizer["use_regex"]
        and not any(unsupported_options)
        and all(a < b for a, b in pairwise(merge_ids))
    )


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Return the vocabulary keyed by raw bytes, excluding added tokens.

    The input represents each visible Latin-1 byte as itself, and the other bytes as consecutive code points from U+0100.
    """
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(invisible_bytes, 0x100))
    bpe_tokens = vocabulary.keys() - added_tokens
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in bpe_tokens
    }


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space or line feed that follows a visible character.

    Return the dictionary-encoded chunks and each text's offset into them.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def encode_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, max_length: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each (``doc_id``, ``text``) row, append ``eos_id`` and split the ids into pieces of ``max_length``.

    Only a document's first piece can be shorter.
    """
    encoder = None
    for block in iter_text_blocks(batches):
        encoder = encoder or TokenEncoder(tokenizer_json)
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        lengths = np.diff(offsets) + 1
        n_pieces = -(-lengths // max_length)
        doc_idx = np.repeat(np.arange(len(block)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = lengths[doc_idx] - max_length * (n_pieces[doc_idx] - 1 - piece_idx)
        start = np.maximum(end - max_length, 0)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
            }
        )
