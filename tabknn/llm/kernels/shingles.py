"""Shingles blocks of texts, and builds the packets that are shuffled to compute each shingle's document frequency.

A block sends each distinct shingle once, to the hash range that counts it, so even a shingle that occurs in a third of
all texts costs only one entry per block. All data from one block to one range is packed into a single row of arrays.
The totals are shuffled back to the block, along with a header that carries the metadata needed to decode them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tabknn.llm.kernels.arrays import (
    BLOCK_ROWS,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    run_starts,
    mix64,
    concat_ranges,
    iter_text_blocks,
)
from tabknn.llm.kernels.tokens import tokenize, word_hashes

PACKET_SCHEMA = "block bigint, range int, n_ranges int, header binary, shingles binary, counts binary, holders binary"

# The low bits of a sort key hold the text's index in its block, and the high bits hold the shingle's counting key.
_TEXT_BITS = np.uint64(BLOCK_ROWS.bit_length() - 1)
_RANGE_BITS = np.uint64(25)
_MAX_COUNT = np.iinfo(np.uint16).max


class Shingles(NamedTuple):
    """The 64-bit shingle hash at every position in a block's texts, and the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


class ShingleCounts(NamedTuple):
    """Corpus-wide shingle statistics for one block.

    Attributes:
        header: the per-text metadata rows sent with the block's packets.
        counts: the document frequency of each distinct ``counting_key`` in the block, in ascending key order.
            Shingles whose keys collide are counted together, and counts are capped at 65,535.
        n_own: the number of shingles in each text that occur in no other text.
    """

    header: pa.Table
    counts: np.ndarray
    n_own: np.ndarray


def hash_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Hash all shingles of ``n_words`` words. A shorter text has one shingle, and a text without words has none."""
    vocab, codes, offsets = tokenize(texts)
    lengths = np.diff(offsets) - 1
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    padded = np.insert(word_hashes(vocab)[codes], np.repeat(offsets[1:], n_words), 0)
    windows = padded[: len(padded) - n_words].copy()
    for shift in range(1, n_words):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += padded[shift : shift + len(windows)]
    n_shingles = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    return Shingles(
        mix64(windows[concat_ranges(starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def counting_key(hashes: np.ndarray) -> np.ndarray:
    """Return the high bits of each hash, used as the grouping key when counting shingles."""
    return hashes >> _TEXT_BITS


def ask(
    batches: Iterable[pa.RecordBatch],
    n_words: int,
    n_ranges: int,
    describe: Callable[[pa.RecordBatch, Shingles], dict[str, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Yield request packets for each block of ``text`` rows. Headers hold ``n_shingles`` and ``describe``'s columns."""
    for block in iter_text_blocks(batches):
        shingles = hash_shingles(block["text"], n_words)
        text_idx = np.repeat(
            np.arange(len(block), dtype=np.uint64), np.diff(shingles.offsets)
        )
        postings = np.sort(counting_key(shingles.hashes) << _TEXT_BITS | text_idx)
        postings = postings[run_starts(postings)]
        posting_texts = (postings & np.uint64(BLOCK_ROWS - 1)).astype(np.uint16)
        key_starts = run_starts(counting_key(postings))
        keys = counting_key(postings[key_starts])
        counts = np.diff(key_starts, append=len(postings)).astype(np.uint16)
        range_ids = (keys >> _RANGE_BITS) * np.uint64(n_ranges) >> _RANGE_BITS
        offsets = np.append(run_starts(range_ids), len(keys))

        texts_by_column = {
            "n_shingles": posting_texts,
            "n_alone": posting_texts[key_starts[counts == 1]],
        }
        header = {
            name: np.bincount(indices, minlength=len(block))
            for name, indices in texts_by_column.items()
        }
        header = _serialize_rows(pa.record_batch(header | describe(block, shingles)))
        header_hash = int.from_bytes(
            hashlib.blake2b(header, digest_size=8).digest(), signed=True
        )
        # Route all of a task's headers through one range, so they always come from a single task attempt.
        header_range = TaskContext.get().partitionId() % n_ranges
        n_packets = len(offsets) - 1
        offsets = np.append(offsets, len(keys))
        yield pa.record_batch(
            {
                "block": np.full(
                    n_packets + 1, header_hash ^ TaskContext.get().partitionId()
                ),
                "range": np.append(
                    range_ids[offsets[:n_packets]].astype(np.int32),
                    np.int32(header_range),
                ),
                "n_ranges": np.full(n_packets + 1, n_packets, np.int32),
                "header": pa.array([None] * n_packets + [header], pa.binary()),
                "shingles": to_binary_array(keys.astype(np.uint32), offsets),
                "counts": to_binary_array(counts, offsets),
                "holders": to_binary_array(posting_texts[key_starts], offsets),
            }
        )


def aggregate_range_counts(packets: pa.Table) -> pa.Table:
    """Sum ``counts`` within a hash range. ``holders`` keeps the texts whose shingle is unique only within its block."""
    shingles, _ = _decode_binary_column(packets["shingles"], np.uint32)
    counts, offsets = _decode_binary_column(packets["counts"], np.uint16)
    text_idx, _ = _decode_binary_column(packets["holders"], np.uint16)
    sorted_keys = np.sort(
        shingles.astype(np.uint64) << np.uint64(32)
        | np.arange(len(shingles), dtype=np.uint64)
    )
    duplicates = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) < np.uint64(1 << 32)
    )
    shared_idx = sorted_keys[np.union1d(duplicates, duplicates + 1)].astype(np.uint32)
    groups = np.unique(shingles[shared_idx], return_inverse=True)[1]
    totals = counts.copy()
    totals[shared_idx] = np.minimum(
        np.bincount(groups, counts[shared_idx]), _MAX_COUNT
    )[groups]
    false_uniques = np.sort(shared_idx[counts[shared_idx] == 1])
    response_columns = {
        "shingles": pa.nulls(len(packets), pa.binary()),
        "counts": to_binary_array(totals, offsets),
        "holders": to_binary_array(
            text_idx[false_uniques], np.searchsorted(false_uniques, offsets)
        ),
    }
    return pa.table(
        {name: packets[name] for name in packets.column_names} | response_columns
    )


def gather_block_counts(packets: pa.Table) -> ShingleCounts:
    """Combine all response packets for one block into its shingle counts."""
    is_header = pc.is_valid(packets["header"])
    headers = packets.filter(is_header)
    responses = packets.filter(pc.invert(is_header)).sort_by("range")
    if len(headers) != 1 or len(responses) != headers["n_ranges"][0].as_py():
        raise RuntimeError(
            "a repeated task has read other texts; store them before joining them"
        )
    header = pa.ipc.open_stream(headers["header"][0].as_buffer()).read_all()
    n_false_uniques = np.bincount(
        _decode_binary_column(responses["holders"], np.uint16)[0], minlength=len(header)
    )
    return ShingleCounts(
        header,
        _decode_binary_column(responses["counts"], np.uint16)[0],
        header["n_alone"].to_numpy() - n_false_uniques,
    )


def _decode_binary_column(
    values: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(values.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()
