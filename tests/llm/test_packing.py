"""Tests for sequence packing: bin plans against exhaustive search, token ids against the tokenizer, and round trips."""

import json
import os
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabknn.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from tabknn.llm.kernels.encoding import TokenEncoder, _is_plain_byte_bpe
from tabknn.llm.packing import (
    DEFAULT_TOKENIZER,
    pack_pieces,
    build_sequences,
    tokenize_pieces,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@cache
def coders(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return coders(name)[1].encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(items, capacity):
    @cache
    def search(index, residuals):
        if index == len(items):
            return len(residuals)
        options = [
            (*residuals[:n], residual - items[index], *residuals[n + 1 :])
            for n, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if min(option) >= 0
        )

    return search(0, ())


def count_bins(plan):
    return sum(bins.count for bins in plan)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=10))
def test_reduction_preserves_optimum_and_plan_packs_all_items(items):
    fixed_bins, remaining_items = reduce_by_dominance(Counter(items), 30)
    assert count_bins(fixed_bins) + optimal_bin_count(
        list(remaining_items.elements()), 30
    ) == optimal_bin_count(items, 30)
    bins = [
        list(content.elements())
        for content, count in plan_bins(Counter(items), 30)
        for _ in range(count)
    ]
    assert sorted(sum(bins, [])) == sorted(items) and all(
        0 < sum(content) <= 30 for content in bins
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_best_fit_on_counts_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    plan = best_fit_decreasing(Counter(items), 20)
    assert sorted(
        sum(content.elements()) for content, count in plan for _ in range(count)
    ) == sorted(loads)


def test_reduction_fixes_dominant_singles_pairs_and_triples_at_large_counts():
    fixed_bins, remaining_items = reduce_by_dominance(
        {length: 10**12 for length in (99, 70, 30, 51, 26, 22)}, 100
    )
    assert [sorted(content.elements()) for content, _ in fixed_bins] == [
        [99],
        [30, 70],
        [22, 26, 51],
    ]
    assert {count for _, count in fixed_bins} == {10**12}
    assert not remaining_items


FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000'à…",
    "  ",
    "'s",
    "the",
    "42",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    ids, offsets = coders()[0].encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fast_path_characters_match_reference_tokenizer(name):
    text = "".join(
        f" a{chr(code)}b 1{chr(code)}! {chr(code) * 3}" for code in range(0x600)
    )
    assert coders(name)[0].encode(pa.array([text]))[0].tolist() == reference_token_ids(
        text, name
    )
    assert _is_plain_byte_bpe(json.loads(coders(name)[1].to_str())) == (
        name == DEFAULT_TOKENIZER
    )


def test_documents_round_trip_through_packed_sequences(either):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(60)),
                *[" the" * 63] * 20,
                " the" * 127,
            ]
        )
    ]
    rows += [rows[20], (None, generate_text(1, 40))]
    packed_df = pack_pieces(
        tokenize_pieces(documents(either, rows, "ids", "length"), capacity=64),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 2]
        boundaries = [0, *range(len(ids), 0, -64)[::-1]]
        expected.update(
            (doc_id, piece, start, *ids[start:end])
            for piece, (start, end) in enumerate(pairwise(boundaries))
        )
    assert actual == expected
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 3


def test_packs_any_dataframe_with_length_column(spark):
    df = spark.range(90).selectExpr(
        "3 AS length", "'x' AS part", "'y' AS `first`", "-1 AS offset"
    )
    packed_df = pack_pieces(df, capacity=10)
    assert packed_df.columns == ["length", "part", "first", "sequence_id", "offset"]
    assert sorted(packed_df.select("sequence_id", "offset").collect()) == [
        (n, offset) for n in range(30) for offset in (0, 3, 6)
    ]
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_pieces(df, capacity=2)


def test_empty_input(spark):
    assert pack_pieces(tokenize_pieces(documents(spark, []))).collect() == []
