"""Tests for MinHash sketches, checked against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tabknn.llm.fingerprints import MinHashSketcher, sketch_to_hex
from tabknn.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    shingles,
)


def compute_pair_similarities(spark, pairs, sketcher):
    a, b = F.col("a"), F.col("b")
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    sketches_df = pairs_df.withColumns(
        {"a": sketcher.sketch(a), "b": sketcher.sketch(b)}
    ).withColumn("text", sketch_to_hex(a))
    measures = {
        "alike": sketcher.resemblance(a, b),
        "within": sketcher.containment(a, b),
        "both": sketcher.merge(a, b),
    }
    return sketches_df.withColumns(measures).collect()


def test_unsampled_sketches_give_exact_similarities(spark):
    text = generate_text(1, 200)
    pairs = [
        (text, replace_random_words(text, 9, 1)),
        (text[:300], text),
        ("one Two", "ONE\ttwo\n"),
        ("a b c", "a b"),
        ("É", "é"),
    ]
    for (a, b), row in zip(
        pairs, compute_pair_similarities(spark, pairs, MinHashSketcher(fraction=1))
    ):
        a, b = shingles(a), shingles(b)
        assert (row.alike, row.within, len(row.both)) == (
            len(a & b) / len(a | b),
            len(a & b) / len(a),
            len(a | b),
        )


def test_short_texts_are_compared_exactly(spark):
    pairs = [
        (
            f"{generate_text(n, n)} {generate_text(100 + n, n)}",
            f"{generate_text(n, n)} {generate_text(200 + n, n)}",
        )
        for n in range(5, 34)
    ]
    for (a, b), row in zip(
        pairs, compute_pair_similarities(spark, pairs, MinHashSketcher())
    ):
        a, b = shingles(a), shingles(b)
        assert (row.alike, row.within) == (len(a & b) / len(a | b), len(a & b) / len(a))


def test_compares_and_merges_sketches_with_different_hash_cutoffs(spark):
    pairs = [
        (
            generate_text(n, 60),
            f"{generate_text(n, 60)} {generate_text(100 + n, 40 * n)}",
        )
        for n in range(1, 30)
    ]
    assert all(
        row.within == 1 and row.both == row.b
        for row in compute_pair_similarities(spark, pairs, MinHashSketcher())
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = generate_text(1, 600)
    book = generate_text(2, 60_000)
    pairs = [
        (passage, f"{book} {passage}"),
        (f"{passage} {generate_text(3, 600)}", f"{passage} {book}"),
        (passage, book),
    ]
    contained, half_contained, disjoint = compute_pair_similarities(
        spark, pairs, MinHashSketcher()
    )
    assert (contained.within, half_contained.within, disjoint.within) == (
        1,
        pytest.approx(0.5, abs=0.12),
        0,
    )
    assert contained.alike < 0.02 and len(disjoint.b) == pytest.approx(
        60_000 / 8, rel=0.05
    )
    assert max(disjoint.b) < 2**63 / 8 and disjoint.both == sorted(
        disjoint.a + disjoint.b
    )


def test_short_text_sketches_are_distinct_and_empty_only_for_blank_text(spark):
    rows = compute_pair_similarities(
        spark,
        [(text, text) for text in EDGE_CASE_TEXTS],
        MinHashSketcher(fraction=0.001),
    )
    assert [len(row.text) for row in rows] == [
        16 * bool(shingles(text)) for text in EDGE_CASE_TEXTS
    ]
    assert len({row.text for row in rows}) == 5
    assert all(row.alike == 1 and row.both == row.a for row in rows)


def test_containment_in_merged_corpus(either):
    sketcher = MinHashSketcher()
    corpus_texts = [generate_text(n, 300) for n in range(5)]
    corpus_sketch = sketcher.corpus_sketch(
        documents(either, enumerate([*corpus_texts, corpus_texts[0], None]), "hash")
    )
    queries_df = documents(
        either,
        [
            (1, corpus_texts[2]),
            (1, corpus_texts[2]),
            (2, generate_text(9, 300)),
            (None, None),
        ],
        "hash",
        "hit",
        "id",
    )
    assert dict(
        sketcher.containment_in_corpus(queries_df, corpus_sketch).collect()
    ) == {1: 1, 2: 0, None: 0}
    assert (
        sketcher.containment_in_corpus(documents(either, []), corpus_sketch).collect()
        == []
    )


def test_rejects_invalid_fraction():
    with pytest.raises(ValueError):
        MinHashSketcher(fraction=0)
