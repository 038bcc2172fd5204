"""Tests for the Jaccard similarity join and its connected components, checked against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabknn.llm.components import connected_components
from tabknn.llm.jaccard import JaccardJoin
from tabknn.llm.kernels.prefixes import signatures
from tabknn.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    shingles,
)


def expected(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    component_ids = find_connected_components(
        (doc_id for doc_id, _ in sets_with_id), edges
    )
    return Counter(
        (doc_id, len(doc_shingles), component_ids.get(doc_id))
        for doc_id, doc_shingles in shingle_sets
    )


def make_edge_case_rows():
    """Build near-duplicates on both sides of the threshold, a transitive chain, a shared passage and edge cases."""
    rng = random.Random(2)
    base_words = generate_text(1, 900).split()
    passage = generate_text(2, 70)
    texts = [
        replace_random_words(
            generate_text(10 + n % 6, 30 + 25 * (n % 6)), rng.randint(0, 4), n
        )
        for n in range(120)
    ]
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 400, 13)]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [
        " ".join(base_words[500 : 500 + n]) for n in (1, 2, 4, 5, 6, 7, 8, 64, 84, 113)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        generate_text(3, 30_000),
        replace_random_words(generate_text(3, 30_000), 300, 1),
        "ha " * 9,
        "HA " * 90,
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (-20, texts[0]),
        (5, generate_text(4, 50)),
        (900, generate_text(4, 50)),
        (None, texts[1]),
        (None, "lone"),
    ]
    return [*enumerate(texts, -20), *id_edge_cases]


@pytest.mark.parametrize(
    ("limits", "class_limits"), [("spark", (16, 4096)), ("tight", (1, 3))]
)
def test_components_match_brute_force(request, monkeypatch, limits, class_limits):
    monkeypatch.setattr("tabknn.llm.jaccard._RANGE_BYTES", 100_000)
    monkeypatch.setattr("tabknn.llm.jaccard._BLOCK_SHINGLES", 2000)
    session = request.getfixturevalue(limits).newSession()
    rows = make_edge_case_rows()
    session.conf.set(
        "spark.tabknn.broadcast_bytes", 0 if limits == "tight" else 1 << 20
    )
    result_df = JaccardJoin(class_limits=class_limits).components(
        documents(session, rows, "digest", "first_id", "n")
    )
    assert Counter(map(tuple, result_df.collect())) == expected(rows)


def test_deduplicates_large_cluster_without_enumerating_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs, sets)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    rows = [
        (n, replace_random_words(generate_text(1, 200), n % 3, n))
        for n in range(1, 901)
    ]
    other_rows = [
        (1000, generate_text(2, 50)),
        (1001, ""),
        (1002, ""),
        (None, rows[0][1]),
        (None, rows[0][1]),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        documents(spark, [*rows, rows[0], *other_rows], "facts", "n_kept")
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "extra", "extra") for row in [rows[0], *other_rows]
    )
    assert sum(pair_counts) < len(rows)


def test_no_missed_links_among_many_partially_similar_texts(spark):
    rng = random.Random(4)
    lines = [generate_text(n, 20 + 10 * n) for n in range(6)]
    rows = [
        (
            n,
            replace_random_words(
                " ".join(sorted(rng.sample(lines, rng.randint(1, 5)))), 2, n
            ),
        )
        for n in range(500)
    ]
    assert Counter(
        map(tuple, JaccardJoin().components(documents(spark, rows)).collect())
    ) == expected(rows)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.integers(0, 2**32),
    st.sampled_from(["1/2", "3/4", "9/10"]),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, left_fraction, seed, threshold
):
    rng, threshold = np.random.default_rng(seed), Fraction(threshold)
    n_unshared = int(overlap / threshold) - overlap
    tokens = rng.integers(0, 2**64, overlap + n_unshared, np.uint64)
    counts = rng.choice([2, 20, 9000], len(tokens), p=rng.dirichlet([0.3] * 3))
    start = round(left_fraction * n_unshared)
    sides = slice(0, start + overlap), slice(start, None)
    x, y = (
        dict(np.hstack(list(signatures(tokens[side], counts[side], threshold))).T)
        for side in sides
    )
    assert any(
        min(x[signature], y[signature]) >= overlap for signature in x.keys() & y.keys()
    )


def test_components_of_chains_stars_and_pairs(either):
    nodes = random.Random(3).sample(range(-500, 500), 150)
    chain = zip(nodes[:59], nodes[1:60])
    star = ((nodes[60], leaf) for leaf in nodes[61:120])
    edges = [*chain, *star, *zip(nodes[120::2], nodes[121::2])]
    result_df = connected_components(
        create_local_dataframe(
            either, [*edges, edges[0], (777, 777), (None, 1)], "x long, y long"
        )
    )
    assert sorted(result_df.collect()) == sorted(
        find_connected_components(nodes, edges).items()
    )


def test_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).collect() == []
