"""Tests for source mixing, checked against hand-computed targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabknn.llm.mixing import MixturePlan, cyclic_weights, document_sizes, named_weights
from tabknn.runtime import create_local_dataframe

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources(either):
    # Of 12,000 words, "a" would get 2/9 and "b" 3/9. Both hit the cap, "b" only after receiving excess from "a".
    n_docs = {"B": 400, "a": 10, "b": 150, "é": 400, None: 240}
    rows = [
        (n, "word\t" * 10, source)
        for n, source in enumerate(Counter(n_docs).elements())
    ]
    rows += [(None, None, "a"), (None, "", None)]
    colliding_columns = dict.fromkeys(
        ["rate", "size", "facts", "copies"], F.lit("extra")
    )
    docs_df = create_local_dataframe(either, rows, SCHEMA).withColumns(
        colliding_columns
    )
    plan = MixturePlan.fit(document_sizes(docs_df), cyclic_weights([1, 2, 3]))
    targets = {"B": 1800, "a": 300, "b": 4500, "é": 1800, None: 3600}
    assert dict(plan.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )

    allocations = plan.allot(document_sizes(docs_df)).collect()
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.02
        )
        assert all(
            abs(row.copies - target / row.source_size) < 1 for row in source_rows
        )

    result_df = plan.emit(docs_df.repartition(5))
    assert result_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in result_df.collect()) == expected


def test_excludes_unweighted_and_blank_sources_and_caps_upsampling(spark):
    rows = [
        (1, "a " * 100_000, "kept"),
        (1, "a " * 100_000, "kept"),
        (2, "b " * 900_000, "other"),
        (3, " ", "blank"),
    ]
    docs_df = create_local_dataframe(spark, rows, SCHEMA)
    plan = MixturePlan.fit(
        document_sizes(docs_df), named_weights({"kept": 1, "blank": 5})
    )
    assert [row.doc_id for row in plan.emit(docs_df).collect()] == [1] * 6


def test_empty_input(spark):
    docs_df = create_local_dataframe(spark, [], SCHEMA)
    assert (
        MixturePlan.fit(document_sizes(docs_df), cyclic_weights([1, 2]))
        .emit(docs_df)
        .collect()
        == []
    )
