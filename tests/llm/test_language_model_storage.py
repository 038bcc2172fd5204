"""Tests that the language model's peak disk usage stays close to the input size without affecting scores."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tabknn.llm import count_tables, language_model
from tabknn.llm.kernels.records import argsort_records, pack, unpack
from tabknn.llm.kernels.tokens import TokenBlock, RankEncoder
from tabknn.llm.language_model import LanguageModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words

TEXTS = [generate_text(n, 500) for n in range(100)]


def test_shuffle_size_stays_close_to_input_size_when_words_repeat(spark, monkeypatch):
    shuffle_sizes = []
    original_grouped = count_tables._grouped

    def spy_grouped(df, *columns):
        shuffle_sizes.append(df.selectExpr("coalesce(sum(length(data)), 0)").first()[0])
        return original_grouped(df, *columns)

    monkeypatch.setattr(count_tables, "_grouped", spy_grouped)
    vocabulary = generate_text(0, 2000).split()
    texts = [" ".join(random.Random(n).choices(vocabulary, k=500)) for n in range(100)]
    docs_df = documents(spark, enumerate(texts))
    assert LanguageModel.fit(docs_df).score(docs_df).count() == len(texts)
    assert 0 < max(shuffle_sizes) < 2 * sum(map(len, texts))


def test_shuffle_is_cleaned_up_after_each_step(spark, monkeypatch):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    original_materialize = count_tables.materialize
    shuffle_retained = []

    def spy_materialize(df, **options):
        materialized_df = original_materialize(df, **options)
        dependency = df._jdf.queryExecution().toRdd().dependencies().head()
        while dependency.getClass().getSimpleName() != "ShuffleDependency":
            dependency = dependency.rdd().dependencies().head()
        shuffle_retained.append(tracker.containsShuffle(dependency.shuffleId()))
        return materialized_df

    monkeypatch.setattr(count_tables, "materialize", spy_materialize)
    docs_df = documents(spark, enumerate(TEXTS[:3]))
    assert LanguageModel.fit(docs_df).score(docs_df).count() == 3
    assert shuffle_retained and not any(shuffle_retained)


def test_broadcast_and_per_block_word_lookups_give_same_scores(spark, monkeypatch):
    def fit_and_score(broadcast_words):
        model = LanguageModel.fit(
            documents(spark, enumerate(TEXTS[:5])), broadcast_words=broadcast_words
        )
        scores_df = model.score(
            documents(spark, enumerate([*TEXTS[:8], *EDGE_CASE_TEXTS]))
        )
        return sorted(
            scores_df.selectExpr(
                "doc_id", "n_known", "round(base_score, 6)", "score"
            ).collect()
        )

    monkeypatch.setattr(language_model, "_FREQUENT_WORDS_PER_BLOCK", 150)
    assert fit_and_score(0) == fit_and_score(10_000)


@pytest.mark.parametrize("n_fields", [1, 2, 3])
@pytest.mark.parametrize("n_records", [0, 1, 9, 20_000])
def test_record_packing_round_trip(n_fields, n_records):
    boundary_values = [
        0,
        1,
        254,
        255,
        256,
        2**24 - 2,
        2**24 - 1,
        2**24,
        2**40,
        2**63 - 1,
        -(2**63),
        -1,
    ]
    for n_values in range(1, len(boundary_values) + 1):
        records = np.random.default_rng(n_values).choice(
            boundary_values[:n_values], (n_fields, n_records)
        )
        for input_records in (records, records[:, argsort_records(records)]):
            assert np.array_equal(unpack(pack(input_records)), input_records)


@pytest.mark.parametrize("frequent", [[], ["ba", "", "de"]])
def test_token_block_packing_round_trip(frequent):
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "ba de", TEXTS[0]]]
    key_encoder = RankEncoder(pa.array(frequent, pa.string()))
    doc_ids = [None, *range(1, len(texts))]
    block = TokenBlock.unpacked(
        TokenBlock.of_texts(pa.array(doc_ids), pa.array(texts), key_encoder).packed(
            key_encoder
        ),
        key_encoder,
    )
    vocabulary, codes, offsets = block.tokens
    actual = [
        vocabulary.take(doc_codes).to_pylist()
        for doc_codes in np.split(codes, offsets[1:-1])
    ]
    assert actual == [[*words(text), ""] for text in texts]
    assert block.doc_ids == doc_ids and np.array_equal(
        block.keys, key_encoder.of(vocabulary)
    )
