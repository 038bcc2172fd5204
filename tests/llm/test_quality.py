"""Test the quality classifier's accuracy on held-out texts. Low-quality examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tabknn.llm.kernels import pu_learning
from tabknn.llm.kernels.pu_learning import estimate_prior
from tabknn.llm.kernels.style import style_features
from tabknn.llm.quality import QualityClassifier
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words


def good(n):
    return generate_text(n, 40 + n % 200)


def junk(n):
    variants = (
        good(n).upper(),
        good(n).replace(" ", " >> "),
        f"{generate_text(n, 12)} " * 9,
        " ".join(map(str, range(n, n + 80))),
    )
    return variants[n % 4]


@pytest.fixture(scope="module")
def classifier(spark):
    unlabeled_texts = [
        *map(good, range(200, 620)),
        *map(junk, range(180)),
        *[junk(1)] * 300,
        *EDGE_CASE_TEXTS,
    ]
    positive_df = documents(
        spark, enumerate([*map(good, range(150)), None]), "key", "shares"
    )
    return QualityClassifier.fit(
        positive_df, documents(spark, enumerate(unlabeled_texts)), sample_rows=500
    )


def test_filters_low_quality_text_without_negative_labels(spark, classifier):
    assert classifier.model.prior == pytest.approx(0.7, abs=0.06)
    docs = documents(
        spark,
        [(n, good(n) if n < 2100 else junk(n)) for n in range(2000, 2200)],
        "score",
    )
    filtered_df = classifier.keep_good(docs)
    assert (
        sorted(row.doc_id for row in filtered_df.collect()) == list(range(2000, 2100))
        and filtered_df.dtypes == docs.dtypes
    )


def test_fit_uses_all_unlabeled_texts_regardless_of_sample_size(spark):
    positive_df = documents(spark, enumerate(map(good, range(40))))
    unlabeled_df = documents(
        spark, enumerate([*map(good, range(200, 600)), *map(junk, range(20))])
    )
    small_model, large_model = (
        QualityClassifier.fit(positive_df, unlabeled_df, sample_rows=n).model
        for n in (40, 1000)
    )
    assert small_model.prior == large_model.prior and np.array_equal(
        small_model.weights, large_model.weights
    )


def test_distributed_fit_matches_local_fit(spark, tight, monkeypatch):
    # Each step runs a Spark job under tight limits; a few steps are enough to compare the aggregates.
    monkeypatch.setattr(pu_learning, "_N_STEPS", 4)
    corpora = list(map(good, range(40))), [
        *map(good, range(200, 300)),
        *map(junk, range(40)),
        junk(1),
        None,
    ]
    local, distributed = (
        QualityClassifier.fit(
            *(documents(session, enumerate(texts)) for texts in corpora)
        ).model
        for session in (spark, tight)
    )
    assert distributed.prior == local.prior < 1 and list(
        distributed.weights
    ) == pytest.approx(list(local.weights))


def test_scores_every_row_on_its_full_text(spark, classifier):
    long_text = generate_text(1, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good(1)),
        (None, good(1)),
        (50, long_text),
        (51, f"{long_text} {long_text.upper()}"),
    ]
    scored = classifier.score(documents(spark, rows, "score")).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(row.score == 0 for row in scored if not words(row.text))
    assert len({row.score for row in scored if row.doc_id is None}) == 1
    assert {
        row.doc_id: row.score >= 0.5 for row in scored if row.doc_id in (50, 51)
    } == {50: True, 51: False}


def test_style_features_are_independent_of_other_texts_in_batch():
    texts = [
        "a b a b a 12",
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b a",
        junk(2),
        good(1),
    ]
    features, n_words = style_features(pa.array(texts))
    assert np.array_equal(
        features, np.vstack([style_features(pa.array([text]))[0] for text in texts])
    )
    # Short, long and non-alphabetic words; repeats within 1, 2 and 32 words; repeated trigrams; repeats of the most frequent word.
    assert n_words[0] == 6 and list(features[0, -8:] * 6) == [6, 0, 1, 0, 3, 3, 1, 2]


def test_style_features_handle_large_batch_with_high_cardinality_vocabulary():
    features, _ = style_features(
        pa.array(
            [
                " ".join(f"w{n:05}{suffix}" for suffix in "abcdefghijka")
                for n in range(16_000)
            ]
        )
    )
    assert (features == features[0]).all()


@pytest.mark.parametrize("prior", [0.2, 0.9])
def test_estimates_prior_from_overlapping_score_distributions(prior):
    rng = np.random.default_rng(1)
    unlabeled_scores = rng.normal(size=20_000) - 3 * (rng.random(20_000) > prior)
    assert estimate_prior(rng.normal(size=20_000), unlabeled_scores) == pytest.approx(
        prior, abs=0.03
    )


def test_empty_training_data_gives_neutral_score(spark):
    empty_classifier = QualityClassifier.fit(documents(spark, []), documents(spark, []))
    assert empty_classifier.score(documents(spark, [])).collect() == []
    assert empty_classifier.score(documents(spark, [(1, good(1))])).first().score == 0.5
