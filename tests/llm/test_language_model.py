"""Tests for the unigram baseline against reference counts, and for invariants of the context-mixing model."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tabknn.llm import language_model
from tabknn.llm.kernels.context_mixing import (
    PartitionCounts,
    ByteEvents,
    Mixer,
    InWordEvents,
    extract_word_starts,
    partition_events,
)
from tabknn.llm.kernels.matching import BigramCounts, Bigrams
from tabknn.llm.kernels.records import pack, summed, unpack
from tabknn.llm.kernels.tokens import tokenize
from tabknn.llm.language_model import LanguageModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words

TRAINING_TEXTS = [
    *(f"{generate_text(n, 150)} the quick brown fox" for n in range(200)),
    generate_text(0, 9),
    generate_text(0, 9),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS), "word", "n"), broadcast_words=40
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]


def test_baseline_matches_reference_token_counts(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in [*words(text), ""])
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert 0 < len(model.frequent_words.value) <= 40

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TRAINING_TEXTS[0], generate_text(999, 40_000)]),
        (3, "twice"),
        (3, "twice"),
        (None, "ba de"),
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text), ""]]
        base_score = sum(
            math.log10((n + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                round(base_score, 5),
            )
        )
    actual = model.score(documents(spark, rows, "row", "rare", "score")).collect()
    assert Counter((*row[:3], round(row.base_score, 5)) for row in actual) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    text = generate_text(1000, 300)
    # Shuffle the characters to create synthetic noise.
    shuffled_text = "".join(random.Random(1).sample(text, len(text)))
    text_score, respaced_score, noise_score, phrase_score, reordered_score = (
        score_texts(
            spark,
            model,
            [
                text,
                f"\n{text.replace(' ', ' \t')} ",
                shuffled_text,
                "the quick brown fox",
                "the brown quick fox",
            ],
        )
    )
    assert (
        text_score == pytest.approx(respaced_score)
        and text_score > noise_score / 2
        and phrase_score > reordered_score + 1
    )
    # Each two-byte syllable has about four bits of entropy, and each word's length adds two more.
    assert -text_score / math.log10(2) / len(text.encode()) < 2.3


def test_trained_weights_outperform_initial_weights(spark, model):
    held_out = [generate_text(1001, 2000)]
    assert score_texts(spark, model, held_out) > score_texts(
        spark, replace(model, mixer=Mixer()), held_out
    )


def read_model_counts(model, partition_ids):
    return summed(
        np.hstack(
            [
                unpack(row.data)
                for row in model.table.collect()
                if row.part in partition_ids
            ]
        )
    )


@pytest.mark.parametrize("ending", ["", "the", "#?!@"])
def test_next_byte_probabilities_sum_to_one(model, ending):
    word_starts, indices = extract_word_starts(tokenize(pa.array([ending])))
    queries = word_starts[:, [indices[-1]] * 256]
    queries[1] = queries[1] & ~0xFF | np.arange(256)
    counts = PartitionCounts(
        model.short_counts.value,
        read_model_counts(model, partition_events(queries, model.n_parts)),
    )
    assert np.exp2(
        -model.mixer.costs(counts, ByteEvents.of(queries))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_context_counts_are_exact_and_zero_for_unseen_contexts(spark):
    # Use random hex strings as words, since they share few prefixes.
    training_words, unseen_words = (
        [random.Random(n).randbytes(6).hex() for n in range(start, start + 8000)]
        for start in (0, 8000)
    )
    fitted_model = LanguageModel.fit(documents(spark, enumerate(training_words)))
    in_word_events = InWordEvents(pa.array(training_words))
    expected = Counter()
    for contexts in ByteEvents.of(in_word_events.records).contexts:
        expected.update(
            np.repeat(
                contexts, in_word_events.spread(np.ones(len(training_words)))
            ).tolist()
        )
    queries = InWordEvents(pa.array(training_words + unseen_words)).records
    for partition_id in range(fitted_model.n_parts):
        events = ByteEvents.of(
            queries[:, partition_events(queries, fitted_model.n_parts) == partition_id]
        )
        counts = PartitionCounts(
            fitted_model.short_counts.value,
            read_model_counts(fitted_model, [partition_id]),
        )
        roots = np.zeros(len(events.byte), int)
        for contexts, bit_counts in zip(
            events.contexts, counts.seen(events, roots + 1, roots)
        ):
            assert np.array_equal(
                bit_counts.real + bit_counts.imag,
                [expected[context] for context in contexts.tolist()],
            )


def next_word_probabilities(model, prefix, vocabulary):
    """Return the match model's probability of each word after ``prefix``, assuming a uniform byte-level cost."""
    tokens = tokenize(pa.array([f"{prefix} {word}" for word in vocabulary]))
    bigrams = Bigrams(tokens)
    bigram_counts = BigramCounts(
        read_model_counts(model, range(model.n_parts, 2 * model.n_parts))
    )
    bits = bigrams.costs(
        bigram_counts.get(bigrams.asked()),
        np.full(len(tokens.codes), math.log2(len(vocabulary))),
    )
    return np.exp2(-bits[tokens.offsets[:-1] + len(prefix.split())])


@pytest.mark.parametrize("start", ["", "the quick", "ba de ba ba"])
def test_next_word_probabilities_sum_to_one(model, start):
    vocabulary = sorted(
        {token for text in TRAINING_TEXTS for token in [*words(text), ""]}
    )
    assert next_word_probabilities(model, start, vocabulary).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_match_model_agrees_with_reference_bigram_counts(spark):
    successor_counts = {"one": 9, "two": 7, "three": 5, "four": 3, "five": 2, "six": 1}
    texts = [
        f"go {word} stop" for word, n in successor_counts.items() for _ in range(n)
    ]
    fitted_model = LanguageModel.fit(documents(spark, enumerate(texts)))
    bigram_counts = Counter(
        bigram for text in texts for bigram in pairwise(text.split())
    )
    vocabulary = [*successor_counts, "go", "stop", ""]
    for prefix in ("go", "six", "five five two go"):
        next_counts = Counter(
            {word: bigram_counts[prefix.split()[-1], word] for word in vocabulary}
        )
        discounted_probs = Counter(
            {
                word: (n - 1) / (next_counts.total() + 1)
                for word, n in next_counts.items()
                if n
            }
        )
        backoff_weight = (1 - discounted_probs.total()) / (len(prefix.split()) + 1000)
        expected = [
            discounted_probs[word]
            + backoff_weight * (words(prefix).count(word) + 1000 / len(vocabulary))
            for word in vocabulary
        ]
        assert list(
            next_word_probabilities(fitted_model, prefix, vocabulary)
        ) == pytest.approx(expected)


def test_equally_frequent_successors_score_equally(spark):
    successors = [f"w{n:02}" for n in range(30)]
    fitted_model = LanguageModel.fit(
        documents(spark, enumerate(f"go {word}" for word in successors * 50))
    )
    # With zero weights every binary decision has probability 0.5, so only the match model can make a text likely.
    zero_weight_model = replace(fitted_model, mixer=Mixer(weights=0 * Mixer().weights))
    scores = score_texts(
        spark, zero_weight_model, [f"go {word}" for word in successors]
    )
    assert scores == pytest.approx(
        [math.log10(1499 / 1501 * 49 / 1501 * 49 / 51)] * 30, abs=0.01
    )


def test_word_start_context_includes_entire_previous_word():
    word_starts, indices = extract_word_starts(
        tokenize(pa.array(["nation x station x"]))
    )
    first, second = ByteEvents.of(word_starts[:, indices[[1, 3]]]).contexts.T
    assert list(first == second) == [True, True, True, False]


def test_short_keys_are_lossless_and_reduce_packed_size(model):
    tokens = tokenize(pa.array(TRAINING_TEXTS[:2]))
    key_encoder = model.short_keys.value
    short_key_counts = Bigrams(tokens, key_encoder.of(tokens.words)).counted()
    full_key_counts = Bigrams(tokens).counted()
    assert np.array_equal(
        key_encoder.expanded(short_key_counts, 2), full_key_counts
    ) and len(pack(short_key_counts)) < len(pack(full_key_counts))


def test_bundling_partitions_does_not_change_scores(spark, monkeypatch):
    def fit_and_score(parts_per_bundle):
        monkeypatch.setattr(language_model, "_PARTS_PER_BUNDLE", parts_per_bundle)
        fitted_model = LanguageModel.fit(
            documents(spark, enumerate(TRAINING_TEXTS)),
            broadcast_words=40 * parts_per_bundle,
        )
        assert fitted_model.n_parts > 36
        return score_texts(
            spark, fitted_model, [TRAINING_TEXTS[0], generate_text(1002, 300)]
        )

    monkeypatch.setattr(language_model, "_PART_SIZE", 800)
    assert fit_and_score(3) == fit_and_score(1)


def test_empty_training_set(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert empty_model.score(documents(spark, [])).collect() == []
    (row,) = empty_model.score(documents(spark, [(1, "some words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
