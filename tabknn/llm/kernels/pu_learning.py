"""A linear classifier trained on positive and unlabelled (PU) examples.

Training minimizes the non-negative risk of Kiryo et al. (2017), and the class prior is the best-bin estimate of Garg
et al. (2021). Both need only sums over the unlabelled examples, so that data can stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from tabknn.llm.kernels.arrays import lengths_to_offsets

# The outlier threshold, in spreads (interquartile ranges) from the positives' median, and the minimum spread.
_USUAL_SPREADS, _LEAST_SPREAD = 2.0, 0.01
# The word count at which a text's features get half the weight of a long text's.
_TELLING_WORDS = 30
_N_STEPS = 400
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 1e-4


class Examples(NamedTuple):
    """The ratio features (``shares``) and word counts of a batch of texts."""

    shares: np.ndarray
    n_words: np.ndarray


class SparseInputs(NamedTuple):
    """Model inputs in CSR format, where each row represents ``counts`` examples. No row is empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseInputs:
        """Convert a dense matrix, counting each row as one example."""
        nonzero = dense != 0
        return cls(
            lengths_to_offsets(nonzero.sum(axis=1)),
            np.nonzero(nonzero)[1],
            dense[nonzero],
            np.ones(len(dense)),
        )

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            self.values * weights.take(self.columns), self.offsets[:-1]
        )


# Applies a vector-valued function to every block of unlabelled examples and sums the results.
SumAggregator = Callable[[Callable[[SparseInputs], np.ndarray]], np.ndarray]


class PuModel(NamedTuple):
    """Scores a text by how far its features lie above or below those of the positives. The last weight is the bias."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, examples: Examples) -> np.ndarray:
        """Return an outlier score from 0 (typical) to 1 (extreme) per feature and direction, plus a bias column."""
        confidence = examples.n_words / (examples.n_words + _TELLING_WORDS)
        deviations = (examples.shares - self.center) / self.spread * confidence[:, None]
        excess = (np.hstack([deviations, -deviations]) - _USUAL_SPREADS).clip(0)
        return np.column_stack(
            [np.tanh(excess / (2 * _USUAL_SPREADS)), np.ones(len(confidence))]
        )

    def score(self, examples: Examples) -> np.ndarray:
        """Return scores from 0 to 1, where higher means more likely positive. Texts without words score 0."""
        return _sigmoid((self.inputs(examples) * self.weights).sum(axis=1)) * (
            examples.n_words > 0
        )


def neutral_model(n_features: int) -> PuModel:
    """Return a fallback model that scores 0.5, for when there are no classes to separate."""
    return PuModel(
        np.zeros(n_features), np.ones(n_features), np.zeros(2 * n_features + 1), 1.0
    )


def init_model(positives: Examples) -> PuModel:
    """Return an initial model that ranks by outlier scores alone. Fitting does not change its feature scaling."""
    q1, median, q3 = np.percentile(positives.shares, [25, 50, 75], axis=0)
    return PuModel(
        median,
        q3 - q1 + _LEAST_SPREAD,
        np.append(np.full(2 * len(median), -1.0), 1.0),
        1.0,
    )


def fit(
    start: PuModel,
    positives: Examples,
    sum_unlabelled: SumAggregator,
    prior: float | None = None,
) -> PuModel:
    """Fit the model by minimizing the PU risk, estimating the class prior if none is given."""
    pos_inputs = SparseInputs.of(start.inputs(positives))
    weights = start.weights
    class_prior = prior
    # The prior and the ranking depend on each other, so the first estimate ranks by outlier scores alone.
    for _ in range(2 if prior is None else 1):
        if prior is None:
            scores = pos_inputs.log_odds(weights)
            class_prior = _best_bin_estimate(
                scores,
                sum_unlabelled(partial(_score_histogram, np.unique(scores), weights)),
            )
        weights = _minimize_risk(pos_inputs, sum_unlabelled, class_prior, start.weights)
    return start._replace(weights=weights, prior=class_prior)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the unlabelled data's positive fraction as the ratio of top-score rates at the most reliable cutoff."""
    return _best_bin_estimate(
        positive_scores, _histogram(np.unique(positive_scores), unlabelled_scores)
    )


def _histogram(
    cuts: np.ndarray, scores: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Bin the scores by the ascending ``cuts``: bin i counts the scores that are at or above exactly i cuts."""
    return np.bincount(np.searchsorted(cuts, scores, "right"), counts, len(cuts) + 1)


def _score_histogram(
    cuts: np.ndarray, weights: np.ndarray, inputs: SparseInputs
) -> np.ndarray:
    return _histogram(cuts, inputs.log_odds(weights), inputs.counts)


def _best_bin_estimate(
    positive_scores: np.ndarray, unlabelled_histogram: np.ndarray
) -> float:
    histograms = (
        _histogram(np.unique(positive_scores), positive_scores),
        unlabelled_histogram,
    )
    pos_tail, unlabelled_tail = (
        1 - np.cumsum(counts)[:-1] / counts.sum() for counts in histograms
    )
    error_bound = sum(np.sqrt(np.log(40) / (2 * counts.sum())) for counts in histograms)
    best_bin = np.argmin((unlabelled_tail + error_bound) / pos_tail)
    return min(float(unlabelled_tail[best_bin] / pos_tail[best_bin]), 1.0)


def _risk_sums(weights: np.ndarray, inputs: SparseInputs) -> np.ndarray:
    """Return the example count, the sum of the scores and the gradient of that sum as one vector."""
    scores = _sigmoid(inputs.log_odds(weights))
    grad_terms = (
        np.repeat(inputs.counts * scores * (1 - scores), np.diff(inputs.offsets))
        * inputs.values
    )
    grad = np.bincount(inputs.columns, grad_terms, len(weights))
    return np.concatenate([[inputs.counts.sum(), (inputs.counts * scores).sum()], grad])


def _minimize_risk(
    positives: SparseInputs,
    sum_unlabelled: SumAggregator,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Run Adam on the sigmoid loss. When the estimated negative-class risk is below zero, a step only raises it."""
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _N_STEPS + 1):
        risk_sums = _risk_sums(weights, positives), sum_unlabelled(
            partial(_risk_sums, weights)
        )
        pos_means, unlabelled_means = (sums[1:] / sums[0] for sums in risk_sums)
        pos_grad = prior * pos_means[1:]
        neg_grad = unlabelled_means[1:] - pos_grad
        is_overfitted = unlabelled_means[0] - prior * pos_means[0] < 0
        grad = (
            -neg_grad if is_overfitted else neg_grad - pos_grad
        ) + _WEIGHT_DECAY * weights
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        weights = weights - _STEP_SIZE * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-4
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
