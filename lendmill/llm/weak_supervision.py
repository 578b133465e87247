"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Both steps work on *patterns*: distinct input rows, each weighted by its number of examples. Spark aggregates those
counts over the full dataset, and the number of patterns stays small regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

# Priors: the fraction of positive candidates, labeler accuracy, and the pseudo-count of votes behind that accuracy.
# The bounds keep every labeler's estimated accuracy above chance and below 1.
PRIOR_SHARE = 0.3
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
ACCURACY_BOUNDS = (0.6, 0.98)

MAX_STEPS, TOLERANCE = 100_000, 1e-7


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-np.asarray(probability))


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return each pattern's positive-class posterior, assuming independent errors. Votes are 1, -1, or 0 (abstain)."""
    return logistic(log_odds(PRIOR_SHARE) + votes @ log_odds(accuracies))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies, excluding abstentions, by expectation-maximization (Dawid and Skene, 1979)."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_STEPS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        correct_votes = (
            counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
            + PRIOR_VOTES * PRIOR_ACCURACY
        )
        previous = accuracies
        accuracies = np.clip(
            correct_votes / (counts @ np.abs(votes) + PRIOR_VOTES), *ACCURACY_BOUNDS
        )
        if np.abs(accuracies - previous).max() < TOLERANCE:
            return accuracies
    raise ArithmeticError("The labelers' accuracies did not settle")


def fit_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularization towards ``prior`` and return its weights.

    Uses Newton's method, halving each step until it lowers the loss. The loss is convex, so this finds its minimum.
    """
    reg_strength = 1 + counts.sum() / 1000

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + reg_strength * np.square(weights - prior).sum() / 2

    weights = prior
    while True:
        probs = logistic(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + reg_strength * (
            weights - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + reg_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) >= compute_loss(weights):
            step /= 2
            if np.abs(step).max() < TOLERANCE:
                return weights
        weights = weights - step
