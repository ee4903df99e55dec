"""Weak supervision: train a classifier from noisy labelling functions, without labelled data.

Both the label model and the classifier need only the frequency of each vote and feature pattern.
Spark aggregates these over all candidates into a table whose size is bounded regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

# The prior treats each labelling function as 80% accurate over 20 pseudo-votes. It also breaks the
# symmetry between the two latent classes, determining which one is positive.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.99)

# Soft label for candidates on which every labelling function abstains.
UNSUPPORTED_PRIOR = 0.1

MAX_STEPS = 500
TOLERANCE = 1e-9


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labelling function's accuracy, excluding abstentions, by expectation-maximisation.

    Args:
        votes: One row per pattern and one column per labelling function: 1 positive, -1 negative, 0 abstain.
        counts: The number of candidates with each pattern.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_STEPS):
        labels = soft_labels(votes, reliabilities)[:, None]
        correct_votes = counts @ ((votes > 0) * labels + (votes < 0) * (1 - labels))
        updated = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        reliabilities, previous = updated.clip(*RELIABILITY_RANGE), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=TOLERANCE):
            break
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, assuming independent labelling errors."""
    return np.where(
        votes.any(axis=1), _sigmoid(votes @ log_odds(reliabilities)), UNSUPPORTED_PRIOR
    )


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using damped Newton steps.

    A unit L2 penalty shrinks the weights towards ``prior_weights``, which dominate when data is sparse.
    """
    weights = prior_weights
    for _ in range(MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - predicted)) - (
            weights - prior_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
