"""Label model for weak supervision. Inputs are counts per distinct pattern, so they stay small at any scale."""

from __future__ import annotations

import numpy as np

# Prior on labeler accuracy and its weight as a pseudo-count. Estimates are clipped to stay better than chance.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
ACCURACY_RANGE = (0.6, 0.98)


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return each row's positive-class posterior, assuming conditionally independent votes of 1, -1 or 0 (abstain)."""
    return _logistic(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization (Dawid and Skene, 1979).

    Only rows with at least two votes are used, since a single vote carries no information about labeler accuracy.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(max_iterations):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = weights @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            weights @ np.abs(votes) + PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = np.clip(estimates, *ACCURACY_RANGE)
        if np.allclose(prev_accuracies, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft labels by Newton's method and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predictions = _logistic(features @ weights)
        gradient = (
            features.T @ (counts * (predictions - targets)) + l2_penalty * weights
        )
        hessian = (
            features.T * counts * predictions * (1 - predictions)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= (step := np.linalg.solve(hessian, gradient))
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
