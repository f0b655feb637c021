"""Logistic regression on a bounded, in-memory sample."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_weights(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize the summed logistic loss plus the L2 term `penalty / 2 * ||weights - prior||^2`.

    `targets` are probabilities. Uses Newton's method with a backtracking line search.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (predicted - targets) @ features + penalty * (weights - prior)
        weighted = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            weighted.T @ weighted + penalty * np.eye(len(prior)), gradient
        )
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) <= _TOLERANCE * previous_loss:
            break
    return weights
