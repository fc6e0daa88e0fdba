"""Logistic regression on a histogram or a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize weighted cross-entropy plus an L2 penalty using damped Newton steps."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        cross_entropy = weights @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + penalty / 2 * coefficients @ coefficients

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - targets)) + penalty * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(gradient)), gradient)
        current_loss = loss(coefficients)
        while (
            np.abs(step).max() > _TOLERANCE and loss(coefficients - step) > current_loss
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return coefficients
