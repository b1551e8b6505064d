"""Logistic regression for converting raw model scores into calibrated probabilities."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.5
) -> np.ndarray:
    """Fit logistic regression weights for a small number of features using Newton's method.

    ``l2_penalty`` keeps the weights finite when the labels are separable.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - l2_penalty * weights
        hessian = (features.T * predicted * (1 - predicted)) @ features
        weights += np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights
