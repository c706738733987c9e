"""Small logistic regressions for the text classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_dense(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Newton steps on a few columns; the last coefficient is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = ridge * np.eye(x.shape[1])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weights * (p - labels)) + penalty @ w
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty
        w -= np.linalg.solve(curve, slope)
    return w
