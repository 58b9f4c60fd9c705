"""Logistic regression for a few inputs, on the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-4) -> np.ndarray:
    """Intercept and slopes by Newton's method; ``y`` may be probabilities, ``weights`` counts."""
    weights = np.ones(len(x)) if weights is None else weights
    design = np.column_stack((np.ones(len(x)), x))
    penalty = np.diag([1e-6, *[ridge * weights.sum() + 1e-6] * x.shape[1]])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design.T * (weights * p * (1 - p) + 1e-9)) @ design + penalty
        step = np.linalg.solve(curve, design.T @ (weights * (y - p)) - penalty @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta
