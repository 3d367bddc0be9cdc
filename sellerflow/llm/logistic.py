"""Logistic regression on a table small enough for the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(seen: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients for the columns of ``seen`` (the first a constant), by Newton's method.

    ``target`` may be probabilities; a small ridge keeps separable data finite. Steps that would
    make the fit worse, as on data that are nearly separable, are shortened.
    """
    ridge = np.diag([1e-3] + [1e-1] * (seen.shape[1] - 1))
    found = np.zeros(seen.shape[1])

    def loss(at: np.ndarray) -> float:
        logit = seen @ at
        return weight @ (np.logaddexp(0, logit) - target * logit) + at @ ridge @ at / 2

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(seen @ found, -30, 30)))
        slope = seen.T @ (weight * (target - chance)) - ridge @ found
        curve = (seen * (weight * chance * (1 - chance))[:, None]).T @ seen + ridge
        step = np.clip(np.linalg.solve(curve, slope), -5, 5)
        while loss(found + step) > loss(found) and np.abs(step).max() > 1e-6:
            step /= 2
        found += step
        if np.abs(step).max() < 1e-6:
            break
    return found
