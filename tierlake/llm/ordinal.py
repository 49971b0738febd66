"""Ordinal regression with cumulative logistic links."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class OrdinalModel:
    """``P(grade >= k) = sigmoid(x @ weights - thresholds[k - 1])`` with ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a better one, for rows of ``x @ weights``."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, top: int, l2: float = 1e-3, steps: int = 400, rate: float = 0.1) -> OrdinalModel:
    """Fit grades 0 to ``top`` by full-batch Adam on the mean log loss with an L2 penalty on the shared weights."""
    n, dims = x.shape
    # Free parameters: the weights, the first threshold, and the logarithms of the gaps after it.
    free = np.zeros(dims + max(top, 1))
    first, second = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(n)

    def thresholds() -> np.ndarray:
        return free[dims] + np.concatenate([[0], np.cumsum(np.exp(free[dims + 1 :]))])

    for step in range(1, steps + 1 if n else 1):
        above = np.concatenate([np.ones((n, 1)), _sigmoid((x @ free[:dims].astype(x.dtype))[:, None] - thresholds()), np.zeros((n, 1))], axis=1)
        low, high = above[rows, grades], above[rows, grades + 1]
        chance = np.maximum(low - high, 1e-12)
        slopes = np.zeros((n, top + 2))
        slopes[rows, grades] += low * (1 - low) / chance
        slopes[rows, grades + 1] -= high * (1 - high) / chance
        by_threshold = slopes[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves every later threshold
        gradient = np.concatenate([x.T @ (low + high - 1).astype(x.dtype) / n + l2 * free[:dims], later[:1], later[1:] * np.exp(free[dims + 1 :])])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        free -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(free[:dims].copy(), thresholds())
