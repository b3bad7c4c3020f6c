"""Utilities for fitting the operators' small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IndicatorMatrix:
    """Sparse binary matrix in coordinate (COO) format, with a 1 at each (``rows[i]``, ``columns[i]``)."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def transpose(self) -> IndicatorMatrix:
        return IndicatorMatrix(self.columns, self.rows, self.shape[::-1])


@dataclass(frozen=True)
class BlockMatrix:
    """Matrix partitioned into ``blocks`` of rows, or of columns if ``is_transposed`` is set.

    Multiplication only needs working memory for one block at a time.
    """

    blocks: Sequence[IndicatorMatrix]
    is_transposed: bool = False

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        if not self.is_transposed:
            return np.concatenate([block @ vector for block in self.blocks])
        parts = np.split(vector, np.cumsum([block.shape[1] for block in self.blocks]))
        return sum(block @ part for block, part in zip(self.blocks, parts))

    def transpose(self) -> BlockMatrix:
        return BlockMatrix(
            [block.transpose() for block in self.blocks], not self.is_transposed
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray | BlockMatrix,
    labels: np.ndarray,
    prior: np.ndarray,
    strength: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression and return its weights, with the intercept last.

    ``strength`` controls L2 regularization towards ``prior``, and ``counts`` are sample weights.
    """
    transposed = features.transpose()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights[:-1] + weights[-1]
        prior_diff = weights - prior
        errors = counts * (sigmoid(log_odds) - labels)
        loss = np.sum(
            counts * (np.logaddexp(0, log_odds) - labels * log_odds)
        ) + strength / 2 * _dot(prior_diff, prior_diff)
        return (
            loss,
            np.append(transposed @ errors, errors.sum()) + strength * prior_diff,
        )

    return minimize(loss_and_gradient, np.asarray(prior, float))


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimize a loss function using L-BFGS with a backtracking line search."""
    x, history = x0, deque(maxlen=10)
    loss, gradient = loss_and_gradient(x)
    for _ in range(max_iter):
        direction = _descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(20):
            step = step_size * direction
            next_loss, next_gradient = loss_and_gradient(x + step)
            if next_loss <= loss + 1e-4 * _dot(gradient, step):
                break
        if loss - next_loss <= 1e-6 * abs(loss):
            break
        if _dot(step, next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        loss = next_loss
        gradient = next_gradient
    return x


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(_dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_diff))
        direction = direction - alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction = (
        direction * _dot(step, gradient_diff) / _dot(gradient_diff, gradient_diff)
    )
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - _dot(gradient_diff, direction) / _dot(step, gradient_diff))
            * step
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product in a fixed summation order. Multithreading would make weights depend on core count."""
    return float(np.sum(left * right))
