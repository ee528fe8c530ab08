"""Logistic regression on a sparse matrix that fits in memory."""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_columns(self, column_indices: np.ndarray) -> SparseMatrix:
        """Select the given columns and reindex them from zero."""
        column_map = np.full(self.shape[1], -1, np.int32)
        column_map[column_indices] = np.arange(len(column_indices))
        entries = np.flatnonzero((column_map >= 0)[self.columns])
        rows = self.rows[entries].astype(np.intp)
        columns = column_map[self.columns[entries]].astype(np.intp)
        return SparseMatrix(
            rows, columns, self.values[entries], (self.shape[0], len(column_indices))
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return this matrix with the columns of a dense matrix appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, columns + self.shape[1]),
            np.append(self.values, dense),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
    max_iter: int = 80,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising weighted log loss plus ``l2_penalty / 2`` times their squared L2 norm."""
    features_t = features.transposed()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )
        return (
            loss,
            features_t.times(sample_weights * (sigmoid(logits) - labels))
            + l2_penalty * weights,
        )

    weights, history = np.zeros(features.shape[1]), deque(maxlen=10)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
