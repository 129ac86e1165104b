"""Logistic regression with sparse features and soft labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from panelkit.llm.batches import lengths_to_offsets, segment_sums
from panelkit.llm.boosted_trees import sigmoid

_LBFGS_HISTORY_SIZE = 8


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strongly convex objective using L-BFGS with backtracking line search, until the loss converges."""
    (loss, grad), history = objective(params), []
    while True:
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1.0
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ) + 1e-12:
            direction /= 2
        if loss - trial[0] <= 1e-5 * loss + 1e-12:
            return params + direction
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (direction, trial[1] - grad)]
        params, (loss, grad) = params + direction, trial


def fit_logistic(
    dense: np.ndarray,
    sparse: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_sparse: int,
    labels: np.ndarray,
    penalties: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the dense and sparse feature weights, each with its own L2 penalty.

    ``sparse`` holds the concatenated column indices, their values, and the number of entries per row.
    """
    col_indices, values, row_lengths = sparse
    offsets = lengths_to_offsets(row_lengths)
    n_dense = dense.shape[1]
    # The dense features are strongly correlated, so whitening them greatly reduces the number of iterations.
    whitening = np.linalg.inv(
        np.linalg.cholesky(dense.T @ dense / 500 + penalties[0] * np.eye(n_dense))
    ).T

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        dense_weights = whitening @ params[:n_dense]
        sparse_weights = params[n_dense:]
        logits = dense @ dense_weights + segment_sums(
            sparse_weights[col_indices] * values, offsets
        )
        error = sigmoid(logits) - labels
        penalty = (
            penalties[0] * dense_weights @ dense_weights
            + penalties[1] * sparse_weights @ sparse_weights
        ) / 2
        loss = np.logaddexp(0, logits).sum() - labels @ logits + penalty
        sparse_grad = (
            np.bincount(col_indices, np.repeat(error, row_lengths) * values, n_sparse)
            + penalties[1] * sparse_weights
        )
        return loss, np.concatenate(
            [(error @ dense + penalties[0] * dense_weights) @ whitening, sparse_grad]
        )

    params = _minimise(loss_and_grad, np.zeros(n_dense + n_sparse))
    return whitening @ params[:n_dense], params[n_dense:]
