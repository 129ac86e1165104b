"""Ordinary least squares computed from the means and covariances of the variables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Relative eigenvalue cutoff below which standardized features are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12


class LinearFit(NamedTuple):
    """A fitted linear model. ``weights`` apply to standardized features and ``slopes`` to raw features."""

    n_rows: int
    means: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray
    target_mean: float
    target_variance: float
    r2: float
    unique: bool


def fit_linear(
    n_rows: int, means: np.ndarray, covariances: np.ndarray, is_varying: np.ndarray
) -> LinearFit:
    """Regress the last variable on the others, given the upper triangle of their covariance matrix.

    Constant features (``is_varying`` is false) get zero weight; collinear ones get the minimum-norm solution.
    """
    n_vars = len(means)
    cov_matrix = np.zeros((n_vars, n_vars))
    cov_matrix[np.triu_indices(n_vars)] = covariances
    cov_matrix = np.where(
        np.outer(is_varying, is_varying), cov_matrix + np.triu(cov_matrix, 1).T, 0.0
    )
    variances = np.diag(cov_matrix)
    scales = np.sqrt(np.where(variances > 0, variances, 1.0))[:-1]
    correlations = cov_matrix[:-1, :-1] / np.outer(scales, scales)
    target_cov = cov_matrix[:-1, -1] / scales
    if np.isfinite(cov_matrix).all():
        weights = (
            np.linalg.pinv(correlations, rcond=COLLINEARITY_TOLERANCE, hermitian=True)
            @ target_cov
        )
        weights = np.where(variances[:-1] > 0, weights, 0.0)
        is_full_rank = (
            np.linalg.matrix_rank(
                correlations, tol=COLLINEARITY_TOLERANCE * n_vars, hermitian=True
            )
            == n_vars - 1
        )
    else:
        weights = np.full(n_vars - 1, np.nan)
        is_full_rank = False
    r2 = (
        float(np.clip(weights @ target_cov / variances[-1], 0.0, 1.0))
        if variances[-1] > 0
        else 1.0
    )
    return LinearFit(
        n_rows,
        means[:-1],
        weights,
        weights / scales,
        float(means[-1]),
        float(variances[-1]),
        r2,
        bool(is_full_rank),
    )
