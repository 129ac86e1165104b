"""Augmented Dickey-Fuller (ADF) test with a constant, computed from additive per-chunk statistics.

The first difference of x is regressed on a constant, the lagged level and k lagged differences. All values
of k share one Gram matrix, whose Cholesky factor gives every residual sum of squares at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelkit.models.lags import PERIOD
from panelkit.models.piece import SeriesChunk

# Labels of the tested series, indexed by differencing order.
SERIES = ("level", "diff_1")

# MacKinnon's (1994) p-value approximation for one series with a constant: polynomials in the
# statistic (lowest power first) for either side of the split point, and the range where they are valid.
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
SPLIT, LOWEST, HIGHEST = -1.61, -18.83, 2.74

# A column is collinear if its residual sum of squares is below this fraction of its total, or is rounding noise.
COLLINEARITY_TOLERANCE = 1e-12
NOISE_FLOOR = 1e-26


def max_lag(n: int) -> int:
    """Return the maximum lag by Schwert's (1989) rule, capped to leave residual degrees of freedom."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)


def p_value(statistic: float) -> float:
    """Return the approximate p-value of an ADF statistic under the unit-root null hypothesis."""
    if not LOWEST <= statistic <= HIGHEST:
        return float(statistic > HIGHEST)
    z = np.polynomial.polynomial.polyval(
        statistic, SMALL_P_COEFFICIENTS if statistic <= SPLIT else LARGE_P_COEFFICIENTS
    )
    return math.erfc(-z / math.sqrt(2)) / 2


def _products(x: np.ndarray, n_lags: int, centers: Sequence[float]) -> np.ndarray:
    """Compute the Gram matrix of the constant, lagged level, ``n_lags`` lagged differences and current difference.

    Levels and differences are centered on the two ``centers``; the constant term absorbs the shift.
    """
    if len(x) < n_lags + 2:
        return np.zeros((n_lags + 3, n_lags + 3))
    diffs = sliding_window_view(np.diff(x) - centers[1], n_lags + 1)[:, ::-1]
    design = np.column_stack(
        [np.ones(len(diffs)), x[n_lags:-1] - centers[0], diffs[:, 1:], diffs[:, 0]]
    )
    return design.T @ design


def summarize(piece: SeriesChunk) -> np.ndarray:
    """Return the chunk's contribution to each test's maximum-lag Gram matrix, the centers and the initial values."""
    grams = []
    centers = np.array([piece.mean, piece.yearly_change / PERIOD, 0])
    for diff_order in range(len(SERIES)):
        n_lags = max_lag(piece.length - diff_order)
        window = piece.values[max(piece.borrowed - n_lags - 1 - diff_order, 0) :]
        grams.append(
            _products(np.diff(window, diff_order), n_lags, centers[diff_order:]).ravel()
        )
    return np.concatenate(
        [
            *grams,
            centers * (piece.borrowed == 0),
            piece.excerpt(0, max_lag(piece.length) + 2),
        ]
    )


def _cholesky_factor(gram: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor, raising ``LinAlgError`` if regressors are collinear or the fit is perfect."""
    factor = np.linalg.cholesky(gram)
    if (
        np.diag(factor) ** 2
        <= COLLINEARITY_TOLERANCE * np.diag(gram) + NOISE_FLOOR * gram[0, 0]
    ).any():
        raise np.linalg.LinAlgError("dependent columns")
    return factor


def _run_adf_test(
    gram: np.ndarray, initial_values: np.ndarray, n: int, centers: np.ndarray
) -> dict:
    lag_limit = len(gram) - 3
    sequential_ss = _cholesky_factor(gram)[-1, 2:] ** 2
    rss = np.cumsum(sequential_ss[::-1])[::-1]
    best_lag = int(
        np.argmin((n - lag_limit - 1) * np.log(rss) + 2 * np.arange(lag_limit + 1))
    )
    # Refit at the selected lag, adding back the leading observations that the maximum lag excluded.
    selected_idx = [*range(best_lag + 2), lag_limit + 2]
    refit_gram = gram[np.ix_(selected_idx, selected_idx)] + _products(
        initial_values[: lag_limit + 1], best_lag, centers
    )
    # Make the lagged level the last regressor so its t-statistic can be read from the Cholesky factor.
    column_order = [0, *range(2, best_lag + 2), 1, best_lag + 2]
    factor = _cholesky_factor(refit_gram[np.ix_(column_order, column_order)])
    n_obs = n - best_lag - 1
    statistic = factor[-1, -2] / factor[-1, -1] * math.sqrt(n_obs - best_lag - 2)
    return {
        "used_lag": best_lag,
        "n_obs": n_obs,
        "adf_statistic": statistic,
        "p_value": p_value(statistic),
    }


def conclude(sums: np.ndarray, length: int) -> list[dict]:
    """Return one row per tested series, omitting the results if a regression is singular or fits perfectly."""
    sizes = [max_lag(length - diff_order) + 3 for diff_order in range(len(SERIES))]
    *grams, centers, initial_values = np.split(
        sums, np.cumsum([*np.square(sizes), len(SERIES) + 1])
    )
    rows = []
    for diff_order, (name, size, gram) in enumerate(zip(SERIES, sizes, grams)):
        try:
            results = _run_adf_test(
                gram.reshape(size, size),
                np.diff(initial_values, diff_order),
                length - diff_order,
                centers[diff_order:],
            )
        except np.linalg.LinAlgError:
            results = {}
        rows.append({"series": name, **results})
    return rows
