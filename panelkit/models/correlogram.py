"""ACF and PACF of a seasonally differenced series, computed from additive per-chunk statistics."""

from __future__ import annotations

import numpy as np

from panelkit.models.lags import PERIOD
from panelkit.models.piece import SeriesChunk

MAX_LAG = 40
LOOKBACK = PERIOD + MAX_LAG
# Differences count as constant if their variance is below this fraction of their mean square, or is rounding noise.
CONSTANT_TOLERANCE = 1e-12
NOISE_FLOOR = 1e-24


def summarize(piece: SeriesChunk) -> np.ndarray:
    """Return the chunk's per-lag sums of d[t] * d[t - lag], d[t] and d[t - lag] for centered seasonal differences d."""
    diffs = piece.values[PERIOD:] - piece.values[:-PERIOD] - piece.yearly_change
    if len(diffs) == 0:
        return np.zeros(3 * (MAX_LAG + 1))
    owned_mask = 1.0 * (np.arange(len(diffs)) + PERIOD >= piece.borrowed)

    def cross_correlate(current: np.ndarray, lagged: np.ndarray) -> np.ndarray:
        return np.correlate(np.pad(current, (0, MAX_LAG)), lagged)

    ones = np.ones(len(diffs))
    return np.concatenate(
        [
            cross_correlate(owned_mask * diffs, diffs),
            cross_correlate(owned_mask * diffs, ones),
            cross_correlate(owned_mask, diffs),
        ]
    )


def partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF (the last Yule-Walker coefficient of each order) with the Durbin-Levinson recursion."""
    pacf, ar_coefs, variance = [1.0], np.zeros(0), 1.0
    for lag in range(1, len(acf)):
        reflection_coef = (acf[lag] - ar_coefs @ acf[lag - 1 : 0 : -1]) / variance
        ar_coefs = np.append(
            ar_coefs - reflection_coef * ar_coefs[::-1], reflection_coef
        )
        variance *= 1 - reflection_coef * reflection_coef
        pacf.append(reflection_coef)
    return np.clip(pacf, -1, 1)


def conclude(sums: np.ndarray, length: int) -> list[dict]:
    """Return one row per lag from the aggregated sums, omitting acf and pacf if the differences are constant."""
    cross_products, current_sums, lagged_sums = sums.reshape(3, -1)
    n, lags = length - PERIOD, np.arange(MAX_LAG + 1)
    mean = current_sums[0] / n
    centered_products = (
        cross_products - mean * (current_sums + lagged_sums) + (n - lags) * mean**2
    )
    rows = [{"lag": lag, "n_values": n} for lag in lags.tolist()]
    if centered_products[0] <= CONSTANT_TOLERANCE * cross_products[0] + NOISE_FLOOR * n:
        return rows
    acf = np.clip(centered_products / centered_products[0], -1, 1)
    return [
        {**row, "acf": a, "pacf": p}
        for row, a, p in zip(rows, acf, partial_autocorrelations(acf))
    ]
