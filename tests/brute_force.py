"""Brute-force reference implementations of the statistics, for tables that fit in memory."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def read_panel(source: str) -> pd.DataFrame:
    """Read the panel sorted by month and row ID, with infinities replaced by NaN and log arrivals as ``y``."""
    pdf = (
        pq.read_table(f"{source}/panel_snapshot.parquet")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )
    pdf["y"] = np.log1p(pdf.visitor_arrivals.where(pdf.visitor_arrivals > -1))
    return pdf.sort_values(["month", "row_id"])


def get_country_log_arrivals(
    source: str, min_length: int = 48
) -> dict[str, np.ndarray]:
    groups = read_panel(source).dropna(subset="y").groupby("country")
    return {
        country: group.y.to_numpy()
        for country, group in groups
        if len(group) >= min_length
    }


def get_total_log_arrivals(source: str) -> np.ndarray:
    monthly_totals = (
        read_panel(source)
        .dropna(subset="visitor_arrivals")
        .groupby("month")
        .visitor_arrivals.sum()
    )
    return np.log1p(monthly_totals[monthly_totals > -1].to_numpy())


def fit_standardized_ols(
    features: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit OLS on standardized features and return the minimum-norm coefficients and R-squared."""
    if np.ptp(y) == 0:
        return np.zeros(features.shape[1]), 1.0
    has_variance = np.ptp(features, axis=0) > 0
    scaled = (
        (features - features.mean(axis=0))
        / np.where(has_variance, features.std(axis=0), 1)
        * has_variance
    )
    coefficients = np.linalg.lstsq(scaled, y - y.mean(), rcond=1e-9)[0]
    return coefficients, float(1 - np.var(y - scaled @ coefficients) / np.var(y))


def dickey_fuller(x: np.ndarray) -> tuple:
    """Return the augmented Dickey-Fuller (used_lag, n_obs, statistic, p-value), using one OLS fit per lag."""
    n, diffs = len(x), np.diff(x)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_regression(lags: int, start: int) -> tuple[float, float]:
        t = np.arange(start, n - 1)
        design = np.column_stack(
            [x[t], np.ones(len(t)), *(diffs[t - lag] for lag in range(lags, 0, -1))]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, diffs[start:], rcond=1e-11)
        rss = np.sum((diffs[start:] - design @ coefficients) ** 2)
        if rank < lags + 2 or rss < 1e-20:
            raise ZeroDivisionError
        variance = (
            rss / (len(design) - lags - 2) * np.sum(np.linalg.pinv(design)[0] ** 2)
        )
        return len(design) * math.log(rss) + 2 * lags, float(
            coefficients[0] / math.sqrt(variance)
        )

    try:
        used_lag = min(range(max_lag + 1), key=lambda k: fit_regression(k, max_lag)[0])
        t = fit_regression(used_lag, used_lag)[1]
    except ZeroDivisionError:
        return None, None, None, None
    z_small_p = 2.1659 + 1.4412 * t + 0.038269 * t**2
    z_large_p = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    p_value = (
        0.0
        if t < -18.83
        else (
            1.0
            if t > 2.74
            else NormalDist().cdf(z_small_p if t <= -1.61 else z_large_p)
        )
    )
    return used_lag, n - used_lag - 1, t, p_value


def autocorrelations(y: np.ndarray) -> list[tuple]:
    """Return (lag, n_values, acf, pacf) of the 12-month difference, solving Yule-Walker separately per order."""
    x = y[12:] - y[:-12]
    if len(x) < 80:
        return []
    if np.ptp(x) == 0:
        return [(lag, len(x), None, None) for lag in range(41)]
    x = x - x.mean()
    acf = np.array([x[: len(x) - lag] @ x[lag:] / (x @ x) for lag in range(41)])
    lag_matrix = abs(np.subtract.outer(range(40), range(40)))
    pacf = [
        1.0,
        *(
            np.linalg.solve(acf[lag_matrix[:k, :k]], acf[1 : k + 1])[-1]
            for k in range(1, 41)
        ),
    ]
    return [(lag, len(x), float(acf[lag]), float(pacf[lag])) for lag in range(41)]


def baseline_forecast(train: np.ndarray) -> np.ndarray:
    values = list(train)
    for _ in range(24):
        values.append(values[-1] + values[-12] - values[-13])
    return np.array(values[-24:])


def rmse(actual: np.ndarray, predicted: np.ndarray) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def lag_polynomial(
    lag1_coef: float, lag2_coef: float, seasonal_coef: float
) -> np.ndarray:
    return np.convolve([1, lag1_coef, lag2_coef], [1, *[0] * 11, seasonal_coef])


def arma_filter(
    x: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Apply the ratio of two lag polynomials recursively, with zero initial conditions."""
    result = np.convolve(x, numerator)[: len(x)]
    for t in range(len(x)):
        n_lags = min(t, len(denominator) - 1)
        result[t] -= denominator[1 : n_lags + 1] @ result[t - n_lags : t][::-1]
    return result


def simulate_sarima(
    n: int, ar: np.ndarray, ma: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Simulate log arrivals whose differenced series follows the given AR and MA lag polynomials."""
    diffs = arma_filter(np.random.default_rng(seed).normal(0, 0.01, n), ma, ar)
    return 10 + arma_filter(diffs, np.ones(1), lag_polynomial(-1, 0, -1))


def exact_forecast(
    train: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the exact Gaussian log-likelihood of the differences (up to a constant) and optimal 24-step forecast."""
    diffs = np.diff(train[12:] - train[:-12])
    n = len(diffs)
    psi_weights = arma_filter(np.eye(1, 200)[0], ma, ar)
    autocovariances = np.pad(
        np.correlate(psi_weights, psi_weights, "full")[199:], (0, n + 24)
    )
    cov_matrix = autocovariances[abs(np.subtract.outer(range(n + 24), range(n)))]
    solution = np.linalg.solve(cov_matrix[:n], diffs)
    values = list(train)
    for predicted_diff in cov_matrix[n:] @ solution:
        values.append(predicted_diff + values[-1] + values[-12] - values[-13])
    return -n / 2 * math.log(diffs @ solution) - np.linalg.slogdet(cov_matrix[:n])[
        1
    ] / 2, np.array(values[-24:])
