"""The non-seasonal ARIMA(1,1,1) baseline, with standard errors and residual diagnostics."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from panelkit.models import sarima
from panelkit.models.lags import stack_series

_AR, _MA = 0, 2
_Z_95 = NormalDist().inv_cdf(0.975)


def _fit(y: np.ndarray) -> sarima.FitResults:
    return sarima.fit([np.diff(y)], [sarima.Order(1, 1)], ar_bound=1.0)


def estimates(y: np.ndarray, length: int) -> list[dict]:
    """Fit ``y`` and return one row with the coefficients, error variance and information criteria."""
    results = _fit(y)
    return [
        {
            "n_values": length,
            "ar1": results.parameters[0, _AR],
            "ma1": results.parameters[0, _MA],
            "sigma2": results.variances[0],
            "aic": results.aic()[0],
            "bic": results.bic()[0],
        }
    ]


def variance_ratio_p_value(ratio: float, dof: int) -> float:
    """Return the two-sided F-test p-value for the ratio of two sums of ``dof`` squared normal errors each.

    Half the log of the ratio has a density proportional to ``cosh(x) ** -dof``.
    """
    start = abs(math.log(ratio)) / 2
    width = 12 / math.sqrt(dof) + 40 / dof
    offsets = np.linspace(0, width, 20_001)
    tail_area, half_area = (
        np.trapezoid(np.cosh(lower + offsets) ** -dof, offsets)
        for lower in (start, 0.0)
    )
    return float(tail_area / half_area)


def _parameter_rows(params: dict[str, float], scores: np.ndarray) -> list[dict]:
    """Build one row per parameter, with standard errors from the outer product of gradients (OPG)."""
    information = scores @ scores.T
    scales = np.outer(*2 * [np.sqrt(np.diag(information))])
    is_identified = scales.all() and np.linalg.cond(information / scales) < 1e12
    std_errors = (
        np.sqrt(np.diag(np.linalg.inv(information / scales) / scales))
        if is_identified
        else [np.nan] * len(params)
    )
    return [
        {
            "kind": "parameter",
            "name": name,
            "value": value,
            "std_error": std_error,
            "z": value / std_error,
            "p_value": math.erfc(abs(value / std_error) / math.sqrt(2)),
            "ci_lower": value - _Z_95 * std_error,
            "ci_upper": value + _Z_95 * std_error,
        }
        for (name, value), std_error in zip(params.items(), std_errors)
    ]


def _diagnostic_test_rows(residuals: np.ndarray) -> list[dict]:
    """Run the Ljung-Box (lag 1), Jarque-Bera and heteroskedasticity (last third vs. first third) tests."""
    n = len(residuals)
    n_third = round(len(residuals) / 3)
    standardised = (residuals - residuals.mean()) / residuals.std()
    ljung_box = n * (n + 2) * (standardised[1:] @ standardised[:-1] / n) ** 2 / (n - 1)
    skewness = np.mean(standardised**3)
    kurtosis = np.mean(standardised**4)
    jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    first_sse = np.sum(residuals[:n_third] ** 2)
    last_sse = np.sum(residuals[-n_third:] ** 2)
    ratio = last_sse / first_sse if first_sse > 0 and last_sse > 0 else np.nan
    tests = {
        "ljung_box_lag_1": (ljung_box, math.erfc(math.sqrt(ljung_box / 2))),
        "jarque_bera": (jarque_bera, math.exp(-jarque_bera / 2)),
        "heteroskedasticity": (ratio, variance_ratio_p_value(ratio, n_third)),
    }
    return [
        *(
            {"kind": "test", "name": name, "value": value, "p_value": p}
            for name, (value, p) in tests.items()
        ),
        {"kind": "residuals", "name": "skewness", "value": skewness},
        {"kind": "residuals", "name": "kurtosis", "value": kurtosis},
    ]


def diagnostics(y: np.ndarray, length: int) -> list[dict]:
    """Return rows of kind fit, parameter, test and residuals. A perfect fit returns only the ``n_values`` row."""
    results = _fit(y)
    rows = [{"kind": "fit", "name": "n_values", "value": float(length)}]
    variance = results.variances[0]
    if variance <= sarima.PERFECT_FIT_TOLERANCE:
        return rows
    log_likelihood = results.log_likelihoods()[0]
    criteria = {
        "log_likelihood": log_likelihood,
        "aic": results.aic()[0],
        "bic": results.bic()[0],
        "hqic": 2
        * results.n_parameters[0]
        * math.log(math.log(results.n_differences[0]))
        - 2 * log_likelihood,
    }
    rows += [
        {"kind": "fit", "name": name, "value": value}
        for name, value in criteria.items()
    ]
    y_diff = np.diff(y)
    jac_and_resid = np.array(
        sarima.jacobian_and_residuals(stack_series([y_diff]), results.parameters)
    )[:, -len(y_diff) :, 0]
    residuals = jac_and_resid[-1]
    scores = (
        np.vstack(
            [residuals * jac_and_resid[[_AR, _MA]], (residuals**2 / variance - 1) / 2]
        )
        / variance
    )
    params = {
        "ar1": results.parameters[0, _AR],
        "ma1": results.parameters[0, _MA],
        "sigma2": variance,
    }
    with np.errstate(all="ignore"):
        return rows + _parameter_rows(params, scores) + _diagnostic_test_rows(residuals)
