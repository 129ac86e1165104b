"""Seasonal ARIMA (p,1,q)(P,1,Q) with period 12, fitted by conditional Gaussian likelihood.

With w the differenced series and B the lag operator, the model is

    (1 - phi1*B - phi2*B^2)(1 - Phi*B^12) w = (1 + theta1*B + theta2*B^2)(1 + Theta*B^12) e

with w and e zero before the series starts (Box and Jenkins, Time Series Analysis, chapter 7).
The residual sum of squares (RSS) is minimized by damped Gauss-Newton steps, batched over models and series.
Autoregressive (AR) terms are unconstrained. Moving-average (MA) terms are constrained to be invertible.
The constraint can be relaxed after convergence; starting unconstrained often ends at a worse optimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from panelkit.models.lags import (
    PERIOD,
    LagPolynomial,
    impulses,
    stack_series,
    inverse_filter_in_place,
)

DIFFERENCING_OFFSET = PERIOD + 1
# The maximum lag of the polynomials, and the number of past values in the state of each of the three recursions.
MAX_FILTER_LAG = PERIOD + 2
STATE_SIZES = (MAX_FILTER_LAG, 2, PERIOD)

# A fit that has not converged after this many iterations is treated as failed.
MAX_STEPS = 2000
# A fit has converged when a step would add less than this to the log-likelihood.
LIKELIHOOD_TOLERANCE = 1e-3
# A mean squared error this small is rounding noise; the likelihood of such a fit is unbounded.
PERFECT_FIT_TOLERANCE = 1e-24
# Minimum relative ridge added to the Hessian diagonal, so that no model makes the batched solve singular.
RIDGE = 1e-12
INITIAL_DAMPING = 1e-2
# Models are filtered in groups small enough to fit in the CPU cache but large enough to amortize NumPy call overhead.
VALUES_PER_GROUP = 2**17
MIN_MODELS_PER_GROUP = 64
# Batch size limits for year-by-year filtering. From the minimum up, even a single month amortizes the call overhead.
LEAST_MODELS_BY_YEAR = 400
MOST_MODELS_BY_YEAR = 4096


class Order(NamedTuple):
    """The numbers of autoregressive (p) and moving-average (q) terms."""

    p: int
    q: int
    seasonal_p: int = 0
    seasonal_q: int = 0


class FitResults(NamedTuple):
    """One row per series and model. The six parameters are phi1, phi2, theta1 / (1 + theta2), theta2, Phi and Theta.

    The variance is NaN for fits that did not converge.
    """

    parameters: np.ndarray
    variances: np.ndarray
    n_parameters: np.ndarray
    n_differences: np.ndarray

    def log_likelihoods(self) -> np.ndarray:
        """Return each fit's log-likelihood. Perfect fits yield NaN, which propagates to AIC and BIC."""
        variances = np.where(
            self.variances > PERFECT_FIT_TOLERANCE, self.variances, np.nan
        )
        return -self.n_differences / 2 * (np.log(2 * np.pi * variances) + 1)

    def aic(self) -> np.ndarray:
        return 2 * self.n_parameters - 2 * self.log_likelihoods()

    def bic(self) -> np.ndarray:
        return (
            np.log(self.n_differences) * self.n_parameters - 2 * self.log_likelihoods()
        )


def difference(y: np.ndarray) -> np.ndarray:
    """Apply seasonal differencing followed by first differencing."""
    return np.diff(y[PERIOD:] - y[:-PERIOD])


def _lag_polynomials(
    parameters: np.ndarray,
) -> tuple[LagPolynomial, LagPolynomial, LagPolynomial, LagPolynomial]:
    """Build the models' AR, seasonal AR, MA and seasonal MA polynomials, in that order."""
    ar1, ar2, ma_ratio, ma2, seasonal_ar, seasonal_ma = parameters.T.copy()
    ma1 = ma_ratio * (1 + ma2)
    return (
        LagPolynomial(1, -ar1, -ar2),
        LagPolynomial(PERIOD, -seasonal_ar),
        LagPolynomial(1, ma1, ma2),
        LagPolynomial(PERIOD, seasonal_ma),
    )


def _inverse_filter(
    x: np.ndarray, factors: Sequence[LagPolynomial], past_outputs: np.ndarray | None
) -> np.ndarray:
    """Invert each factor. Given ``past_outputs``, replace the first two years with inputs that reproduce them."""
    if past_outputs is not None:
        warmup = np.pad(past_outputs, [(2 * PERIOD - len(past_outputs), 0), (0, 0)])
        for factor in factors:
            warmup = factor.apply(warmup)
        x = np.concatenate([warmup, x[len(warmup) :]])
    for factor in factors:
        x = factor.undo(x)
    return x


def run_filter(
    w: np.ndarray, parameters: np.ndarray, state: np.ndarray | None = None
) -> tuple[list, np.ndarray]:
    """Return the output of ``jacobian_and_residuals`` together with the final filter state.

    When resuming from ``state``, ``w`` must start with two years of zeros instead of one.
    """
    ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(parameters)
    initial_states = (
        [None] * 3 if state is None else np.split(state, np.cumsum(STATE_SIZES[:-1]))
    )
    filtered = _inverse_filter(w, [ma, seasonal_ma], initial_states[0])
    d_ar = seasonal_ar.apply(filtered)
    residuals = ar.apply(d_ar)
    d_ma = _inverse_filter(residuals, [ma], initial_states[1])
    d_seasonal_ma = _inverse_filter(residuals, [seasonal_ma], initial_states[2])

    def shift(x: np.ndarray, lag: int) -> np.ndarray:
        return x[(PERIOD if state is None else 2 * PERIOD) - lag : len(x) - lag]

    outputs = [
        shift(d_ar, 1),
        shift(d_ar, 2),
        (1 + ma.second) * shift(d_ma, 1),
        parameters[:, 2] * shift(d_ma, 1) + shift(d_ma, 2),
        shift(ar.apply(filtered), PERIOD),
        shift(d_seasonal_ma, PERIOD),
        shift(residuals, 0),
    ]
    return outputs, np.concatenate(
        [x[-size:] for x, size in zip([filtered, d_ma, d_seasonal_ma], STATE_SIZES)]
    )


def jacobian_and_residuals(w: np.ndarray, parameters: np.ndarray) -> list[np.ndarray]:
    """Return the derivatives of the one-step predictions with respect to each parameter, followed by the residuals.

    ``w`` has one column per row of ``parameters`` and starts with a year of zero padding, which the output omits.
    """
    return run_filter(w, parameters)[0]


def transition_matrix(parameters: np.ndarray, n_years: int) -> np.ndarray:
    """Return the matrix that advances one model's filter state by ``n_years`` of zero input."""
    state_size = sum(STATE_SIZES)
    annual_transition = run_filter(
        np.zeros((3 * PERIOD, state_size)),
        np.tile(parameters, (state_size, 1)),
        np.eye(state_size),
    )[1]
    return np.linalg.matrix_power(annual_transition, n_years)


def inner_products(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the 7x7 Gram matrix of each model's ``jacobian_and_residuals``."""
    gram = np.empty((vectors[0].shape[1], len(vectors), len(vectors)))
    for i, j in combinations_with_replacement(range(len(vectors)), 2):
        gram[:, i, j] = gram[:, j, i] = np.einsum("tm,tm->m", vectors[i], vectors[j])
    return gram


def _iter_model_groups(
    w: np.ndarray, owners: np.ndarray, parameters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of model indices with their series' columns of ``w``, trimming excess years of zero padding.

    Models are sorted by number of MA terms, because a group skips the terms that none of its models use.
    """
    sorted_idx = np.argsort(np.count_nonzero(parameters[:, 2:4], axis=1), kind="stable")
    group_size = max(MIN_MODELS_PER_GROUP, VALUES_PER_GROUP // len(w))
    for model_idx in np.array_split(sorted_idx, -(-len(sorted_idx) // group_size)):
        series_idx, column_idx = np.unique(owners[model_idx], return_inverse=True)
        group_w = w.take(series_idx, axis=1)
        years_to_trim = max(group_w.any(axis=1).argmax() // PERIOD - 1, 0)
        yield model_idx, group_w[years_to_trim * PERIOD :].take(column_idx, axis=1)


def _inner_products_by_year(
    w: np.ndarray, owners: np.ndarray, parameters: np.ndarray, start_rows: np.ndarray
) -> np.ndarray:
    """Compute ``inner_products`` for many models, keeping only two years of each recursion in memory.

    Models must be sorted by ``start_rows``, the row of ``w`` where each one's series begins and it becomes active.
    """
    ar1, ar2, ma_ratio, ma2, seasonal_ar, seasonal_ma = parameters.T
    coefs = np.array([ar1, ar2, ma_ratio * (1 + ma2), ma2, seasonal_ar, seasonal_ma])
    ma_scale = 1 + ma2
    # Each of the six recursions buffers one year, preceded by the last two months of the previous year.
    current, previous = np.zeros((2, 6, MAX_FILTER_LAG, len(owners)))
    gram = np.zeros((7, 7, len(owners)))
    for year_start in range(start_rows[0] - start_rows[0] % PERIOD, len(w), PERIOD):
        current, previous, n_active = (
            previous,
            current,
            np.searchsorted(start_rows, year_start + PERIOD),
        )
        current[:, :2, :n_active] = previous[:, -2:, :n_active]
        ar1, ar2, ma1, ma2, seasonal_ar, seasonal_ma = coefs[:, :n_active]
        ma_inverted, d_ar, d_ma, filtered, d_seasonal_ar, d_seasonal_ma = current[
            :, :, :n_active
        ]
        prev_filtered, prev_d_seasonal_ar, prev_d_seasonal_ma = previous[
            3:, 2:, :n_active
        ]

        ma_inverted[2:] = w[year_start : year_start + PERIOD].take(
            owners[:n_active], axis=1
        )
        inverse_filter_in_place(ma_inverted, ma1, ma2)
        np.subtract(ma_inverted[2:], seasonal_ma * prev_filtered, out=filtered[2:])
        np.subtract(filtered[2:], seasonal_ar * prev_filtered, out=d_ar[2:])
        np.subtract(
            filtered[2:] - ar1 * filtered[1:-1],
            ar2 * filtered[:-2],
            out=d_seasonal_ar[2:],
        )
        d_ma[2:] = residuals = d_seasonal_ar[2:] - seasonal_ar * prev_d_seasonal_ar
        inverse_filter_in_place(d_ma, ma1, ma2)
        np.subtract(residuals, seasonal_ma * prev_d_seasonal_ma, out=d_seasonal_ma[2:])

        vectors = [
            d_ar[1:-1],
            d_ar[:-2],
            d_ma[1:-1],
            d_ma[:-2],
            prev_d_seasonal_ar,
            prev_d_seasonal_ma,
            residuals,
        ]
        for i, j in combinations_with_replacement(range(len(vectors)), 2):
            gram[i, j, :n_active] += np.einsum("tm,tm->m", vectors[i], vectors[j])
    upper_idx = np.triu_indices(7, 1)
    gram[upper_idx[::-1]] = gram[upper_idx]
    # Chain rule: convert derivatives with respect to theta1 and theta2 to the reparameterized MA terms.
    for view in (gram, gram.swapaxes(0, 1)):
        view[3] += ma_ratio * view[2]
        view[2] *= ma_scale
    return gram.T


def _products(w: np.ndarray, owners: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    gram = np.empty((len(owners), 7, 7))
    if len(owners) < LEAST_MODELS_BY_YEAR:
        for model_idx, group_w in _iter_model_groups(w, owners, parameters):
            gram[model_idx] = inner_products(
                jacobian_and_residuals(group_w, parameters[model_idx])
            )
    else:
        start_rows = (w != 0).argmax(axis=0)[owners]
        for model_idx in np.array_split(
            np.argsort(start_rows, kind="stable"),
            -(-len(owners) // MOST_MODELS_BY_YEAR),
        ):
            gram[model_idx] = _inner_products_by_year(
                w, owners[model_idx], parameters[model_idx], start_rows[model_idx]
            )
    return gram


def _last_residuals(
    w: np.ndarray, owners: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    residuals = np.empty((MAX_FILTER_LAG, len(owners)))
    for model_idx, group_w in _iter_model_groups(w, owners, parameters):
        ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(parameters[model_idx])
        residuals[:, model_idx] = ar.apply(
            seasonal_ar.apply(seasonal_ma.undo(ma.undo(group_w)))
        )[-MAX_FILTER_LAG:]
    return residuals


def _find_dominated_fits(
    rss: np.ndarray, converged: np.ndarray, nested: np.ndarray, series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return converged fits of ``series`` with higher RSS than a converged nested fit, and the best such fit for each."""
    fit_idx = series[:, None] * len(nested) + np.arange(len(nested))
    nested_rss = np.where(
        nested, np.where(converged[fit_idx], rss[fit_idx], np.inf)[:, None], np.inf
    )
    dominated = converged[fit_idx] & (nested_rss.min(axis=2) < rss[fit_idx])
    return fit_idx[dominated], fit_idx[dominated] - fit_idx[dominated] % len(
        nested
    ) + nested_rss[dominated].argmin(axis=1)


def minimize(
    compute_gram: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_differences: Sequence[int],
    orders: Sequence[Order],
    ar_bound: float = np.inf,
    invertible: bool = True,
) -> FitResults:
    """Fit every order to every series. ``compute_gram`` maps series indices and parameters to ``inner_products``.

    Each fit iterates and converges independently. A fit that ends worse than one of its nested models
    restarts from that model's parameters, so its final result is at least as good.
    """
    series_idx = np.arange(len(n_differences))
    owners = series_idx.repeat(len(orders))
    n_obs = np.repeat(n_differences, len(orders))
    term_mask = np.array(
        [[p > 0, p > 1, q > 0, q > 1, sp > 0, sq > 0] for p, q, sp, sq in orders]
    )
    param_mask = np.tile(term_mask, (len(series_idx), 1))
    nested = (term_mask[:, None] >= term_mask).all(axis=2)
    parameters = np.zeros(param_mask.shape)
    n_steps = np.zeros(len(owners), int)
    gram = compute_gram(series_idx, parameters[: len(series_idx)])[owners]
    for ma_bound in [1] if invertible else [1, np.inf]:
        bounds = np.array([ar_bound, ar_bound, ma_bound, ma_bound, ar_bound, ma_bound])
        damping = np.full(len(owners), INITIAL_DAMPING)
        stopped = ~param_mask.any(axis=1)
        while len(pending := np.flatnonzero(~stopped)):
            stopped[:] = True
            active = pending[
                (gram[pending, 6, 6] > n_obs[pending] * PERFECT_FIT_TOLERANCE)
                & (n_steps[pending] <= MAX_STEPS)
            ]
            current_params = parameters[active]
            rss = gram[active, 6, 6]
            descent = gram[active, :6, 6]
            free_mask = param_mask[active] & ~(
                (abs(current_params) >= bounds) & (current_params * descent > 0)
            )
            hessian = gram[active, :6, :6] * (
                free_mask[:, :, None] & free_mask[:, None, :]
            )
            damped_hessian = hessian + np.eye(6) * np.maximum(
                (damping[active] * rss)[:, None, None], RIDGE * hessian
            )
            steps = np.linalg.solve(damped_hessian, (descent * free_mask)[:, :, None])[
                :, :, 0
            ]
            can_improve = (
                n_obs[active] / 2 * (steps * descent).sum(axis=1)
                > LIKELIHOOD_TOLERANCE * rss
            )
            if len(active := active[can_improve]):
                trial_params = np.clip(
                    (current_params + steps)[can_improve], -bounds, bounds
                )
                trial_gram = compute_gram(owners[active], trial_params)
                accepted = np.isfinite(trial_gram).all(axis=(1, 2)) & (
                    trial_gram[:, 6, 6] < rss[can_improve]
                )
                parameters[active[accepted]], gram[active[accepted]] = (
                    trial_params[accepted],
                    trial_gram[accepted],
                )
                damping[active] = np.maximum(
                    damping[active] * np.where(accepted, 0.2, 8), 1e-6
                )
                n_steps[active] += 1
                stopped[active] = False
            # Dominance only changes when a fit stops, so recheck just the series with a newly stopped fit.
            changed_series = np.unique(owners[pending[stopped[pending]]])
            dominated, best_nested = _find_dominated_fits(
                gram[:, 6, 6], stopped & (n_steps <= MAX_STEPS), nested, changed_series
            )
            parameters[dominated], gram[dominated] = (
                parameters[best_nested],
                gram[best_nested],
            )
            damping[dominated], stopped[dominated] = INITIAL_DAMPING, False
    variances = np.where(n_steps <= MAX_STEPS, gram[:, 6, 6] / n_obs, np.nan)
    return FitResults(parameters, variances, param_mask.sum(axis=1) + 1, n_obs)


def fit(
    changes: Sequence[np.ndarray], orders: Sequence[Order], **bounds: float
) -> FitResults:
    """Run ``minimize`` on in-memory differenced series."""
    return minimize(
        partial(_products, stack_series(changes)),
        list(map(len, changes)),
        orders,
        **bounds,
    )


def forecast(
    series: Sequence[np.ndarray],
    parameters: np.ndarray,
    horizon: int,
    errors: np.ndarray | None = None,
) -> np.ndarray:
    """Forecast the next ``horizon`` values, with one row per series and model, aligned with ``parameters``.

    If ``errors`` provides a column of final residuals for each model, only the tail of each series is needed.
    """
    ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(parameters)
    owners = np.arange(len(series)).repeat(len(parameters) // len(series))
    ar_weights, ma_weights = (
        nonseasonal.apply(
            seasonal.apply(impulses(MAX_FILTER_LAG + 1, len(parameters)))
        )[-MAX_FILTER_LAG:][::-1]
        for nonseasonal, seasonal in [(ar, seasonal_ar), (ma, seasonal_ma)]
    )
    levels, diffs = stack_series([y[-MAX_FILTER_LAG:] for y in series]), stack_series(
        list(map(difference, series))
    )
    errors = _last_residuals(diffs, owners, parameters) if errors is None else errors
    levels, diffs = (x[-MAX_FILTER_LAG:].take(owners, axis=1) for x in (levels, diffs))
    y, w, e = (
        np.pad(
            x[-MAX_FILTER_LAG:], [(max(MAX_FILTER_LAG - len(x), 0), horizon), (0, 0)]
        )
        for x in (levels, diffs, errors)
    )
    for t in range(MAX_FILTER_LAG, MAX_FILTER_LAG + horizon):
        w[t] = (
            ma_weights * e[t - MAX_FILTER_LAG : t]
            - ar_weights * w[t - MAX_FILTER_LAG : t]
        ).sum(axis=0)
        y[t] = w[t] + y[t - 1] + (y[t - PERIOD] - y[t - PERIOD - 1])
    return y[MAX_FILTER_LAG:].T


def standard_errors(fits: FitResults, horizon: int) -> np.ndarray:
    """Compute the standard error of each ``forecast`` value from the model's impulse response."""
    ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(fits.parameters)
    diff_coefs = -np.ones(len(fits.parameters))
    response = ma.apply(seasonal_ma.apply(impulses(horizon, len(diff_coefs))))
    for factor in (
        ar,
        seasonal_ar,
        LagPolynomial(1, diff_coefs),
        LagPolynomial(PERIOD, diff_coefs),
    ):
        response = factor.undo(response)
    return np.sqrt(fits.variances * np.cumsum(response[-horizon:] ** 2, axis=0)).T


def report(
    fits: FitResults, forecasts: np.ndarray, orders: Sequence[Order]
) -> list[list[dict]]:
    """Build one row per order for each series, omitting scores and forecasts for unconverged or overflowing fits."""
    is_valid = np.isfinite(np.expm1(forecasts) + forecasts**2).all(
        axis=1
    ) & ~np.isnan(fits.variances)
    results = dict(
        aic=fits.aic(),
        bic=fits.bic(),
        forecast=forecasts,
        std_errors=standard_errors(fits, forecasts.shape[1]),
    )
    include_mask = is_valid | (fits.n_parameters == 1)
    scores = (
        dict(zip(results, values)) if include else {}
        for include, *values in zip(include_mask, *results.values())
    )
    lengths = (fits.n_differences[:: len(orders)] + DIFFERENCING_OFFSET).tolist()
    return [
        [{**order._asdict(), "n_train": length, **next(scores)} for order in orders]
        for length in lengths
    ]


def fit_and_forecast(
    series: Sequence[np.ndarray],
    lengths: Sequence[int],
    orders: Sequence[Order],
    horizon: int,
    invertible: bool = True,
) -> list[list[dict]]:
    """Fit whole series and return their ``report``. On a numerical error, split the batch to isolate failing fits."""
    try:
        with np.errstate(all="ignore"):
            fits = fit(list(map(difference, series)), orders, invertible=invertible)
            return report(fits, forecast(series, fits.parameters, horizon), orders)
    except (ArithmeticError, np.linalg.LinAlgError):
        retry = partial(fit_and_forecast, horizon=horizon, invertible=invertible)
        if mid := len(series) // 2:
            return retry(series[:mid], lengths[:mid], orders) + retry(
                series[mid:], lengths[mid:], orders
            )
        if len(orders) > 1:
            return [[retry(series, lengths, [order])[0][0] for order in orders]]
        return [[{**orders[0]._asdict(), "n_train": lengths[0]}]]
