"""Tests for the numerical routines, using simulated series with known parameters."""

import itertools
import tracemalloc

import numpy as np
import pytest

from panelkit.models import arima, sarima, unit_root
from panelkit.models.lags import stack_series
from panelkit.models.piece import SeriesChunk
from panelkit.models.sarima import Order
from panelkit.operators.forecasting import ORDER_GRID
from tests.brute_force import (
    arma_filter,
    get_country_log_arrivals,
    lag_polynomial,
    simulate_sarima,
)


def build_arma_polynomials(parameters):
    ar1, ar2, ratio, ma2, seasonal_ar, seasonal_ma = parameters
    return lag_polynomial(-ar1, -ar2, -seasonal_ar), lag_polynomial(
        ratio * (1 + ma2), ma2, seasonal_ma
    )


@pytest.mark.parametrize("n", [1, 11, 13, 300])
@pytest.mark.parametrize(
    "parameters", [(0.5, -0.2, 0.4, 0.3, 0.3, -0.7), (1.2, 0, -1, 1, 0, -1)]
)
def test_jacobian_and_residuals_match_reference_filter(n, parameters):
    w = np.random.default_rng(1).normal(size=n)
    parameters = np.array(parameters, dtype=float)
    rows = np.array(sarima.jacobian_and_residuals(stack_series([w]), parameters[None]))[
        :, -n:, 0
    ]
    np.testing.assert_allclose(
        rows[6],
        arma_filter(w, *build_arma_polynomials(parameters)),
        rtol=1e-8,
        atol=1e-8,
    )
    # Complex-step differentiation avoids the cancellation error of finite differences.
    for derivative, step in zip(rows, np.eye(6) * 1e-30j):
        expected = (
            w - arma_filter(w, *build_arma_polynomials(parameters + step))
        ).imag / 1e-30
        np.testing.assert_allclose(
            derivative, expected, atol=1e-10 * (1 + abs(expected).max())
        )


def test_fit_recovers_true_parameters():
    true_parameters = np.array([0.5, 0, 0.3, 0, 0.3, -0.7])
    estimates = []
    for seed in range(20):
        w = sarima.difference(
            simulate_sarima(2400, *build_arma_polynomials(true_parameters), seed)
        )
        fits = sarima.fit([w], [Order(1, 1, 1, 1), Order(0, 0)])
        assert (
            0.9e-4
            < fits.variances[0]
            <= np.mean(arma_filter(w, *build_arma_polynomials(true_parameters)) ** 2)
        )
        assert fits.aic()[0] < fits.aic()[1] and fits.n_parameters.tolist() == [5, 1]
        estimates.append(fits.parameters[0])
    np.testing.assert_allclose(np.mean(estimates, axis=0), true_parameters, atol=0.02)


def test_forecast_extends_series_with_zero_residuals():
    parameters = np.array([0.5, -0.2, 0.4, 0.3, 0.3, -0.7])
    y = simulate_sarima(100, *build_arma_polynomials(parameters))
    extended = np.concatenate([y, sarima.forecast([y], parameters[None], 24)[0]])
    np.testing.assert_allclose(
        arma_filter(sarima.difference(extended), *build_arma_polynomials(parameters))[
            -24:
        ],
        0,
        atol=1e-10,
    )


def test_standard_errors_accumulate_squared_impulse_responses():
    parameters = np.array([0.5, -0.2, 0.4, 0.3, 0.3, -0.7])
    ar, ma = build_arma_polynomials(parameters)
    impulse_response = arma_filter(
        np.eye(1, 24)[0], ma, np.convolve(ar, lag_polynomial(-1, 0, -1))
    )
    fits = sarima.FitResults(parameters[None], np.array([4.0]), np.array([7]), 100)
    np.testing.assert_allclose(
        sarima.standard_errors(fits, 24)[0], 2 * np.sqrt(np.cumsum(impulse_response**2))
    )


def test_filter_propagates_state_across_chunks():
    w = np.random.default_rng(5).normal(size=(360, 1))
    parameters = np.array([[0.5, -0.2, 0.4, 0.3, 0.3, -0.99]])
    state, filtered = np.zeros((28, 1)), []
    for chunk in (np.pad(chunk, [(24, 0), (0, 0)]) for chunk in np.split(w, 3)):
        filtered.append(sarima.run_filter(chunk, parameters, state)[0])
        state = (
            sarima.transition_matrix(parameters[0], 10) @ state
            + sarima.run_filter(chunk, parameters, 0 * state)[1]
        )
    np.testing.assert_allclose(
        np.hstack(filtered),
        sarima.jacobian_and_residuals(stack_series(w.T), parameters),
        atol=1e-11,
    )


def test_batched_fits_match_individual_fits():
    ar = lag_polynomial(-0.5, 0, 0)
    ma = lag_polynomial(0.3, 0, -0.7)
    series = [simulate_sarima(n, ar, ma, seed=n) for n in (24, 61, 400, 3000)] + [
        np.ones(50),
        1.5 ** np.arange(-20, 10),
    ]
    orders = [Order(2, 2, 1, 1), Order(0, 1, 0, 1), Order(0, 0)]
    for y, batch_results in zip(
        series,
        sarima.fit_and_forecast(series, list(map(len, series)), orders, 24),
        strict=True,
    ):
        for row, expected in zip(
            batch_results,
            sarima.fit_and_forecast([y], [len(y)], orders, 24)[0],
            strict=True,
        ):
            assert row.keys() == expected.keys()
            for name in row:
                np.testing.assert_allclose(row[name], expected[name], rtol=1e-9)


def test_batched_inner_products_match_jacobian_and_residuals():
    rng = np.random.default_rng(3)
    w = stack_series(
        [np.zeros(30), *(rng.normal(size=n) for n in (200, 1, 12, 13, 61))]
    )
    for n_models in (5, 300, 5000):
        series_indices = rng.integers(w.shape[1], size=n_models)
        parameters = rng.choice([-1, -0.6, 0, 0, 0.3, 1], size=(n_models, 6))
        expected = sarima.inner_products(
            sarima.jacobian_and_residuals(w[:, series_indices].copy(), parameters)
        )
        scale = 1 + abs(expected).max(axis=(1, 2), keepdims=True)
        np.testing.assert_allclose(
            sarima._products(w, series_indices, parameters) / scale,
            expected / scale,
            atol=1e-10,
        )


def test_large_batch_matches_individual_fit_with_bounded_memory():
    series = [
        simulate_sarima(
            600, lag_polynomial(-0.5, 0, 0), lag_polynomial(0.3, 0, -0.7), seed
        )
        for seed in range(100)
    ]
    tracemalloc.start()
    try:
        batch_results = sarima.fit_and_forecast(
            series, [600] * len(series), ORDER_GRID, 24
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * len(ORDER_GRID) * sum(y.nbytes for y in series)
    for row, expected in zip(
        batch_results[7],
        sarima.fit_and_forecast([series[7]], [600], ORDER_GRID, 24)[0],
        strict=True,
    ):
        np.testing.assert_allclose(
            [row["aic"], *row["forecast"]],
            [expected["aic"], *expected["forecast"]],
            rtol=1e-9,
        )


def test_all_fits_converge_and_are_no_worse_than_nested_models(sample):
    differenced = [
        sarima.difference(y[:-24]) for y in get_country_log_arrivals(sample).values()
    ]
    variances = sarima.fit(differenced, ORDER_GRID).variances.reshape(
        len(differenced), -1
    )
    for (full_order, full_variances), (
        nested_order,
        nested_variances,
    ) in itertools.product(zip(ORDER_GRID, variances.T), repeat=2):
        assert (full_variances <= nested_variances).all() or min(
            np.subtract(full_order, nested_order)
        ) < 0


def test_unconstrained_ma_coefficient_can_exceed_invertibility_bound():
    w = np.array([1.0, 1.5])
    constrained, unconstrained = (
        sarima.fit([w], [Order(0, 1)], invertible=invertible)
        for invertible in (True, False)
    )
    assert (
        constrained.parameters[0, 2] == 1
        and unconstrained.variances[0] < constrained.variances[0]
    )
    assert unconstrained.parameters[0, 2] == pytest.approx(1.5, abs=0.05)


def test_unconverged_fit_has_no_scores(monkeypatch):
    monkeypatch.setattr(sarima, "MAX_STEPS", 1)
    y = simulate_sarima(300, lag_polynomial(-0.5, 0, 0), lag_polynomial(0.3, 0, -0.7))
    ((unconverged, baseline),) = sarima.fit_and_forecast(
        [y], [300], [Order(1, 1, 0, 1), Order(0, 0)], 24
    )
    assert (
        "aic" not in unconverged
        and "forecast" not in unconverged
        and np.isfinite(baseline["aic"])
    )


def test_fit_error_does_not_affect_baseline_or_other_series(monkeypatch):
    original_products = sarima._products

    def failing_products(w, series_indices, parameters):
        if (
            abs(w[:, series_indices]).max(axis=0) * abs(parameters).max(axis=1) > 1
        ).any():
            raise np.linalg.LinAlgError
        return original_products(w, series_indices, parameters)

    monkeypatch.setattr(sarima, "_products", failing_products)
    y = simulate_sarima(100, np.ones(1), lag_polynomial(0, 0, -0.7)) - 10
    results = sarima.fit_and_forecast(
        [y, 1000 * y], [100, 100], [Order(0, 0, 0, 1), Order(0, 0)], 24
    )
    assert [["aic" in row for row in rows] for rows in results] == [
        [True, True],
        [False, True],
    ]


def test_forecast_overflow_does_not_affect_other_models():
    y = np.concatenate([np.zeros(40), 3.0 ** np.arange(-4, 4) / 10])
    ((failed, baseline),) = sarima.fit_and_forecast(
        [y], [len(y)], [Order(1, 0), Order(0, 0)], 24
    )
    assert (
        "forecast" not in failed
        and "aic" not in failed
        and np.isfinite(baseline["forecast"]).all()
    )


def test_unit_root_is_rejected_only_for_stationary_series():
    noise = np.random.default_rng(2).normal(size=500)
    random_walk, stationary = (
        unit_root.conclude(unit_root.summarize(SeriesChunk.whole(x)), 500)
        for x in (noise.cumsum(), noise)
    )
    assert (
        random_walk[0]["p_value"] > 0.05
        and random_walk[1]["p_value"] < 0.001
        and stationary[0]["p_value"] < 0.001
    )


def test_unit_root_p_value_at_published_five_percent_critical_value():
    assert unit_root.p_value(-2.86) == pytest.approx(0.05, abs=0.001)
    assert (unit_root.p_value(-19), unit_root.p_value(3)) == (0, 1)


def test_variance_ratio_p_value_at_published_five_percent_critical_values():
    assert arima.variance_ratio_p_value(2.464, 20) == pytest.approx(0.05, abs=2e-4)
    assert arima.variance_ratio_p_value(1 / 1.433, 120) == pytest.approx(0.05, abs=5e-4)


def test_diagnostics_for_correctly_specified_model():
    ar, ma, n = 0.6, 0.3, 4000
    y = arma_filter(
        np.random.default_rng(3).normal(size=n), np.array([1, ma]), np.array([1, -ar])
    ).cumsum()
    diagnostics = {row["name"]: row for row in arima.diagnostics(y, n)}
    assert diagnostics["ar1"]["ci_lower"] < ar < diagnostics["ar1"]["ci_upper"]
    assert diagnostics["ar1"]["std_error"] == pytest.approx(
        np.sqrt((1 - ar**2) / n) * (1 + ar * ma) / (ar + ma), rel=0.1
    )
    assert all(
        row["p_value"] > 0.01 for row in diagnostics.values() if row["kind"] == "test"
    )


def test_diagnostics_detect_heteroskedasticity_and_perfect_fit():
    y = (np.random.default_rng(4).normal(size=600) * np.linspace(1, 4, 600)).cumsum()
    assert (
        next(
            row
            for row in arima.diagnostics(y, 600)
            if row["name"] == "heteroskedasticity"
        )["p_value"]
        < 1e-6
    )
    assert [row["name"] for row in arima.diagnostics(np.ones(60), 60)] == ["n_values"]
