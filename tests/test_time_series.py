"""Test unit-root statistics, autocorrelations and forecasts against reference implementations and holdout data."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from panelkit.models import sarima
from panelkit.operators.forecasting import NAMED_MODELS, backtest
from panelkit.operators.panel import to_country_series, filter_valid_arrivals
from panelkit.plans import time_series
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.session import MAX_GROUP_ROWS_CONFIG_KEY, setting
from tests import awkward_tables, brute_force
from tests.brute_force import (
    baseline_forecast,
    get_country_log_arrivals,
    lag_polynomial,
    rmse,
    get_total_log_arrivals,
)
from tests.compare import assert_rows_equal, to_tuples

ORDER_COLUMNS = ["p", "q", "seasonal_p", "seasonal_q"]


def expected_unit_root_rows(y):
    return [
        ("level", *brute_force.dickey_fuller(y)),
        ("diff_1", *brute_force.dickey_fuller(np.diff(y))),
    ]


def test_total_unit_roots(spark, source):
    assert_rows_equal(
        time_series.total_stationarity_test(spark, source),
        expected_unit_root_rows(get_total_log_arrivals(source)),
    )


def test_country_unit_roots(spark, source, either_way):
    expected = [
        (country, *row)
        for country, y in get_country_log_arrivals(source).items()
        for row in expected_unit_root_rows(y)
    ]
    assert_rows_equal(time_series.country_stationarity_tests(spark, source), expected)


def test_total_autocorrelations(spark, source):
    assert_rows_equal(
        time_series.total_autocorrelation(spark, source),
        brute_force.autocorrelations(get_total_log_arrivals(source)),
    )


def test_country_autocorrelations(spark, source, either_way):
    expected = [
        (country, *row)
        for country, y in get_country_log_arrivals(source).items()
        for row in brute_force.autocorrelations(y)
    ]
    assert_rows_equal(time_series.country_autocorrelation(spark, source), expected)


def test_total_grid_search(spark, sample, caplog):
    caplog.set_level("INFO", "panelkit")
    y = get_total_log_arrivals(sample)
    scores = (
        time_series.sarima_total_grid_search(spark, sample)
        .toPandas()
        .set_index(ORDER_COLUMNS)
    )
    assert sorted(scores.index) == list(
        itertools.product(range(3), range(3), range(2), range(2))
    )
    assert (scores.n_train == len(y) - 24).all()
    assert scores.rmse_log[0, 0, 0, 0] == pytest.approx(
        rmse(y[-24:], baseline_forecast(y[:-24])), abs=1e-9
    )
    assert scores.aic[0, 0, 0, 1] < scores.aic[0, 0, 0, 0] - 100
    assert len(caplog.records) == 10


def test_named_model_scores_match_forecasts(spark, source):
    y = get_total_log_arrivals(source)
    scores = (
        time_series.sarima_total_model_scores(spark, source)
        .toPandas()
        .set_index("model_name")
    )
    forecasts = (
        time_series.sarima_total_model_forecasts(spark, source)
        .toPandas()
        .sort_values("step")
    )
    assert len(scores) == 4 and (scores.bic > scores.aic).all()
    for name, rows in forecasts.groupby("model_name"):
        assert (
            rows.step.tolist() == list(range(1, 25))
            and rows.month.is_monotonic_increasing
        )
        np.testing.assert_allclose(rows.actual_log, y[-24:])
        assert scores.rmse_log[name] == pytest.approx(
            rmse(rows.actual_log, rows.predicted_log)
        )
        assert scores.rmse_original[name] == pytest.approx(
            rmse(rows.actual_original, rows.predicted_original)
        )
        if name.startswith("SARIMA_0"):
            np.testing.assert_allclose(
                sarima.difference(rows.predicted_log.to_numpy()), 0, atol=1e-9
            )


@pytest.mark.parametrize("name", NAMED_MODELS)
def test_conditional_fit_forecast_approximates_exact_likelihood_forecast(
    spark, sample, name
):
    y = get_total_log_arrivals(sample)
    order = NAMED_MODELS[name]
    grid_axes = [
        np.linspace(-0.6, 0.6, 13) if has_term else [0]
        for has_term in (order.p > 0, order.p > 1, order.q > 0)
    ]

    def evaluate_exact(ar1, ar2, ma, seasonal_ma):
        return brute_force.exact_forecast(
            y[:-24], lag_polynomial(-ar1, -ar2, 0), lag_polynomial(ma, 0, seasonal_ma)
        )

    nonseasonal_params = max(
        itertools.product(*grid_axes),
        key=lambda params: evaluate_exact(*params, -0.9)[0],
    )
    fits = [
        evaluate_exact(*nonseasonal_params, seasonal_ma)
        for seasonal_ma in (-0.99, -0.95, -0.9, -0.85, -0.8, -0.7, -0.6)
    ]
    forecasts = (
        time_series.sarima_total_model_forecasts(spark, sample)
        .where(f"model_name = '{name}'")
        .toPandas()
    )
    np.testing.assert_allclose(
        forecasts.sort_values("step").predicted_log,
        max(fits, key=lambda fit: fit[0])[1],
        atol=0.1,
    )


def test_holdout_values_do_not_leak_into_forecasts(spark, tmp_path):
    values = awkward_tables.generate_seasonal_arrivals(100, 1)
    forecasts = []
    for name, holdout in {"as is": values[-24:], "collapsed": [1.0] * 24}.items():
        panel = awkward_tables.panel({"A": list(enumerate(values[:-24] + holdout))})
        source = awkward_tables.save(tmp_path / name, panel_snapshot=panel)
        forecasts.append(
            to_tuples(
                time_series.sarima_total_model_forecasts(spark, source).select(
                    "model_name", "step", "predicted_log"
                )
            )
        )
    assert_rows_equal(*forecasts, tolerance=0)


def test_country_grid_search(spark, source, out):
    log_arrivals = get_country_log_arrivals(source)
    grid = time_series.sarima_country_grid_scores(spark, source).toPandas()
    best = (
        time_series.sarima_country_best_models(spark, source, out)
        .toPandas()
        .set_index("country")
    )
    forecasts = (
        time_series.sarima_country_forecasts(spark, source)
        .toPandas()
        .sort_values("step")
    )
    skipped = {
        row.country
        for row in get_layer(spark, out, "forecasts")
        .read("skipped_countries")
        .collect()
    }
    assert sorted(best.index) == sorted(log_arrivals)
    assert skipped == set(brute_force.read_panel(source).country) - set(log_arrivals)
    for country, y in log_arrivals.items():
        scores = grid[grid.country == country]
        rows = forecasts[forecasts.country == country]
        assert len(scores) == 36 and best.n_train[country] == len(y) - 24
        assert best.rmse_log[country] == scores.rmse_log.min()
        assert best.baseline_rmse_log[country] == pytest.approx(
            rmse(y[-24:], baseline_forecast(y[:-24])), abs=1e-9
        )
        np.testing.assert_allclose(rows.actual_log, y[-24:])
        np.testing.assert_allclose(rows.predicted, np.expm1(rows.predicted_log))
        assert rmse(rows.actual_log, rows.predicted_log) == pytest.approx(
            best.rmse_log[country], abs=1e-12
        )
    assert best.rmse_log.mean() < 0.8 * best.baseline_rmse_log.mean()


def test_selects_simplest_model_among_perfect_fits(spark, awkward):
    best = time_series.sarima_country_best_models(spark, awkward).where(
        "country IN ('Constant', 'Periodic')"
    )
    assert (
        to_tuples(best.select(*ORDER_COLUMNS, "aic", "rmse_log"))
        == [(0, 0, 0, 0, None, 0.0)] * 2
    )


def test_chunked_scores_and_forecasts_match_unchunked(spark, awkward, request):
    jobs = [
        time_series.sarima_country_grid_scores,
        time_series.sarima_country_forecasts,
        time_series.sarima_future_forecast,
    ]
    unchunked_results = [to_tuples(job(spark, awkward)) for job in jobs]
    request.getfixturevalue("tiny_groups")
    for job, expected in zip(jobs, unchunked_results):
        assert_rows_equal(job(spark, awkward), expected)


def test_chunked_forecast_matches_unchunked_for_long_series(spark, tmp_path):
    values = awkward_tables.generate_seasonal_arrivals(6000, 3)
    panel = awkward_tables.panel(
        {
            "A": [(i // 10, value) for i, value in enumerate(values)],
            "B": list(enumerate(values[:60])),
        }
    )
    source = awkward_tables.save(tmp_path, panel_snapshot=panel)
    unchunked_rows = to_tuples(time_series.sarima_future_forecast(spark, source))
    spark.conf.set("spark.panelkit.maxGroupRows", "700")
    try:
        assert_rows_equal(
            time_series.sarima_future_forecast(spark, source), unchunked_rows
        )
    finally:
        spark.conf.unset("spark.panelkit.maxGroupRows")


def write_long_series_source(directory, **log_arrivals):
    """Write a panel with one country per log-arrivals series and 100 rows per country and month."""
    rows = [
        (country, awkward_tables.month(i // 100), x)
        for country, y in log_arrivals.items()
        for i, x in enumerate(np.expm1(y))
    ]
    columns = [range(len(rows)), *zip(*rows)]
    return awkward_tables.save(
        directory,
        panel_snapshot=pa.table(columns, awkward_tables.PANEL_SCHEMA.names[:4]),
    )


@pytest.mark.parametrize("limit", [50_000, 7000])
def test_long_memory_fit_matches_reference_recursion(spark, tmp_path, limit):
    simulated = brute_force.simulate_sarima(
        20_000, np.ones(1), lag_polynomial(-0.4, 0, -0.999)
    )
    source = write_long_series_source(
        tmp_path, A=np.pad(simulated, (13, 0), constant_values=10)
    )
    y = get_country_log_arrivals(source)["A"][:-24]
    order = sarima.Order(0, 1, 0, 1)
    with setting(spark, MAX_GROUP_ROWS_CONFIG_KEY, str(limit)):
        result = backtest(
            to_country_series(filter_valid_arrivals(read_panel(spark, source))), [order]
        ).first()
    *_, ma, _, _, seasonal_ma = sarima.fit([sarima.difference(y)], [order]).parameters[
        0
    ]
    differenced = sarima.difference(np.concatenate([y, result.forecast]))
    residuals, forecast_residuals = np.split(
        brute_force.arma_filter(
            differenced, np.ones(1), lag_polynomial(ma, 0, seasonal_ma)
        ),
        [-24],
    )
    assert seasonal_ma < -0.99 and result.n_train == len(y)
    assert result.aic == pytest.approx(
        6 + len(residuals) * (np.log(2 * np.pi * np.mean(residuals**2)) + 1), abs=1e-5
    )
    np.testing.assert_allclose(forecast_residuals, 0, atol=1e-9)


def test_near_constant_and_smooth_series_match_reference_with_and_without_chunking(
    spark, tmp_path
):
    noise = np.random.default_rng(0).uniform(-1, 1, (2, 60_000))
    source = write_long_series_source(
        tmp_path,
        Flat=np.log1p(1e6 + 5 * noise[0]),
        Smooth=np.linspace(5, 15, 60_000) + 1e-7 * noise[1].cumsum(),
    )
    log_arrivals = get_country_log_arrivals(source)
    unit_roots = [
        (country, *row)
        for country, y in log_arrivals.items()
        for row in expected_unit_root_rows(y - y.mean())
    ]
    correlations = [
        (country, *row)
        for country, y in log_arrivals.items()
        for row in brute_force.autocorrelations(y)
    ]
    for limit in (100_000, 50_000):
        with setting(spark, MAX_GROUP_ROWS_CONFIG_KEY, str(limit)):
            assert_rows_equal(
                time_series.country_stationarity_tests(spark, source), unit_roots
            )
            assert_rows_equal(
                time_series.country_autocorrelation(spark, source), correlations
            )


def test_future_forecast_beats_baseline_on_holdout(spark, sample, tmp_path):
    log_arrivals = get_country_log_arrivals(sample, min_length=72)
    panel = awkward_tables.panel(
        {
            country: list(enumerate(np.expm1(y[:-24])))
            for country, y in log_arrivals.items()
        }
    )
    train_source = awkward_tables.save(tmp_path, panel_snapshot=panel)
    forecasts = time_series.sarima_future_forecast(spark, train_source).toPandas()
    wins = 0
    for country, y in log_arrivals.items():
        rows = forecasts[forecasts.country == country].sort_values("step")
        assert rows.month.tolist() == [
            awkward_tables.month(i) for i in range(len(y) - 24, len(y))
        ]
        wins += rmse(y[-24:], rows.predicted_log) < rmse(
            y[-24:], baseline_forecast(y[:-24])
        )
    assert wins > len(log_arrivals) / 2


def test_constant_series_has_constant_forecast(spark, awkward):
    rows = (
        time_series.sarima_future_forecast(spark, awkward)
        .where("country = 'Constant'")
        .collect()
    )
    assert [row.predicted for row in rows] == pytest.approx([250.0] * 24)


def test_validation_selects_best_model_of_truncated_series(spark, source, tmp_path):
    log_arrivals = get_country_log_arrivals(source, min_length=72)
    panel = awkward_tables.panel(
        {
            country: list(enumerate(np.round(np.expm1(y[:-24]), 6)))
            for country, y in log_arrivals.items()
        }
    )
    validation_best = time_series.sarima_country_best_models(
        spark, awkward_tables.save(tmp_path, panel_snapshot=panel)
    )
    scores = time_series.sarima_country_grid_scores(spark, source).toPandas()
    grid = scores.set_index(["country", *ORDER_COLUMNS]).sort_index().rmse_log
    expected = [
        (
            *model_key,
            validation_rmse,
            grid[tuple(model_key)],
            grid[model_key[0]].min(),
            grid[model_key[0], 0, 0, 0, 0],
        )
        for *model_key, validation_rmse in to_tuples(
            validation_best.select("country", *ORDER_COLUMNS, "rmse_log")
        )
    ]
    assert_rows_equal(time_series.sarima_validated_scores(spark, source), expected)


def test_arima_fit_minimizes_mse_and_diagnostics_match_reference(spark, source):
    differenced = np.diff(get_total_log_arrivals(source))

    def compute_mse(ar, ma):
        return np.mean(
            brute_force.arma_filter(differenced, np.array([1, -ar]), np.array([1, ma]))
            ** 2
        )

    fit = time_series.arima_total_fit(spark, source).first()
    assert fit.n_values == len(differenced) + 1 and fit.sigma2 == pytest.approx(
        compute_mse(fit.ar1, fit.ma1)
    )
    nearby_params = np.clip(
        np.array([fit.ar1, fit.ma1])
        + list(itertools.product(np.linspace(-0.05, 0.05, 5), repeat=2)),
        -1,
        1,
    )
    assert fit.sigma2 <= 1.0001 * min(compute_mse(*params) for params in nearby_params)

    diagnostics = {
        row.name: row
        for row in time_series.arima_total_diagnostics(spark, source).collect()
    }
    residuals = brute_force.arma_filter(
        differenced, np.array([1, -fit.ar1]), np.array([1, fit.ma1])
    )
    assert (diagnostics["ar1"].value, diagnostics["aic"].value) == (fit.ar1, fit.aic)
    assert diagnostics["ar1"].ci_lower < fit.ar1 < diagnostics["ar1"].ci_upper
    assert diagnostics["kurtosis"].value == pytest.approx(
        np.mean((residuals - residuals.mean()) ** 4) / np.var(residuals) ** 2
    )
    n = len(residuals)
    centred = residuals - residuals.mean()
    m2, m3, m4 = (math.fsum(centred**power) / n for power in (2, 3, 4))
    lag1_autocorrelation = math.fsum(a * b for a, b in itertools.pairwise(centred)) / (
        n * m2
    )
    ljung_box = diagnostics["ljung_box_lag_1"]
    jarque_bera = diagnostics["jarque_bera"]
    assert ljung_box.value == pytest.approx(
        n * (n + 2) / (n - 1) * lag1_autocorrelation**2
    )
    assert jarque_bera.value == pytest.approx(
        n * (m3**2 / m2**3 / 6 + (m4 / m2**2 - 3) ** 2 / 24)
    )
    for degrees_of_freedom, diagnostic in enumerate([ljung_box, jarque_bera], 1):
        simulated = np.random.default_rng(0).chisquare(degrees_of_freedom, 10**6)
        assert diagnostic.p_value == pytest.approx(
            np.mean(simulated > diagnostic.value), abs=0.002
        )


@pytest.mark.parametrize(
    "job",
    [
        time_series.total_stationarity_test,
        time_series.total_autocorrelation,
        time_series.arima_total_fit,
        time_series.sarima_total_grid_search,
        time_series.sarima_total_model_forecasts,
        time_series.sarima_country_best_models,
        time_series.sarima_future_forecast,
    ],
    ids=lambda job: job.__name__,
)
def test_returns_no_rows_for_short_series(spark, tmp_path, job):
    panel = awkward_tables.panel(
        {"A": list(enumerate(awkward_tables.generate_seasonal_arrivals(47, 1)))}
    )
    assert job(spark, awkward_tables.save(tmp_path, panel_snapshot=panel)).isEmpty()
