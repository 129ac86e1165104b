"""Statistical tests, model selection and forecasts for log arrivals, for the monthly total and per country."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import autocorrelation, forecasting, panel
from panelkit.operators.forecasting import BEST_MODEL_COLUMNS, SCORE_COLUMNS
from panelkit.operators.panel import LOG_ARRIVALS, TOTAL_KEY
from panelkit.operators.series import POSITION, Series
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.sources.tables import Output

log = logging.getLogger(__name__)

MAX_REPORTED_MODELS = 10


def _read_total_series(spark: SparkSession, source: str) -> Series:
    return panel.to_total_series(
        panel.compute_monthly_totals(read_panel(spark, source))
    )


def _read_country_series(spark: SparkSession, source: str) -> Series:
    return panel.to_country_series(
        panel.filter_valid_arrivals(read_panel(spark, source))
    )


def _select_best_models(spark: SparkSession, source: str) -> DataFrame:
    return forecasting.best_models(
        forecasting.backtest(_read_country_series(spark, source)), "country"
    )


def total_stationarity_test(spark: SparkSession, source: str) -> DataFrame:
    """Test log total arrivals and their first differences for a unit root.

    Uses the augmented Dickey-Fuller test, with the lag selected by AIC. A small p-value indicates
    that the series needs no further differencing.
    """
    return autocorrelation.run_adf_tests(
        _read_total_series(spark, source), LOG_ARRIVALS
    ).drop(TOTAL_KEY)


def country_stationarity_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test each country's log arrivals and their first differences for a unit root.

    Returns two rows per country with at least 48 observations. Results are null for degenerate series.
    """
    return autocorrelation.run_adf_tests(
        _read_country_series(spark, source), LOG_ARRIVALS
    )


def total_autocorrelation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ACF and PACF of seasonally differenced log total arrivals, up to lag 40.

    The cutoff lags suggest the orders of a SARIMA model.
    """
    return autocorrelation.seasonal_autocorrelations(
        _read_total_series(spark, source), LOG_ARRIVALS
    ).drop(TOTAL_KEY)


def country_autocorrelation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ACF and PACF of each country's seasonally differenced log arrivals, up to lag 40.

    Requires at least 80 differenced observations per country.
    """
    return autocorrelation.seasonal_autocorrelations(
        _read_country_series(spark, source), LOG_ARRIVALS
    )


def arima_total_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a non-seasonal ARIMA(1,1,1) to the full series of log total arrivals.

    Returns one row with both coefficients, the error variance and the information criteria,
    or no rows if the series is shorter than 48 months.
    """
    return forecasting.estimate_arima_parameters(
        _read_total_series(spark, source)
    ).drop(TOTAL_KEY)


def arima_total_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    """Return the ARIMA(1,1,1) fit's information criteria, standard errors, 95% intervals and residual tests.

    Returns one row per statistic. The tests cover autocorrelation, normality and heteroskedasticity;
    a small p-value is evidence against the model.
    """
    return forecasting.compute_arima_diagnostics(
        _read_total_series(spark, source)
    ).drop(TOTAL_KEY)


def sarima_total_grid_search(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Fit 36 SARIMA models to log total arrivals, score them on the last 24 months, and log the top ten.

    The grid is (p,1,q)(P,1,Q) with period 12, p and q up to 2, and P and Q up to 1. Coefficients
    are unconstrained. A fit that fails or doesn't converge keeps its row, with null scores.
    """
    scores = forecasting.backtest(
        _read_total_series(spark, source), invertible=False
    ).select(*SCORE_COLUMNS)
    published_scores = get_layer(spark, out, "forecasts").replace(
        "total_grid_scores", Output(scores)
    )
    top_models = (
        published_scores.orderBy(F.asc_nulls_last("rmse_log"), "aic")
        .limit(MAX_REPORTED_MODELS)
        .collect()
    )
    for rank, model in enumerate(top_models, 1):
        log.info("Model %d for the total: %s", rank, model.asDict())
    return published_scores


def sarima_total_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the four shortlisted models on the last 24 months of total arrivals, on the log and original scales."""
    return forecasting.score_named_models(_read_total_series(spark, source))


def sarima_total_model_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Return the four shortlisted models' forecasts with the actual totals for the last 24 months.

    Returns one row per model and month. All horizons are forecast from the end of the training period.
    """
    return forecasting.forecast_named_models(_read_total_series(spark, source))


def holdout_split(spark: SparkSession, source: str) -> DataFrame:
    """Label each country's valid rows as train or test, holding out the last 24 for testing.

    A row is valid if its log arrivals are defined. Requires at least 48 valid rows per country.
    """
    split_df = forecasting.assign_train_test_split(_read_country_series(spark, source))
    return split_df.select(
        "row_id", "country", "month", F.col(POSITION).cast("int"), "split", LOG_ARRIVALS
    )


def seasonal_naive_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the seasonal naive baseline, which repeats each country's last training year."""
    return forecasting.compute_seasonal_naive_errors(
        _read_country_series(spark, source)
    )


def forecast_failure_ledger(spark: SparkSession, source: str) -> DataFrame:
    """List the countries skipped for insufficient data, with the reason.

    Checks for at least 36 rows, then for at least 48 valid rows. Every country that passes gets a model.
    """
    return forecasting.skipped_countries(read_panel(spark, source))


def sarima_country_grid_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all 36 SARIMA models for every country, to show sensitivity to model choice.

    Uses the grid from ``sarima_total_grid_search``, scored on each country's last 24 observations.
    MA invertibility is enforced to prevent spuriously good fits on short series.
    """
    return forecasting.backtest(_read_country_series(spark, source)).select(
        "country", *SCORE_COLUMNS
    )


def sarima_country_best_models(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Publish the best of 36 SARIMA models for each country, and a table of skipped countries.

    Models are selected and scored on the same holdout, so the reported errors are optimistically biased.
    """
    best_models = _select_best_models(spark, source).select(
        "country", *BEST_MODEL_COLUMNS
    )
    skipped_df = forecast_failure_ledger(spark, source)
    layer = get_layer(spark, out, "forecasts")
    table_metrics = layer.replace_all(
        {
            "best_models": lambda: Output(best_models),
            "skipped_countries": lambda: Output(skipped_df),
        }
    )
    log.info(
        "%d countries have a model and %d have none",
        *(metrics["n_rows"] for metrics in table_metrics.values()),
    )
    return layer.read("best_models")


def sarima_validated_scores(spark: SparkSession, source: str) -> DataFrame:
    """Select each country's model on a validation set and report its out-of-sample error on the last 24 months.

    The validation set is the preceding 24 months, so each country needs at least 72 observations.
    """
    return forecasting.select_models_by_validation(_read_country_series(spark, source))


def sarima_country_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Return each country's best-model forecasts with its last 24 actuals, on the log and original scales.

    All horizons are forecast from the end of the training period.
    """
    return forecasting.build_country_forecasts(_select_best_models(spark, source))


def sarima_future_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each country's arrivals for the 24 months after its last observation.

    Fits SARIMA(2,1,0)(0,1,1) to the full series. If that fails, falls back to repeating last year's monthly changes.
    """
    return forecasting.forecast_future_months(_read_country_series(spark, source)).drop(
        "std_error_log"
    )


def sarima_forecast_intervals(
    spark: SparkSession, source: str, coverage: float = 0.95
) -> DataFrame:
    """Return each country's future forecasts with standard errors and prediction intervals.

    The intervals assume the fitted model is correct and don't cover structural breaks such as a border closure.
    """
    return forecasting.with_prediction_intervals(
        forecasting.forecast_future_months(_read_country_series(spark, source)),
        coverage,
    )
