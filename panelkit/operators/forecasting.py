"""Seasonal ARIMA grid search and forecasting for many series, with baselines for evaluation.

Input series contain ``visitor_arrivals`` and ``log_arrivals``, as returned by ``panel.filter_valid_arrivals``
and ``panel.to_total_series``. Models are fitted on log values only, and never on the rows used to score them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_start
from panelkit.functions.numeric import finite_or_null, log_count, root_mean_square
from panelkit.models import arima, sarima
from panelkit.models.lags import PERIOD
from panelkit.models.piece import SeriesChunk
from panelkit.models.sarima import Order
from panelkit.operators import long_fits
from panelkit.operators.panel import ARRIVALS, LOG_ARRIVALS
from panelkit.operators.series import LENGTH, POSITION, Series
from panelkit.session import get_max_group_rows

HORIZON = 24
MIN_TRAINING_VALUES = 24
MIN_VALUES = MIN_TRAINING_VALUES + HORIZON
MIN_ROWS = 36
REASON_TOO_FEW_ROWS = f"Not enough data (<{MIN_ROWS} rows)"
REASON_SPLIT_TOO_SMALL = "Train/test split too small"
# The slowest fit in a call runs for hundreds of extra iterations, so batch many series to amortize that cost.
SERIES_PER_CALL = 512

ORDER_GRID = tuple(
    Order(*orders) for orders in product(range(3), range(3), range(2), range(2))
)
# This model has no coefficients to fit, so every series that passes the length checks gets a forecast.
BASELINE_ORDER = Order(0, 0, 0, 0)
# Candidate models for the monthly total; each name encodes the orders and the seasonal period.
NAMED_MODELS = {
    "SARIMA_210_01112": Order(2, 0, 0, 1),
    "SARIMA_011_01112": Order(0, 1, 0, 1),
    "SARIMA_111_01112": Order(1, 1, 0, 1),
    "SARIMA_010_01112": Order(0, 0, 0, 1),
}
CHOSEN_MODEL = NAMED_MODELS["SARIMA_210_01112"]

ORDER_COLUMNS = Order._fields
SCORE_COLUMNS = (*ORDER_COLUMNS, "n_train", "aic", "bic", "rmse_log")
BEST_MODEL_COLUMNS = (
    "n_train",
    *ORDER_COLUMNS,
    "aic",
    "bic",
    "rmse_log",
    "baseline_rmse_log",
)
_FIT_SCHEMA = (
    "p int, q int, seasonal_p int, seasonal_q int, n_train bigint, aic double, bic double, "
    "forecast array<double>, std_errors array<double>"
)


def has_order(order: Order) -> Column:
    """Return a predicate that matches rows with the given model order."""
    return F.expr(
        " AND ".join(f"{name} = {value}" for name, value in order._asdict().items())
    )


def skipped_countries(panel: DataFrame) -> DataFrame:
    """Return the countries with too little data to model, each with the first applicable reason."""
    n_usable = F.count(log_count(ARRIVALS)).alias("n_usable")
    counts_df = panel.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), n_usable
    )
    reason = F.when(F.col("n_rows") < MIN_ROWS, REASON_TOO_FEW_ROWS).when(
        F.col("n_usable") < MIN_VALUES, REASON_SPLIT_TOO_SMALL
    )
    return counts_df.select(
        "country", reason.alias("reason"), "n_rows", "n_usable"
    ).filter(F.col("reason").isNotNull())


def assign_train_test_split(series: Series) -> DataFrame:
    """Label each row with its position and train/test ``split``, dropping series that are too short."""
    eligible_df = series.numbered().filter(F.col(LENGTH) >= MIN_VALUES)
    return eligible_df.withColumn(
        "split",
        F.when(F.col(POSITION) > F.col(LENGTH) - HORIZON, "test").otherwise("train"),
    )


def compute_seasonal_naive_errors(series: Series) -> DataFrame:
    """Compute each series' test RMSE for a seasonal naive forecast, which repeats the last training year."""
    years = range(1, HORIZON // PERIOD + 1)
    step = F.col(POSITION) - F.col(LENGTH) + HORIZON

    def add_errors(df: DataFrame, window: WindowSpec) -> DataFrame:
        def compute_error(column: str) -> Column:
            seasonal_lags = (
                F.when(
                    F.ceil(step / PERIOD) == n, F.lag(column, n * PERIOD).over(window)
                )
                for n in years
            )
            return F.col(column) - F.coalesce(*seasonal_lags)

        return df.withColumns(
            {"log_error": compute_error(LOG_ARRIVALS), "error": compute_error(ARRIVALS)}
        )

    return (
        series.windowed(add_errors, HORIZON, numbered=True)
        .filter((F.col(LENGTH) >= MIN_VALUES) & (step > 0))
        .groupBy(series.key, (F.col(LENGTH) - HORIZON).alias("n_train"))
        .agg(
            root_mean_square("log_error").alias("rmse_log"),
            root_mean_square("error").alias("rmse_original"),
        )
    )


def _get_chunk_values(piece: SeriesChunk) -> np.ndarray:
    return piece.values


def _fit_models(
    series: Series,
    orders: Sequence[Order],
    hold_out: int,
    min_length: int = MIN_VALUES,
    invertible: bool = True,
) -> DataFrame:
    """Fit each order to each series, returning one row per fit with its ``forecast`` and any ``held_out`` rows."""
    short_series, long_series_df = series.divided_at(
        max(get_max_group_rows(series.rows.sparkSession), long_fits.MIN_CHUNK_VALUES)
    )
    fits_df = short_series.modelled(
        LOG_ARRIVALS,
        _get_chunk_values,
        partial(
            sarima.fit_and_forecast,
            orders=tuple(orders),
            horizon=HORIZON,
            invertible=invertible,
        ),
        _FIT_SCHEMA,
        min_length=min_length,
        hold_out=hold_out,
        held_out_columns=[ARRIVALS] if hold_out else [],
        series_per_call=SERIES_PER_CALL,
    )
    if long_series_df is None:
        return fits_df
    train_df = long_series_df.withColumn(LENGTH, F.col(LENGTH) - hold_out).filter(
        F.col(POSITION) <= F.col(LENGTH)
    )
    chunked_series = long_fits.ChunkedSeries.of(
        train_df, series.key, LOG_ARRIVALS, series.piece_rows, series.tasks
    )
    holdout_df = _collect_rows_per_series(
        long_series_df.filter(F.col(POSITION) > F.col(LENGTH) - hold_out),
        series,
        "held_out",
    )
    for long_fits_df in chunked_series.fit_and_forecast(
        orders, HORIZON, invertible, fits_df.drop("held_out").schema
    ):
        fits_df = fits_df.unionByName(
            long_fits_df.join(holdout_df, series.key) if hold_out else long_fits_df
        )
    return fits_df


def _rmse(actual: str, predicted: str) -> Column:
    squared_errors = f"zip_with({actual}, {predicted}, (a, p) -> (a - p) * (a - p))"
    return F.expr(
        f"sqrt(aggregate({squared_errors}, 0d, (total, square) -> total + square) / {HORIZON})"
    )


def _collect_rows_per_series(
    df: DataFrame, series: Series, output_column: str
) -> DataFrame:
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*series.order, ARRIVALS, LOG_ARRIVALS))
    )
    return df.groupBy(series.key).agg(sorted_rows.alias(output_column))


def get_holdout_rows(series: Series) -> DataFrame:
    """Return the last 24 rows of each series in the array column ``test``."""
    return _collect_rows_per_series(series.last_rows(HORIZON), series, "test")


def backtest(
    series: Series,
    orders: Sequence[Order] = ORDER_GRID,
    ignore_last: int = 0,
    invertible: bool = True,
) -> DataFrame:
    """Fit each order to all but the last 24 values of each series and score it on that holdout.

    Each row has the scores, the ``forecast`` and the holdout rows in ``test``. Failed fits are
    kept with null scores. ``ignore_last`` excludes that many trailing values before the split.
    If ``invertible`` is false, moving-average terms are unconstrained, like the autoregressive terms.
    """
    hold_out = HORIZON + ignore_last
    return (
        _fit_models(
            series, orders, hold_out, MIN_TRAINING_VALUES + hold_out, invertible
        )
        .withColumn("test", F.slice("held_out", 1, HORIZON))
        .drop("held_out")
        .withColumn("rmse_log", _rmse(f"test.{LOG_ARRIVALS}", "forecast"))
        .withColumn(
            "rmse_original",
            _rmse(f"test.{ARRIVALS}", "transform(forecast, y -> expm1(y))"),
        )
        .withColumn("rmse_original", finite_or_null("rmse_original"))
    )


def best_models(scores_df: DataFrame, key: str) -> DataFrame:
    """Select each series' ``backtest`` row with the lowest log RMSE, breaking ties by AIC, and add the baseline RMSE."""
    value_columns = [name for name in scores_df.columns if name != key]
    sort_key = F.struct(
        "rmse_log",
        "aic",
        F.expr(" + ".join(ORDER_COLUMNS)).alias("terms"),
        *ORDER_COLUMNS,
    )
    return (
        scores_df.filter(F.col("rmse_log").isNotNull())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*value_columns), sort_key).alias("best"),
            F.max(F.when(has_order(BASELINE_ORDER), F.col("rmse_log"))).alias(
                "baseline_rmse_log"
            ),
        )
        .select(key, "best.*", "baseline_rmse_log")
    )


def select_models_by_validation(series: Series) -> DataFrame:
    """Select each series' best model on the 24 validation values before the test set, and report its test RMSE.

    ``hindsight_rmse_log`` is the lowest test RMSE of any model, as reported by
    ``best_models``. It is optimistic because that model is selected on the test set itself.
    """
    key = series.key
    # Prune columns first so that ``best_models`` does not sort and carry the forecast and holdout arrays.
    selected_df = best_models(
        backtest(series, ignore_last=HORIZON).select(key, *SCORE_COLUMNS), key
    ).select(
        key,
        F.struct(*ORDER_COLUMNS).alias("chosen"),
        F.col("rmse_log").alias("validation_rmse_log"),
    )
    rmse = F.col("rmse_log")
    return (
        backtest(series)
        .join(selected_df, key)
        .groupBy(key, "chosen", "validation_rmse_log")
        .agg(
            F.max(F.when(F.struct(*ORDER_COLUMNS) == F.col("chosen"), rmse)).alias(
                "test_rmse_log"
            ),
            F.min(rmse).alias("hindsight_rmse_log"),
            F.max(F.when(has_order(BASELINE_ORDER), rmse)).alias("baseline_rmse_log"),
        )
        .selectExpr(key, "chosen.*", f"* EXCEPT ({key}, chosen)")
    )


def _explode_holdout_forecasts(scores_df: DataFrame, key: str) -> DataFrame:
    """Explode ``backtest`` results into one row per holdout observation, with ``key`` and a 1-based step."""
    return (
        scores_df.select(
            key, F.posexplode(F.arrays_zip("test", "forecast")).alias("index", "pair")
        )
        .selectExpr(
            key, "pair.test.*", "index + 1 AS step", "pair.forecast AS predicted_log"
        )
        .withColumnsRenamed({LOG_ARRIVALS: "actual_log", ARRIVALS: "actual"})
        .withColumn("predicted", F.expm1("predicted_log"))
    )


def build_country_forecasts(best_models_df: DataFrame) -> DataFrame:
    """Return actual and predicted values for each country's holdout rows, from ``best_models`` output."""
    forecasts_df = _explode_holdout_forecasts(best_models_df, "country")
    return forecasts_df.select(
        "row_id",
        "country",
        "month",
        "step",
        "actual_log",
        "actual",
        "predicted_log",
        "predicted",
    )


def _backtest_named_models(series: Series) -> DataFrame:
    model_name = F.coalesce(
        *(
            F.when(has_order(order), model_name)
            for model_name, order in NAMED_MODELS.items()
        )
    )
    return backtest(series, list(NAMED_MODELS.values())).withColumn(
        "model_name", model_name
    )


def score_named_models(total_series: Series) -> DataFrame:
    """Return the AIC, BIC and holdout RMSE of each model in ``NAMED_MODELS`` for a single series."""
    return _backtest_named_models(total_series).select(
        "model_name", "n_train", "aic", "bic", "rmse_log", "rmse_original"
    )


def forecast_named_models(total_series: Series) -> DataFrame:
    """Return actual and predicted values per holdout month of a single series, for each model in ``NAMED_MODELS``."""
    return _explode_holdout_forecasts(
        _backtest_named_models(total_series), "model_name"
    ).selectExpr(
        "model_name",
        "month",
        "step",
        "actual_log",
        "actual AS actual_original",
        "predicted_log",
        "predicted AS predicted_original",
    )


def forecast_future_months(series: Series, order: Order = CHOSEN_MODEL) -> DataFrame:
    """Forecast the 24 months after each series ends, falling back to the baseline if the fit fails."""
    key = series.key
    steps = F.arrays_zip("forecast", "std_errors")
    selected_steps = F.coalesce(
        *(F.max(F.when(has_order(model), steps)) for model in (order, BASELINE_ORDER))
    )
    forecasts_df = (
        _fit_models(series, [order, BASELINE_ORDER], hold_out=0)
        .groupBy(key)
        .agg(selected_steps.alias("steps"))
    )
    last_months_df = series.rows.groupBy(key).agg(
        month_start(F.max("month")).alias("last_month")
    )
    return (
        forecasts_df.join(last_months_df, key)
        .select(key, "last_month", F.posexplode("steps").alias("index", "ahead"))
        .selectExpr(
            key,
            "index + 1 AS step",
            "add_months(last_month, index + 1) AS month",
            "ahead.forecast AS predicted_log",
            "expm1(ahead.forecast) AS predicted",
            "ahead.std_errors AS std_error_log",
        )
    )


def with_prediction_intervals(forecasts_df: DataFrame, coverage: float) -> DataFrame:
    """Add ``lower`` and ``upper`` arrival bounds to ``forecast_future_months`` output, assuming normal log-scale errors."""
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.col("std_error_log")
    bounds = {
        "lower": F.expm1(F.col("predicted_log") - margin),
        "upper": F.expm1(F.col("predicted_log") + margin),
    }
    return forecasts_df.withColumns(bounds).withColumn("upper", finite_or_null("upper"))


def build_forecast_scorecard(
    best_models_df: DataFrame, naive_df: DataFrame, skipped_df: DataFrame
) -> DataFrame:
    """Return each country's best-model, baseline and seasonal naive RMSE, or the ``reason`` it was skipped."""
    scored_df = best_models_df.select(
        "country", *ORDER_COLUMNS, "rmse_log", "baseline_rmse_log"
    ).join(naive_df.selectExpr("country", "rmse_log AS naive_rmse_log"), "country")
    return scored_df.unionByName(
        skipped_df.select("country", "reason"), allowMissingColumns=True
    )


def estimate_arima_parameters(total_series: Series) -> DataFrame:
    """Fit ARIMA(1,1,1) to a ``Series.single`` and return the parameter estimates."""
    schema = (
        "n_values bigint, ar1 double, ma1 double, sigma2 double, aic double, bic double"
    )
    return total_series.modelled(
        LOG_ARRIVALS,
        _get_chunk_values,
        partial(map, arima.estimates),
        schema,
        min_length=MIN_VALUES,
    )


def compute_arima_diagnostics(total_series: Series) -> DataFrame:
    """Compute information criteria, parameter uncertainty and residual tests for the ``estimate_arima_parameters`` fit."""
    schema = (
        "kind string, name string, value double, std_error double, z double, p_value double, "
        "ci_lower double, ci_upper double"
    )
    return total_series.modelled(
        LOG_ARRIVALS,
        _get_chunk_values,
        partial(map, arima.diagnostics),
        schema,
        min_length=MIN_VALUES,
    )
