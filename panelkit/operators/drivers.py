"""Correlations and regressions of log arrivals on the destination's air, road and hotel drivers.

Panel inputs come from ``panel.with_log_arrivals``. Some functions also accept ``compute_driver_moments`` output.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.calendar import calendar_columns
from panelkit.models.linear import LinearFit
from panelkit.operators import correlation, features, regression
from panelkit.operators.correlation import Moments
from panelkit.operators.forecasting import HORIZON
from panelkit.operators.panel import (
    DRIVERS,
    LOG_ARRIVALS,
    SORT_COLUMNS,
    to_country_series,
)
from panelkit.operators.series import LENGTH, POSITION
from panelkit.session import materialize

VARIABLES = (*DRIVERS, LOG_ARRIVALS)
_COMPLETE_CASE_COLUMNS = tuple(f"complete_{name}" for name in VARIABLES)
AIRCRAFT_COLUMN = "aircraft_passengers"
AIRCRAFT_LAGS = (0, 1, 2, 3)
INTERACTIONS = {
    "traffic_x_aircraft": ("traffic_volume", "aircraft_passengers"),
    "hotel_x_traffic": ("hotel_rate", "traffic_volume"),
    "hotelocc_x_aircraft": ("hotel_occupancy", "aircraft_passengers"),
}

# Minimum row counts required to report a per-country statistic.
MIN_CORRELATION_ROWS = 10
MIN_AIRCRAFT_ROWS = 20
MIN_REGRESSION_ROWS = 20


def _with_interactions(panel: DataFrame) -> DataFrame:
    return panel.withColumns(features.build_interaction_columns(panel, INTERACTIONS))


def compute_driver_moments(panel: DataFrame) -> Moments:
    """Compute, in one scan, the moments for the pooled regression and the driver, country and interaction correlations."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in VARIABLES)
    masked_columns = {
        alias: F.expr(f"IF({is_complete}, {name}, NULL)")
        for alias, name in zip(_COMPLETE_CASE_COLUMNS, VARIABLES)
    }
    pairs = [
        pair
        for names in (VARIABLES, _COMPLETE_CASE_COLUMNS)
        for pair in combinations_with_replacement(names, 2)
    ]
    pairs += [(name, LOG_ARRIVALS) for name in INTERACTIONS]
    return Moments.of(
        _with_interactions(panel).withColumns(masked_columns), pairs, ["country"]
    )


def fit_pooled_regression(moments: Moments) -> LinearFit | None:
    """Regress log arrivals on the drivers, using only rows where all five variables are non-null."""
    return regression.fit_from_moments(moments, _COMPLETE_CASE_COLUMNS)


def compute_driver_correlations(panel: DataFrame | Moments) -> DataFrame:
    """Compute the correlation matrix of the drivers and log arrivals, pooled across countries."""
    return correlation.compute_correlation_matrix(panel, VARIABLES)


def compute_country_correlations(
    panel: DataFrame | Moments, driver_columns: Sequence[str] = DRIVERS
) -> DataFrame:
    """Correlate each driver with log arrivals per country, where there are enough non-null pairs."""
    return correlation.compute_target_correlations(
        panel, driver_columns, LOG_ARRIVALS, ["country"], MIN_CORRELATION_ROWS
    )


def select_aircraft_correlations(correlations_df: DataFrame) -> DataFrame:
    """Filter ``compute_country_correlations`` output to air-passenger correlations with enough pairs."""
    aircraft_df = correlations_df.filter(
        (F.col("feature") == AIRCRAFT_COLUMN) & (F.col("n_pairs") >= MIN_AIRCRAFT_ROWS)
    )
    return aircraft_df.select(
        "country", "n_pairs", F.col("correlation").alias("aircraft_corr")
    )


def compute_interaction_correlations(panel: DataFrame | Moments) -> DataFrame:
    """Correlate each interaction term with log arrivals, pooled across countries."""
    source = panel if isinstance(panel, Moments) else _with_interactions(panel)
    return correlation.compute_target_correlations(
        source, list(INTERACTIONS), LOG_ARRIVALS
    )


def compute_aircraft_lag_correlations(panel: DataFrame) -> DataFrame:
    """Correlate log arrivals with air passengers lagged by ``lag`` rows within each country."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {str(k): F.lag(AIRCRAFT_COLUMN, k).over(window) for k in AIRCRAFT_LAGS}
        )

    series = to_country_series(
        panel.select("country", *SORT_COLUMNS, AIRCRAFT_COLUMN, LOG_ARRIVALS)
    )
    lagged_df = series.windowed(add_lags, max(AIRCRAFT_LAGS))
    correlations_df = correlation.compute_target_correlations(
        lagged_df, [str(k) for k in AIRCRAFT_LAGS], LOG_ARRIVALS
    )
    return correlations_df.select(
        F.col("feature").cast("int").alias("lag"), "n_pairs", "correlation"
    )


def build_driver_scorecard(
    pooled_df: DataFrame, countries: DataFrame, coefficients_df: DataFrame
) -> DataFrame:
    """Combine pooled correlations, per-country correlations and regression coefficients into one row per driver."""
    target_corr_df = pooled_df.filter(
        (F.col("column_b") == LOG_ARRIVALS) & (F.col("column_a") != LOG_ARRIVALS)
    )
    metrics_df = (
        target_corr_df.select(
            F.col("column_a").alias("feature"), F.col("correlation").alias("pooled")
        )
        .unionByName(
            countries.select("feature", "correlation"), allowMissingColumns=True
        )
        .unionByName(
            coefficients_df.select("feature", "coefficient"), allowMissingColumns=True
        )
    )
    return metrics_df.groupBy("feature").agg(
        F.max("pooled").alias("pooled_correlation"),
        F.avg("correlation").alias("mean_country_correlation"),
        F.count("correlation").alias("n_countries"),
        F.max("coefficient").alias("coefficient"),
    )


def predict_with_pooled_lag_model(panel: DataFrame) -> DataFrame:
    """Predict each country's holdout rows one step ahead, using a pooled model trained on all earlier rows."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            features.build_lag_columns(
                LOG_ARRIVALS, LOG_ARRIVALS, features.LAGS, window
            )
        )

    seasonal_columns = {
        name: column
        for name, column in calendar_columns("month").items()
        if name in ("month_sin", "month_cos")
    }
    feature_columns = [
        *(f"{LOG_ARRIVALS}_lag_{k}" for k in features.LAGS),
        *seasonal_columns,
    ]
    series = to_country_series(panel.select("country", *SORT_COLUMNS, LOG_ARRIVALS))
    complete_df = materialize(
        series.windowed(add_lags, max(features.LAGS), numbered=True)
        .withColumns(
            {**seasonal_columns, "held_out": F.col(POSITION) > F.col(LENGTH) - HORIZON}
        )
        .drop(POSITION, LENGTH)
        .dropna(subset=[LOG_ARRIVALS, *feature_columns])
    )
    fit = regression.fit_pooled(
        complete_df.filter(~F.col("held_out")), feature_columns, LOG_ARRIVALS
    )
    return complete_df.filter("held_out").select(
        "row_id",
        "country",
        "month",
        F.col(LOG_ARRIVALS).alias("actual_log"),
        regression.build_prediction_column(fit, feature_columns).alias("predicted_log"),
    )
