"""Correlation and regression analysis of log arrivals against the destination's air, road and hotel drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.linear import LinearFit
from panelkit.operators import correlation, drivers, panel, regression
from panelkit.operators.panel import DRIVERS, LOG_ARRIVALS
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.sources.tables import Output


def _read_panel_with_log_arrivals(spark: SparkSession, source: str) -> DataFrame:
    return panel.with_log_arrivals(read_panel(spark, source))


def _fit_driver_regression(panel_df: DataFrame) -> LinearFit | None:
    return regression.fit_pooled(panel_df, DRIVERS, LOG_ARRIVALS)


def _compute_driver_importance(panel_df: DataFrame, fit: LinearFit | None) -> DataFrame:
    return regression.compute_permutation_importance(
        panel_df, fit, DRIVERS, LOG_ARRIVALS, "row_id"
    )


def run_driver_analysis(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write all driver analysis tables and return a per-driver scorecard.

    The correlations and the regression share one scan; lag correlations and permutation importance
    take two each. No table is replaced until all writes succeed.
    """
    panel_df = _read_panel_with_log_arrivals(spark, source)
    report_layer = get_layer(spark, out, "driver_analysis")
    moments = drivers.compute_driver_moments(panel_df)
    fit = drivers.fit_pooled_regression(moments)
    country_corr_df = drivers.compute_country_correlations(moments)
    report_layer.replace_all(
        {
            "aircraft_lag_correlations": lambda: Output(
                drivers.compute_aircraft_lag_correlations(panel_df)
            ),
            "driver_permutation_importance": lambda: Output(
                _compute_driver_importance(panel_df, fit)
            ),
            "driver_correlation_matrix": lambda: Output(
                drivers.compute_driver_correlations(moments)
            ),
            "interaction_correlations": lambda: Output(
                drivers.compute_interaction_correlations(moments)
            ),
            "country_driver_correlations": lambda: Output(country_corr_df),
            "country_aircraft_correlation": lambda: Output(
                drivers.select_aircraft_correlations(country_corr_df)
            ),
            "standardized_driver_regression": lambda: Output(
                regression.build_coefficient_table(spark, fit, DRIVERS)
            ),
        }
    )
    scorecard_inputs = (
        "driver_correlation_matrix",
        "country_driver_correlations",
        "standardized_driver_regression",
    )
    return drivers.build_driver_scorecard(*map(report_layer.read, scorecard_inputs))


def driver_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the four drivers and log arrivals over the whole panel.

    Returns one row per ordered pair, using pairwise complete rows. The correlation is null if either column is constant.
    """
    return drivers.compute_driver_correlations(
        _read_panel_with_log_arrivals(spark, source)
    )


def country_driver_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each driver with log arrivals within each country.

    This removes the differences in country size that dominate pooled correlations. Each pair requires at least ten rows.
    """
    return drivers.compute_country_correlations(
        _read_panel_with_log_arrivals(spark, source)
    )


def mean_driver_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Average the within-country correlations by driver and by country.

    ``level`` indicates whether ``name`` is a feature or a country. The means are not weighted by row count.
    """
    return correlation.compute_mean_correlations(
        country_driver_correlations(spark, source), ["feature", "country"]
    )


def interaction_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate three driver interaction terms with log arrivals.

    The terms are road traffic x air traffic, room rate x road traffic, and occupancy x air traffic.
    """
    return drivers.compute_interaction_correlations(
        _read_panel_with_log_arrivals(spark, source)
    )


def aircraft_lag_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate log arrivals with air passengers lagged by up to three rows, to check for a leading indicator.

    Returns one row per lag. Lags are computed within each country, then pairs are pooled across countries.
    """
    return drivers.compute_aircraft_lag_correlations(
        _read_panel_with_log_arrivals(spark, source)
    )


def country_aircraft_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each country's log arrivals with air passengers.

    Returns one row per country with at least 20 pairwise complete rows.
    """
    return drivers.select_aircraft_correlations(
        drivers.compute_country_correlations(
            _read_panel_with_log_arrivals(spark, source), [drivers.AIRCRAFT_COLUMN]
        )
    )


def standardized_driver_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress log arrivals on the four drivers, standardized to make their coefficients comparable.

    Uses only rows with all five values. Returns one row per driver, with the model's intercept, r2 and sample size.
    """
    return regression.build_coefficient_table(
        spark,
        _fit_driver_regression(_read_panel_with_log_arrivals(spark, source)),
        DRIVERS,
    )


def driver_permutation_importance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each driver's permutation importance in the standardized regression.

    ``importance`` is the mean drop in r2 over ten seeded permutations; ``expected_importance`` is the
    mean drop over all possible permutations.
    """
    panel_df = _read_panel_with_log_arrivals(spark, source)
    return _compute_driver_importance(panel_df, _fit_driver_regression(panel_df))


def country_driver_regressions(spark: SparkSession, source: str) -> DataFrame:
    """Fit the standardized regression separately for each country.

    Returns one row per country with at least 20 complete rows. Drivers that are constant within a
    country get zero weight.
    """
    panel_df = _read_panel_with_log_arrivals(spark, source)
    return regression.fit_per_group(
        panel_df, "country", DRIVERS, LOG_ARRIVALS, drivers.MIN_REGRESSION_ROWS
    )


def pooled_lag_regression(spark: SparkSession, source: str) -> DataFrame:
    """Predict each country's last 24 rows one step ahead using a pooled model with lag and seasonal features.

    The model is trained on all earlier rows. Predictions are null if the fit has no unique solution.
    """
    return drivers.predict_with_pooled_lag_model(
        _read_panel_with_log_arrivals(spark, source)
    )
