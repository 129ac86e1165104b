"""End-to-end forecasting pipelines for the published total and for all countries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import autocorrelation, features, forecasting, panel, staging
from panelkit.operators.forecasting import BEST_MODEL_COLUMNS, SCORE_COLUMNS
from panelkit.operators.panel import LOG_ARRIVALS, TOTAL_KEY
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.session import materialize
from panelkit.sources.inputs import read_table
from panelkit.sources.tables import Output


def run_published_total_study(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write features, statistical tests and model results for the published total, and return shortlisted model scores.

    The standalone jobs named after these tables use the sum of the panel instead. The published total
    also includes markets that have no row or standard name of their own.
    """
    totals_df = materialize(
        staging.extract_latest_totals(
            staging.unpivot_sheet(read_table(spark, source, "arrivals_wide"))
        )
    )
    features_df = features.build_total_features(totals_df)
    series_df = panel.to_total_series(totals_df)
    tables = {
        "engineer_total_features": features_df,
        "rank_total_features": features.score_features(features_df),
        "total_stationarity_test": autocorrelation.run_adf_tests(
            series_df, LOG_ARRIVALS
        ),
        "total_autocorrelation": autocorrelation.seasonal_autocorrelations(
            series_df, LOG_ARRIVALS
        ),
        "arima_total_diagnostics": forecasting.compute_arima_diagnostics(series_df),
        "sarima_total_grid_search": forecasting.backtest(
            series_df, invertible=False
        ).select(*SCORE_COLUMNS),
        "sarima_total_model_scores": forecasting.score_named_models(series_df),
        "sarima_total_model_forecasts": forecasting.forecast_named_models(series_df),
    }
    study_layer = get_layer(spark, out, "published_total")
    study_layer.replace_all(
        {name: partial(Output, df.drop(TOTAL_KEY)) for name, df in tables.items()}
    )
    return study_layer.read("sarima_total_model_scores")


def run_country_forecasts(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Run one grid search per country, write all derived tables and return a scorecard.

    The scorecard lists every country with either its error metrics or the reason it has no model.
    """
    panel_df = read_panel(spark, source)
    forecast_layer = get_layer(spark, out, "forecasts")
    series_df = panel.to_country_series(panel.filter_valid_arrivals(panel_df))
    scores_df = materialize(
        forecasting.backtest(series_df).select("country", *SCORE_COLUMNS, "forecast")
    )
    best_models_df = forecasting.best_models(scores_df, "country")
    tables = {
        "grid_scores": scores_df.drop("forecast"),
        "best_models": best_models_df.select("country", *BEST_MODEL_COLUMNS),
        "held_out_forecasts": forecasting.build_country_forecasts(
            best_models_df.join(forecasting.get_holdout_rows(series_df), "country")
        ),
        "seasonal_naive_scores": forecasting.compute_seasonal_naive_errors(series_df),
        "skipped_countries": forecasting.skipped_countries(panel_df),
    }
    forecast_layer.replace_all(
        {name: partial(Output, df) for name, df in tables.items()}
    )
    return forecasting.build_forecast_scorecard(
        *map(
            forecast_layer.read,
            ["best_models", "seasonal_naive_scores", "skipped_countries"],
        )
    )
