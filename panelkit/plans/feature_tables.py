"""Feature engineering and feature ranking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import features, panel
from panelkit.plans.workspace import get_layer, read_panel, single_csv_output
from panelkit.session import materialize
from panelkit.sources.tables import Output


def _build_total_features(spark: SparkSession, source: str) -> DataFrame:
    return features.build_total_features(
        panel.compute_monthly_totals(read_panel(spark, source))
    )


def engineer_panel_features(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Derive log, calendar, lag, rolling-window, change and interaction features for every row.

    Windows are partitioned by country and ordered by month and row_id, with row-based offsets. Rolling
    windows exclude the current row to prevent leakage. The table is written as CSV and returned
    as written.
    """
    features_df = features.build_panel_features(read_panel(spark, source))
    return get_layer(spark, out, "features").replace(
        "panel_features", Output(features_df, "csv")
    )


def engineer_holiday_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive lags and rolling means of the holiday count, and its interaction with the room rate.

    These are not in the standard feature set, but can be joined to it on ``row_id``.
    """
    features_df = features.build_panel_features(
        read_panel(spark, source),
        externals=[features.HOLIDAY_COLUMN],
        products=features.HOLIDAY_INTERACTIONS,
    )
    return features_df.select(
        "row_id",
        "country",
        "month",
        *(name for name in features_df.columns if "holiday" in name),
    )


def engineer_total_features(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Derive log, calendar, lag, rolling-window and change features for the monthly total.

    Writes a CSV with one row per month that has arrivals data. Features are defined as in ``engineer_panel_features``.
    """
    return get_layer(spark, out, "features").replace(
        "total_features",
        single_csv_output(_build_total_features(spark, source), "month"),
    )


def rank_features_by_country(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Score each feature by its univariate r2 against log arrivals, per country.

    Each score requires at least ten pairwise complete rows. Target-derived features are included, so
    they rank near the top. The ranking is written as CSV, sorted by country and descending r2.
    """
    # Materialize the scores: a global sort samples its input first, which would compute them twice.
    scores_df = materialize(
        features.score_features(
            features.build_panel_features(read_panel(spark, source)), "country"
        )
    )
    sorted_df = scores_df.orderBy("country", F.desc("r2"), "feature")
    get_layer(spark, out, "features").table("important_features").replace(
        Output(sorted_df, "csv")
    )
    return scores_df


def rank_total_features(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Score each feature of the monthly total by its univariate r2.

    Each score requires at least ten pairwise complete months. The ranking is written as CSV, sorted by descending r2.
    """
    ranking_output = single_csv_output(
        features.score_features(_build_total_features(spark, source)),
        F.desc("r2"),
        "feature",
    )
    return get_layer(spark, out, "features").replace(
        "total_important_features", ranking_output
    )


def calendar_lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive lags and year-over-year change using calendar offsets, so missing months do not misalign them.

    Returns one row per country and month, deduplicated by keeping the most recently extracted row.
    """
    return features.build_calendar_lags(read_panel(spark, source))
