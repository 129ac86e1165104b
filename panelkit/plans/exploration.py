"""Exploratory data analysis (EDA) tables for the panel, built individually or as a full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import correlation, distribution, panel, profile
from panelkit.plans.staging_inputs import RawTables
from panelkit.plans.workspace import get_layer, read_panel, single_csv_output
from panelkit.session import run_concurrently, materialize
from panelkit.sources.tables import Output

PUBLISHED_TOTAL = "total_visitor_arrivals_monthly"
ESTIMATED_PERCENTS = (20, 25, 40, 50, 60, 75, 80)
# The relative rank error of an approximate percentile is at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 2000


def _compute_target_correlations(panel_df: DataFrame) -> DataFrame:
    return correlation.compute_target_correlations(
        panel.filter_fully_reported(panel_df), panel.MEASURES, panel.ARRIVALS
    )


def _read_monthly_summary(spark: SparkSession, source: str) -> DataFrame:
    return profile.summarize_by_month(read_panel(spark, source))


def _compute_box_plot(spark: SparkSession, source: str, chart: str) -> DataFrame:
    return profile.compute_box_plots(read_panel(spark, source), [chart])[chart]


def _build_yearly_means_output(months: DataFrame) -> Output:
    return single_csv_output(profile.compute_yearly_means(months), "year")


def _build_yearly_totals_output(months: DataFrame) -> Output:
    return single_csv_output(
        profile.compute_yearly_totals(months).drop("n_totals"), "year"
    )


def run_eda_report(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write all EDA report tables and return the panel overview.

    The tables share a monthly aggregate, a country aggregate and one quartile computation, for a total
    of about ten scans of the same files. No table is replaced until all writes succeed.
    """
    panel_df = read_panel(spark, source)
    report_layer = get_layer(spark, out, "eda_report")
    box_plots, monthly_df, country_df = run_concurrently(
        spark,
        {
            "boxes": lambda: profile.compute_box_plots(panel_df),
            "months": lambda: materialize(profile.summarize_by_month(panel_df)),
            "countries": lambda: materialize(profile.summarize_by_country(panel_df)),
        },
    ).values()
    report_layer.replace_all(
        {
            "arrivals_histograms": lambda: Output(
                profile.compute_arrival_histograms(panel_df, monthly_df)
            ),
            "top_country_trends": lambda: Output(
                profile.get_top_country_rows(panel_df, country_df)
            ),
            "target_correlations": lambda: Output(
                _compute_target_correlations(panel_df)
            ),
            "arrivals_by_feature_quintile": lambda: Output(box_plots["quintiles"]),
            "feature_box_stats": lambda: Output(box_plots["features"]),
            "arrivals_box_by_calendar_month": lambda: Output(box_plots["months"]),
            "panel_overview": lambda: Output(
                profile.build_overview(monthly_df, country_df)
            ),
            "panel_null_profile": lambda: Output(
                profile.build_null_profile(monthly_df)
            ),
            "coverage_summary": lambda: Output(profile.summarize_coverage(country_df)),
            "top_countries_by_arrivals": lambda: Output(
                profile.get_top_countries(country_df)
            ),
            "seasonal_profile": lambda: Output(
                profile.compute_seasonal_means(monthly_df)
            ),
            "yearly_feature_change": lambda: _build_yearly_means_output(monthly_df),
            "yearly_total_change": lambda: _build_yearly_totals_output(monthly_df),
        }
    )
    return report_layer.read("panel_overview")


def run_published_total_report(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Export the arrivals sheet's published total and write its seasonality, histograms and yearly change.

    Restated months are counted once per reported value. Returns the union of the three tables, with one row per
    ``section`` and ``position`` (calendar month, year or bin). No table is replaced until all writes succeed.
    """
    totals_df = materialize(RawTables(spark, source).staged(PUBLISHED_TOTAL))
    report_layer = get_layer(spark, out, "published_total_report")
    report_layer.replace_all(
        {
            PUBLISHED_TOTAL: lambda: single_csv_output(totals_df, *totals_df.columns),
            "seasonal_profile": lambda: Output(
                profile.compute_seasonal_totals(totals_df)
            ),
            "histograms": lambda: Output(profile.compute_total_histograms(totals_df)),
            "yearly_change": lambda: single_csv_output(
                profile.compute_yearly_totals(totals_df), "year"
            ),
        }
    )
    seasonal_df = report_layer.read("seasonal_profile").selectExpr(
        "'season' AS section",
        "month_num AS position",
        "n_totals AS n_values",
        "mean_total AS arrivals",
    )
    yearly_df = (
        report_layer.read("yearly_change")
        .selectExpr("'year'", "*")
        .toDF(*seasonal_df.columns, "pct_change")
    )
    histograms_df = report_layer.read("histograms").selectExpr(
        "replace(series, 'total', 'histogram') AS section",
        "bin AS position",
        "n_values",
        "lower_edge",
        "upper_edge",
    )
    return seasonal_df.unionByName(yearly_df, allowMissingColumns=True).unionByName(
        histograms_df, allowMissingColumns=True
    )


def panel_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, NaN and infinite values in each column.

    Returns one row per column with the count and percentage of rows, to show which measures are usable for modeling.
    """
    return profile.build_null_profile(_read_monthly_summary(spark, source))


def top_countries_by_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 countries by visitor arrivals.

    Arrivals are summed over the whole period, and ties are broken by country name in ascending order.
    """
    return profile.get_top_countries(read_panel(spark, source))


def top_country_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return the full time series of the top five countries by visitor arrivals.

    Each row includes the country's rank, for use in trend charts.
    """
    panel_df = read_panel(spark, source)
    return profile.get_top_country_rows(panel_df, countries=panel_df)


def seasonal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Average total and country-level arrivals by calendar month.

    Returns one row per calendar month, with the sample size of each mean.
    """
    return profile.compute_seasonal_means(_read_monthly_summary(spark, source))


def arrivals_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of raw and log arrivals, at total and country level, using 40 equal-width bins.

    Empty bins are included. Comparing the four histograms shows why the models use a log transform.
    """
    panel_df = read_panel(spark, source)
    return profile.compute_arrival_histograms(
        panel_df,
        materialize(
            profile.summarize_by_month(panel_df).select(panel.TOTAL, "extremes")
        ),
    )


def mart_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of all measures from 2008 onward.

    2008 is the first year in which all measures are reported. Returns one row per ordered pair, using
    pairwise complete rows. The correlation is null if either column is constant.
    """
    return correlation.compute_correlation_matrix(
        panel.filter_fully_reported(read_panel(spark, source)), panel.MEASURES
    )


def target_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each measure with arrivals from 2008 onward.

    Returns one row per measure, using pairwise complete rows. Arrivals are not log-transformed.
    """
    return _compute_target_correlations(read_panel(spark, source))


def country_month_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the months of data available for each country.

    ``n_months`` counts distinct months, while ``n_rows`` includes duplicates.
    """
    return profile.summarize_by_country(read_panel(spark, source)).drop(panel.ARRIVALS)


def coverage_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the distribution of months covered per country.

    Returns a single row with the mean, sample standard deviation, minimum, maximum and exact quartiles.
    """
    return profile.summarize_coverage(
        profile.summarize_by_country(read_panel(spark, source))
    )


def panel_month_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each country's time series, which cause row-based lags to differ from calendar lags.

    Returns one row per gap, with the months before and after it and the number of missing months.
    """
    return profile.find_month_gaps(read_panel(spark, source))


def feature_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact box plot statistics for each explanatory measure from 2008 onward.

    Quartiles are interpolated. Values more than 1.5 * IQR beyond the quartiles are outliers, and the
    whiskers extend to the most extreme non-outlier values.
    """
    return _compute_box_plot(spark, source, "features")


def arrivals_by_feature_quintile(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of arrivals by quintile of each explanatory measure from 2008 onward.

    This reveals nonlinear relationships. Duplicate bin edges are merged, so low-cardinality measures have fewer bins.
    """
    return _compute_box_plot(spark, source, "quintiles")


def arrivals_scatter_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 2D histogram of arrivals against each explanatory measure from 2008 onward, for scatter plots.

    Returns the count and centre of each non-empty cell in a 40x40 grid, since a large panel has too many points to plot.
    """
    return profile.compute_arrival_density(read_panel(spark, source))


def arrivals_box_by_calendar_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of country-level arrivals by calendar month.

    All countries and years are pooled. The statistics are defined as in ``feature_box_stats``.
    """
    return _compute_box_plot(spark, source, "months")


def yearly_feature_change(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute yearly means of the air, road and hotel drivers and their year-over-year percentage change.

    Means are taken over rows, so months with more countries carry more weight. The result is written as CSV.
    """
    return get_layer(spark, out, "eda_report").replace(
        "yearly_feature_change",
        _build_yearly_means_output(_read_monthly_summary(spark, source)),
    )


def yearly_total_change(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute total arrivals per year and their year-over-year percentage change.

    Partial years are not annualized. The result is written as CSV.
    """
    return get_layer(spark, out, "eda_report").replace(
        "yearly_total_change",
        _build_yearly_totals_output(_read_monthly_summary(spark, source)),
    )


def approx_feature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each measure's quartiles and quintile edges in one scan, with at most 0.05% rank error.

    Each estimate is an observed value of the measure. Exact percentiles require several scans.
    """
    cleaned_df = panel.clean_measures(read_panel(spark, source))
    return distribution.estimate_percentiles(
        cleaned_df, panel.MEASURES, ESTIMATED_PERCENTS, ESTIMATE_ACCURACY
    )
