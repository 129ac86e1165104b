"""Exploratory profiling of the panel: missing values, coverage, top countries and seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_index, month_start
from panelkit.functions.numeric import (
    finite_or_null,
    log_count,
    percent_of,
    relative_change,
)
from panelkit.operators import distribution
from panelkit.operators.panel import (
    ARRIVALS,
    DRIVERS,
    EXPLANATORY,
    FULLY_REPORTED_FROM,
    MEASURES,
    TOTAL,
    clean_measures,
    filter_fully_reported,
)
from panelkit.operators.reshape import item_at
from panelkit.session import materialize

PROFILED_COLUMNS = ("country", "month", *MEASURES)
TOP_COUNTRIES = 15
TREND_COUNTRIES = 5
HISTOGRAM_BINS = 40
HISTOGRAMS = ("total", "total_log", "panel", "panel_log")
BOX_CHARTS = ("features", "quintiles", "months")


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))


def summarize_by_month(panel: DataFrame) -> DataFrame:
    """Compute monthly aggregates for the reports: n_rows, non-null counts, sums, and arrival extremes.

    Spark prunes the aggregates that a report does not use.
    """
    min_valid_arrivals = F.min(F.when(log_count(ARRIVALS).isNotNull(), F.col(ARRIVALS)))
    return (
        clean_measures(panel)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *(F.count(name).alias(f"n_{name}") for name in PROFILED_COLUMNS),
            *(F.sum(name).alias(name) for name in DRIVERS),
            F.sum(ARRIVALS).alias(TOTAL),
            F.array(F.min(ARRIVALS), min_valid_arrivals, F.max(ARRIVALS)).alias(
                "extremes"
            ),
        )
    )


def _null_count_sql(column: str) -> str:
    return f"coalesce(sum(n_rows - n_{column}), 0)"


def build_null_profile(monthly_summary: DataFrame) -> DataFrame:
    """Compute each column's count and percentage of null, NaN and infinite values from ``summarize_by_month``."""
    return (
        monthly_summary.selectExpr(
            "sum(n_rows) AS n_rows",
            f"array({', '.join(map(_null_count_sql, PROFILED_COLUMNS))}) AS counts",
        )
        .selectExpr("n_rows", "posexplode(counts) AS (index, null_count)")
        .select(
            item_at("index", PROFILED_COLUMNS).alias("column_name"),
            "null_count",
            percent_of(F.col("null_count"), F.col("n_rows")).alias("null_pct"),
        )
    )


def build_overview(monthly_summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row with the panel's size, date range, and the measure with the most missing values.

    Takes the outputs of ``summarize_by_month`` and ``summarize_by_country``.
    """
    null_count_structs = ", ".join(
        f"struct(-{_null_count_sql(name)} AS gap, '{name}' AS name)"
        for name in MEASURES
    )
    return (
        monthly_summary.unionByName(
            countries.select("country"), allowMissingColumns=True
        )
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows",
            "count(country) AS n_countries",
            "count(month) AS n_months",
            "min(month) AS first_month",
            "max(month) AS last_month",
            f"least({null_count_structs}) AS worst",
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.name AS most_missing_column",
            "-worst.gap AS most_missing_count",
        )
    )


def summarize_by_country(panel: DataFrame) -> DataFrame:
    """Compute each country's distinct month count, row count, date range and total arrivals.

    Months are encoded as one integer bitmask per five-year bucket, so only one row per bucket is shuffled.
    """
    buckets = (
        panel.withColumn("index", month_index("month"))
        .groupBy("country", F.expr("index DIV 60"), F.dayofmonth("month"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, index % 60))) AS n_months"),
            *map(
                F.expr,
                [
                    "count(*) AS n_rows",
                    "min(month) AS first_month",
                    "max(month) AS last_month",
                ],
            ),
            F.sum(finite_or_null(ARRIVALS)).alias(ARRIVALS),
        )
    )
    aggregations = {
        "n_months": F.sum,
        "n_rows": F.sum,
        "first_month": F.min,
        "last_month": F.max,
        ARRIVALS: F.sum,
    }
    return buckets.groupBy("country").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def summarize_coverage(countries: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the month counts in ``summarize_by_country``.

    Spark's exact percentile is safe here: it stores distinct values, and month counts have low cardinality.
    """
    quartiles = "percentile(n_months, array(0.25d, 0.5d, 0.75d))"
    return countries.selectExpr(
        "count(*) AS n_countries",
        "avg(n_months) AS mean_months",
        "stddev_samp(n_months) AS std_months",
        "min(n_months) AS min_months",
        *(
            f"{quartiles}[{i}] AS {name}"
            for i, name in enumerate(["q1", "median", "q3"])
        ),
        "max(n_months) AS max_months",
    )


def find_month_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps in each country's monthly series, with the bounding months and the number missing."""
    months = panel.select(
        "country", month_start("month").alias("month_after")
    ).distinct()
    previous_month = F.lag("month_after").over(
        Window.partitionBy("country").orderBy("month_after")
    )
    return (
        months.select("country", previous_month.alias("month_before"), "month_after")
        .withColumn(
            "n_missing", month_index("month_after") - month_index("month_before") - 1
        )
        .filter(F.col("n_missing") > 0)
    )


def get_top_countries(panel: DataFrame, top_n: int = TOP_COUNTRIES) -> DataFrame:
    """Return the ``top_n`` countries by arrivals from a panel or ``summarize_by_country``, breaking ties by name."""
    totals = panel.groupBy("country").agg(
        F.coalesce(F.sum(finite_or_null(ARRIVALS)), F.lit(0.0)).alias(ARRIVALS)
    )
    sort_keys = [F.desc(ARRIVALS), "country"]
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        totals.orderBy(*sort_keys)
        .limit(top_n)
        .select("country", rank.alias("position"), ARRIVALS)
    )


def get_top_country_rows(
    panel: DataFrame, countries: DataFrame, top_n: int = TREND_COUNTRIES
) -> DataFrame:
    """Return all rows for the ``top_n`` countries. Their names are collected to enable predicate pushdown."""
    names = [
        row.country
        for row in get_top_countries(countries, top_n).orderBy("position").collect()
    ]
    rank = F.array_position(F.lit(names).cast("array<string>"), F.col("country")).cast(
        "int"
    )
    return panel.filter(F.col("country").isin(names)).select(
        "row_id",
        "country",
        rank.alias("position"),
        "month",
        finite_or_null(ARRIVALS).alias(ARRIVALS),
    )


def compute_seasonal_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean and count of monthly totals, plus any ``extra_aggs``, per calendar month."""
    by_calendar_month = totals.dropna(subset=TOTAL).groupBy(
        F.month("month").alias("month_num")
    )
    return by_calendar_month.agg(
        F.avg(TOTAL).alias("mean_total"),
        F.count(F.lit(1)).alias("n_totals"),
        *extra_aggs,
    )


def compute_seasonal_means(monthly_summary: DataFrame) -> DataFrame:
    """Compute the mean total and mean row-level arrivals per calendar month from ``summarize_by_month``."""
    n_rows = F.sum(f"n_{ARRIVALS}")
    return compute_seasonal_totals(
        monthly_summary,
        (F.sum(TOTAL) / n_rows).alias("mean_country"),
        n_rows.alias("n_rows"),
    )


def _unpivot_raw_and_log(df: DataFrame, column: str, series_name: str) -> DataFrame:
    unpivoted = distribution.unpivot_features(
        df.select(finite_or_null(column), log_count(column)).toDF("raw", "log"),
        ["raw", "log"],
    )
    return unpivoted.select(
        (F.col("feature") + HISTOGRAMS.index(series_name)).alias("series"), "value"
    )


def _compute_histograms(
    values: DataFrame, extremes: DataFrame | None = None
) -> DataFrame:
    histograms = distribution.compute_histogram(
        values, "series", HISTOGRAM_BINS, extremes
    )
    return histograms.withColumn("series", item_at("series", HISTOGRAMS))


def compute_total_histograms(totals: DataFrame) -> DataFrame:
    """Compute histograms of raw and log-transformed monthly totals, labeled by ``series``."""
    return _compute_histograms(_unpivot_raw_and_log(totals, TOTAL, "total"))


def compute_arrival_histograms(
    panel: DataFrame, monthly_summary: DataFrame
) -> DataFrame:
    """Compute raw and log-transformed histograms of ``summarize_by_month`` totals and row-level arrivals."""
    totals = _unpivot_raw_and_log(monthly_summary, TOTAL, "total")
    extremes = monthly_summary.select(F.explode("extremes").alias(ARRIVALS))
    return _compute_histograms(
        *(
            totals.union(_unpivot_raw_and_log(df, ARRIVALS, "panel"))
            for df in (panel, extremes)
        )
    )


def _with_feature_names(df: DataFrame) -> DataFrame:
    return df.withColumn("feature", item_at("feature", EXPLANATORY))


def _unpivot_features_with_arrivals(panel: DataFrame) -> DataFrame:
    with_arrivals = filter_fully_reported(panel).filter(F.col(ARRIVALS).isNotNull())
    return distribution.unpivot_features(with_arrivals, EXPLANATORY, [ARRIVALS])


def compute_arrival_density(panel: DataFrame) -> DataFrame:
    """Compute a 2D histogram of arrivals (y) against each explanatory measure (x)."""
    points = _unpivot_features_with_arrivals(panel)
    return _with_feature_names(
        distribution.compute_density_grid(
            points, "feature", "value", ARRIVALS, HISTOGRAM_BINS
        )
    )


def compute_box_plots(
    panel: DataFrame, charts: Sequence[str] = BOX_CHARTS
) -> dict[str, DataFrame]:
    """Compute box plot statistics for the given charts, sharing a single quartile computation.

    'features' has one box per explanatory measure, and 'quintiles' has one box of arrivals per quintile of
    each measure; both use data from 2008 onward. 'months' has one box of row-level arrivals per calendar month.
    """
    is_fully_reported = f"month >= DATE '{FULLY_REPORTED_FROM}'"
    measures = [
        f"IF({is_fully_reported}, double({name}), NULL)" for name in EXPLANATORY
    ]
    # One (item, value to summarize, value to bin by) tuple for each box that a row can contribute to.
    box_specs = {
        "features": [(index, measure, "0d") for index, measure in enumerate(measures)],
        "quintiles": [
            (index, ARRIVALS, measure) for index, measure in enumerate(measures)
        ],
        "months": [("month(month)", ARRIVALS, "0d")],
    }
    struct_exprs = [
        f"({BOX_CHARTS.index(chart)}, {', '.join(map(str, spec))})"
        for chart in charts
        for spec in box_specs[chart]
    ]
    struct_type = "struct<chart: int, item: int, value: double, binned: double>"
    cleaned = (
        clean_measures(panel) if "months" in charts else filter_fully_reported(panel)
    )
    values = cleaned.selectExpr(
        f"inline(array({', '.join(f'CAST({expr} AS {struct_type})' for expr in struct_exprs)}))"
    ).dropna()
    keys = ["chart", "item"]
    if "quintiles" in charts:
        quintile_chart_id = BOX_CHARTS.index("quintiles")
        edges = distribution.compute_quantile_edges(
            _unpivot_features_with_arrivals(panel).selectExpr(
                f"{quintile_chart_id} AS chart", "feature AS item", "value"
            ),
            keys,
        )
        values = values.join(edges, keys, "left").withColumn(
            "bin", distribution.assign_quantile_bin("binned")
        )
    box_stats = materialize(
        distribution.compute_box_stats(
            values, [*keys, "bin"] if "quintiles" in charts else keys
        )
    )

    def select_chart_stats(chart: str) -> DataFrame:
        chart_stats = box_stats.filter(F.col("chart") == BOX_CHARTS.index(chart))
        stat_columns = box_stats.drop(*keys, "bin").columns
        if chart == "months":
            return chart_stats.selectExpr("item AS month_num", *stat_columns)
        if chart == "features":
            return _with_feature_names(
                chart_stats.selectExpr("item AS feature", *stat_columns)
            )
        bounds = ["get(edges, bin - 1) AS lower_edge", "get(edges, bin) AS upper_edge"]
        return _with_feature_names(
            chart_stats.join(edges, keys).selectExpr(
                "item AS feature", "bin", *bounds, *stat_columns
            )
        )

    return {chart: select_chart_stats(chart) for chart in charts}


def _with_yearly_change(yearly: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's percent change from the previous available year.

    The unpartitioned window runs in a single task, but holds only one row per year.
    """
    year_window = Window.orderBy("year")
    lagged = yearly.withColumns(
        {f"{name}_before": F.lag(name).over(year_window) for name in columns}
    )
    pct_changes = (
        (100 * relative_change(name, f"{name}_before")).alias(f"{name}_pct_change")
        for name in columns
    )
    return lagged.select(*yearly.columns, *pct_changes)


def compute_yearly_means(monthly_summary: DataFrame) -> DataFrame:
    """Compute each driver's yearly row-level mean and its percent change from ``summarize_by_month``."""
    means = (
        F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name) for name in DRIVERS
    )
    return _with_yearly_change(
        monthly_summary.groupBy(F.year("month").alias("year")).agg(*means), DRIVERS
    )


def compute_yearly_totals(totals: DataFrame) -> DataFrame:
    """Count and sum monthly totals by year and add the sum's percent change, omitting years with no totals."""
    by_year = totals.dropna(subset=TOTAL).groupBy(F.year("month").alias("year"))
    return _with_yearly_change(
        by_year.agg(F.count(F.lit(1)).alias("n_totals"), F.sum(TOTAL).alias(TOTAL)),
        [TOTAL],
    )
