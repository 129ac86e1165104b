"""Clean the country-by-month analysis panel and derive time series from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import finite_or_null, log_count
from panelkit.operators.series import Series

ARRIVALS = "visitor_arrivals"
TOTAL = "total_visitor_arrivals"
LOG_ARRIVALS = "log_arrivals"

# Destination-level air, road and hotel measures, which are the same for all countries.
DRIVERS = ("aircraft_passengers", "traffic_volume", "hotel_rate", "hotel_occupancy")
EXPLANATORY = ("gdp", "exchange_rate", "public_holiday_count", *DRIVERS)
MEASURES = (ARRIVALS, *EXPLANATORY)

# Sort each country's rows by month, breaking ties by extraction order.
SORT_COLUMNS = ("month", "row_id")
# The first month in which all measures are reported.
FULLY_REPORTED_FROM = date(2008, 1, 1)
# Key column for the single series of monthly totals.
TOTAL_KEY = "total"


def clean_measures(panel: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return panel.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in panel.dtypes
            if dtype == "double"
        }
    )


def with_log_arrivals(panel: DataFrame) -> DataFrame:
    """Clean the panel and add ln(1 + arrivals), which is null unless arrivals exceed -1."""
    return clean_measures(panel).withColumn(LOG_ARRIVALS, F.log1p(ARRIVALS))


def filter_fully_reported(panel: DataFrame) -> DataFrame:
    """Return the cleaned rows on or after ``FULLY_REPORTED_FROM``."""
    return clean_measures(panel.filter(F.col("month") >= F.lit(FULLY_REPORTED_FROM)))


def compute_monthly_totals(panel: DataFrame) -> DataFrame:
    """Sum and count finite arrival values across countries by month, omitting months with none."""
    arrivals = panel.select("month", finite_or_null(ARRIVALS).alias(ARRIVALS)).filter(
        F.col(ARRIVALS).isNotNull()
    )
    return arrivals.groupBy("month").agg(
        F.sum(ARRIVALS).alias(TOTAL), F.count(F.lit(1)).alias("n_rows")
    )


def filter_valid_arrivals(panel: DataFrame) -> DataFrame:
    """Return the rows with non-null log arrivals, which are the input to the time series models."""
    log_arrivals = panel.select(
        "row_id", "country", "month", ARRIVALS, log_count(ARRIVALS).alias(LOG_ARRIVALS)
    )
    return log_arrivals.filter(F.col(LOG_ARRIVALS).isNotNull())


def to_country_series(df: DataFrame) -> Series:
    """Convert panel rows to one series per country."""
    return Series.of(df, "country", SORT_COLUMNS)


def to_total_series(totals: DataFrame) -> Series:
    """Convert monthly totals to a single series, dropping months with null log arrivals."""
    log_totals = totals.select(
        F.lit("all").alias(TOTAL_KEY),
        "month",
        F.col(TOTAL).alias(ARRIVALS),
        log_count(TOTAL).alias(LOG_ARRIVALS),
    )
    return Series.single(log_totals.filter(F.col(LOG_ARRIVALS).isNotNull()), TOTAL_KEY)
