"""Data quality audits for records silently skipped, dropped or duplicated by ingestion, staging and the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import fx, mart, profile, reshape, staging
from panelkit.plans.staging_inputs import RawTables
from panelkit.plans.workspace import get_layer
from panelkit.session import create_local_df
from panelkit.sources import holidays
from panelkit.sources.inputs import read_table
from panelkit.sources.tables import Output

SHEETS = ("arrivals_wide", "aircraft_wide", "hotel_wide")
# Staging tables with a country column, keyed by short name.
COUNTRY_SOURCES = {
    "arrivals": "visitor_arrivals_monthly",
    "gdp": "gdp_monthly",
    "exchange_rates": "exchange_rates_monthly",
    "holidays": "public_holidays_monthly",
}


def rejected_holiday_files(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Quarantine holiday files skipped during ingestion, including their contents, and return paths and reasons.

    The reason is the first match among unexpected_path, non_year, unparsable and not_a_list.
    """
    rejected_df = holidays.inspect_files(
        read_table(spark, source, "lake_files")
    ).filter(F.col("reason").isNotNull())
    quarantine_output = Output(
        rejected_df.select("path", "reason", "landed_at", "body")
    )
    return (
        get_layer(spark, out, "quarantine")
        .replace("holiday_files", quarantine_output)
        .drop("body")
    )


def arrivals_cell_rejects(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Quarantine the non-numeric cells that staging drops from the arrivals sheet.

    Nulls and the publisher's 'na' placeholder are expected and are not reported.
    """
    cells_df = staging.unpivot_sheet(read_table(spark, source, "arrivals_wide"))
    return get_layer(spark, out, "quarantine").replace(
        "arrivals_cells", Output(staging.find_unparseable_cells(cells_df))
    )


def reconcile_total_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each month's published total against the sum of markets and residual groups.

    A large discrepancy suggests dropped cells or duplicate markets.
    """
    return staging.reconcile_totals_with_markets(
        staging.unpivot_sheet(read_table(spark, source, "arrivals_wide"))
    )


def series_label_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per label in the three wide sheets to detect renamed, duplicate or missing series."""
    sheets = {name: read_table(spark, source, name) for name in SHEETS}
    label_dfs = (
        sheet_df.select(F.lit(name).alias("source"), staging.get_sheet_label(sheet_df))
        for name, sheet_df in sheets.items()
    )
    return profile.value_counts(reduce(DataFrame.union, label_dfs), "source", "label")


def fx_quote_quality(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the quotes dropped by staging and the remaining date coverage for each ticker.

    Each quote is counted in the first matching category: bad date, bad price, zero price or usable.
    """
    return fx.profile_quote_quality(read_table(spark, source, "fx_quotes"))


def fx_metadata_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find currencies whose manually maintained metadata is missing, stale or has the wrong inversion flag.

    Staging relies on this metadata, so each finding means a missing or incorrect rate in the mart.
    """
    tickers_df = fx.choose_tickers(
        read_table(spark, source, "currency_codes"),
        read_table(spark, source, "fx_quotes"),
    )
    return fx.detect_metadata_drift(
        read_table(spark, source, "fx_metadata"), tickers_df
    )


def approx_fx_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate distinct counts of tickers and ticker-days per year, shuffling only sketches."""
    return fx.estimate_coverage(read_table(spark, source, "fx_quotes"))


def country_alias_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find country aliases that map to multiple standard names; the mart counts their rows once per name."""
    return mart.find_alias_conflicts(read_table(spark, source, "country_aliases"))


def unmapped_countries(spark: SparkSession, source: str) -> DataFrame:
    """Find staged countries that the mart drops because they do not map to a standard name.

    Returns one row per source and country, with the count and date range of the dropped rows.
    """
    raw_tables = RawTables(spark, source)
    staged_tables = raw_tables.all_staged(*COUNTRY_SOURCES.values())
    return mart.find_unmapped_countries(
        dict(zip(COUNTRY_SOURCES, staged_tables.values())),
        raw_tables.read("country_aliases"),
    )


def mart_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find months where duplicate traffic or hotel rows cause join fan-out in the mart.

    In all other months, (country, month) is a unique key of the mart.
    """
    raw_tables = RawTables(spark, source)
    duplicates_df = mart.find_duplicate_months(
        *raw_tables.all_staged("traffic_monthly", "hotel_monthly").values()
    )
    # Safe to collect: the row count is bounded by the number of months. The result is used to prune the sheet's columns.
    duplicate_months = duplicates_df.collect()
    sheet_df = reshape.select_month_columns(
        raw_tables.read("arrivals_wide"), {row.month for row in duplicate_months}
    )
    arrivals_df = staging.visitor_arrivals(staging.unpivot_sheet(sheet_df))
    return mart.compute_join_fanout(
        arrivals_df,
        raw_tables.read("country_aliases"),
        create_local_df(spark, duplicate_months, duplicates_df.schema),
    )
