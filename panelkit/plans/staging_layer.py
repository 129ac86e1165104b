"""Build the typed monthly staging tables from raw tables.

A staging table is never overwritten with an empty result: the job fails and the previous version is kept.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.errors import EmptyResultError
from panelkit.operators import fx, staging
from panelkit.plans.staging_inputs import (
    SHEET_TABLES,
    ExportedTables,
    LoadedTables,
    RawTables,
    report_missing_prices,
)
from panelkit.plans.workspace import get_layer
from panelkit.session import run_concurrently, materialize
from panelkit.sources import csv_files, envelopes
from panelkit.sources.inputs import read_table
from panelkit.sources.runs import resumable_run
from panelkit.sources.tables import Batch, Layer, Output

log = logging.getLogger(__name__)


def _replace(
    tables: RawTables, target: Layer, name: str, run: Batch | None = None
) -> None:
    try:
        metrics = target.table(name).replace(
            Output(tables.staged(name), required=True), run
        )
    except EmptyResultError:
        # A renamed series is the most likely cause, so validate the labels to raise a more helpful error.
        if name in SHEET_TABLES:
            staging.require_labels(tables.labels(name), SHEET_TABLES[name].labels)
        raise
    log.info("Staged %d rows as %s", metrics["n_rows"], name)


def stage_all(tables: RawTables, target: Layer, run: Batch) -> None:
    """Concurrently replace the staging tables that ``run`` has not yet committed."""
    pending = [
        name for name in staging.SCHEMAS if not target.table(name).has_batch(run)
    ]
    run_concurrently(
        target.spark,
        {name: partial(_replace, tables, target, name, run) for name in pending},
    )


def _stage_table(
    spark: SparkSession,
    source: str,
    out: str | None,
    name: str,
    landing: str | None = None,
) -> DataFrame:
    target = get_layer(spark, out, "staging")
    tables = (
        ExportedTables(Layer(spark, landing), source, target)
        if landing
        else RawTables(spark, source, target)
    )
    _replace(tables, target, name)
    return target.read(name)


def stage_visitor_arrivals(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Unpivot the wide arrivals sheet to one row per market and month, excluding aggregate rows.

    The total, regions and residual groups would double-count visitors. Non-numeric cells are
    dropped; repeated markets and months are not deduplicated.
    """
    return _stage_table(spark, source, out, "visitor_arrivals_monthly")


def stage_total_arrivals(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Extract the published monthly total from the wide arrivals sheet.

    The total is never computed from the markets. A restated month has one row per reported value.
    """
    return _stage_table(spark, source, out, "total_visitor_arrivals_monthly")


def stage_gdp_monthly(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Map the GDP sheet's columns to years and repeat each annual value for every month of its year.

    The years run from 1975 to 2025. GDP is used as a level, so it isn't divided by twelve.
    """
    return _stage_table(spark, source, out, "gdp_monthly")


def stage_exchange_rates_monthly(
    spark: SparkSession, source: str, out: str | None = None, landing: str | None = None
) -> DataFrame:
    """Average daily quotes into monthly rates (SGD per unit) for every country that uses the currency.

    Every quote with a date and a non-zero price is used, including corrections. Prices flagged for
    inversion in the metadata are inverted before averaging. If ``landing`` points to the output layer of
    ``export_fx_histories``, its manifest and files are used instead of the source's metadata and quotes.
    """
    return _stage_table(spark, source, out, "exchange_rates_monthly", landing)


def stage_aircraft_monthly(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Extract one air passenger total per month from the air-traffic sheet.

    Multiple values for a month are deduplicated by preferring the leftmost column, then the first record.
    """
    return _stage_table(spark, source, out, "aircraft_monthly")


def stage_traffic_monthly(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Repeat the annual road-traffic volume for every month of its year.

    The value is a daily average, so it isn't divided. Duplicate years produce duplicate months.
    """
    return _stage_table(spark, source, out, "traffic_monthly")


def stage_hotel_monthly(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Join room rates to occupancy by month.

    Months missing either are dropped. Restated values aren't deduplicated: two of each produce four rows.
    """
    return _stage_table(spark, source, out, "hotel_monthly")


def stage_public_holidays_monthly(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Count public holidays per country and month.

    All listed holidays are counted, including regional ones and those that share a date. The month is
    derived from the holiday's date, regardless of the file's year. Months without a holiday have no row.
    """
    return _stage_table(spark, source, out, "public_holidays_monthly")


def run_staging_layer(
    spark: SparkSession, source: str, out: str | None = None, raw: str | None = None
) -> DataFrame:
    """Rebuild all eight staging tables and return the row count and month range of each written table.

    If ``raw`` points to the output layer of ``run_raw_load``, its data is used instead of the source's.
    Restarting an interrupted run builds only the tables that it had not yet committed.
    """
    target = get_layer(spark, out, "staging")
    tables = (
        LoadedTables(Layer(spark, raw), source, target)
        if raw
        else RawTables(spark, source, target)
    )
    with resumable_run(
        spark, target.folder.path, "staging", *filter(None, [source, raw])
    ) as run:
        stage_all(tables, target, run)
    month_dfs = (
        target.read(name).selectExpr(f"'{name}' AS table_name", "month")
        for name in staging.SCHEMAS
    )
    return (
        reduce(DataFrame.union, month_dfs)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("month").alias("n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )


def arrivals_from_envelopes(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stage arrivals per market and month directly from the landed API pages.

    Applies the same rules as ``stage_visitor_arrivals``. Pages without records or labels are reported.
    """
    target = get_layer(spark, out, "staging")
    files_df = envelopes.filter_response_files(
        read_table(spark, source, "lake_files"), envelopes.ARRIVALS
    )
    records_df = envelopes.records(files_df)
    table_name = "visitor_arrivals_from_pages"
    report_name = "pages_without_arrivals"
    metrics = target.replace_all(
        {
            table_name: lambda: Output(
                staging.visitor_arrivals(staging.records_to_cells(records_df)),
                required=True,
            ),
            report_name: lambda: Output(
                staging.find_unlabelled_files(files_df, records_df)
            ),
        }
    )
    log.info(
        "%d pages have no record or no label; see %s",
        metrics[report_name]["n_rows"],
        report_name,
    )
    return target.read(table_name)


def fx_monthly_from_files(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute monthly average rates (SGD per unit) from the landed price files for each dataset in the metadata.

    Returns one row per metadata row and month, with the quote count. Datasets without a valid price are reported.
    """
    metadata_df = read_table(spark, source, "fx_metadata")
    prices_df = csv_files.parse_prices(
        csv_files.filter_price_files(read_table(spark, source, "lake_files"))
    )
    sums_df = materialize(
        fx.compute_monthly_sums(prices_df.filter(fx.is_valid_quote()), "dataset_name")
    )
    report_missing_prices(
        get_layer(spark, out, "staging"), metadata_df, sums_df, "dataset_name"
    )
    return fx.compute_rates_by_code(sums_df, metadata_df, "dataset_name")
