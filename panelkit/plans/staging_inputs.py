"""Map each staging table to its raw inputs, for every supported raw data format."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import timestamp_ntz_literal
from panelkit.functions.text import safe_directory_name
from panelkit.operators import fx, staging
from panelkit.operators.schema import conform_to_schema
from panelkit.plans.landing import FIRST_INGEST_CUTOFF, FX_MANIFEST, read_histories
from panelkit.plans.raw_layer import CSV_TABLES, FX_PRICES, PUBLIC_HOLIDAYS
from panelkit.session import run_concurrently, materialize
from panelkit.sources import csv_files, envelopes, holidays
from panelkit.sources.inputs import read_optional, read_table
from panelkit.sources.tables import Layer, Output

log = logging.getLogger(__name__)

CURRENCY_LIST = "currency_code"
# Default cutoff timestamps for jobs that load a source in two batches.
FETCHED_BEFORE = datetime(2025, 1, 1)
LANDED_BEFORE = FIRST_INGEST_CUTOFF


class SeriesSource(NamedTuple):
    """A staging table's source: a wide ``sheet`` or API ``dataset``, and the series ``labels`` (empty means all)."""

    sheet: str
    dataset: str
    labels: tuple[str, ...] = ()


SHEET_TABLES = {
    "visitor_arrivals_monthly": SeriesSource("arrivals_wide", envelopes.ARRIVALS),
    "total_visitor_arrivals_monthly": SeriesSource(
        "arrivals_wide", envelopes.ARRIVALS, (staging.TOTAL_LABEL,)
    ),
    "aircraft_monthly": SeriesSource(
        "aircraft_wide", envelopes.AIRCRAFT, (staging.PASSENGERS_LABEL,)
    ),
    "hotel_monthly": SeriesSource(
        "hotel_wide",
        envelopes.HOTELS,
        (staging.ROOM_RATE_LABEL, staging.OCCUPANCY_LABEL),
    ),
}


class RawTables:
    """Builds staging tables from the raw tables in a source directory, with one method per staging table.

    If a ``report`` layer is given, currencies without prices are written to it. Otherwise,
    the methods are lazy and trigger no Spark job.
    """

    def __init__(self, spark: SparkSession, source: str, report: Layer | None = None):
        self.spark = spark
        self.source = source
        self.report = report

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def cells(self, table_name: str) -> DataFrame:
        """Unpivot the staging table's source sheet to one row per cell."""
        series_source = SHEET_TABLES[table_name]
        return staging.unpivot_sheet(
            self.read(series_source.sheet), series_source.labels
        )

    def labels(self, table_name: str) -> DataFrame:
        """Return every ``label`` in the staging table's source sheet."""
        wide_df = self.read(SHEET_TABLES[table_name].sheet)
        return wide_df.select(staging.get_sheet_label(wide_df))

    def fx_metadata(self) -> DataFrame:
        return self.read("fx_metadata")

    def price_sums(self) -> tuple[DataFrame, str]:
        """Return the monthly price sums and the key for joining them to the FX metadata."""
        return (
            fx.compute_monthly_sums(
                fx.filter_valid_quotes(self.read("fx_quotes")), "ticker"
            ),
            "ticker",
        )

    def visitor_arrivals_monthly(self) -> DataFrame:
        return staging.visitor_arrivals(self.cells("visitor_arrivals_monthly"))

    def total_visitor_arrivals_monthly(self) -> DataFrame:
        return staging.extract_total_arrivals(
            self.cells("total_visitor_arrivals_monthly")
        )

    def gdp_monthly(self) -> DataFrame:
        return staging.build_monthly_gdp(
            staging.extract_annual_gdp(self.read("gdp_wide"))
        )

    def exchange_rates_monthly(self) -> DataFrame:
        (sums_df, join_key), metadata_df = self.price_sums(), self.fx_metadata()
        if self.report:
            sums_df = materialize(sums_df)
            report_missing_prices(self.report, metadata_df, sums_df, join_key)
        return fx.compute_rates_by_country(
            sums_df, metadata_df, self.read("currency_codes"), join_key
        )

    def aircraft_monthly(self) -> DataFrame:
        return staging.extract_aircraft_passengers(self.cells("aircraft_monthly"))

    def traffic_monthly(self) -> DataFrame:
        return staging.build_monthly_traffic(self.read("traffic_annual"))

    def hotel_monthly(self) -> DataFrame:
        return staging.extract_hotel_metrics(self.cells("hotel_monthly"))

    def public_holidays_monthly(self) -> DataFrame:
        """Count holidays from the source's loaded holiday table, falling back to the landed files."""
        holidays_df = read_optional(self.spark, self.source, PUBLIC_HOLIDAYS)
        return (
            self.holidays_of(self.read("lake_files"))
            if holidays_df is None
            else staging.count_loaded_holidays(holidays_df)
        )

    def holidays_of(self, files_df: DataFrame) -> DataFrame:
        """Compute monthly holiday counts from the given landed files."""
        countries_df = holidays.get_valid_countries(self.read("country_codes"))
        return staging.holiday_counts(
            holidays.parse_holiday_dates(files_df), countries_df
        )

    def staged(self, table_name: str) -> DataFrame:
        """Build the named staging table and conform it to its declared schema."""
        return conform_to_schema(
            getattr(self, table_name)(), staging.SCHEMAS[table_name]
        )

    def all_staged(self, *table_names: str) -> dict[str, DataFrame]:
        """Call ``staged`` for several tables concurrently, since planning each one reads its inputs' headers."""
        return run_concurrently(
            self.spark, {name: partial(self.staged, name) for name in table_names}
        )


class LoadedTables(RawTables):
    """Stages the data that ``run_raw_load`` wrote to the ``raw`` layer; lookup tables still come from the source."""

    def __init__(self, raw: Layer, source: str, report: Layer | None = None):
        super().__init__(raw.spark, source, report)
        self.raw = raw

    def cells(self, table_name: str) -> DataFrame:
        return staging.fields_to_cells(self.raw.read(SHEET_TABLES[table_name].dataset))

    def labels(self, table_name: str) -> DataFrame:
        return self.cells(table_name).select("label")

    def price_sums(self) -> tuple[DataFrame, str]:
        return (
            fx.compute_monthly_sums(
                self.raw.read(FX_PRICES).filter(fx.is_valid_quote()), "dataset_name"
            ),
            "dataset_name",
        )

    def gdp_monthly(self) -> DataFrame:
        cells_df = self.raw.read(CSV_TABLES).filter(
            F.col("path").startswith(csv_files.GDP_FOLDER)
        )
        return staging.build_monthly_gdp(
            staging.extract_annual_gdp_from_cells(cells_df)
        )

    def traffic_monthly(self) -> DataFrame:
        fields_df = self.raw.read(envelopes.TRAFFIC)
        return staging.build_monthly_traffic(
            staging.pivot_fields(fields_df, ["year", staging.TRAFFIC_COLUMN])
        )

    def public_holidays_monthly(self) -> DataFrame:
        return staging.count_loaded_holidays(self.raw.read(PUBLIC_HOLIDAYS))


class ExportedTables(RawTables):
    """Stages the prices that ``export_fx_histories`` wrote to the ``landing`` layer, using its manifest."""

    def __init__(self, landing: Layer, source: str, report: Layer | None = None):
        super().__init__(landing.spark, source, report)
        self.landing = landing

    def fx_metadata(self) -> DataFrame:
        return self.landing.read(FX_MANIFEST).withColumn(
            "dataset_name", safe_directory_name("dataset_name")
        )

    def price_sums(self) -> tuple[DataFrame, str]:
        histories_df = read_histories(self.landing)
        quotes_df = histories_df.selectExpr(
            "dataset_name", "Date AS quote_date", "`Adj Close` AS adj_close"
        )
        return (
            fx.compute_monthly_sums(fx.filter_valid_quotes(quotes_df), "dataset_name"),
            "dataset_name",
        )


class LoadedExports(ExportedTables):
    """Stages an FX export and its currency list from the raw layer they were loaded into."""

    def read(self, name: str) -> DataFrame:
        return (
            self.landing.read(CURRENCY_LIST)
            if name == "currency_codes"
            else super().read(name)
        )


class CutoffTables(RawTables):
    """Reads the source, excluding quotes and files that arrived at or after the cutoff timestamps."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        fetched_before: datetime,
        landed_before: datetime,
    ):
        super().__init__(spark, source)
        self.arrived = {
            "fx_quotes": F.col("fetched_at") < timestamp_ntz_literal(fetched_before),
            "lake_files": F.col("landed_at") < timestamp_ntz_literal(landed_before),
        }

    def read(self, name: str) -> DataFrame:
        return super().read(name).filter(self.arrived.get(name, F.lit(True)))

    def public_holidays_monthly(self) -> DataFrame:
        return self.holidays_of(self.read("lake_files"))


def report_missing_prices(
    report: Layer, metadata_df: DataFrame, sums_df: DataFrame, join_key: str
) -> None:
    """Write a report of the metadata rows that staging skips because they have no valid price."""
    metrics = report.table("datasets_without_prices").replace(
        Output(fx.find_feeds_without_prices(metadata_df, sums_df, join_key))
    )
    log.info(
        "%d currency datasets have no usable price; see datasets_without_prices",
        metrics["n_rows"],
    )
