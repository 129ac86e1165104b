"""Clean raw sheets and lists into typed monthly staging tables.

The statistics office publishes one row per labelled series and one column per month. The data
arrives as a wide table or as API records; both are first normalized to the same long-format *cells* schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.errors import DataError
from panelkit.functions.calendar import header_to_month, month_start
from panelkit.functions.documents import json_scalar
from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.numeric import finite_or_null
from panelkit.functions.text import (
    is_valid_label,
    quoted,
    to_number,
    to_whole_number,
    trimmed,
)
from panelkit.operators.reshape import (
    annual_to_monthly,
    unpivot_months,
    unpivot_positional_years,
)
from panelkit.operators.schema import (
    resolve_column_name,
    require_columns,
    strip_column_names,
)
from panelkit.session import repartition_if_small

# Candidate names for the label column, in order of preference.
LABEL_HEADERS = ("Data Series", "DataSeries", "data_series")

# Labels of the aggregate rows in the arrivals sheet.
TOTAL_LABEL = "Total International Visitor Arrivals By Inbound Tourism Markets"
RESIDUAL_PREFIX = "Other Markets In"
REGIONS = (
    "Southeast Asia",
    "Greater China",
    "North Asia",
    "South Asia",
    "West Asia",
    "Americas",
    "Europe",
    "Oceania",
    "Africa",
    "Others",
)

# Source labels and columns for the metrics used in the mart.
PASSENGERS_LABEL = "Total Passengers"
ROOM_RATE_LABEL = "Average Room Rate"
OCCUPANCY_LABEL = "Average Hotel Occupancy Rate"
TRAFFIC_COLUMN = "ave_daily_traffic_volume_entering_city"

# The publisher's missing-value marker for months that a series doesn't cover.
NOT_AVAILABLE = "na"
GDP_YEARS = (1975, 2025)
MAX_LABELS_IN_ERROR = 20

SCHEMAS = {
    "visitor_arrivals_monthly": "country string, month date, visitor_arrivals double",
    "total_visitor_arrivals_monthly": "month date, total_visitor_arrivals double",
    "gdp_monthly": "country string, month date, gdp double",
    "exchange_rates_monthly": "country string, code string, month date, exchange_rate double",
    "aircraft_monthly": "month date, aircraft_passengers double",
    "traffic_monthly": "month date, traffic_volume double",
    "hotel_monthly": "month date, hotel_rate double, hotel_occupancy double",
    "public_holidays_monthly": "country string, month date, public_holiday_count bigint",
}


def _get_raw_label(sheet: DataFrame) -> Column:
    return F.col(quoted(resolve_column_name(sheet, LABEL_HEADERS))).cast("string")


def get_sheet_label(sheet: DataFrame) -> Column:
    """Resolve the sheet's label column and return it trimmed and aliased as ``label``."""
    return trimmed(_get_raw_label(sheet)).alias("label")


def _filter_by_labels(sheet: DataFrame, labels: Sequence[str]) -> DataFrame:
    # Unlike the trimmed comparison, the substring filter can be pushed down to skip Parquet row groups.
    contains_label = reduce(
        or_, (_get_raw_label(sheet).contains(label) for label in labels)
    )
    return sheet.filter(contains_label & get_sheet_label(sheet).isin(*labels))


def unpivot_sheet(sheet: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Unpivot a wide sheet into record_id, label, column_no, column_name, month and cell.

    If ``labels`` is given, only rows with those labels are included.
    """
    record_id = F.col("_id") if "_id" in sheet.columns else F.lit(0)
    wide_df = (
        _filter_by_labels(sheet, labels) if labels else repartition_if_small(sheet)
    )
    return unpivot_months(
        wide_df, [record_id.cast("bigint").alias("record_id"), get_sheet_label(sheet)]
    )


def _with_label(records: DataFrame, is_string: Column) -> DataFrame:
    """Add ``label_name``, the label's key in ``members``, and ``label``, its value where ``is_string`` is true."""

    def resolve_key(header: str) -> Column:
        return F.array_min(
            F.filter(F.map_keys("members"), lambda name: trimmed(name) == header)
        )

    members_df = with_columns_evaluated_once(records, members=F.col("members"))
    resolved_df = with_columns_evaluated_once(
        members_df, label_name=F.coalesce(*map(resolve_key, LABEL_HEADERS))
    )
    return with_columns_evaluated_once(
        resolved_df,
        label=F.when(is_string, trimmed(F.try_element_at("members", "label_name"))),
    )


def with_record_label(records: DataFrame) -> DataFrame:
    """Add ``label_name`` and ``label`` to API records. Non-string labels become null."""
    label_value = F.try_variant_get(
        "record", F.concat(F.lit('$["'), "label_name", F.lit('"]')), "variant"
    )
    return _with_label(records, json_scalar(label_value, "string").isNotNull())


def _explode_members(labelled_df: DataFrame) -> DataFrame:
    """Explode labelled records into cells with the same columns as ``unpivot_sheet``.

    A record without an integer ``_id`` falls back to its position in the file. JSON members are unordered,
    so headers for the same month are ordered left to right by length, then lexicographically.
    """
    record_id = F.coalesce(
        to_whole_number(F.try_element_at("members", F.lit("_id"))), "record_no"
    )
    keyed_df = with_columns_evaluated_once(labelled_df, record_id=record_id)
    cells = keyed_df.select(
        "record_id", "label", F.explode("members").alias("column_name", "cell")
    )
    parsed_df = with_columns_evaluated_once(
        cells, column_no=F.length("column_name"), month=header_to_month("column_name")
    )
    return parsed_df.filter(F.col("month").isNotNull())


def records_to_cells(records: DataFrame) -> DataFrame:
    """Convert API records to cells with the same columns as ``unpivot_sheet``."""
    return _explode_members(with_record_label(records))


def fields_to_cells(fields: DataFrame) -> DataFrame:
    """Convert a raw table of API fields to cells, like ``records_to_cells``.

    Each aggregated record is only the size of one sheet row.
    """
    records = fields.groupBy("path", "record_no").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("members"),
        F.collect_list(F.when(F.col("is_string"), F.col("field"))).alias("strings"),
    )
    return _explode_members(
        _with_label(records, F.array_contains("strings", F.col("label_name")))
    )


def pivot_fields(fields: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot a raw table of API fields to one row per record, with the given fields as columns."""
    return (
        fields.groupBy("path", "record_no")
        .pivot("field", list(names))
        .agg(F.max("value"))
    )


def find_unlabelled_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the path and ``reason`` for API responses that have no records, or none with a label field."""
    counts_df = (
        with_record_label(records)
        .groupBy("path")
        .agg(F.count("label_name").alias("n_labelled"))
    )
    reason = F.when(F.col("n_labelled").isNull(), "no_records").when(
        F.col("n_labelled") == 0, "no_label"
    )
    return (
        files.select("path")
        .join(counts_df, "path", "left")
        .select("path", reason.alias("reason"))
        .dropna()
    )


def require_labels(labels: DataFrame, required_labels: Sequence[str]) -> None:
    """Raise ``DataError`` with a sample of the sheet's ``labels`` if any required label is missing."""
    missing = [
        label
        for label in required_labels
        if labels.filter(F.col("label") == label).isEmpty()
    ]
    if missing:
        sample_labels = [
            row.label
            for row in labels.distinct()
            .orderBy("label")
            .limit(MAX_LABELS_IN_ERROR)
            .collect()
        ]
        raise DataError(
            f"The sheet has no series {missing}; its labels include {sample_labels}"
        )


def is_country(label: Column) -> Column:
    """Check whether an arrivals label is valid and identifies a single market rather than an aggregate."""
    return (
        is_valid_label(label)
        & ~label.isin(TOTAL_LABEL, *REGIONS)
        & ~label.startswith(RESIDUAL_PREFIX)
    )


def _extract_numeric_cells(
    cells: DataFrame, condition: Column, alias: str
) -> DataFrame:
    """Parse the cells matching ``condition`` into the numeric column ``alias``, dropping non-numeric cells."""
    return with_columns_evaluated_once(
        cells.filter(condition), **{alias: to_number("cell")}
    ).filter(F.col(alias).isNotNull())


def _extract_series(cells: DataFrame, label: str, alias: str) -> DataFrame:
    return _extract_numeric_cells(cells, F.col("label") == label, alias)


def visitor_arrivals(cells: DataFrame) -> DataFrame:
    """Extract arrivals per market and month. Repeated labels and months are not deduplicated."""
    markets_df = _extract_numeric_cells(
        cells, is_country(F.col("label")), "visitor_arrivals"
    )
    return markets_df.select(
        F.col("label").alias("country"), "month", "visitor_arrivals"
    )


def extract_total_arrivals(cells: DataFrame) -> DataFrame:
    """Extract the published monthly totals, which may differ from the sum of the markets."""
    return _extract_series(cells, TOTAL_LABEL, "total_visitor_arrivals").select(
        "month", "total_visitor_arrivals"
    )


def extract_latest_totals(cells: DataFrame) -> DataFrame:
    """Deduplicate published totals by month, keeping the latest record and breaking ties by leftmost column."""
    latest = F.max(F.struct("record_id", -F.col("column_no"), "value"))["value"]
    return (
        _extract_series(cells, TOTAL_LABEL, "value")
        .groupBy("month")
        .agg(latest.alias("total_visitor_arrivals"))
    )


def extract_aircraft_passengers(cells: DataFrame) -> DataFrame:
    """Extract one passenger total per month, keeping the leftmost column and breaking ties by first record."""
    first = F.min(F.struct("column_no", "column_name", "record_id", "value"))["value"]
    return (
        _extract_series(cells, PASSENGERS_LABEL, "value")
        .groupBy("month")
        .agg(first.alias("aircraft_passengers"))
    )


def extract_hotel_metrics(cells: DataFrame) -> DataFrame:
    """Inner-join room rate and occupancy on month. Restated values produce one row per combination."""
    rates_df = _extract_series(cells, ROOM_RATE_LABEL, "hotel_rate").select(
        "month", "hotel_rate"
    )
    occupancy_df = _extract_series(cells, OCCUPANCY_LABEL, "hotel_occupancy").select(
        "month", "hotel_occupancy"
    )
    return rates_df.join(occupancy_df, "month")


def reconcile_totals_with_markets(cells: DataFrame) -> DataFrame:
    """Reconcile each month's published totals against the sums of the markets and the residual groups."""
    label, value = F.col("label"), F.col("value")
    conditions = [
        label == TOTAL_LABEL,
        is_country(label),
        label.startswith(RESIDUAL_PREFIX),
    ]
    total, market, residual = (F.when(condition, value) for condition in conditions)
    monthly_df = (
        _extract_numeric_cells(cells, reduce(or_, conditions), "value")
        .groupBy("month")
        .agg(
            F.count(total).alias("n_totals"),
            F.avg(total).alias("published_total"),
            F.count(market).alias("n_markets"),
            F.coalesce(F.sum(market), F.lit(0.0)).alias("market_sum"),
            F.coalesce(F.sum(residual), F.lit(0.0)).alias("residual_sum"),
        )
    )
    return monthly_df.withColumn(
        "unexplained", F.expr("published_total - market_sum - residual_sum")
    )


def find_unparseable_cells(cells: DataFrame) -> DataFrame:
    """Return the non-null cells that are neither numeric nor the publisher's 'na' marker."""
    # Trimming is the most expensive check, so it goes last and is short-circuited for most cells.
    is_invalid = (
        (F.col("cell") != NOT_AVAILABLE)
        & to_number("cell").isNull()
        & (trimmed("cell") != NOT_AVAILABLE)
    )
    return cells.filter(is_invalid).select(
        "record_id", "column_name", "label", "month", "cell"
    )


def build_monthly_traffic(annual_df: DataFrame) -> DataFrame:
    """Repeat each year's average daily road traffic for every month of that year."""
    annual_df = require_columns(strip_column_names(annual_df), ["year", TRAFFIC_COLUMN])
    parsed_df = annual_df.select(
        to_number(F.col("year").cast("string")).alias("year"),
        to_number(F.col(TRAFFIC_COLUMN).cast("string")).alias("traffic_volume"),
    )
    valid_df = parsed_df.filter(
        (F.col("year") >= 1000)
        & (F.col("year") < 10_000)
        & F.col("traffic_volume").isNotNull()
    )
    return annual_to_monthly(
        valid_df.withColumn("year", F.col("year").cast("int"))
    ).select("month", "traffic_volume")


def extract_annual_gdp(sheet: DataFrame) -> DataFrame:
    """Unpivot the headerless GDP sheet into country, year and gdp, keeping only finite values."""
    valid_df = require_columns(repartition_if_small(sheet), ["string_field_0"]).filter(
        F.col("string_field_0").isNotNull()
    )
    cells = unpivot_positional_years(
        valid_df, [trimmed("string_field_0").alias("country")], *GDP_YEARS
    )
    return cells.select("country", "year", finite_or_null("value").alias("gdp")).filter(
        F.col("gdp").isNotNull()
    )


def extract_annual_gdp_from_cells(cells: DataFrame) -> DataFrame:
    """Like ``extract_annual_gdp``, but for cells of CSV files with a leading country column and year headers."""
    country = F.max(F.when(F.col("column_no") == 1, trimmed("value"))).over(
        Window.partitionBy("path", "row_no")
    )
    gdp_df = cells.select(
        country.alias("country"),
        F.col("column_name").try_cast("int").alias("year"),
        to_number("value").alias("gdp"),
    )
    return gdp_df.filter(F.col("year").between(*GDP_YEARS)).dropna()


def build_monthly_gdp(annual_df: DataFrame) -> DataFrame:
    """Repeat each year's GDP for every month of that year, without prorating it."""
    return annual_to_monthly(annual_df).select("country", "month", "gdp")


def holiday_counts(dates: DataFrame, countries: DataFrame) -> DataFrame:
    """Count holidays per country and month, pre-aggregating by calendar code before joining country names."""
    counts_df = dates.groupBy("folder_code", month_start("date").alias("month")).count()
    return (
        counts_df.join(countries, "folder_code")
        .groupBy("country", "month")
        .agg(F.sum("count").alias("public_holiday_count"))
    )


def count_loaded_holidays(holidays: DataFrame) -> DataFrame:
    """Count holidays like ``holiday_counts``, using the raw public_holidays table instead of the files."""
    holidays = require_columns(strip_column_names(holidays), ["country_name", "date"])
    normalized_df = holidays.select(
        trimmed("country_name").alias("country"), month_start("date").alias("month")
    )
    valid_df = normalized_df.filter(
        is_valid_label(F.col("country")) & F.col("month").isNotNull()
    )
    return valid_df.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("public_holiday_count")
    )
