"""Parse raw CSV files, each using its own header.

Spark's CSV reader applies one header to all files in a directory, which silently misaligns
columns when their order differs. These readers parse each file's text instead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.errors import DataError
from panelkit.functions.documents import (
    split_csv_fields,
    csv_first_record,
    csv_records,
    csv_unquoted,
)
from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.text import (
    DAY_PATTERN,
    file_stem,
    to_iso_date,
    to_number,
    trimmed,
)

GDP_FOLDER = "raw/gdp_1975_2025/"
DISTANCE_FOLDER = "raw/distance/"
FX_FOLDER = "raw/exchange_rates/"
# Landing paths of the lookup tables. Three of them share a directory with the price files.
LOOKUP_FILES = {
    "country_codes": "raw/public_holidays/country_name_to_code.csv",
    "currency_codes": FX_FOLDER + "currency_code.csv",
    "fx_ticker_availability": FX_FOLDER + "fx_ticker_availability.csv",
    "fx_metadata": FX_FOLDER + "exchange_rate_metadata.csv",
}
FX_LOOKUP_FILES = tuple(
    path.removeprefix(FX_FOLDER)
    for path in LOOKUP_FILES.values()
    if path.startswith(FX_FOLDER)
)

# Accepted column names in price files, in order of preference.
DATE_HEADERS = ("Date", "date")
PRICE_HEADERS = ("Adj Close", "Adj_Close", "adj_close", "adj close")

# The double mask includes the bigint mask, so ORing them widens to double. Any other mix falls back to string.
TYPE_BITS = {
    "bigint": 0b00001,
    "double": 0b00011,
    "boolean": 0b00100,
    "date": 0b01000,
    "string": 0b10000,
}
MAX_COLUMNS = 2000


def filter_csv_files(lake: DataFrame, folder: str = "") -> DataFrame:
    """Return the CSV files at any depth under ``folder``."""
    return lake.filter(
        F.col("path").startswith(folder) & F.col("path").endswith(".csv")
    )


def filter_table_files(lake: DataFrame) -> DataFrame:
    """Return the GDP, distance and lookup files, which are loaded into raw tables of the same name."""
    path = F.col("path")
    lookup_paths = list(LOOKUP_FILES.values())
    return filter_csv_files(lake).filter(
        path.startswith(GDP_FOLDER)
        | path.startswith(DISTANCE_FOLDER)
        | path.isin(lookup_paths)
    )


def filter_table_and_price_files(lake: DataFrame) -> DataFrame:
    """Return the files matched by ``filter_table_files``, plus all other CSV files in the FX directory."""
    folder_conditions = (
        F.col("path").startswith(folder)
        for folder in (GDP_FOLDER, DISTANCE_FOLDER, FX_FOLDER)
    )
    return filter_csv_files(lake).filter(
        reduce(or_, folder_conditions, F.col("path").isin(*LOOKUP_FILES.values()))
    )


def filter_price_files(lake: DataFrame) -> DataFrame:
    """Return the per-currency price files."""
    return filter_csv_files(lake, FX_FOLDER).filter(
        ~F.substring_index("path", "/", -1).isin(*FX_LOOKUP_FILES)
    )


def _with_header(files: DataFrame) -> DataFrame:
    column_names = F.transform(
        split_csv_fields(csv_first_record("body")),
        lambda name: trimmed(csv_unquoted(name)),
    )
    return with_columns_evaluated_once(files, header=column_names)


def explode_records(
    files: DataFrame, *extra_columns: str, first_row: int = 1
) -> DataFrame:
    """Return one row per record: path, row_no (0 for the header), still-quoted ``fields`` and ``extra_columns``."""
    return (
        files.select(
            "path",
            *extra_columns,
            F.posexplode(csv_records("body")).alias("row_no", "record"),
        )
        .filter(F.col("row_no") >= first_row)
        .select(
            "path",
            "row_no",
            *extra_columns,
            split_csv_fields(F.col("record")).alias("fields"),
        )
    )


def _get_field(index_column: str) -> Column:
    return csv_unquoted(F.get("fields", index_column))


def cells(files: DataFrame, first_row: int = 1) -> DataFrame:
    """Return one row per record and header column. Empty and missing fields are null; extra fields are ignored."""
    files_with_header = _with_header(files).withColumn(
        "table_name", file_stem("path", ".csv")
    )
    return (
        explode_records(files_with_header, "table_name", "header", first_row=first_row)
        .select("*", F.posexplode("header").alias("index", "column_name"))
        .select(
            "path",
            "row_no",
            (F.col("index") + 1).alias("column_no"),
            "table_name",
            "column_name",
            F.nullif(_get_field("index"), F.lit("")).alias("value"),
        )
    )


def with_price_column_indexes(files: DataFrame) -> DataFrame:
    """Add each file's zero-based ``date_index`` and ``price_index``, null if the column is missing."""

    def find_column_index(candidates: tuple[str, ...]) -> Column:
        positions = (
            F.nullif(F.array_position("header", name), F.lit(0)) for name in candidates
        )
        return (F.coalesce(*positions) - 1).cast("int")

    return _with_header(files).withColumns(
        {
            "date_index": find_column_index(DATE_HEADERS),
            "price_index": find_column_index(PRICE_HEADERS),
        }
    )


def parse_prices(files: DataFrame) -> DataFrame:
    """Parse the date and price of each record, skipping files that lack either column."""
    valid_files = with_price_column_indexes(files).dropna(
        subset=["date_index", "price_index"]
    )
    dataset_files = valid_files.withColumn("dataset_name", file_stem("path", ".csv"))
    records_df = explode_records(
        dataset_files, "dataset_name", "date_index", "price_index"
    )
    raw_df = with_columns_evaluated_once(
        records_df,
        quote_date=_get_field("date_index"),
        adj_close=_get_field("price_index"),
    )
    typed_df = with_columns_evaluated_once(
        raw_df, quote_date=to_iso_date("quote_date"), adj_close=to_number("adj_close")
    )
    return typed_df.select("path", "row_no", "dataset_name", "quote_date", "adj_close")


def infer_types(cells_df: DataFrame, *keys: str) -> DataFrame:
    """Infer the narrowest ``data_type`` for each group's non-blank values, and count them as ``n_values``."""
    value = F.col("text")
    type_checks = {
        "bigint": value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
        "double": to_number(value).isNotNull(),
        "boolean": value.rlike(r"(?i)\A(?:true|false)\z"),
        "date": value.rlike(rf"\A{DAY_PATTERN}\z") & to_iso_date(value).isNotNull(),
        "string": value != "",
    }
    type_mask = F.coalesce(
        *(F.when(condition, TYPE_BITS[name]) for name, condition in type_checks.items())
    )
    common_type = F.coalesce(
        *(F.when(F.bit_or("bits") == mask, name) for name, mask in TYPE_BITS.items()),
        F.lit("string"),
    )
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(cells_df, text=trimmed("value")), bits=type_mask
    )
    return typed_df.groupBy(*keys).agg(
        common_type.alias("data_type"), F.count("bits").alias("n_values")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, including header-only files."""
    value = F.when(F.col("row_no") > 0, F.col("value"))
    return infer_types(
        cells(files, first_row=0).withColumn("value", value),
        "path",
        "column_no",
        "column_name",
    )


def pivot_cells(cells_df: DataFrame) -> DataFrame:
    """Pivot ``cells_df`` to one row per record, with inferred column types.

    Columns are matched across files by name, not position. If a file repeats a name, the first is used.
    """
    named_cells = cells_df.filter(F.col("column_name") != "")
    positions = named_cells.groupBy("column_name").agg(
        F.min("column_no").alias("place")
    )
    schema_df = (
        infer_types(named_cells, "column_name")
        .join(positions, "column_name")
        .orderBy("place", "column_name")
    )
    columns = schema_df.limit(MAX_COLUMNS + 1).collect()
    if len(columns) > MAX_COLUMNS:
        raise DataError(
            f"The files have over {MAX_COLUMNS} different headers, so they are not one table"
        )

    def build_pivot_column(name: str, data_type: str) -> Column:
        raw_value = F.min_by(
            "value", F.when(F.col("column_name") == name, F.col("column_no"))
        )
        return (
            raw_value
            if data_type == "string"
            else trimmed(raw_value).try_cast(data_type)
        ).alias(name)

    agg_exprs = [build_pivot_column(row.column_name, row.data_type) for row in columns]
    grouped = named_cells.groupBy("path", "row_no")
    return (
        grouped.agg(*agg_exprs) if agg_exprs else named_cells.select("path", "row_no")
    )
