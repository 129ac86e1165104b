"""Reshape wide sheets and annual data into long format, with one row per value and month."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import parse_month_header
from panelkit.functions.text import quoted, to_number

_POSITIONAL_FIELD = re.compile(r"[a-z0-9]+_field_([0-9]+)")


def item_at(
    index: Column | str, items: Iterable[object], sql_type: str = "string"
) -> Column:
    """Look up an item by zero-based index. Spark constant-folds the list into a single literal."""
    string_array = F.from_json(
        F.lit(json.dumps([str(item) for item in items])), "array<string>"
    )
    return F.get(string_array.cast(f"array<{sql_type}>"), index)


def columns_to_array(df: DataFrame, columns: Iterable[str], sql_type: str) -> Column:
    """Combine the given columns into a single array of ``sql_type``."""
    dtypes = dict(df.dtypes)
    exprs = [
        (
            quoted(name)
            if dtypes[name] == sql_type
            else f"CAST({quoted(name)} AS {sql_type})"
        )
        for name in columns
    ]
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<{sql_type}>)")


def wide_to_long(
    df: DataFrame,
    id_columns: Sequence[str | Column],
    columns: Sequence[str],
    sql_type: str,
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, the cell's ``index`` in ``columns`` and its ``value``.

    This explodes a single array because ``unpivot`` plans one projection per column, which takes longer
    than the job itself on a sheet with hundreds of months. ``id_columns`` are evaluated before the
    explode, once per row rather than once per cell.
    """
    packed_df = df.select(
        *id_columns, columns_to_array(df, columns, sql_type).alias("cells")
    )
    # With a non-outer explode, Spark would build the array a second time to check whether it is empty.
    return packed_df.selectExpr(
        "* EXCEPT (cells)",
        f"posexplode{'_outer' if columns else ''}(cells) AS (index, value)",
    )


def unpivot_months(sheet: DataFrame, id_columns: Sequence[str | Column]) -> DataFrame:
    """Unpivot the month columns into rows of ``id_columns``, column_no, cell, column_name and month."""
    headers = {
        name: month for name in sheet.columns if (month := parse_month_header(name))
    }
    return (
        wide_to_long(sheet, id_columns, list(headers), "string")
        .withColumns(
            {
                "column_name": item_at("index", headers),
                "month": item_at("index", headers.values(), "date"),
            }
        )
        .withColumnsRenamed({"index": "column_no", "value": "cell"})
    )


def select_month_columns(sheet: DataFrame, months: Collection[date]) -> DataFrame:
    """Select the columns for the given months, along with all non-month columns."""
    allowed_months = {None, *months}
    return sheet.selectExpr(
        *(
            quoted(name)
            for name in sheet.columns
            if parse_month_header(name) in allowed_months
        )
    )


def unpivot_positional_years(
    sheet: DataFrame,
    id_columns: Sequence[str | Column],
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Unpivot a sheet loaded without its header into rows of ``id_columns``, ``year`` and ``value``.

    Field 1 maps to ``first_year``. The type prefix in a field name is only inferred by the loader, so
    year columns detected as integer or string are included as well.
    """
    positions = {
        name: int(match[1])
        for name in sheet.columns
        if (match := _POSITIONAL_FIELD.fullmatch(name))
    }
    years = {
        name: first_year + i - 1
        for name, i in positions.items()
        if 1 <= i <= last_year - first_year + 1
    }
    conversions = {
        name: to_number(name)
        for name, dtype in sheet.dtypes
        if name in years and dtype == "string"
    }
    numeric_df = sheet.withColumns(conversions) if conversions else sheet
    year = item_at("index", years.values(), "int")
    return (
        wide_to_long(numeric_df, id_columns, list(years), "double")
        .withColumn("year", year)
        .drop("index")
    )


def annual_to_monthly(df: DataFrame, year_column: str = "year") -> DataFrame:
    """Expand each annual row into twelve monthly rows, replacing ``year_column`` with ``month``."""
    exploded_df = df.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return exploded_df.withColumn(
        "month", F.make_date(year_column, "month", F.lit(1))
    ).drop(year_column)
