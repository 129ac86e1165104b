"""Date helpers for parsing month headers, indexing months and building calendar features."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import WHITESPACE

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_SEPARATOR_PATTERN = f"[_{WHITESPACE}]*"
_MONTH_HEADER_PATTERN = f"{_SEPARATOR_PATTERN}((?!0000)[0-9]{{4}}){_SEPARATOR_PATTERN}([A-Za-z]{{3}}){_SEPARATOR_PATTERN}"


def parse_month_header(header: str) -> date | None:
    """Parse a header like '2025May' or '_2025_may' into the first day of that month, or None if invalid."""
    match = re.fullmatch(_MONTH_HEADER_PATTERN, header)
    if match is None or match[2].lower() not in MONTH_NAMES:
        return None
    return date(int(match[1]), MONTH_NAMES.index(match[2].lower()) + 1, 1)


def header_to_month(header: Column | str) -> Column:
    """Parse a column of month headers using the same rules as ``parse_month_header``."""
    year, month_name = (
        F.regexp_extract(header, rf"\A{_MONTH_HEADER_PATTERN}\z", group)
        for group in (1, 2)
    )
    month_num = F.find_in_set(F.lower(month_name), F.lit(",".join(MONTH_NAMES)))
    return F.make_date(
        F.nullif(year, F.lit("")).cast("int"), F.nullif(month_num, F.lit(0)), F.lit(1)
    )


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, so comparisons with table timestamps ignore the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_index(date_column: Column | str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date_column) * 12 + F.month(date_column)


def calendar_columns(month_column: str) -> dict[str, Column]:
    """Return year, month and quarter, plus a cyclical month encoding that makes December adjacent to January."""
    angle = F.pi() * 2 * F.month(month_column) / 12
    return {
        "year": F.year(month_column),
        "month_num": F.month(month_column),
        "quarter": F.quarter(month_column),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    }
