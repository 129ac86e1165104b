"""Parse labels, numbers, dates and flags from manually edited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = f"[{WHITESPACE}]*"

PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,300}+(?:\.[0-9]*+)?\z"
NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{WHITESPACE_PATTERN}\z"
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}{DAY_PATTERN}(?:[ T]|{WHITESPACE_PATTERN}\z)"
)

# Lowercase strings that are parsed as true.
TRUTHY_VALUES = ("true", "1", "yes")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def trimmed(column: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITESPACE))


def normalize_code(column: Column | str) -> Column:
    """Trim and uppercase a currency or country code."""
    return F.upper(trimmed(column))


def is_valid_label(label: Column) -> Column:
    """Return false for null, empty or 'nan', which is how spreadsheets export a missing label."""
    return label.isNotNull() & ~label.rlike(r"(?i)\A(?:nan)?\z")


def to_number(column: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double; 'na', '1,234' and 'inf' return null."""
    text = as_column(column)
    value = trimmed(column).cast("double")
    # Fast path: nearly all values are plain digits, which need no trimming or overflow check.
    fast_path = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.cast("double"))
    return fast_path.when(
        text.rlike(NUMBER_PATTERN), F.when(F.abs(value) < float("inf"), value)
    )


def to_whole_number(column: Column | str) -> Column:
    """Parse an integral value, such as '1990' or '1990.0', as a bigint."""
    return F.when(
        to_number(column) % 1 == 0,
        trimmed(column).try_cast("decimal(19,0)").try_cast("bigint"),
    )


def to_iso_date(column: Column | str) -> Column:
    """Parse a leading yyyy-mm-dd date, ignoring any trailing time or time zone. Invalid dates return null."""
    text = as_column(column)
    fast_path = F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text)
    return fast_path.when(
        text.rlike(ISO_DATE_PATTERN), trimmed(text).substr(1, len("yyyy-mm-dd"))
    ).try_cast("date")


def is_set(flag: Column | str) -> Column:
    """Parse a boolean or string flag, treating null and unrecognized values as false."""
    return F.coalesce(
        F.lower(as_column(flag).cast("string")).isin(*TRUTHY_VALUES), F.lit(False)
    )


def safe_directory_name(column: Column | str) -> Column:
    """Return the value if it is a valid directory name on every file system, otherwise its SHA-256 digest."""
    text = as_column(column)
    return F.when(text.rlike(r"\A[a-z0-9_]{1,63}\z"), text).otherwise(F.sha2(text, 256))


def file_stem(path: Column | str, suffix: str) -> Column:
    """Extract the file name from a path, without ``suffix``."""
    return F.regexp_extract(path, rf"([^/]*)\Q{suffix}\E\z", 1)
