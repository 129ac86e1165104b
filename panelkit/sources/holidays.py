"""Parse raw holiday calendars, stored as one JSON array per country and year at ``CODE/YEAR.json``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.documents import (
    json_scalar,
    json_text,
    with_parsed_json,
    with_parsed_json_array,
)
from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.text import (
    is_valid_label,
    normalize_code,
    to_iso_date,
    to_whole_number,
    trimmed,
)
from panelkit.operators.schema import conform_to_schema, select_header_variant
from panelkit.session import repartition_if_small

FOLDER = "raw/public_holidays/"
FIRST_YEAR = 1975
SCHEMA = (
    "country_code string, country_name string, year bigint, date date, local_name string, name string, "
    "global_holiday boolean, counties string, launch_year bigint, types string"
)
# One core takes about a second to parse this much compressed calendar data.
PARSED_BYTES_PER_TASK = 2 * 2**20

_PATH_PATTERN = rf"\A{FOLDER}([^/]*)/([0-9]{{1,4}})\.json\z"
_DATE_FIELDS = {"date": "string"}
# Variants preserve a field's JSON type, distinguishing the string "5" from the number 5.
_HOLIDAY_FIELDS = {
    **_DATE_FIELDS,
    "launchYear": "string",
    **dict.fromkeys(["localName", "name", "global", "counties", "types"], "variant"),
}
# Accepted headers for the country code lookup, as (name, code) pairs.
CODE_LIST_HEADERS = (
    ("country_name", "country_code"),
    ("Country", "Code"),
    ("name", "code"),
)


def normalize_country_codes(country_codes: DataFrame) -> DataFrame:
    """Standardize the lookup's column names, trim its country names and normalize its codes."""
    lookup_df = select_header_variant(
        country_codes, CODE_LIST_HEADERS, keep=["line_no"]
    )
    return lookup_df.withColumns(
        {
            "country_name": trimmed("country_name"),
            "country_code": normalize_code("country_code"),
        }
    )


def get_country_names_by_code(country_codes: DataFrame) -> DataFrame:
    """Return one country_name per ``folder_code``, keeping the last row for duplicate codes."""
    return (
        normalize_country_codes(country_codes)
        .groupBy(F.col("country_code").alias("folder_code"))
        .agg(F.max_by("country_name", "line_no").alias("country_name"))
    )


def get_valid_countries(country_codes: DataFrame) -> DataFrame:
    """Return the codes that map to a valid ``country``."""
    countries = get_country_names_by_code(country_codes).withColumnRenamed(
        "country_name", "country"
    )
    return countries.filter(is_valid_label(F.col("country")))


def _extract_path_columns() -> dict[str, Column]:
    return {
        "folder_code": F.regexp_extract("path", _PATH_PATTERN, 1),
        "year": F.regexp_extract("path", _PATH_PATTERN, 2).try_cast("bigint"),
    }


def filter_calendar_files(lake: DataFrame) -> DataFrame:
    """Return the calendar files, with ``folder_code`` and ``year`` extracted from the path."""
    return lake.filter(
        F.col("path").startswith(FOLDER) & F.col("path").rlike(_PATH_PATTERN)
    ).withColumns(_extract_path_columns())


def parse_holiday_dates(lake: DataFrame) -> DataFrame:
    """Return only the folder_code and date of each holiday with a valid date."""
    files = with_parsed_json_array(
        filter_calendar_files(lake), "body", _DATE_FIELDS, "holidays"
    )
    holidays_df = files.select("folder_code", F.explode("holidays").alias("holiday"))
    dates_df = with_columns_evaluated_once(
        holidays_df, date=to_iso_date("holiday.date")
    )
    return dates_df.filter(F.col("date").isNotNull()).select("folder_code", "date")


def _filter_json_files(lake: DataFrame) -> DataFrame:
    return lake.filter(
        F.col("path").startswith(FOLDER) & F.col("path").endswith(".json")
    )


def _parse_and_validate(files: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    path = F.col("path")
    array_parse_failed = F.col("holidays").isNull()
    parsed_df = with_parsed_json_array(files, "body", field_types, "holidays")
    reparsed_df = with_parsed_json(
        parsed_df.withColumn("suspect", F.when(array_parse_failed, F.col("body"))),
        "suspect",
        "document",
    )
    skip_reason = (
        F.when(F.size(F.split(path, "/", -1)) != 4, "unexpected_path")
        .when(~path.rlike(_PATH_PATTERN), "non_year")
        .when(F.col("document").isNotNull(), "not_a_list")
        .when(array_parse_failed, "unparsable")
    )
    validated_df = with_columns_evaluated_once(
        reparsed_df,
        reason=skip_reason,
        holidays=F.when(skip_reason.isNull(), F.array_compact("holidays")),
    )
    return validated_df.withColumn(
        "n_holidays", F.coalesce(F.array_size("holidays"), F.lit(0)).cast("bigint")
    )


def inspect_files(lake: DataFrame) -> DataFrame:
    """Return each JSON file in the holiday directory with its ``n_holidays`` and skip ``reason``, if any."""
    return _parse_and_validate(_filter_json_files(lake), _DATE_FIELDS).select(
        *lake.columns, "reason", "n_holidays"
    )


def parse_files(lake: DataFrame) -> DataFrame:
    """Parse calendars into one row per holiday, or a single row for a file with no holidays.

    The result is the input to ``extract_holidays`` and ``extract_file_statuses``.
    """
    files = _parse_and_validate(
        repartition_if_small(_filter_json_files(lake), PARSED_BYTES_PER_TASK),
        _HOLIDAY_FIELDS,
    ).withColumns(_extract_path_columns())
    file_columns = [
        "path",
        "reason",
        "n_holidays",
        "folder_code",
        "country_code",
        "year",
    ]
    holiday = F.col("holiday")
    return (
        files.withColumn("country_code", normalize_code("folder_code"))
        .select(*file_columns, F.posexplode_outer("holidays").alias("index", "holiday"))
        .select(
            *file_columns,
            "index",
            to_iso_date(holiday["date"]).alias("date"),
            json_scalar(holiday["localName"], "string").alias("local_name"),
            json_scalar(holiday["name"], "string").alias("name"),
            json_scalar(holiday["global"], "boolean").alias("global_holiday"),
            json_text(holiday["counties"]).alias("counties"),
            to_whole_number(holiday["launchYear"]).alias("launch_year"),
            json_text(holiday["types"]).alias("types"),
        )
    )


def extract_holidays(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per holiday, with its source file's path and folder_code."""
    return parsed_df.filter(F.col("index").isNotNull()).drop(
        "reason", "n_holidays", "index"
    )


def extract_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return each file's path, reason and n_holidays, matching ``inspect_files``."""
    return parsed_df.filter(F.col("index").isNull() | (F.col("index") == 0)).select(
        "path", "reason", "n_holidays"
    )


def public_holidays(parsed_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Build the raw holiday table. Codes missing from the lookup get a null country_name."""
    return conform_to_schema(
        extract_holidays(parsed_df).join(
            get_country_names_by_code(country_codes), "folder_code", "left"
        ),
        SCHEMA,
    )


def find_missing_files(
    lake: DataFrame, country_codes: DataFrame, last_year: int
) -> DataFrame:
    """Return the code, year and path of each missing calendar from 1975 through ``last_year``."""
    lookup_df = normalize_country_codes(country_codes).filter(
        F.col("country_name").isNotNull() & (F.col("country_code") != "")
    )
    years = F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(last_year), F.lit(1)))
    expected_files = (
        lookup_df.select("country_code").distinct().withColumn("year", years)
    )
    expected_files = expected_files.withColumn(
        "path", F.format_string(FOLDER + "%s/%d.json", "country_code", "year")
    )
    existing_files = lake.filter(F.col("path").startswith(FOLDER)).select("path")
    return expected_files.join(existing_files, "path", "left_anti").select(
        expected_files.columns
    )
