"""Read job input tables from a source directory in any supported format."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panelkit.errors import DataError
from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.text import quoted, to_iso_date, to_number
from panelkit.operators.schema import (
    conform_to_schema,
    require_columns,
    strip_column_names,
)
from panelkit.session import materialize
from panelkit.sources.csv_files import LOOKUP_FILES
from panelkit.sources.filesystem import Folder
from panelkit.sources.tables import READ_OPTIONS, Table

LAKE_FOLDER = "raw"
MAX_ROWS_IN_ERROR = 5

# Inputs with a fixed schema. The rest are spreadsheets and lookups whose headers the jobs inspect.
SCHEMAS = {
    "fx_quotes": "ticker string, quote_date string, adj_close string, volume bigint, fetched_at timestamp_ntz",
    "lake_files": "path string, landed_at timestamp_ntz, body string",
    "panel_snapshot": (
        "row_id bigint, country string, month date, visitor_arrivals double, gdp double, exchange_rate double, "
        "public_holiday_count bigint, aircraft_passengers double, traffic_volume double, hotel_rate double, "
        "hotel_occupancy double"
    ),
}


def read_optional(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """Read the table ``name`` from the ``source`` directory, or return None if it doesn't exist.

    Tries, in order: ``name.parquet``, a published table, ``name.csv`` and, for ``lake_files``
    and the lookups, the files in the ``raw`` subdirectory.
    """
    source_dir = Folder(spark, source)
    published_table = Table(spark, f"{source}/{name}")
    if source_dir.has(f"{name}.parquet"):
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        return reader.parquet(f"{source}/{name}.parquet")
    if published_table.exists():
        return published_table.read()
    if name == "lake_files":
        return (
            _read_lake(spark.read, source_dir) if source_dir.has(LAKE_FOLDER) else None
        )
    for csv_path in filter(None, (f"{name}.csv", LOOKUP_FILES.get(name))):
        if source_dir.has(csv_path):
            return (read_snapshot if name == "panel_snapshot" else read_csv)(
                spark, f"{source}/{csv_path}"
            )
    return None


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Like ``read_optional``, but raise ``DataError`` if the table doesn't exist."""
    df = read_optional(spark, source, name)
    if df is None:
        raise DataError(f"{source} has no table {name}")
    return df


def get_source_fingerprint(spark: SparkSession, source: str) -> str:
    """Return a fingerprint for detecting changes to the inputs in ``source``, using only file metadata."""
    source_dir = Folder(spark, source)
    input_names = (
        name
        for name in source_dir.names()
        if name.endswith((".parquet", ".csv"))
        or name == LAKE_FOLDER
        or Table(spark, f"{source}/{name}").exists()
    )
    return repr(
        [
            source_dir.absolute_path(),
            *((name, *source_dir.extent(name)) for name in input_names),
        ]
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream ``name.parquet`` or the raw lake files, reading each file once, even if it arrives late."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    source_dir = Folder(spark, source)
    if source_dir.has(f"{name}.parquet"):
        reader = reader.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{source}/{{{name}.parquet}}")
    if name == "lake_files" and source_dir.has(LAKE_FOLDER):
        return _read_lake(reader, source_dir)
    raise DataError(f"{source} has no table {name} that can be streamed")


def _read_lake(reader: DataFrameReader | DataStreamReader, source: Folder) -> DataFrame:
    """Read the files under ``source/raw`` into the ``lake_files`` schema.

    Paths come from file metadata, so Spark opens only the files that match a job's filter.
    """
    reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files = reader.option("recursiveFileLookup", "true").load(
        f"{source.path}/{LAKE_FOLDER}"
    )
    scheme_pattern = r"^[^/]*/+"
    root = re.sub(scheme_pattern, "", source.absolute_path()).rstrip("/") + "/"
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return files.select(
        F.substr(
            F.regexp_replace(decoded_path, scheme_pattern, ""), F.lit(len(root) + 1)
        ).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as strings, adding a ``line_no`` that increases within each file.

    Spark assigns columns by position, so a file with a different header is rejected to avoid misalignment.
    """
    options_without_line_sep = {
        name: value for name, value in READ_OPTIONS["csv"].items() if name != "lineSep"
    }
    raw_df = spark.read.options(**options_without_line_sep, enforceSchema=False).csv(
        path
    )
    return strip_column_names(raw_df).withColumn(
        "line_no", F.monotonically_increasing_id()
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read an analyst's CSV extract as a panel.

    Unparsable measures become null. Rows without a country or a valid month raise ``DataError``.
    """
    # Multiline CSV isn't splittable, so each file is read by one task. Materialize to parse it only once.
    raw_df = materialize(read_csv(spark, path).withColumn("row_id", F.col("line_no")))
    keys_df = require_columns(raw_df, ["country", "month"]).select("country", "month")
    if invalid_rows := keys_df.filter(
        F.col("country").isNull() | to_iso_date("month").isNull()
    ).take(MAX_ROWS_IN_ERROR):
        raise DataError(
            f"{path} has rows without a country or a readable month, such as {list(map(tuple, invalid_rows))}"
        )
    measures = {
        name: to_number(quoted(name))
        for name in raw_df.drop("line_no", "row_id", "country", "month").columns
    }
    typed_df = with_columns_evaluated_once(
        raw_df, month=to_iso_date("month"), **measures
    )
    return conform_to_schema(typed_df, SCHEMAS["panel_snapshot"])
