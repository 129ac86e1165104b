"""Expose landed CSV files as tables, each with its own inferred schema.

Regardless of the file count, a single job writes all records to a few Parquet files, storing each record as
an array of typed cells. One view per file filters to its records and projects the cells as named columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelkit.functions.documents import csv_unquoted
from panelkit.functions.text import file_stem, quoted, trimmed
from panelkit.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    materialize,
    estimate_num_partitions,
)
from panelkit.sources.csv_files import TYPE_BITS, infer_column_types, explode_records
from panelkit.sources.filesystem import Folder
from panelkit.sources.tables import Layer, Output, Table, replace_view

RECORDS = "csv_records"
CATALOG = "csv_catalog"
# Appended to the view database's name to form the name of the database that holds the backing table.
STORAGE_SUFFIX = "_csv_storage"
MAX_NAME_LENGTH = 100
VIEW_BATCH_SIZE = 4000


def catalog(files: DataFrame, reserved: Sequence[str]) -> DataFrame:
    """Return the path, table_name, ``sql_name`` and ``columns`` (names and types) of each file with a header.

    SQL names contain only lowercase letters, digits and underscores. A hash of the path is appended
    if the name is empty, reserved or collides with another file's.
    """
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name", "data_type"))
    )
    schemas_df = (
        infer_column_types(files).groupBy("path").agg(sorted_columns.alias("columns"))
    )
    slug = (
        F.lower(F.regexp_replace(file_stem("path", ".csv"), r"\W", "_"))
        .substr(1, MAX_NAME_LENGTH)
        .alias("plain")
    )
    needs_suffix = (F.col("count") > 1) | F.col("plain").isin(
        "", RECORDS, CATALOG, *reserved
    )
    sql_name = F.concat_ws(
        "_", "plain", F.when(needs_suffix, F.sha2("path", 256).substr(1, 16))
    )
    named_df = schemas_df.select("*", slug).join(files.groupBy(slug).count(), "plain")
    return named_df.select(
        "path",
        file_stem("path", ".csv").alias("table_name"),
        sql_name.alias("sql_name"),
        "columns",
    )


def build_typed_records(files: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per CSV record. Each struct in ``cells`` sets only the value field for its column's type."""

    def build_cell(column: Column, index: Column) -> Column:
        text = F.nullif(csv_unquoted(F.get("fields", index)), F.lit(""))
        casts = {
            dtype: text if dtype == "string" else trimmed(text).try_cast(dtype)
            for dtype in TYPE_BITS
        }
        fields = (
            F.when(column["data_type"] == dtype, value).alias(f"{dtype}_value")
            for dtype, value in casts.items()
        )
        return F.struct(
            *(column[name].alias(name) for name in ("column_name", "data_type")),
            *fields,
        )

    # Sorting the files clusters each table's rows, enabling Parquet data skipping when reading one table.
    sorted_files_df = files.join(catalog_df, "path").sortWithinPartitions("sql_name")
    records = explode_records(sorted_files_df, "table_name", "sql_name", "columns")
    return records.select(
        "path",
        "row_no",
        "table_name",
        F.transform("columns", build_cell).alias("cells"),
        "sql_name",
    )


def _build_view_columns(columns: Sequence[Row]) -> Iterator[str]:
    """Yield SELECT expressions, appending the column number to empty or duplicate (case-insensitive) headers."""
    used_names = {""}
    for column_no, name, dtype in columns:
        while name.lower() in used_names:
            name = f"{name or 'column'}_{column_no}"
        used_names.add(name.lower())
        yield f"get(cells, {column_no - 1}).{dtype}_value AS {quoted(name)}"


def _get_storage_table_name(database: str, data_path: str) -> str:
    return (
        f"{quoted(database + STORAGE_SUFFIX)}.{RECORDS}_{data_path.rpartition('-')[2]}"
    )


def _register_records(records_table: Table, database: str) -> str:
    """Register the current version of the records in the Spark catalog and return its qualified name.

    A view over a path requires a file listing and a schema inference job; a view over a catalog table
    avoids both. Each version has a unique name, so a view never reads rows with a different cell layout.
    """
    spark, (data_path,) = records_table.spark, records_table.data_paths()
    name = _get_storage_table_name(database, data_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database + STORAGE_SUFFIX)}")
    spark.catalog.createTable(
        name,
        Folder(spark, data_path).absolute_path(),
        "parquet",
        records_table.read().schema,
    )
    return name


def _create_views(catalog_df: DataFrame, database: str, records: str) -> None:
    """Create a view over the SQL table ``records`` for each row in ``catalog_df``."""
    spark = catalog_df.sparkSession

    def create_views_for_entries(entries: Sequence[Row]) -> None:
        for sql_name, columns in entries:
            query = f"SELECT {', '.join(_build_view_columns(columns))} FROM {records} WHERE sql_name = '{sql_name}'"
            replace_view(spark, database, sql_name, query)

    catalog_rows = catalog_df.select("sql_name", "columns").toLocalIterator()
    while batch := list(islice(catalog_rows, VIEW_BATCH_SIZE)):
        n_threads = min(len(batch), MAX_CONCURRENT_JOBS)
        run_concurrently(
            spark,
            {
                str(i): partial(create_views_for_entries, batch[i::n_threads])
                for i in range(n_threads)
            },
        )


def publish(
    files: DataFrame, raw: Layer, database: str, reserved: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the CSV tables and their views in ``database``, and return the stored ``build_typed_records`` output.

    Files with no records get no view, and views for removed files are dropped.
    """
    spark = raw.spark
    records_table = raw.table(RECORDS)
    # Files from one directory tend to be colocated in the lake; repartition so parsing isn't skewed to a few tasks.
    files = files.repartition(estimate_num_partitions(files), "path")
    catalog_df = materialize(catalog(files, reserved))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    records = raw.replace(RECORDS, Output(build_typed_records(files, catalog_df)))
    catalog_df = materialize(
        catalog_df.join(records.select("sql_name").distinct(), "sql_name").select(
            catalog_df.columns
        )
    )
    _create_views(catalog_df, database, _register_records(records_table, database))
    if raw.table(CATALOG).exists():
        for stale_entry in (
            raw.read(CATALOG)
            .join(catalog_df, "sql_name", "left_anti")
            .toLocalIterator()
        ):
            spark.sql(
                f"DROP VIEW IF EXISTS {quoted(database)}.{quoted(stale_entry.sql_name)}"
            )
    raw.replace(CATALOG, Output(catalog_df))
    raw.table(CATALOG).register(database, CATALOG)
    # These tables are external, so dropping them does not delete their files.
    for data_path in records_table.unused_folders():
        spark.sql(
            f"DROP TABLE IF EXISTS {_get_storage_table_name(database, data_path)}"
        )
    return records
