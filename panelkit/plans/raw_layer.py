"""Raw-layer jobs that load landed files into tables.

Each load also publishes a ``<load>_files`` report with every file's row count and, for files that
produced no rows, the reason. Bad files are reported there and never fail a load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.errors import EmptyResultError
from panelkit.plans.workspace import get_layer
from panelkit.session import run_concurrently, materialize
from panelkit.sources import csv_files, envelopes, holidays, typed_csv
from panelkit.sources.inputs import read_table
from panelkit.sources.runs import resumable_run
from panelkit.sources.tables import Batch, Layer, Output

log = logging.getLogger(__name__)

CSV_TABLES = "csv_tables"
FX_PRICES = "fx_prices"
PUBLIC_HOLIDAYS = "public_holidays"


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _get_file_statuses(
    files: DataFrame, loaded_df: DataFrame, reason: Column
) -> DataFrame:
    """Return each file's row count in ``loaded_df``, with ``reason`` for files that produced no rows."""
    row_counts = files.select("path", reason.alias("reason")).join(
        loaded_df.groupBy("path").count(), "path", "left"
    )
    return row_counts.selectExpr(
        "path",
        "coalesce(count, 0) AS n_rows",
        "IF(count IS NULL, reason, NULL) AS reason",
    )


def _get_csv_file_statuses(files: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Like ``_get_file_statuses``, but also report missing exchange-rate lookup files."""
    lookup_paths = F.array(
        *(F.lit(csv_files.FX_FOLDER + name) for name in csv_files.FX_LOOKUP_FILES)
    )
    expected_files = files.sparkSession.range(1, numPartitions=1).select(
        F.explode(lookup_paths).alias("path")
    )
    present_or_expected = files.select("path", F.lit("no_rows").alias("why")).join(
        expected_files, "path", "full"
    )
    return _get_file_statuses(
        present_or_expected, loaded_df, F.coalesce("why", F.lit("absent"))
    )


def _build_report(file_statuses: DataFrame) -> Output:
    missing_paths = F.collect_list(F.when(F.col("reason") == "absent", F.col("path")))
    return Output(
        file_statuses,
        measures={"n_skipped": F.count("reason"), "absent": missing_paths},
    )


def _log_report(load_name: str, measures: dict) -> None:
    log.info(
        "%s: %d of %d files gave no rows; see %s_files",
        load_name,
        measures["n_skipped"],
        measures["n_rows"],
        load_name,
    )
    if measures["absent"]:
        log.warning("%s went on without %s", load_name, sorted(measures["absent"]))


def _publish_report(
    raw: Layer, load_name: str, file_statuses: DataFrame, run: Batch | None
) -> None:
    """Publish the file report. This is a load's last step, so restarts use it as the completion marker."""
    _log_report(
        load_name,
        raw.table(f"{load_name}_files").replace(_build_report(file_statuses), run),
    )


def _load_envelopes(
    read: Callable[[str], DataFrame], raw: Layer, run: Batch | None = None
) -> DataFrame:
    # Materialize the responses, a small share of the lake, to avoid rescanning the lake for each dataset.
    files = materialize(
        envelopes.filter_response_files(read("lake_files"), *envelopes.DATASETS).select(
            "path", "body"
        )
    )

    def build_fields_output(dataset: str) -> Output:
        return Output(envelopes.explode_record_fields(files, dataset))

    drafts = raw.draft_all(
        {
            dataset: partial(build_fields_output, dataset)
            for dataset in envelopes.DATASETS
        }
    )
    if not any(draft.measures["n_rows"] for draft in drafts.values()):
        raise EmptyResultError("No landed API response has a record")
    raw.publish_all(drafts)
    fields_df = _union_by_name([raw.read(dataset) for dataset in envelopes.DATASETS])
    _publish_report(
        raw,
        "load_api_envelopes",
        _get_file_statuses(files, fields_df, F.lit("no_records")),
        run,
    )
    return fields_df.drop("is_string")


def _load_csv_tables(
    read: Callable[[str], DataFrame], raw: Layer, run: Batch | None = None
) -> DataFrame:
    files = csv_files.filter_table_files(read("lake_files"))
    # Sorting by path clusters each table's rows, enabling Parquet data skipping when reading one table.
    cells_df = raw.replace(
        CSV_TABLES, Output(csv_files.cells(files.sortWithinPartitions("path")))
    )
    _publish_report(
        raw, "load_csv_tables", _get_csv_file_statuses(files, cells_df), run
    )
    return cells_df


def _load_fx_prices(
    read: Callable[[str], DataFrame], raw: Layer, run: Batch | None = None
) -> DataFrame:
    files = csv_files.filter_price_files(read("lake_files"))
    prices_df = raw.replace(
        FX_PRICES, Output(csv_files.parse_prices(files.sortWithinPartitions("path")))
    )
    reason = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("date_index").isNull(), "no_date_column")
        .when(F.col("price_index").isNull(), "no_price_column")
        .otherwise("no_rows")
    )
    _publish_report(
        raw,
        "load_fx_csv_files",
        _get_file_statuses(
            csv_files.with_price_column_indexes(files), prices_df, reason
        ),
        run,
    )
    return prices_df


def _load_holidays(
    read: Callable[[str], DataFrame], raw: Layer, run: Batch | None = None
) -> DataFrame:
    country_codes = read("country_codes")
    parsed_files = materialize(holidays.parse_files(read("lake_files")))
    load_name = "load_public_holidays"

    def build_file_report() -> Output:
        reason = F.coalesce(
            "reason", F.when(F.col("n_holidays") == 0, "no_holidays")
        ).alias("reason")
        return _build_report(
            holidays.extract_file_statuses(parsed_files).select(
                "path", F.col("n_holidays").alias("n_rows"), reason
            )
        )

    def build_holidays() -> Output:
        return Output(
            holidays.public_holidays(parsed_files, country_codes), required=True
        )

    def build_code_lookup() -> Output:
        return Output(holidays.normalize_country_codes(country_codes))

    report_name = f"{load_name}_files"
    metrics = raw.replace_all(
        {
            PUBLIC_HOLIDAYS: build_holidays,
            "country_name_to_code": build_code_lookup,
            report_name: build_file_report,
        },
        run,
    )
    _log_report(load_name, metrics[report_name])
    return raw.read(PUBLIC_HOLIDAYS)


LOADERS = {
    "load_api_envelopes": _load_envelopes,
    "load_csv_tables": _load_csv_tables,
    "load_fx_csv_files": _load_fx_prices,
    "load_public_holidays": _load_holidays,
}


def load_api_envelopes(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load the records of landed API responses into one raw table per dataset, with one row per field.

    Schemas may differ between responses, and values remain strings. The load fails if no file has a record.
    """
    return _load_envelopes(
        partial(read_table, spark, source), get_layer(spark, out, "raw")
    )


def load_csv_tables(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load the GDP, distance and lookup CSV files as one row per cell, using file names as table names.

    A missing lookup file is reported without failing the load. ``read_csv_table`` restores a file's columns.
    """
    return _load_csv_tables(
        partial(read_table, spark, source), get_layer(spark, out, "raw")
    )


def load_fx_csv_files(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load the price files of all currencies into one typed table, allowing for differing headers.

    Returns one row per record, with null for unparseable dates and prices. Files missing a date or
    price column produce no rows.
    """
    return _load_fx_prices(
        partial(read_table, spark, source), get_layer(spark, out, "raw")
    )


def load_public_holidays(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load the holiday calendars into one typed table, taking country code and year from each file's path.

    Returns one row per holiday, with the country name from the last matching line of the code lookup.
    The load fails if no holidays are found.
    """
    return _load_holidays(
        partial(read_table, spark, source), get_layer(spark, out, "raw")
    )


def load_lake(read: Callable[[str], DataFrame], raw: Layer, run: Batch) -> None:
    """Concurrently run the loads that ``run`` has not yet completed."""
    pending = {
        name: loader
        for name, loader in LOADERS.items()
        if not raw.table(f"{name}_files").has_batch(run)
    }
    run_concurrently(
        raw.spark,
        {name: partial(loader, read, raw, run) for name, loader in pending.items()},
    )


def run_raw_load(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Load the whole lake into the raw layer, and return file and row counts for each load.

    A restart after an interruption reruns only the incomplete loads.
    """
    raw = get_layer(spark, out, "raw")
    with resumable_run(spark, raw.folder.path, "raw_load", source) as run:
        load_lake(partial(read_table, spark, source), raw, run)
    count_exprs = (
        "count_if(n_rows > 0) AS n_files",
        "coalesce(sum(n_rows), 0) AS n_rows",
    )
    return _union_by_name(
        [
            raw.read(f"{name}_files").selectExpr(f"'{name}' AS job", *count_exprs)
            for name in LOADERS
        ]
    )


def read_csv_table(raw: Layer, table_name: str) -> DataFrame:
    """Read a table stored by ``load_csv_tables``, with its original columns and inferred types."""
    return csv_files.pivot_cells(
        raw.read(CSV_TABLES).filter(F.col("table_name") == table_name)
    )


def load_typed_csv_tables(
    spark: SparkSession, source: str, out: str | None = None, database: str = "raw"
) -> DataFrame:
    """Load each GDP, distance, price and lookup CSV file as its own table with an inferred schema.

    Each table is named after its file and can be queried as ``database.name``; the database's ``csv_catalog``
    lists the tables and columns. Returns their contents as one row per cell, with one value column per type.
    """
    files = csv_files.filter_table_and_price_files(
        read_table(spark, source, "lake_files")
    )
    raw = get_layer(spark, out, "raw")
    records = typed_csv.publish(
        files, raw, database, reserved=[*raw.table_names(), PUBLIC_HOLIDAYS]
    )
    _publish_report(
        raw, "load_typed_csv_tables", _get_csv_file_statuses(files, records), None
    )
    return records.select("path", "row_no", "table_name", F.posexplode("cells")).select(
        "path", "row_no", (F.col("pos") + 1).alias("column_no"), "table_name", "col.*"
    )


def load_distance_table(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load all distance files into one raw table, matching columns by header and inferring types.

    Returns one row per record, with its file path and row number within that file.
    """
    files = csv_files.filter_csv_files(
        read_table(spark, source, "lake_files"), csv_files.DISTANCE_FOLDER
    )
    return get_layer(spark, out, "raw").replace(
        "distances", Output(csv_files.pivot_cells(csv_files.cells(files)))
    )


def infer_csv_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of every landed CSV file from all values, without sampling.

    The type is the first of bigint, double, boolean and date that fits every non-blank value. A single
    non-conforming value makes the column a string, since it would break a typed load.
    """
    return csv_files.infer_column_types(
        csv_files.filter_csv_files(read_table(spark, source, "lake_files"))
    )
