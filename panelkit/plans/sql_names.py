"""Register each layer's tables in the SQL catalog under names that always resolve to the latest version."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import staging
from panelkit.plans.mart_layer import MART, MART_INPUTS, replace_mart
from panelkit.plans.raw_layer import PUBLIC_HOLIDAYS
from panelkit.plans.staging_inputs import (
    FETCHED_BEFORE,
    LANDED_BEFORE,
    CutoffTables,
    RawTables,
)
from panelkit.plans.workspace import get_layer
from panelkit.session import (
    run_concurrently,
    new_temp_path,
    materialize,
    create_local_df,
)
from panelkit.sources import holidays
from panelkit.sources.tables import Layer, Output

PUBLISHED_TABLES = [
    ("raw", PUBLIC_HOLIDAYS),
    *(("staging", name) for name in staging.SCHEMAS),
    ("mart", MART),
]
# Staging tables affected by new quotes and files.
INCREMENTAL_TABLES = ("exchange_rates_monthly", "public_holidays_monthly")

# Row and null counts collected at write time, keyed by each table's set of data files.
CountsByFiles = dict[frozenset[str], Mapping[str, int]]


def _build_count_metrics(rows: DataFrame) -> dict[str, Column]:
    return {
        "n_rows": F.count(F.lit(1)),
        **{f"nulls_in_{name}": F.count_if(F.isnull(name)) for name in rows.columns},
    }


def _output_with_counts(rows: DataFrame) -> Output:
    return Output(rows, measures=_build_count_metrics(rows))


def _replace(
    tables: RawTables, layers: Mapping[str, Layer], staging_names: Collection[str]
) -> CountsByFiles:
    def get_data_files(layer_name: str, name: str) -> frozenset[str]:
        return frozenset(layers[layer_name].read(name).inputFiles())

    def replace_raw_holidays() -> CountsByFiles:
        holidays_df = holidays.public_holidays(
            holidays.parse_files(tables.read("lake_files")),
            tables.read("country_codes"),
        )
        counts = (
            layers["raw"]
            .table(PUBLIC_HOLIDAYS)
            .replace(_output_with_counts(holidays_df))
        )
        return {get_data_files("raw", PUBLIC_HOLIDAYS): counts}

    def replace_staging_and_mart() -> CountsByFiles:
        counts = layers["staging"].replace_all(
            {
                name: partial(_output_with_counts, df)
                for name, df in tables.all_staged(*staging_names).items()
            }
        )
        inputs = {name: layers["staging"].read(name) for name in MART_INPUTS}
        mart_counts = replace_mart(
            inputs,
            tables.read("country_aliases"),
            layers["mart"],
            as_output=_output_with_counts,
        )
        return {
            get_data_files("staging", name): counts[name] for name in staging_names
        } | {get_data_files("mart", MART): mart_counts}

    results = run_concurrently(
        tables.spark, {"raw": replace_raw_holidays, "mart": replace_staging_and_mart}
    )
    return results["raw"] | results["mart"]


def _profile_columns(
    rows: DataFrame, run_no: int, table_name: str, counts_by_files: CountsByFiles
) -> DataFrame:
    """Profile a catalog table's columns, scanning it only if its data files have no entry in ``counts_by_files``."""
    counts_df = rows.agg(
        *(metric.alias(name) for name, metric in _build_count_metrics(rows).items())
    )
    if cached_counts := counts_by_files.get(frozenset(rows.inputFiles())):
        counts_df = create_local_df(
            rows.sparkSession,
            [[cached_counts[name] for name in counts_df.columns]],
            counts_df.schema,
        )
    column_structs = ", ".join(
        f"({column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type, n_rows, nulls_in_{name} AS n_nulls)"
        for column_no, (name, data_type) in enumerate(rows.dtypes, 1)
    )
    return counts_df.selectExpr(f"array({column_structs}) AS described").select(
        F.lit(run_no).alias("run_no"),
        F.lit(table_name).alias("table_name"),
        F.inline("described"),
    )


def publish_sql_tables(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    raw_database: str = "raw",
    staging_database: str = "staging",
    mart_database: str = "mart",
    fetched_before: datetime = FETCHED_BEFORE,
    landed_before: datetime = LANDED_BEFORE,
) -> DataFrame:
    """Register the raw holidays, staging and mart tables in the SQL catalog, then refresh them.

    Run 1 builds the tables from the quotes and files that arrived before the cutoffs. Run 2 replaces the
    tables affected by later data. Any job that later replaces a table in ``out`` also updates its catalog entry.
    Returns row and null counts per run and column, as seen through the catalog.
    """
    out = out or new_temp_path(spark)
    databases = {
        "raw": raw_database,
        "staging": staging_database,
        "mart": mart_database,
    }
    layers = {name: get_layer(spark, out, name) for name in databases}

    def profile_published_tables(
        run_no: int, counts_by_files: CountsByFiles
    ) -> DataFrame:
        profiles = (
            _profile_columns(
                spark.table(f"{databases[layer_name]}.{name}"),
                run_no,
                f"{layer_name}.{name}",
                counts_by_files,
            )
            for layer_name, name in PUBLISHED_TABLES
        )
        return materialize(reduce(DataFrame.union, profiles).coalesce(1))

    counts_by_files = _replace(
        CutoffTables(spark, source, fetched_before, landed_before),
        layers,
        staging.SCHEMAS,
    )
    for layer_name, name in PUBLISHED_TABLES:
        layers[layer_name].table(name).register(databases[layer_name], name)
    initial_profile_df = profile_published_tables(1, counts_by_files)
    counts_by_files |= _replace(RawTables(spark, source), layers, INCREMENTAL_TABLES)
    return initial_profile_df.union(profile_published_tables(2, counts_by_files))
