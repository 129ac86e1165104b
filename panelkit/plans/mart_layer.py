"""Mart-layer jobs: the mart build, end-to-end pipelines and the snapshot export for analysts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import features, fx, mart, panel
from panelkit.operators.schema import conform_to_schema
from panelkit.plans.landing import (
    FX_AVAILABILITY,
    FX_HISTORIES,
    FX_MANIFEST,
    publish_ticker_availability,
    land_histories,
    read_histories,
)
from panelkit.plans.raw_layer import load_lake
from panelkit.plans.staging_inputs import (
    CURRENCY_LIST,
    LoadedExports,
    LoadedTables,
    RawTables,
)
from panelkit.plans.staging_layer import stage_all
from panelkit.plans.workspace import get_layer, read_panel, single_csv_output
from panelkit.session import new_temp_path
from panelkit.sources.runs import resumable_run
from panelkit.sources.tables import Batch, Layer, Output

log = logging.getLogger(__name__)

MART = "visitor_prediction_features"
FEATURES = "feature_engineered_data"
MART_INPUTS = (*mart.COUNTRY_TABLES, *mart.MONTH_TABLES)
# Rows with a duplicate month differ only in these metrics, so they serve as tie-breakers.
MART_SORT_COLUMNS = ("month", "traffic_volume", "hotel_rate", "hotel_occupancy")
HEADLINE_FEATURES = (
    "country",
    "month",
    "visitor_arrivals",
    "log_visitor_arrivals",
    "log_arrivals_lag_1",
    "log_arrivals_lag_12",
    "log_arrivals_rollmean_12",
    "gdp_lag_1",
    "exchange_rate_lag_1",
)


def replace_mart(
    staged_tables: Mapping[str, DataFrame],
    aliases: DataFrame,
    target: Layer,
    run: Batch | None = None,
    as_output: Callable[[DataFrame], Output] = Output,
) -> dict:
    """Build and publish the mart from ``staged_tables``, and return the write metrics."""
    metrics = target.table(MART).replace(
        as_output(
            conform_to_schema(mart.build_mart(staged_tables, aliases), mart.SCHEMA)
        ),
        run,
    )
    log.info("The mart has %d rows", metrics["n_rows"])
    return metrics


def _read_staged(staging: Layer) -> dict[str, DataFrame]:
    return {name: staging.read(name) for name in MART_INPUTS}


def build_feature_mart(
    spark: SparkSession, source: str, out: str | None = None, staging: str | None = None
) -> DataFrame:
    """Join arrivals with GDP, exchange rates, holidays, air, road and hotel metrics by country and month.

    Inputs are read from the ``staging`` directory if given, and otherwise derived from the raw tables.
    """
    tables = RawTables(spark, source)
    target = get_layer(spark, out, "mart")
    staged_tables = (
        _read_staged(Layer(spark, staging))
        if staging
        else tables.all_staged(*MART_INPUTS)
    )
    replace_mart(staged_tables, tables.read("country_aliases"), target)
    return target.read(MART)


def stage_and_build_mart(
    tables: RawTables, staging: Layer, target: Layer, run: Batch
) -> DataFrame:
    """Publish the staging tables and the mart, skipping any that ``run`` already published; return the mart."""
    stage_all(tables, staging, run)
    if not target.table(MART).has_batch(run):
        replace_mart(_read_staged(staging), tables.read("country_aliases"), target, run)
    return target.read(MART)


def run_raw_to_features(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Rebuild staging, the mart and its features in order, and return the headline features.

    A failed layer blocks downstream layers, and a restart resumes from the first incomplete one.
    """
    out = out or new_temp_path(spark)
    staging = get_layer(spark, out, "staging")
    features_table = get_layer(spark, out, "features").table(FEATURES)
    with resumable_run(spark, out, "raw_to_features", source) as run:
        mart_df = stage_and_build_mart(
            RawTables(spark, source, staging),
            staging,
            get_layer(spark, out, "mart"),
            run,
        )
        if not features_table.has_batch(run):
            features_table.replace(
                Output(features.build_panel_features(mart_df, MART_SORT_COLUMNS)), run
            )
    return features_table.read().select(*HEADLINE_FEATURES)


def run_lake_to_panel(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build the analysts' panel from landed files, via the raw, staging and mart layers.

    The mart layer can then be the source for any analysis job. A restart resumes where the run stopped.
    """
    out = out or new_temp_path(spark)
    raw, staging, target = (
        get_layer(spark, out, name) for name in ("raw", "staging", "mart")
    )
    tables = LoadedTables(raw, source, staging)
    snapshot_table = target.table("panel_snapshot")
    with resumable_run(spark, out, "lake_to_panel", source) as run:
        load_lake(tables.read, raw, run)
        mart_df = stage_and_build_mart(tables, staging, target, run)
        if not snapshot_table.has_batch(run):
            sorted_df = mart_df.orderBy("country", *MART_SORT_COLUMNS)
            snapshot_table.replace(
                Output(
                    sorted_df.select(
                        F.monotonically_increasing_id().alias("row_id"), "*"
                    )
                ),
                run,
            )
    return snapshot_table.read()


def run_tickers_to_mart(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Select each currency's ticker, land, load and stage its history, and build the mart with those rates.

    The hand-edited metadata and the landed price files are ignored, and any previous run's selection is
    fully overwritten. A failed layer blocks downstream layers, and a restart resumes from it.
    """
    out = out or new_temp_path(spark)
    landing, raw, staging, target = (
        get_layer(spark, out, name) for name in ("landing", "raw", "staging", "mart")
    )
    read = RawTables(spark, source).read
    with resumable_run(spark, out, "tickers_to_mart", source) as run:
        land_histories(
            read("fx_quotes"),
            fx.get_available_datasets(publish_ticker_availability(read, landing, run)),
            landing,
            run,
        )
        landed_tables = {
            name: landing.read(name) for name in (FX_AVAILABILITY, FX_MANIFEST)
        }
        landed_tables |= {
            FX_HISTORIES: read_histories(landing),
            CURRENCY_LIST: read("currency_codes"),
        }
        raw.replace_all(
            {
                name: partial(Output, landed_tables[name])
                for name in landed_tables
                if not raw.table(name).has_batch(run)
            },
            run,
        )
        mart_df = stage_and_build_mart(
            LoadedExports(raw, source, staging), staging, target, run
        )
    return mart_df


def export_panel_snapshot(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Export the panel and its monthly totals as sorted CSV, and return the panel read back from the export.

    Names and numbers round-trip exactly, except that NaN and infinities become null.
    """
    panel_df = read_panel(spark, source)
    exports = get_layer(spark, out, "exports")
    snapshot_name = "visitor_prediction_features_snapshot"
    totals_name = "total_visitor_arrivals_monthly"

    def build_snapshot_output() -> Output:
        month_range = {"first_month": F.min("month"), "last_month": F.max("month")}
        return Output(
            panel.clean_measures(panel_df)
            .orderBy("country", *panel.SORT_COLUMNS)
            .drop("row_id"),
            "csv",
            measures=month_range,
        )

    metrics = exports.replace_all(
        {
            snapshot_name: build_snapshot_output,
            totals_name: lambda: single_csv_output(
                panel.compute_monthly_totals(panel_df).drop("n_rows"), "month"
            ),
            "countries": lambda: Output(panel_df.select("country").distinct(), "csv"),
        }
    )
    snapshot_metrics = metrics[snapshot_name]
    exported_df = exports.read(snapshot_name)
    log.info(
        "Exported %d rows of %d countries from %s to %s, with the columns %s",
        snapshot_metrics["n_rows"],
        metrics["countries"]["n_rows"],
        snapshot_metrics["first_month"],
        snapshot_metrics["last_month"],
        exported_df.columns,
    )
    return exported_df
