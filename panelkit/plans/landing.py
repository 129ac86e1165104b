"""Landing-layer jobs that plan downloads and land the fetched data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import timestamp_ntz_literal
from panelkit.operators import fx
from panelkit.plans.workspace import get_layer
from panelkit.session import materialize, setting, estimate_num_partitions
from panelkit.sources import holidays
from panelkit.sources.inputs import read_table
from panelkit.sources.tables import Layer, Output

log = logging.getLogger(__name__)

FX_AVAILABILITY = "fx_ticker_availability"
FX_HISTORIES = "exchange_rates"
FX_MANIFEST = "exchange_rate_metadata"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
STATUSES = ("primary", "inverse", "unavailable")
# Default last year to download holiday calendars for.
LAST_CALENDAR_YEAR = 2026
# Default cutoff for the first run of ``ingest_new_holiday_files``.
FIRST_INGEST_CUTOFF = datetime(2026, 3, 15)


def publish_ticker_availability(
    read: Callable[[str], DataFrame], landing: Layer, run: Batch | None = None
) -> DataFrame:
    """Publish each currency's ticker availability as CSV, unless ``run`` already has, and return it."""
    table = landing.table(FX_AVAILABILITY)
    if run is None or not table.has_batch(run):
        count_exprs = {
            status: F.count_if(F.col("availability_status") == status)
            for status in STATUSES
        }
        tickers = fx.choose_tickers(read("currency_codes"), read("fx_quotes"))
        counts = table.replace(Output(tickers, "csv", measures=count_exprs), run)
        log.info(
            "Currencies by status: %s", {status: counts[status] for status in STATUSES}
        )
    return table.read()


def land_histories(
    quotes: DataFrame, datasets: DataFrame, landing: Layer, run: Batch | None = None
) -> None:
    """Publish the datasets' quotes and their manifest as CSV, unless ``run`` already has.

    The manifest is published last and points to this export's directories, so its readers
    see complete histories even while another export is running.
    """
    histories_table = landing.table(FX_HISTORIES)
    manifest_table = landing.table(FX_MANIFEST)
    if run is None or not manifest_table.has_batch(run):
        histories_table.replace(
            Output(
                fx.build_price_histories(quotes, datasets),
                "csv",
                split_by="dataset_name",
            )
        )
        bucket_path = histories_table.split_folder("dataset_name").alias("bucket_path")
        manifest_table.replace(
            Output(
                datasets.select(
                    "dataset_name",
                    "code",
                    "currency",
                    "ticker",
                    bucket_path,
                    "needs_inversion",
                ),
                "csv",
            ),
            run,
        )


def read_histories(landing: Layer) -> DataFrame:
    """Read the price histories of all datasets, coalesced to a partition count based on their size.

    By default, Spark would run one listing task per dataset directory and read only a few small files per task.
    """
    spark = landing.spark
    with setting(
        spark, LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
    ):
        histories = landing.read(FX_HISTORIES)
    return histories.coalesce(estimate_num_partitions(histories))


def select_fx_tickers(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Select the available direct or inverse ticker for each foreign currency.

    Returns one row per code, excluding funds, placeholders and SGD itself. A ticker is available if it was
    quoted in January 2024. The inverse ticker is used only if the direct one is unavailable, and is
    flagged for inversion.
    """
    return publish_ticker_availability(
        partial(read_table, spark, source), get_layer(spark, out, "landing")
    )


def export_fx_histories(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Land each currency's quotes as CSV with a manifest, and return a summary of each written history."""
    quotes = read_table(spark, source, "fx_quotes")
    landing = get_layer(spark, out, "landing")
    datasets = materialize(
        fx.get_available_datasets(
            fx.choose_tickers(read_table(spark, source, "currency_codes"), quotes)
        )
    )
    land_histories(quotes, datasets, landing)
    return fx.summarize_histories(read_histories(landing), datasets)


def plan_holiday_downloads(
    spark: SparkSession, source: str, last_year: int = LAST_CALENDAR_YEAR
) -> DataFrame:
    """List the holiday calendars missing from the lake, so that only those are downloaded.

    Checks each listed country code and year from 1975 to ``last_year``. Malformed files still count as landed.
    """
    return holidays.find_missing_files(
        read_table(spark, source, "lake_files"),
        read_table(spark, source, "country_codes"),
        last_year,
    )


def _find_new_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files not yet in the manifest.

    Paths are compared first, so a small increment shuffles no file bodies and the scan can skip older files.
    """
    new_paths = materialize(
        files.select("path", "landed_at").join(manifest, "path", "left_anti")
    )
    (min_landed_at,) = new_paths.agg(F.min("landed_at")).first()
    return files.filter(
        F.col("landed_at") >= timestamp_ntz_literal(min_landed_at or datetime.max)
    ).join(new_paths, "path", "left_semi")


def ingest_holiday_files(lake_files: DataFrame, raw: Layer) -> int:
    """Ingest the calendar files not yet in the manifest, and return the file count.

    Holidays and manifest rows are partitioned by run number, and the manifest partition is
    published last. If a run fails between the two, the retry reuses its run number
    and overwrites the holidays instead of duplicating them.
    """
    manifest_table = raw.table("holiday_manifest")
    holidays_table = raw.table("ingested_holidays")
    run_no = 1
    new_files = holidays.filter_calendar_files(lake_files)
    if manifest_table.exists():
        run_no += len(manifest_table.version().parts)
        new_files = _find_new_files(new_files, manifest_table.read())
    parsed_files = materialize(holidays.parse_files(new_files))
    manifest_entries = holidays.extract_file_statuses(parsed_files).select(
        "path",
        F.lit(run_no).alias("run_no"),
        F.col("reason").isNull().alias("loaded"),
        "n_holidays",
    )
    drafts = raw.draft_all(
        {
            "ingested_holidays": lambda: Output(
                holidays.extract_holidays(parsed_files).drop("folder_code")
            ),
            "holiday_manifest": lambda: Output(manifest_entries),
        }
    )
    n_files = drafts["holiday_manifest"].measures["n_rows"]
    if n_files or run_no == 1:
        holidays_table.publish_part(run_no, drafts["ingested_holidays"])
        manifest_table.publish_part(run_no, drafts["holiday_manifest"])
    log.info("Holiday ingest %d took %d files", run_no, n_files)
    return n_files


def ingest_new_holiday_files(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    first_before: datetime = FIRST_INGEST_CUTOFF,
) -> DataFrame:
    """Ingest the calendars landed before ``first_before``, then the rest; return the manifest.

    The manifest has one row per file, with its run number and holiday count. Malformed files are recorded
    too, so no file is processed twice.
    """
    lake_files = read_table(spark, source, "lake_files")
    raw = get_layer(spark, out, "raw")
    ingest_holiday_files(
        lake_files.filter(F.col("landed_at") < timestamp_ntz_literal(first_before)), raw
    )
    ingest_holiday_files(lake_files, raw)
    return raw.read("holiday_manifest")
