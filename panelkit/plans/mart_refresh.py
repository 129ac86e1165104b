"""Incremental refresh of a stored mart from new quotes and holiday files."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import fx, mart
from panelkit.operators.schema import conform_to_schema
from panelkit.plans.increments import INITIAL_LOAD_BATCH, MONTH_KEY, QUOTE_COLUMNS
from panelkit.plans.mart_layer import MART, MART_INPUTS
from panelkit.plans.staging_inputs import (
    FETCHED_BEFORE,
    LANDED_BEFORE,
    CutoffTables,
    RawTables,
)
from panelkit.plans.workspace import get_layer
from panelkit.session import run_concurrently, materialized
from panelkit.sources import holidays
from panelkit.sources.merging import (
    BatchLog,
    make_sum_combiner,
    batch_from_content,
    last_batch,
    read_affected_partitions,
)
from panelkit.sources.tables import Batch, Table


class IncrementalMart:
    """A mart partitioned by year, with batch logs of the quotes, monthly sums and files applied to it.

    ``tables`` provides the lookup tables, which must not change between batches. Publishing the mart is
    the last step of every update, so an interrupted update has no effect.
    """

    def __init__(self, table: Table, tables: RawTables):
        self.table, self.tables = table, tables
        self.quotes, self.sums, self.files, self.changes = (
            BatchLog(table, name) for name in ("quotes", "sums", "files", "changes")
        )

    def _record(self, batch: Batch, quotes: DataFrame, files: DataFrame) -> DataFrame:
        """Record the batch's inputs in the batch logs, and return its monthly price sums."""
        log_writers = {
            "sums": lambda: self.sums.record(
                batch, fx.compute_monthly_sums(fx.filter_valid_quotes(quotes), "ticker")
            ),
            "quotes": lambda: self.quotes.record(batch, quotes.select(QUOTE_COLUMNS)),
            "files": lambda: self.files.record(
                batch, holidays.filter_calendar_files(files).select("path")
            ),
        }
        return run_concurrently(self.table.spark, log_writers)["sums"]

    def _rates(self, sums: DataFrame) -> DataFrame:
        return fx.compute_rates_by_country(
            sums, self.tables.fx_metadata(), self.tables.read("currency_codes")
        )

    def build(self, first: RawTables) -> None:
        """Run the initial full load of the mart from the ``first`` inputs."""
        rates = self._rates(
            self._record(
                INITIAL_LOAD_BATCH, first.read("fx_quotes"), first.read("lake_files")
            )
        )
        mart_df = mart.build_mart(
            first.all_staged(*MART_INPUTS) | {"exchange_rates_monthly": rates},
            first.read("country_aliases"),
        )
        self.table.publish_parts(
            self.table.draft_parts(
                conform_to_schema(mart_df, mart.SCHEMA), F.year("month")
            ),
            INITIAL_LOAD_BATCH,
        )

    def add(
        self, quotes: DataFrame, files: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Merge in quotes and landed files, including late-arriving ones, and report the affected country-months.

        Batches are deduplicated by name, which is derived from their content by default. Replaying a batch
        is a no-op that returns its original report.
        """
        batch, year = batch or batch_from_content(
            quotes.select(QUOTE_COLUMNS), files.select("path")
        ), F.year("month")
        if self.table.has_batch(batch):
            return self.changes.of(batch)
        new_sums = self._record(batch, quotes, files)
        # Safe to broadcast: the number of distinct months is small regardless of data volume.
        existing_sums = self.sums.read().join(
            F.broadcast(new_sums.select("month").distinct()), "month"
        )
        merged_sums = make_sum_combiner(MONTH_KEY, new_sums.drop(*MONTH_KEY).columns)(
            new_sums.unionByName(existing_sums)
        )
        staged_inputs = (
            self._rates(new_sums),
            self._rates(merged_sums),
            self.tables.holidays_of(files),
        )
        with materialized(
            mart.compute_updates(*staged_inputs, self.tables.read("country_aliases"))
        ) as updates:
            existing_df = read_affected_partitions(self.table, updates, year)
            results = run_concurrently(
                self.table.spark,
                {
                    "report": lambda: self.changes.record(
                        batch, mart.build_update_report(existing_df, updates)
                    ),
                    "draft": lambda: self.table.draft_parts(
                        mart.apply_updates(existing_df, updates), year
                    ),
                },
            )
        self.table.publish_parts(results["draft"], batch)
        return results["report"]

    def catch_up(self) -> DataFrame:
        """``add`` the quotes and files missing from the batch logs; if there are none, return the last report."""
        quotes = (
            self.tables.read("fx_quotes")
            .select(QUOTE_COLUMNS)
            .exceptAll(self.quotes.read())
        )
        files = holidays.filter_calendar_files(self.tables.read("lake_files")).join(
            self.files.read(), "path", "left_anti"
        )
        with materialized(quotes) as quotes, materialized(files) as files:
            is_new_batch = last_batch(self.table) == INITIAL_LOAD_BATCH or not (
                quotes.isEmpty() and files.isEmpty()
            )
            return self.add(
                quotes,
                files,
                Batch(uuid.uuid4().hex) if is_new_batch else last_batch(self.table),
            )


def refresh_feature_mart(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    fetched_before: datetime = FETCHED_BEFORE,
    landed_before: datetime = LANDED_BEFORE,
) -> DataFrame:
    """Build the mart from quotes and holiday files before the cutoffs, merge in the rest, and report the changes.

    Returns one row per affected country and month, with its old and new rate and holiday count.
    The resulting mart matches a full rebuild. A rerun with the same ``out`` merges only
    newly arrived data, regardless of its timestamps.
    """
    incremental_mart = IncrementalMart(
        get_layer(spark, out, "live").table(MART), RawTables(spark, source)
    )
    if not incremental_mart.table.exists():
        incremental_mart.build(
            CutoffTables(spark, source, fetched_before, landed_before)
        )
    return incremental_mart.catch_up()
