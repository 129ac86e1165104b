"""Incremental, batch-by-batch updates to stored tables.

``merge_quotes``, ``add_to_monthly_means`` and ``append_features`` each apply one batch and are
idempotent. The jobs use them to load a source in two batches, split at ``cutoff``.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import timestamp_ntz_literal
from panelkit.operators import features, fx
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.session import run_concurrently, materialize, materialized
from panelkit.sources.inputs import read_table
from panelkit.sources.merging import (
    BatchLog,
    make_sum_combiner,
    batch_from_content,
    last_batch,
    merge,
    read_affected_partitions,
)
from panelkit.sources.tables import Batch, Layer, Output, Table

CUTOFF = datetime(2025, 1, 1)
MONTHLY_MEANS = "fx_monthly_means"
MEAN_CHANGES = "fx_monthly_mean_changes"
MONTH_KEY = ["ticker", "month"]
QUOTE_COLUMNS = ["ticker", "quote_date", "adj_close", "fetched_at"]
INITIAL_LOAD_BATCH = Batch("first_load")


def _split_quotes_at_cutoff(
    spark: SparkSession, source: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    quotes = read_table(spark, source, "fx_quotes")
    is_before_cutoff = F.col("fetched_at") < timestamp_ntz_literal(cutoff)
    return quotes.filter(is_before_cutoff), quotes.filter(~is_before_cutoff)


def merge_quotes(table: Table, quotes: DataFrame) -> None:
    """Upsert quotes by ticker and day, rewriting only the affected year partitions.

    The latest quote is kept regardless of its batch, so batches can be replayed or applied in any order.
    """
    prices = fx.filter_valid_quotes(quotes).select(
        "ticker", "quote_date", "adj_close", "fetched_at"
    )
    merge(table, prices, F.year("quote_date"), fx.latest_per_day)


def upsert_fx_quotes(
    spark: SparkSession, source: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the quotes fetched before ``cutoff``, upsert the rest, and return the full table.

    Keeps the most recently fetched valid quote per ticker and day, breaking ties by highest price.
    """
    table = get_layer(spark, out, "raw").table("current_fx_quotes")
    for quotes in _split_quotes_at_cutoff(spark, source, cutoff):
        merge_quotes(table, quotes)
    return table.read()


def _compute_monthly_sums(quotes: DataFrame) -> DataFrame:
    return fx.compute_monthly_sums(fx.filter_valid_quotes(quotes), "ticker").select(
        *MONTH_KEY, "price_sum", "n_quotes"
    )


def _merge_sums_with_means(sums: DataFrame) -> DataFrame:
    return make_sum_combiner(MONTH_KEY, ["price_sum", "n_quotes"])(sums).withColumn(
        "mean", F.col("price_sum") / F.col("n_quotes")
    )


def _compute_mean_changes(sums: DataFrame, existing_means: DataFrame) -> DataFrame:
    old_values = existing_means.selectExpr(
        *MONTH_KEY, "price_sum AS old_sum", "n_quotes AS old_count", "mean AS old_mean"
    )
    total_quotes_expr = "n_quotes + coalesce(old_count, 0)"
    return sums.join(old_values, MONTH_KEY, "left").selectExpr(
        *MONTH_KEY,
        "IF(old_count IS NULL, 'insert', 'update') AS action",
        "old_mean",
        f"(price_sum + coalesce(old_sum, 0)) / ({total_quotes_expr}) AS new_mean",
        f"{total_quotes_expr} AS n_quotes",
    )


def add_to_monthly_means(
    staging: Layer, quotes: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Merge quotes into the stored monthly means, regardless of fetch time, and return the changes.

    Adding sums is not idempotent, so batches are deduplicated by name, which is derived from their
    content by default. Replaying a batch is a no-op that returns its original changes.
    """
    means_table = staging.table(MONTHLY_MEANS)
    changes_table = staging.table(MEAN_CHANGES)
    year = F.year("month")
    batch = batch or batch_from_content(quotes.select(QUOTE_COLUMNS))
    if not means_table.has_batch(batch):
        sums = materialize(
            _compute_monthly_sums(
                BatchLog(means_table, "quotes").record(
                    batch, quotes.select(QUOTE_COLUMNS)
                )
            )
        )
        existing = (
            read_affected_partitions(means_table, sums, year)
            if means_table.exists()
            else _merge_sums_with_means(sums.limit(0))
        )
        drafts = run_concurrently(
            staging.spark,
            {
                "changes": lambda: changes_table.draft(
                    Output(_compute_mean_changes(sums, existing))
                ),
                "means": lambda: means_table.draft_parts(
                    _merge_sums_with_means(sums.unionByName(existing.drop("mean"))),
                    year,
                ),
            },
        )
        changes_table.publish_part(batch.name, drafts["changes"])
        means_table.publish_parts(drafts["means"], batch)
    return changes_table.read([batch.name])


def refresh_fx_monthly(
    spark: SparkSession, source: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store monthly means of the quotes fetched before ``cutoff``, merge in the rest, and return the changes.

    Returns one row per affected ticker and month, with its old and new mean. A rerun with the
    same ``out`` adds any unprocessed quotes, regardless of their timestamps; if there
    are none, it returns the previous refresh's changes.
    """
    staging = get_layer(spark, out, "staging")
    quotes = read_table(spark, source, "fx_quotes").select(QUOTE_COLUMNS)
    means_table = staging.table(MONTHLY_MEANS)
    if not (means_table.exists() and means_table.version().parts):
        add_to_monthly_means(
            staging,
            _split_quotes_at_cutoff(spark, source, cutoff)[0],
            Batch(INITIAL_LOAD_BATCH.name + uuid.uuid4().hex),
        )
    with materialized(
        quotes.exceptAll(BatchLog(means_table, "quotes").read())
    ) as new_quotes:
        is_new_batch = (
            last_batch(means_table).name.startswith(INITIAL_LOAD_BATCH.name)
            or not new_quotes.isEmpty()
        )
        return add_to_monthly_means(
            staging,
            new_quotes,
            Batch(uuid.uuid4().hex) if is_new_batch else last_batch(means_table),
        )


def append_features(table: Table, panel_df: DataFrame) -> None:
    """Append features for rows not yet in the table as a new partition, leaving existing rows unchanged.

    Each country's lookback rows are saved with every partition, so the next batch doesn't have to scan
    the table for them. They are published first, alternating between two slots, so the lookback
    rows for the table's latest partition survive an interrupted run.
    """
    history_table = Table(table.spark, f"{table.path}/_history")
    partition_id = len(table.version().parts) if table.exists() else 0
    if partition_id == 0:
        features_df, lookback_source_df = (
            features.build_panel_features(panel_df),
            panel_df,
        )
    else:
        history_df = history_table.read([(partition_id - 1) % 2])
        combined_df = materialize(
            features.union_with_history(
                history_df, features.filter_new_rows(panel_df, table.read())
            )
        )
        features_df = (
            features.build_panel_features(combined_df).filter("is_new").drop("is_new")
        )
        lookback_source_df = history_df.unionByName(
            combined_df.filter("is_new").drop("is_new")
        )
    drafts = run_concurrently(
        table.spark,
        {
            "features": lambda: table.draft(Output(features_df)),
            "history": lambda: history_table.draft(
                Output(features.get_lookback_rows(lookback_source_df))
            ),
        },
    )
    if partition_id == 0 or drafts["features"].measures["n_rows"]:
        history_table.publish_part(partition_id % 2, drafts["history"])
        table.publish_part(partition_id, drafts["features"])


def append_panel_features(
    spark: SparkSession, source: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store features for the months before ``cutoff``, then append and return those for the remaining months.

    The resulting table matches a full rebuild by ``engineer_panel_features``.
    """
    panel_df = read_panel(spark, source)
    table = get_layer(spark, out, "features").table("growing_panel_features")
    on_or_after_cutoff = F.col("month") >= F.lit(cutoff.date())
    append_features(table, panel_df.filter(~on_or_after_cutoff))
    append_features(table, panel_df.filter(on_or_after_cutoff))
    return table.read().filter(on_or_after_cutoff)
