"""Streaming jobs for holiday counts, monthly exchange rates and next-month features.

Each job processes all available input and stops; rerunning with the same ``out`` resumes from the
checkpoint. To keep a job running, start its ``StreamingAggregation`` with a processing-time trigger.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import features, fx, staging
from panelkit.plans.workspace import get_layer
from panelkit.sources import holidays
from panelkit.sources.inputs import read_table, stream_table
from panelkit.sources.merging import make_sum_combiner
from panelkit.streaming.upkeep import StreamingAggregation

# Number of hash partitions for countries. Must not change once a table has been created.
NUM_COUNTRY_PARTITIONS = 8
BATCHES_PER_COMPACTION = 32


def build_holiday_count_aggregation(
    lake_files: DataFrame, country_codes: DataFrame
) -> StreamingAggregation:
    """Count holidays per country and month. Counts are additive, so a late calendar only increments its own months."""
    return StreamingAggregation(
        holidays.parse_holiday_dates(lake_files),
        partial(
            staging.holiday_counts,
            countries=holidays.get_valid_countries(country_codes),
        ),
        make_sum_combiner(["country", "month"], ["public_holiday_count"]),
        F.year("month"),
    )


def build_monthly_rate_aggregation(
    quotes: DataFrame, metadata: DataFrame
) -> StreamingAggregation:
    """Aggregate the mean exchange rate per currency and month, keeping a running sum and count as state."""
    feeds_df = fx.normalize_feed_metadata(metadata, "ticker").distinct()

    def compute_partial_sums(batch_df: DataFrame) -> DataFrame:
        joined_df = fx.compute_monthly_sums(batch_df, "ticker").join(feeds_df, "ticker")
        return joined_df.select(
            "code", "month", fx.sgd_per_unit_sum().alias("rate_sum"), "n_quotes"
        )

    def merge_partial_sums(sums_df: DataFrame) -> DataFrame:
        totals_df = make_sum_combiner(["code", "month"], ["rate_sum", "n_quotes"])(
            sums_df
        )
        return totals_df.withColumn(
            "exchange_rate", F.col("rate_sum") / F.col("n_quotes")
        )

    valid_quotes_df = fx.filter_valid_quotes(
        quotes.select("ticker", "quote_date", "adj_close")
    )
    return StreamingAggregation(
        valid_quotes_df, compute_partial_sums, merge_partial_sums, F.year("month")
    )


def build_next_month_aggregation(
    panel: DataFrame,
    parts: int = NUM_COUNTRY_PARTITIONS,
    fold_every: int = BATCHES_PER_COMPACTION,
) -> StreamingAggregation:
    """Compute next-month features from each country's row count and latest twelve rows, regardless of arrival order.

    Even a small batch has countries in every partition, so batches are buffered and merged together.
    """
    return StreamingAggregation(
        panel.select("row_id", "country", "month", "visitor_arrivals"),
        features.series_ends,
        lambda states_df: features.with_next_row_features(
            features.merge_series_states(states_df)
        ),
        F.pmod(F.xxhash64("country"), F.lit(parts)),
        fold_every,
    )


def stream_holiday_counts(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Incrementally update holiday counts per country and month, reading each calendar file once.

    The final table matches the output of ``stage_public_holidays_monthly`` however the files are batched.
    """
    aggregation = build_holiday_count_aggregation(
        stream_table(spark, source, "lake_files"),
        read_table(spark, source, "country_codes"),
    )
    return aggregation.catch_up(
        get_layer(spark, out, "live").table("public_holidays_monthly")
    )


def stream_fx_monthly_rates(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each currency's monthly mean rate, including arbitrarily late quotes.

    Returns one row per currency code and month, in SGD per unit. Metadata rows are deduplicated.
    """
    aggregation = build_monthly_rate_aggregation(
        stream_table(spark, source, "fx_quotes"),
        read_table(spark, source, "fx_metadata"),
    )
    rates_df = aggregation.catch_up(
        get_layer(spark, out, "live").table("exchange_rates_monthly")
    )
    return rates_df.select("code", "month", "exchange_rate", "n_quotes")


def stream_next_month_features(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the lag and rolling-window features for each country's next-month forecast.

    These are the features the next row in the series would have, even if rows arrive out of order.
    """
    aggregation = build_next_month_aggregation(
        stream_table(spark, source, "panel_snapshot")
    )
    return aggregation.catch_up(
        get_layer(spark, out, "live").table("next_month_features")
    ).drop("recent")
