"""Currency codes, market tickers, and monthly exchange rates in SGD per unit."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_start
from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.text import (
    safe_directory_name,
    is_set,
    normalize_code,
    to_iso_date,
    to_number,
    trimmed,
)
from panelkit.operators.joins import SALT_COLUMN, salt_skewed_keys
from panelkit.operators.schema import select_header_variant
from panelkit.session import get_max_group_rows

HOME_CURRENCY = "SGD"
# Missing-value placeholders, followed by fund codes and units of account, which have no market quotes.
UNTRADED_CODES = (
    "",
    "NAN",
    "NONE",
    "BOV",
    "CHE",
    "CHW",
    "COU",
    "MXV",
    "USN",
    "UYI",
    "XSU",
    "XUA",
)
NO_CURRENCY = "no universal currency"
CURRENCY_HEADERS = (("country", "currency", "code"), ("Country", "Currency", "Code"))

# A ticker is considered active if it has a quote in this month.
PROBE_MONTH = date(2024, 1, 1)
# Start date (inclusive) and end date (exclusive) of the price histories.
HISTORY_DATE_RANGE = (date(1975, 1, 1), date(2026, 12, 31))
# Estimated join fan-out: the number of monthly rates per country row.
MONTHS_PER_COUNTRY = 300


def normalize_currency_codes(
    currency_codes: DataFrame, by_position: bool = False
) -> DataFrame:
    """Standardize the currency list's column names, trim its values, and uppercase its codes."""
    currencies = select_header_variant(
        currency_codes, CURRENCY_HEADERS, keep=["line_no"], by_position=by_position
    )
    return currencies.withColumns(
        {
            "country": trimmed("country"),
            "currency": trimmed("currency"),
            "code": normalize_code("code"),
        }
    )


def get_foreign_currencies(currency_codes: DataFrame) -> DataFrame:
    """Return one row per traded foreign currency code, with its first listed name and both candidate tickers."""
    code = F.col("code")
    is_placeholder = F.coalesce(F.lower("currency").contains(NO_CURRENCY), F.lit(False))
    return (
        normalize_currency_codes(currency_codes)
        .filter(~code.isin(*UNTRADED_CODES, HOME_CURRENCY) & ~is_placeholder)
        .groupBy("code")
        .agg(F.min_by("currency", "line_no").alias("currency"))
        .withColumn("primary_ticker", F.concat(code, F.lit(f"{HOME_CURRENCY}=X")))
        .withColumn("inverse_ticker", F.concat(F.lit(HOME_CURRENCY), code, F.lit("=X")))
    )


def choose_tickers(
    currency_codes: DataFrame, quotes: DataFrame, probe_month: date = PROBE_MONTH
) -> DataFrame:
    """Select an active ticker for each currency, preferring the primary ticker over the inverse."""
    # Prefilter by substring to skip date parsing for nearly all rows.
    candidates = quotes.filter(F.col("quote_date").contains(f"{probe_month:%Y-%m}"))
    active = (
        candidates.filter(month_start(to_iso_date("quote_date")) == F.lit(probe_month))
        .select("ticker")
        .distinct()
    )
    currencies = get_foreign_currencies(currency_codes)
    use_primary = F.col("primary.ticker").isNotNull()
    use_inverse = ~use_primary & F.col("inverse.ticker").isNotNull()
    return (
        currencies.join(
            active.alias("primary"),
            F.col("primary_ticker") == F.col("primary.ticker"),
            "left",
        )
        .join(
            active.alias("inverse"),
            F.col("inverse_ticker") == F.col("inverse.ticker"),
            "left",
        )
        .select(
            *currencies.columns,
            use_primary.alias("primary_available"),
            use_inverse.alias("inverse_available"),
            F.coalesce("primary.ticker", "inverse.ticker").alias("selected_ticker"),
            use_inverse.alias("needs_inversion"),
            F.when(use_primary, "primary")
            .when(use_inverse, "inverse")
            .otherwise("unavailable")
            .alias("availability_status"),
        )
    )


def get_available_datasets(tickers: DataFrame) -> DataFrame:
    """Return the dataset_name, code, currency, ticker and needs_inversion of each available currency."""
    return tickers.filter(F.col("selected_ticker").isNotNull()).select(
        F.concat(F.lower("code"), F.lit(f"_{HOME_CURRENCY.lower()}")).alias(
            "dataset_name"
        ),
        "code",
        "currency",
        F.col("selected_ticker").alias("ticker"),
        "needs_inversion",
    )


def parse_quote_dates(quotes: DataFrame) -> DataFrame:
    """Parse ``quote_date`` into a ``day`` column and drop rows that fail to parse."""
    return with_columns_evaluated_once(quotes, day=to_iso_date("quote_date")).filter(
        F.col("day").isNotNull()
    )


def _filter_to_history_range(quotes: DataFrame) -> DataFrame:
    start, end = HISTORY_DATE_RANGE
    return parse_quote_dates(quotes).filter(
        (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))
    )


def build_price_histories(quotes: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each dataset's raw quotes with price file column names and a directory-safe dataset name."""
    quotes_in_range = _filter_to_history_range(quotes)
    folders = datasets.select(
        "ticker", safe_directory_name("dataset_name").alias("dataset_name")
    )
    # Quotes can be skewed by ticker, so broadcast the lookup to avoid a shuffle, or else salt the join.
    if folders.count() <= (max_rows := get_max_group_rows(quotes.sparkSession)):
        joined = quotes_in_range.join(F.broadcast(folders), "ticker")
    else:
        salted_quotes, replicated_folders = salt_skewed_keys(
            quotes_in_range, folders, "ticker", max_rows
        )
        joined = salted_quotes.join(replicated_folders, ["ticker", SALT_COLUMN])
    return joined.selectExpr(
        "day AS Date", "adj_close AS `Adj Close`", "volume AS Volume", "dataset_name"
    )


def _aggregate_day_coverage(
    df: DataFrame, key: str, day: Column, count_conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute per-key row counts for ``count_conditions``, the distinct day count, and the date range.

    Each month's days are encoded as an integer bitmask, so only one row per key and month is shuffled.
    """
    monthly = (
        df.withColumn("day", day)
        .groupBy(key, month_start("day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.expr("bit_count(bit_or(shiftleft(1L, dayofmonth(day)))) AS n_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return monthly.groupBy(key).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in [*count_conditions, "n_days"]
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def summarize_histories(histories: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize the row count and date coverage of the written ``histories`` per code and dataset_name."""
    coverage = _aggregate_day_coverage(
        histories.withColumnRenamed("dataset_name", "folder"),
        "folder",
        F.col("Date"),
        {"n_rows": F.lit(True)},
    )
    folders = datasets.select(
        safe_directory_name("dataset_name").alias("folder"), "code", "dataset_name"
    )
    return folders.join(coverage, "folder").drop("folder")


def cast_quotes(quotes: DataFrame) -> DataFrame:
    """Cast quote_date to a date and adj_close to a number; unparseable values become null."""
    day = (
        F.col("quote_date")
        if ("quote_date", "date") in quotes.dtypes
        else to_iso_date("quote_date")
    )
    return with_columns_evaluated_once(
        quotes, quote_date=day, adj_close=to_number("adj_close")
    )


def is_valid_quote() -> Column:
    """Return a predicate matching ``cast_quotes`` rows with a date and a non-zero (invertible) price."""
    return F.col("quote_date").isNotNull() & (F.col("adj_close") != 0)


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Apply ``cast_quotes`` and keep the rows with a date and a non-zero price."""
    return cast_quotes(quotes).filter(is_valid_quote())


def compute_monthly_sums(prices: DataFrame, key: str) -> DataFrame:
    """Compute the count, sum and sum of reciprocals of valid prices per key and month.

    Keeping both sums allows the direct or inverse rate to be averaged after aggregation, so
    joins never process the raw quotes of a heavily polled ticker.
    """
    return prices.groupBy(key, month_start("quote_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum("adj_close").alias("price_sum"),
        F.sum(1 / F.col("adj_close")).alias("reciprocal_sum"),
    )


def normalize_feed_metadata(metadata: DataFrame, key: str) -> DataFrame:
    """Return the trimmed ``key``, normalized code and ``inverted`` flag of each metadata row with a code."""
    return metadata.filter(F.col("code").isNotNull()).select(
        trimmed(key).alias(key),
        normalize_code("code").alias("code"),
        is_set("needs_inversion").alias("inverted"),
    )


def sgd_per_unit_sum() -> Column:
    """Return the sum in SGD per unit, for ``compute_monthly_sums`` joined with ``normalize_feed_metadata``."""
    return F.when(F.col("inverted"), F.col("reciprocal_sum")).otherwise(
        F.col("price_sum")
    )


def _mean_rate() -> Column:
    return (sgd_per_unit_sum() / F.col("n_quotes")).alias("exchange_rate")


def compute_rates_by_code(
    monthly_sums: DataFrame, metadata: DataFrame, key: str
) -> DataFrame:
    """Compute the monthly mean rate for each metadata row, averaging reciprocals for inverted feeds."""
    return monthly_sums.join(normalize_feed_metadata(metadata, key), key).select(
        "code", "month", _mean_rate(), "n_quotes"
    )


def compute_rates_by_country(
    monthly_sums: DataFrame,
    metadata: DataFrame,
    currency_codes: DataFrame,
    key: str = "ticker",
) -> DataFrame:
    """Compute monthly mean rates per country, salting the join because many countries can share a currency."""
    countries = (
        normalize_currency_codes(currency_codes, by_position=True)
        .drop("currency")
        .dropna(subset=["country", "code"])
    )
    countries_per_task = max(
        1, get_max_group_rows(monthly_sums.sparkSession) // MONTHS_PER_COUNTRY
    )
    countries, feeds = salt_skewed_keys(
        countries, normalize_feed_metadata(metadata, key), "code", countries_per_task
    )
    return (
        monthly_sums.join(feeds, key)
        .join(countries, ["code", SALT_COLUMN])
        .select("country", "code", "month", _mean_rate())
    )


def find_feeds_without_prices(
    metadata: DataFrame, monthly_sums: DataFrame, key: str
) -> DataFrame:
    """Return the metadata rows with no matching prices in ``monthly_sums``."""
    priced_keys = monthly_sums.select(F.col(key).alias("priced")).distinct()
    return metadata.join(priced_keys, trimmed(key) == F.col("priced"), "left_anti")


def detect_metadata_drift(metadata: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return mismatches between the metadata and ``choose_tickers`` by code, with the first applicable ``finding``."""
    feeds = (
        normalize_feed_metadata(metadata, "ticker")
        .distinct()
        .toDF("listed_ticker", "code", "listed_inversion")
    )
    finding = (
        F.when(F.col("availability_status").isNull(), "not_traded")
        .when(
            F.col("listed_inversion").isNull(),
            F.when(F.col("selected_ticker").isNotNull(), "not_listed"),
        )
        .when(F.col("selected_ticker").isNull(), "unavailable")
        .when(
            ~F.col("listed_ticker").eqNullSafe(F.col("selected_ticker")), "other_ticker"
        )
        .when(F.col("listed_inversion") != F.col("needs_inversion"), "wrong_inversion")
    )
    return (
        feeds.join(tickers, "code", "full")
        .select(
            "code",
            finding.alias("finding"),
            "listed_ticker",
            "listed_inversion",
            "selected_ticker",
        )
        .filter(F.col("finding").isNotNull())
    )


def latest_per_day(prices: DataFrame) -> DataFrame:
    """Deduplicate by ticker and day, keeping the latest fetch and breaking ties by highest price."""
    latest = F.max(F.struct("fetched_at", "adj_close")).alias("latest")
    return (
        prices.groupBy("ticker", "quote_date")
        .agg(latest)
        .select("ticker", "quote_date", "latest.adj_close", "latest.fetched_at")
    )


def profile_quote_quality(quotes: DataFrame) -> DataFrame:
    """Count each ticker's invalid quotes by reason and report the date coverage of its valid quotes."""
    day = F.col("quote_date")
    price = F.col("adj_close")
    count_conditions = {
        "n_rows": F.lit(True),
        "n_bad_date": day.isNull(),
        "n_bad_price": day.isNotNull() & price.isNull(),
        "n_zero_price": day.isNotNull() & (price == 0),
        "n_usable": is_valid_quote(),
    }
    typed_quotes = cast_quotes(quotes.select("ticker", "quote_date", "adj_close"))
    return _aggregate_day_coverage(
        typed_quotes, "ticker", F.when(is_valid_quote(), day), count_conditions
    )


def estimate_coverage(quotes: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Compute the quote count and approximate distinct ticker and ticker-day counts per year.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect it. It is
    exact up to 2**log2_entries values; beyond that, the default error is about 0.8% (one sigma).
    """

    def estimate_distinct(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), log2_entries)
        )

    return (
        parse_quote_dates(quotes)
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            estimate_distinct("ticker").alias("approx_tickers"),
            estimate_distinct("ticker", "day").alias("approx_ticker_days"),
        )
    )
