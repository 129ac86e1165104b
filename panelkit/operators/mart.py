"""Build the country-by-month mart and audit it for dropped rows and join fan-out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import trimmed
from panelkit.operators.joins import LookupTable
from panelkit.session import run_concurrently

SCHEMA = (
    "country string, month date, visitor_arrivals double, gdp double, exchange_rate double, "
    "public_holiday_count bigint, aircraft_passengers double, traffic_volume double, hotel_rate double, "
    "hotel_occupancy double"
)

# Country-level staging tables, mapped to the measure that each contributes.
COUNTRY_TABLES = {
    "visitor_arrivals_monthly": "visitor_arrivals",
    "gdp_monthly": "gdp",
    "exchange_rates_monthly": "exchange_rate",
    "public_holidays_monthly": "public_holiday_count",
}
# Destination-level staging tables, which are joined on month only.
MONTH_TABLES = ("aircraft_monthly", "traffic_monthly", "hotel_monthly")
# A raw country name with more alias rows than this is treated as skewed.
MAX_UNSALTED_ALIASES = 8


def get_alias_pairs(aliases: DataFrame) -> DataFrame:
    """Return the distinct pairs of raw and standard country names."""
    pairs = aliases.select(trimmed("country"), trimmed("country_mapping")).toDF(
        "raw_country", "standard_country"
    )
    return pairs.filter(
        F.col("raw_country").isNotNull() & (F.col("standard_country") != "")
    ).distinct()


def standardize_countries(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map ``country`` to its standard names, emitting one row per match and dropping unmapped rows."""
    joined = df.join(get_alias_pairs(aliases), F.col("country") == F.col("raw_country"))
    return joined.withColumn("country", F.col("standard_country")).drop(
        "raw_country", "standard_country"
    )


def _has_skewed_alias(aliases: DataFrame) -> bool:
    alias_counts = (
        aliases.filter(F.col("country").isNotNull()).groupBy(trimmed("country")).count()
    )
    return not alias_counts.filter(F.col("count") > MAX_UNSALTED_ALIASES).isEmpty()


def _summed(df: DataFrame) -> DataFrame:
    measures = df.drop("country", "month").columns
    return df.groupBy("country", "month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def build_mart(
    staging_tables: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Join the staging tables into a row per standard country and month with arrivals.

    When raw names share a standard name, arrivals and holidays are summed, and GDP and exchange
    rates are averaged. The four country tables are unioned and aggregated rather than joined.
    This takes one shuffle by country and month, which distributes the rows even when one country
    dominates. Alias skew and the sizes of the monthly lookup tables are checked first.
    """
    size_checks = {
        table: partial(LookupTable.of, staging_tables[table], "month")
        for table in MONTH_TABLES
    }
    results = run_concurrently(
        aliases.sparkSession,
        {**size_checks, "crowded": partial(_has_skewed_alias, aliases)},
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            staging_tables[table].select("country", "month", measure)
            for table, measure in COUNTRY_TABLES.items()
        ),
    ).selectExpr(
        "*",
        "int(gdp IS NOT NULL) AS n_gdp",
        "int(exchange_rate IS NOT NULL) AS n_rates",
    )
    # Pre-aggregate to limit join fan-out when a raw name maps to many standard names.
    raw_measures = _summed(unioned) if results["crowded"] else unioned
    panel = (
        _summed(standardize_countries(raw_measures, aliases))
        .filter(F.col("visitor_arrivals").isNotNull())
        .selectExpr(
            "country",
            "month",
            "visitor_arrivals",
            "try_divide(gdp, n_gdp) AS gdp",
            "try_divide(exchange_rate, n_rates) AS exchange_rate",
            "coalesce(public_holiday_count, 0) AS public_holiday_count",
        )
    )
    mart = reduce(
        lambda df, table: results[table].attach_to(df, spread_by="country"),
        MONTH_TABLES,
        panel,
    )
    return mart.select("country", *mart.drop("country").columns)


def compute_updates(
    batch_rates: DataFrame,
    current_rates: DataFrame,
    new_holidays: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Compute ``new_rate`` and ``added_holidays`` for each standard country and month affected by a batch.

    The first three arguments are staging rows: the batch's rates, all current rates for the same
    months, and the batch's holidays. ``new_rate`` is null where the batch has no quote.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            batch_rates.select("country", "month", F.lit(True).alias("fed")),
            current_rates.drop("code"),
            new_holidays,
        ],
    )
    return (
        standardize_countries(unioned, aliases)
        .groupBy("country", "month")
        .agg(
            F.when(F.max("fed"), F.avg("exchange_rate")).alias("new_rate"),
            F.sum("public_holiday_count").alias("added_holidays"),
        )
        .dropna("all", subset=["new_rate", "added_holidays"])
    )


def _build_update_columns() -> dict[str, Column]:
    return {
        "exchange_rate": F.coalesce("new_rate", "exchange_rate"),
        "public_holiday_count": F.col("public_holiday_count")
        + F.coalesce("added_holidays", F.lit(0)),
    }


def apply_updates(mart: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the output of ``compute_updates`` to existing mart rows."""
    return (
        mart.join(updates, ["country", "month"], "left")
        .withColumns(_build_update_columns())
        .select(mart.columns)
    )


def build_update_report(mart: DataFrame, updates: DataFrame) -> DataFrame:
    """Report n_rows and the old and new exchange rate and holiday count for each updated country and month."""
    old_columns = ("exchange_rate", "public_holiday_count")
    new_columns = _build_update_columns().values()
    names = (
        "old_exchange_rate",
        "new_exchange_rate",
        "old_holiday_count",
        "new_holiday_count",
    )
    changes = mart.join(updates, ["country", "month"]).select(
        "country", "month", *chain(*zip(old_columns, new_columns))
    )
    change_counts = (
        changes.toDF("country", "month", *names)
        .groupBy("country", "month", *names)
        .count()
    )
    return change_counts.select(
        "country", "month", F.col("count").alias("n_rows"), *names
    )


def find_alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Return alias pairs whose raw name maps to multiple standard names, which causes double counting."""
    pairs = get_alias_pairs(aliases)
    ambiguous = (
        pairs.groupBy("raw_country")
        .agg(F.count(F.lit(1)).alias("n_standards"))
        .filter("n_standards > 1")
    )
    return pairs.join(ambiguous, "raw_country")


def find_unmapped_countries(
    sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Return each source's unmapped countries, with the count and month range of their dropped rows."""
    unioned = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("source"), "country", "month")
            for name, df in sources.items()
        ),
    )
    coverage = unioned.groupBy("source", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return coverage.join(
        get_alias_pairs(aliases), F.col("country") == F.col("raw_country"), "left_anti"
    )


def find_duplicate_months(traffic: DataFrame, hotel: DataFrame) -> DataFrame:
    """Return the months duplicated in the traffic or hotel table, with both row counts."""
    tagged_months = traffic.select("month", F.lit(True).alias("is_traffic")).union(
        hotel.select("month", F.lit(False))
    )
    return (
        tagged_months.groupBy("month")
        .agg(
            F.count_if("is_traffic").alias("n_traffic_rows"),
            F.count_if(~F.col("is_traffic")).alias("n_hotel_rows"),
        )
        .filter("n_traffic_rows > 1 OR n_hotel_rows > 1")
    )


def compute_join_fanout(
    arrivals: DataFrame, aliases: DataFrame, duplicate_months: DataFrame
) -> DataFrame:
    """Compute the mart's country and row counts for each month returned by ``find_duplicate_months``."""
    # The lookup has at most one row per month, so broadcast it to filter the arrivals before any shuffle.
    country_months = (
        arrivals.select("country", "month")
        .join(F.broadcast(duplicate_months), "month")
        .distinct()
    )
    return (
        standardize_countries(country_months, aliases)
        .groupBy("month", "n_traffic_rows", "n_hotel_rows")
        .agg(F.count_distinct("country").alias("n_countries"))
        .select(
            "month",
            "n_countries",
            "n_traffic_rows",
            "n_hotel_rows",
            F.expr(
                "n_countries * greatest(n_traffic_rows, 1) * greatest(n_hotel_rows, 1)"
            ).alias("n_mart_rows"),
        )
    )
