"""DuckDB reference queries for the ``mart_layer`` jobs."""

from collections.abc import Mapping

from panelkit.plans.landing_sql import CHOSEN_TICKERS
from panelkit.plans.sql_terms import CLEAN_PANEL, VALID_QUOTES, safe_log1p, trim
from panelkit.plans.staging_layer_sql import (
    STAGING_TABLES,
    STAGING_TABLES_FROM_LAKE,
    rates_by_country_sql,
)

ALIAS_PAIRS = f"""
SELECT DISTINCT {trim("country")} AS raw_country, {trim("country_mapping")} AS standard_country
FROM country_aliases WHERE country IS NOT NULL AND {trim("country_mapping")} <> ''
"""


def build_mart_sql(staging_queries: Mapping[str, str]) -> str:
    """Build the mart query from one query per staging table."""

    def aggregate_by_country(table: str, agg_expr: str) -> str:
        return f"""(
            SELECT standard_country AS country, month, {agg_expr} AS figure
            FROM ({staging_queries[table]}) JOIN pairs ON country = raw_country GROUP BY standard_country, month
        )"""

    return f"""
    WITH pairs AS ({ALIAS_PAIRS})
    SELECT country, month, arrivals.figure AS visitor_arrivals, economy.figure AS gdp, rates.figure AS exchange_rate,
        CAST(coalesce(holidays.figure, 0) AS BIGINT) AS public_holiday_count,
        aircraft_passengers, traffic_volume, hotel_rate, hotel_occupancy
    FROM {aggregate_by_country("visitor_arrivals_monthly", "sum(visitor_arrivals)")} AS arrivals
    LEFT JOIN {aggregate_by_country("gdp_monthly", "avg(gdp)")} AS economy USING (country, month)
    LEFT JOIN {aggregate_by_country("exchange_rates_monthly", "avg(exchange_rate)")} AS rates USING (country, month)
    LEFT JOIN {aggregate_by_country("public_holidays_monthly", "sum(public_holiday_count)")} AS holidays USING (country, month)
    LEFT JOIN ({staging_queries["aircraft_monthly"]}) USING (month)
    LEFT JOIN ({staging_queries["traffic_monthly"]}) USING (month)
    LEFT JOIN ({staging_queries["hotel_monthly"]}) USING (month)
    """


FEATURE_MART = build_mart_sql(STAGING_TABLES)

MART_FROM_LAKE = build_mart_sql(STAGING_TABLES_FROM_LAKE)

_SELECTED_TICKER_RATES = rates_by_country_sql(
    f"FROM ({VALID_QUOTES}) WHERE day BETWEEN DATE '1975-01-01' AND DATE '2026-12-30'",
    "ticker",
    f"(SELECT code, selected_ticker AS ticker, needs_inversion::VARCHAR AS needs_inversion FROM ({CHOSEN_TICKERS}))",
)

MART_FROM_SELECTED_TICKERS = build_mart_sql(
    STAGING_TABLES | {"exchange_rates_monthly": _SELECTED_TICKER_RATES}
)

MART_KEY_FEATURES = f"""
SELECT country, month, visitor_arrivals, y AS log_visitor_arrivals,
    lag(y, 1) OVER series AS log_arrivals_lag_1, lag(y, 12) OVER series AS log_arrivals_lag_12,
    CASE WHEN count(y) OVER year_before = 12 THEN avg(y) OVER year_before END AS log_arrivals_rollmean_12,
    lag(gdp, 1) OVER series AS gdp_lag_1, lag(exchange_rate, 1) OVER series AS exchange_rate_lag_1
FROM (SELECT *, row_number() OVER () AS place, {safe_log1p("visitor_arrivals")} AS y FROM ({FEATURE_MART}))
WINDOW series AS (PARTITION BY country ORDER BY month, place),
    year_before AS (PARTITION BY country ORDER BY month, place ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

EXPORTED_PANEL = f"SELECT * EXCLUDE (row_id) FROM ({CLEAN_PANEL})"
