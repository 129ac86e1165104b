"""DuckDB reference queries for the ``audits`` jobs."""

from panelkit.operators.staging import TOTAL_LABEL
from panelkit.plans.audits import COUNTRY_SOURCES, SHEETS
from panelkit.plans.landing_sql import CHOSEN_TICKERS
from panelkit.plans.mart_layer_sql import ALIAS_PAIRS, FEATURE_MART
from panelkit.plans.sql_terms import (
    normalize_code,
    is_truthy,
    parse_iso_date,
    number,
    trim,
)
from panelkit.plans.staging_layer_sql import (
    IS_COUNTRY,
    MONTHLY_HOTEL,
    MONTHLY_TRAFFIC,
    STAGING_TABLES,
    unpivot_sheet_sql,
)

REJECTED_HOLIDAY_FILES = r"""
SELECT * FROM (
    SELECT path,
        CASE
            WHEN len(string_split(path, '/')) <> 4 THEN 'unexpected_path'
            WHEN NOT regexp_full_match(split_part(path, '/', 4), '\d{1,4}\.json') THEN 'non_year'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_a_list'
        END AS reason,
        landed_at
    FROM lake_files WHERE starts_with(path, 'raw/public_holidays/') AND ends_with(path, '.json')
) WHERE reason IS NOT NULL
"""

UNREADABLE_ARRIVAL_CELLS = f"""
SELECT _id AS record_id, column_name, label, month, cell
FROM ({unpivot_sheet_sql("arrivals_wide")}) WHERE value IS NULL AND {trim("cell")} <> 'na'
"""

TOTAL_AGAINST_MARKETS = f"""
SELECT month, count(*) FILTER (WHERE kind = 'total') AS n_totals,
    avg(value) FILTER (WHERE kind = 'total') AS published_total,
    count(*) FILTER (WHERE kind = 'market') AS n_markets, sum(IF(kind = 'market', value, 0)) AS market_sum,
    sum(IF(kind = 'residual', value, 0)) AS residual_sum, published_total - market_sum - residual_sum AS unexplained
FROM (
    SELECT *, CASE
        WHEN label = '{TOTAL_LABEL}' THEN 'total'
        WHEN label LIKE 'Other Markets In%' THEN 'residual'
        WHEN {IS_COUNTRY} THEN 'market'
    END AS kind
    FROM ({unpivot_sheet_sql("arrivals_wide")})
) WHERE kind IS NOT NULL AND value IS NOT NULL GROUP BY month
"""

LABEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{sheet}' AS source, {trim('data_series')} AS label, count(*) AS n_rows FROM {sheet} GROUP BY ALL"
    for sheet in SHEETS
)

QUOTE_QUALITY = f"""
SELECT ticker, count(*) AS n_rows, count(*) FILTER (WHERE fault = 'date') AS n_bad_date,
    count(*) FILTER (WHERE fault = 'price') AS n_bad_price, count(*) FILTER (WHERE fault = 'zero') AS n_zero_price,
    count(*) FILTER (WHERE fault IS NULL) AS n_usable, count(DISTINCT day) FILTER (WHERE fault IS NULL) AS n_days,
    min(day) FILTER (WHERE fault IS NULL) AS first_date, max(day) FILTER (WHERE fault IS NULL) AS last_date
FROM (
    SELECT ticker, {parse_iso_date("quote_date")} AS day, {number("adj_close")} AS price,
        CASE WHEN day IS NULL THEN 'date' WHEN price IS NULL THEN 'price' WHEN price = 0 THEN 'zero' END AS fault
    FROM fx_quotes
) GROUP BY ticker
"""

METADATA_DRIFT = f"""
WITH chosen AS ({CHOSEN_TICKERS}), listed AS (
    SELECT DISTINCT {normalize_code("code")} AS code, {trim("ticker")} AS listed_ticker,
        {is_truthy("needs_inversion")} AS listed_inversion
    FROM fx_metadata WHERE code IS NOT NULL
)
SELECT code,
    CASE
        WHEN code NOT IN (SELECT code FROM chosen) THEN 'not_traded'
        WHEN availability_status = 'unavailable' THEN 'unavailable'
        WHEN listed_ticker IS DISTINCT FROM selected_ticker THEN 'other_ticker'
        ELSE 'wrong_inversion'
    END AS finding,
    listed_ticker, listed_inversion, selected_ticker
FROM listed LEFT JOIN chosen USING (code)
WHERE (listed_ticker = selected_ticker AND listed_inversion = needs_inversion) IS NOT TRUE
UNION ALL
SELECT code, 'not_listed', NULL, NULL, selected_ticker
FROM chosen ANTI JOIN listed USING (code) WHERE selected_ticker IS NOT NULL
"""

ALIAS_CONFLICTS = f"""
SELECT *, count(*) OVER (PARTITION BY raw_country) AS n_standards FROM ({ALIAS_PAIRS}) QUALIFY n_standards > 1
"""

UNMAPPED_COUNTRIES = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, country, count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month
    FROM ({STAGING_TABLES[table]}) WHERE country NOT IN (SELECT raw_country FROM ({ALIAS_PAIRS})) GROUP BY country
    """ for source, table in COUNTRY_SOURCES.items())

MART_FANOUT = f"""
SELECT month, n_countries, coalesce(n_traffic, 0) AS n_traffic_rows, coalesce(n_hotel, 0) AS n_hotel_rows, n_mart_rows
FROM (
    SELECT month, count(DISTINCT country) AS n_countries, count(*) AS n_mart_rows FROM ({FEATURE_MART}) GROUP BY month
)
LEFT JOIN (SELECT month, count(*) AS n_traffic FROM ({MONTHLY_TRAFFIC}) GROUP BY month) USING (month)
LEFT JOIN (SELECT month, count(*) AS n_hotel FROM ({MONTHLY_HOTEL}) GROUP BY month) USING (month)
WHERE n_mart_rows > n_countries
"""
