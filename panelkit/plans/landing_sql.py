"""DuckDB reference queries for the ``landing`` jobs."""

from panelkit.operators.fx import UNTRADED_CODES
from panelkit.plans.raw_layer_sql import CALENDAR_FILES
from panelkit.plans.sql_terms import normalize_code, parse_iso_date, to_sql_list, trim

CHOSEN_TICKERS = f"""
WITH currencies AS (
    SELECT code, currency, code || 'SGD=X' AS primary_ticker, 'SGD' || code || '=X' AS inverse_ticker
    FROM (SELECT line_no, {normalize_code("code")} AS code, {trim("currency")} AS currency FROM currency_codes)
    WHERE code NOT IN ({to_sql_list(UNTRADED_CODES)}, 'SGD') AND coalesce(currency, '') NOT ILIKE '%no universal currency%'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
), live AS (
    SELECT ticker FROM fx_quotes WHERE {parse_iso_date("quote_date")} BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), probed AS (
    SELECT *, primary_ticker IN (FROM live) AS primary_available,
        primary_ticker NOT IN (FROM live) AND inverse_ticker IN (FROM live) AS inverse_available
    FROM currencies
)
SELECT *,
    CASE WHEN primary_available THEN primary_ticker WHEN inverse_available THEN inverse_ticker END AS selected_ticker,
    inverse_available AS needs_inversion,
    CASE WHEN primary_available THEN 'primary' WHEN inverse_available THEN 'inverse' ELSE 'unavailable' END
        AS availability_status
FROM probed
"""

EXPORTED_HISTORIES = f"""
SELECT code, lower(code) || '_sgd' AS dataset_name, count(*) AS n_rows, count(DISTINCT day) AS n_days,
    min(day) AS first_date, max(day) AS last_date
FROM ({CHOSEN_TICKERS}) JOIN (SELECT ticker, {parse_iso_date("quote_date")} AS day FROM fx_quotes) ON ticker = selected_ticker
WHERE day >= DATE '1975-01-01' AND day < DATE '2026-12-31'
GROUP BY code
"""

MISSING_CALENDARS = f"""
SELECT * FROM (
    SELECT country_code, CAST(year AS INTEGER) AS year,
        'raw/public_holidays/' || country_code || '/' || year || '.json' AS path
    FROM (
        SELECT country_code, unnest(range(1975, 2027)) AS year
        FROM (SELECT DISTINCT {normalize_code("country_code")} AS country_code FROM country_codes WHERE country_name IS NOT NULL)
        WHERE country_code <> ''
    )
) WHERE path NOT IN (SELECT path FROM lake_files)
"""

HOLIDAY_MANIFEST = f"""
SELECT path, CASE WHEN landed_at < TIMESTAMP '2026-03-15' THEN 1 ELSE 2 END AS run_no,
    holidays IS NOT NULL AS loaded, coalesce(len(holidays), 0) AS n_holidays
FROM ({CALENDAR_FILES})
"""
