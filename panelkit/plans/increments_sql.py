"""DuckDB reference queries for the ``increments`` jobs, computed as full rebuilds."""

from panelkit.plans.feature_tables_sql import PANEL_FEATURES
from panelkit.plans.sql_terms import VALID_QUOTES, truncate_to_month

CURRENT_QUOTES = f"""
SELECT ticker, day AS quote_date, price AS adj_close, fetched_at FROM ({VALID_QUOTES})
QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY fetched_at DESC, price DESC) = 1
"""

MONTHLY_MEANS = f"""
SELECT ticker, {truncate_to_month("day")} AS month, count(*) AS n_quotes, avg(price) AS mean FROM ({VALID_QUOTES}) GROUP BY ALL
"""

MONTHLY_MEAN_CHANGES = f"""
SELECT ticker, {truncate_to_month("day")} AS month, CASE WHEN bool_or(earlier) THEN 'update' ELSE 'insert' END AS action,
    avg(price) FILTER (WHERE earlier) AS old_mean, avg(price) AS new_mean, count(*) AS n_quotes
FROM (SELECT *, fetched_at < TIMESTAMP '2025-01-01' AS earlier FROM ({VALID_QUOTES}))
GROUP BY ticker, month HAVING NOT bool_and(earlier)
"""

APPENDED_FEATURES = f"SELECT * FROM ({PANEL_FEATURES}) WHERE month >= DATE '2025-01-01'"
