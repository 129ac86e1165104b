"""DuckDB reference query for the ``mart_refresh`` job."""

from panelkit.plans.mart_layer_sql import FEATURE_MART
from panelkit.plans.sql_terms import apply_input_cutoff


def _country_month_metrics_sql(mart_sql: str) -> str:
    return f"""
    SELECT country, month, count(*) AS n_rows, max(exchange_rate) AS rate, max(public_holiday_count) AS holidays
    FROM ({mart_sql}) GROUP BY country, month
    """


AFFECTED_COUNTRY_MONTHS = f"""
SELECT country, month, stored.n_rows, stored.rate AS old_exchange_rate, rebuilt.rate AS new_exchange_rate,
    stored.holidays AS old_holiday_count, rebuilt.holidays AS new_holiday_count
FROM ({_country_month_metrics_sql(apply_input_cutoff(FEATURE_MART))}) AS stored
JOIN ({_country_month_metrics_sql(FEATURE_MART)}) AS rebuilt USING (country, month)
JOIN ({_country_month_metrics_sql(apply_input_cutoff(FEATURE_MART, ">="))}) AS later USING (country, month)
WHERE later.rate IS NOT NULL OR later.holidays > 0
"""
