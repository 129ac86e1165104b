"""DuckDB batch queries that compute the final results of the streams in ``jobs`` from their full input."""

from panelkit.plans.sql_terms import (
    LOG_ARRIVALS_PANEL,
    VALID_QUOTES,
    normalize_code,
    is_truthy,
    truncate_to_month,
    trim,
)

MONTHLY_RATES_BY_CODE = f"""
SELECT code, {truncate_to_month("day")} AS month, avg(CASE WHEN inverted THEN 1 / price ELSE price END) AS exchange_rate,
    count(*) AS n_quotes
FROM (
    SELECT DISTINCT {trim("ticker")} AS ticker, {normalize_code("code")} AS code, {is_truthy("needs_inversion")} AS inverted
    FROM fx_metadata WHERE code IS NOT NULL
) JOIN ({VALID_QUOTES}) USING (ticker)
GROUP BY code, month
"""


def _rolling_stat_sql(agg_func: str, window_size: int) -> str:
    row_filter = f"FILTER (WHERE from_end <= {window_size})"
    return f"CASE WHEN count(log_arrivals) {row_filter} = {window_size} THEN {agg_func}(log_arrivals) {row_filter} END"


NEXT_MONTH_FEATURES = f"""
SELECT country, count(*) AS n_rows, max(month) AS last_month,
    {", ".join(f"max(log_arrivals) FILTER (WHERE from_end = {k}) AS log_arrivals_lag_{k}" for k in (1, 2, 3, 6, 12))},
    {", ".join(f"{_rolling_stat_sql('avg', k)} AS log_arrivals_rollmean_{k}" for k in (3, 6, 12))},
    {", ".join(f"{_rolling_stat_sql('stddev_samp', k)} AS log_arrivals_rollstd_{k}" for k in (3, 6))}
FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY month DESC, row_id DESC) AS from_end
    FROM ({LOG_ARRIVALS_PANEL})
) GROUP BY country
"""
