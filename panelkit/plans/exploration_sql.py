"""DuckDB reference queries for the ``exploration`` jobs."""

from panelkit.operators.panel import DRIVERS, EXPLANATORY, MEASURES
from panelkit.plans.sql_terms import (
    CLEAN_PANEL,
    MONTHLY_TOTALS,
    correlation_matrix,
    to_sql_list,
    safe_log1p,
    truncate_to_month,
    pearson,
    unpivot,
)
from panelkit.plans.staging_layer_sql import TOTAL_ARRIVALS

_FULLY_REPORTED_PANEL = (
    f"SELECT * FROM ({CLEAN_PANEL}) WHERE month >= DATE '2008-01-01'"
)

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS n_rows FROM panel"
    for name in ("country", "month", *MEASURES)
)

NULL_PROFILE = f"""
WITH panel AS ({CLEAN_PANEL})
SELECT column_name, null_count, round_even(10000 * null_count / n_rows, 0) / 100 AS null_pct FROM ({_NULL_COUNTS})
"""

PANEL_OVERVIEW = f"""
WITH worst AS (
    SELECT * FROM ({NULL_PROFILE}) WHERE column_name IN ({to_sql_list(MEASURES)})
    ORDER BY null_count DESC, column_name LIMIT 1
)
SELECT count(*) AS n_rows, count(DISTINCT country) AS n_countries, count(DISTINCT month) AS n_months,
    min(month) AS first_month, max(month) AS last_month,
    (SELECT column_name FROM worst) AS most_missing_column, (SELECT null_count FROM worst) AS most_missing_count
FROM panel_snapshot
"""

TOP_COUNTRIES = f"""
SELECT country, CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS position, total AS visitor_arrivals
FROM (SELECT country, coalesce(sum(visitor_arrivals), 0) AS total FROM ({CLEAN_PANEL}) GROUP BY country)
QUALIFY position <= 15
"""

TOP_COUNTRY_ROWS = f"""
SELECT row_id, country, position, month, panel.visitor_arrivals
FROM ({CLEAN_PANEL}) AS panel JOIN ({TOP_COUNTRIES}) USING (country) WHERE position <= 5
"""

SEASONAL_MEANS = f"""
SELECT * FROM (
    SELECT CAST(month(month) AS INTEGER) AS month_num, avg(total_visitor_arrivals) AS mean_total, count(*) AS n_totals
    FROM ({MONTHLY_TOTALS}) GROUP BY ALL
) JOIN (
    SELECT month(month) AS month_num, avg(visitor_arrivals) AS mean_country, count(visitor_arrivals) AS n_rows
    FROM ({CLEAN_PANEL}) GROUP BY ALL
) USING (month_num)
"""


def _histogram_sql(values_query: str) -> str:
    return f"""
    WITH plain AS ({values_query}), observed AS (
        SELECT * FROM (FROM plain UNION ALL SELECT series || '_log', {safe_log1p("x")} FROM plain) WHERE x IS NOT NULL
    ), ranges AS (
        SELECT series, min(x) - IF(min(x) = max(x), 0.5, 0) AS low, max(x) + IF(min(x) = max(x), 0.5, 0) AS high
        FROM observed GROUP BY series
    )
    SELECT series, CAST(bin AS INTEGER) AS bin, low + (bin - 1) * (high - low) / 40 AS lower_edge,
        low + bin * (high - low) / 40 AS upper_edge, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM ranges)
    LEFT JOIN (
        SELECT series, CAST(least(40, 1 + floor(40 * (x - low) / (high - low))) AS BIGINT) AS bin, count(*) AS n
        FROM observed JOIN ranges USING (series) GROUP BY ALL
    ) USING (series, bin)
    """


ARRIVAL_HISTOGRAMS = _histogram_sql(f"""
SELECT 'total' AS series, total_visitor_arrivals AS x FROM ({MONTHLY_TOTALS})
UNION ALL SELECT 'panel', visitor_arrivals FROM ({CLEAN_PANEL})
""")

PUBLISHED_TOTAL_REPORT = f"""
WITH totals AS (SELECT month, total_visitor_arrivals AS x FROM ({TOTAL_ARRIVALS}))
SELECT 'season' AS section, CAST(month(month) AS INTEGER) AS position, count(*) AS n_values, avg(x) AS arrivals
FROM totals GROUP BY ALL
UNION ALL BY NAME
SELECT 'year' AS section, *, 100 * (arrivals / nullif(lag(arrivals) OVER (ORDER BY position), 0) - 1) AS pct_change
FROM (SELECT CAST(year(month) AS INTEGER) AS position, count(*) AS n_values, sum(x) AS arrivals FROM totals GROUP BY 1)
UNION ALL BY NAME
SELECT series AS section, bin AS position, n_values, lower_edge, upper_edge
FROM ({_histogram_sql("SELECT 'histogram' AS series, x FROM totals")})
"""

MEASURE_CORRELATIONS = correlation_matrix(_FULLY_REPORTED_PANEL, MEASURES)

ARRIVAL_CORRELATIONS = f"WITH panel AS ({_FULLY_REPORTED_PANEL}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {pearson(name, 'visitor_arrivals')} FROM panel"
    for name in MEASURES
)

COUNTRY_COVERAGE = """
SELECT country, count(DISTINCT month) AS n_months, count(*) AS n_rows,
    min(month) AS first_month, max(month) AS last_month
FROM panel_snapshot GROUP BY country
"""

COVERAGE_SUMMARY = f"""
SELECT count(*) AS n_countries, avg(n_months) AS mean_months, stddev_samp(n_months) AS std_months,
    min(n_months) AS min_months, quantile_cont(n_months, 0.25) AS q1, quantile_cont(n_months, 0.5) AS median,
    quantile_cont(n_months, 0.75) AS q3, max(n_months) AS max_months
FROM ({COUNTRY_COVERAGE})
"""

MONTH_GAPS = f"""
SELECT country, lag(month) OVER (PARTITION BY country ORDER BY month) AS month_before, month AS month_after,
    CAST(date_diff('month', month_before, month) - 1 AS INTEGER) AS n_missing
FROM (SELECT DISTINCT country, {truncate_to_month("month")} AS month FROM panel_snapshot)
QUALIFY n_missing > 0
"""


def _box_stats_sql(values_query: str, group_keys: str) -> str:
    return f"""
    WITH observed AS (SELECT * FROM ({values_query}) WHERE x IS NOT NULL), boxes AS (
        SELECT {group_keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM observed GROUP BY {group_keys}
    )
    SELECT {group_keys}, count(*) AS n_values, q1, median, q3, least(q1, min(x) FILTER (WHERE inside)) AS whisker_low,
        greatest(q3, max(x) FILTER (WHERE inside)) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS n_outliers
    FROM (
        SELECT *, x BETWEEN low - 1e-9 * abs(low) AND high + 1e-9 * abs(high) AS inside
        FROM observed JOIN boxes USING ({group_keys})
    ) GROUP BY {group_keys}, q1, median, q3
    """


FEATURE_BOXES = _box_stats_sql(
    f"WITH panel AS ({_FULLY_REPORTED_PANEL}) {unpivot('panel', EXPLANATORY)}",
    "feature",
)

_FEATURES_WITH_ARRIVALS = f"""
WITH panel AS ({_FULLY_REPORTED_PANEL})
SELECT * FROM ({unpivot("panel", EXPLANATORY, "visitor_arrivals")}) WHERE x IS NOT NULL AND visitor_arrivals IS NOT NULL
"""

ARRIVAL_SCATTER = f"""
SELECT feature,
    CAST(least(40, 1 + floor(coalesce(40 * (x - x_low) / nullif(x_span, 0), 0))) AS INTEGER) AS x_bin,
    CAST(least(40, 1 + floor(coalesce(40 * (visitor_arrivals - y_low) / nullif(y_span, 0), 0))) AS INTEGER) AS y_bin,
    x_low + (x_bin - 0.5) * x_span / 40 AS x_centre, y_low + (y_bin - 0.5) * y_span / 40 AS y_centre,
    count(*) AS n_points
FROM (
    SELECT *, min(x) OVER chart AS x_low, max(x) OVER chart - x_low AS x_span,
        min(visitor_arrivals) OVER chart AS y_low, max(visitor_arrivals) OVER chart - y_low AS y_span
    FROM ({_FEATURES_WITH_ARRIVALS}) WINDOW chart AS (PARTITION BY feature)
) GROUP BY ALL
"""

_ARRIVALS_BY_QUINTILE = f"""
WITH pairs AS ({_FEATURES_WITH_ARRIVALS}), edges AS (
    SELECT DISTINCT feature, sorted[place // 5 + 1]
        + coalesce(sorted[place // 5 + 2] - sorted[place // 5 + 1], 0) * (place % 5) / 5 AS upper_edge
    FROM (
        SELECT feature, sorted, unnest(range(6)) * (len(sorted) - 1) AS place
        FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM pairs GROUP BY feature)
    )
), bins AS (
    SELECT feature, CAST(row_number() OVER upwards - 1 AS INTEGER) AS bin,
        lag(upper_edge) OVER upwards AS lower_edge, upper_edge
    FROM edges WINDOW upwards AS (PARTITION BY feature ORDER BY upper_edge)
)
SELECT feature, bin, lower_edge, upper_edge, visitor_arrivals AS x FROM pairs JOIN bins USING (feature)
WHERE bin > 0 AND pairs.x <= upper_edge AND (pairs.x > lower_edge OR bin = 1)
"""

ARRIVAL_BOXES_BY_QUINTILE = _box_stats_sql(
    _ARRIVALS_BY_QUINTILE, "feature, bin, lower_edge, upper_edge"
)

ARRIVAL_BOXES_BY_MONTH = _box_stats_sql(
    f"SELECT CAST(month(month) AS INTEGER) AS month_num, visitor_arrivals AS x FROM ({CLEAN_PANEL})",
    "month_num",
)


def _pct_change_sql(column: str) -> str:
    return f"100 * ({column} / nullif(lag({column}) OVER (ORDER BY year), 0) - 1) AS {column}_pct_change"


YEARLY_MEANS = f"""
SELECT *, {", ".join(map(_pct_change_sql, DRIVERS))}
FROM (
    SELECT CAST(year(month) AS INTEGER) AS year, {", ".join(f"avg({name}) AS {name}" for name in DRIVERS)}
    FROM ({CLEAN_PANEL}) GROUP BY ALL
)
"""

YEARLY_TOTALS = f"""
SELECT *, {_pct_change_sql("total_visitor_arrivals")}
FROM (
    SELECT CAST(year(month) AS INTEGER) AS year, sum(total_visitor_arrivals) AS total_visitor_arrivals
    FROM ({MONTHLY_TOTALS}) GROUP BY ALL
)
"""
