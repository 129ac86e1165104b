"""DuckDB reference queries for the ``feature_tables`` jobs."""

from panelkit.plans.sql_terms import (
    CLEAN_PANEL,
    MONTHLY_TOTALS,
    finite_or_null,
    safe_log1p,
    truncate_to_month,
)

_TARGET = "log_visitor_arrivals"


def _rolling_stat_sql(agg_func: str, column: str, window_size: int) -> str:
    window_spec = f"(series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({column}) OVER {window_spec} = {window_size} THEN {agg_func}({column}) OVER {window_spec} END"


def _target_features_sql(arrivals_column: str) -> str:
    return ", ".join(
        [
            "CAST(year(month) AS INTEGER) AS year",
            "CAST(month(month) AS INTEGER) AS month_num",
            "CAST(quarter(month) AS INTEGER) AS quarter",
            "sin(2 * pi() * month(month) / 12) AS month_sin",
            "cos(2 * pi() * month(month) / 12) AS month_cos",
            *(
                f"lag({_TARGET}, {k}) OVER series AS log_arrivals_lag_{k}"
                for k in (1, 2, 3, 6, 12)
            ),
            *(
                f"{_rolling_stat_sql('avg', _TARGET, k)} AS log_arrivals_rollmean_{k}"
                for k in (3, 6, 12)
            ),
            *(
                f"{_rolling_stat_sql('stddev_samp', _TARGET, k)} AS log_arrivals_rollstd_{k}"
                for k in (3, 6)
            ),
            *(
                f"{_TARGET} - lag({_TARGET}, {k}) OVER series AS log_arrivals_diff_{k}"
                for k in (1, 12)
            ),
            *(
                f"{arrivals_column} / nullif(lag({arrivals_column}, {k}) OVER series, 0) - 1 AS arrivals_pct_change_{k}"
                for k in (1, 12)
            ),
        ]
    )


def _exogenous_features_sql(*columns: str) -> str:
    return ", ".join(
        f"""lag({name}, 1) OVER series AS {name}_lag_1, lag({name}, 3) OVER series AS {name}_lag_3,
        {_rolling_stat_sql("avg", name, 3)} AS {name}_rollmean_3, {_rolling_stat_sql("avg", name, 6)} AS {name}_rollmean_6"""
        for name in columns
    )


PANEL_FEATURES = f"""
SELECT *, {_target_features_sql("visitor_arrivals")},
    {_exogenous_features_sql("gdp", "exchange_rate", "aircraft_passengers", "traffic_volume", "hotel_rate")},
    {finite_or_null("exchange_rate * gdp")} AS exchange_x_gdp,
    {finite_or_null("traffic_volume * aircraft_passengers")} AS traffic_x_aircraft
FROM (SELECT *, {safe_log1p("visitor_arrivals")} AS {_TARGET} FROM ({CLEAN_PANEL}))
WINDOW series AS (PARTITION BY country ORDER BY month, row_id)
"""

HOLIDAY_FEATURES = f"""
SELECT row_id, country, month, public_holiday_count, {_exogenous_features_sql("public_holiday_count")},
    public_holiday_count * hotel_rate AS holiday_x_hotel
FROM ({CLEAN_PANEL})
WINDOW series AS (PARTITION BY country ORDER BY month, row_id)
"""

TOTAL_FEATURES = f"""
SELECT *, {_target_features_sql("total_visitor_arrivals")}
FROM (SELECT *, {safe_log1p("total_visitor_arrivals")} AS {_TARGET} FROM ({MONTHLY_TOTALS}))
WINDOW series AS (ORDER BY month)
"""


def _feature_scores_sql(
    features_query: str, group_keys: str, excluded_columns: str
) -> str:
    def is_constant_sql(column: str) -> str:
        return (
            f"max({column}) - min({column}) <= 1e-12 * greatest(max(abs({column})), 1)"
        )

    return f"""
    SELECT {group_keys} feature,
        CASE WHEN {is_constant_sql(_TARGET)} THEN 1 WHEN {is_constant_sql("x")} THEN 0 ELSE corr(x, {_TARGET}) ** 2 END AS r2,
        count(*) AS n_rows
    FROM (SELECT {group_keys} CAST(COLUMNS(* EXCLUDE ({group_keys} {excluded_columns})) AS DOUBLE) FROM ({features_query}))
        UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE ({group_keys} {_TARGET}))))
    WHERE {_TARGET} IS NOT NULL GROUP BY {group_keys} feature HAVING count(*) >= 10
    """


COUNTRY_FEATURE_SCORES = _feature_scores_sql(
    PANEL_FEATURES, "country,", "row_id, month"
)

TOTAL_FEATURE_SCORES = _feature_scores_sql(TOTAL_FEATURES, "", "month")

CALENDAR_LAGS = f"""
WITH latest AS (
    SELECT country, {truncate_to_month("month")} AS month, {safe_log1p("visitor_arrivals")} AS y FROM panel_snapshot
    QUALIFY row_number() OVER (PARTITION BY country, {truncate_to_month("month")} ORDER BY row_id DESC) = 1
)
SELECT now.country, now.month, now.y AS {_TARGET},
    {", ".join(f"lag_{k}.y AS log_arrivals_lag_{k}" for k in (1, 2, 3, 6, 12))},
    now.y - lag_12.y AS log_arrivals_diff_12
FROM latest AS now
""" + "\n".join(
    f"LEFT JOIN latest AS lag_{k} ON lag_{k}.country = now.country AND lag_{k}.month = now.month - INTERVAL {k} MONTH"
    for k in (1, 2, 3, 6, 12)
)
