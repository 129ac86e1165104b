"""DuckDB reference queries for the correlation jobs in ``driver_analysis``."""

from panelkit.operators.panel import DRIVERS
from panelkit.plans.sql_terms import (
    LOG_ARRIVALS_PANEL,
    correlation_matrix,
    pearson,
    unpivot,
)

DRIVER_CORRELATIONS = correlation_matrix(LOG_ARRIVALS_PANEL, [*DRIVERS, "log_arrivals"])

COUNTRY_CORRELATIONS = f"""
WITH panel AS ({LOG_ARRIVALS_PANEL})
SELECT country, feature, {pearson("x", "log_arrivals")}
FROM ({unpivot("panel", DRIVERS, "country, log_arrivals")}) GROUP BY country, feature HAVING n_pairs >= 10
"""

MEAN_CORRELATIONS = f"""
SELECT level, name, count(correlation) AS n_correlations, avg(correlation) AS mean_correlation
FROM ({COUNTRY_CORRELATIONS}) UNPIVOT (name FOR level IN (feature, country)) GROUP BY level, name
"""

INTERACTION_CORRELATIONS = f"""
WITH panel AS (
    SELECT log_arrivals, traffic_volume * aircraft_passengers AS traffic_x_aircraft,
        hotel_rate * traffic_volume AS hotel_x_traffic, hotel_occupancy * aircraft_passengers AS hotelocc_x_aircraft
    FROM ({LOG_ARRIVALS_PANEL})
)
SELECT feature, {pearson("x", "log_arrivals")}
FROM ({unpivot("panel", ["traffic_x_aircraft", "hotel_x_traffic", "hotelocc_x_aircraft"], "log_arrivals")})
GROUP BY feature
"""

AIRCRAFT_LAG_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT {k} AS lag, {pearson("x", "log_arrivals")}
    FROM (
        SELECT log_arrivals, lag(aircraft_passengers, {k}) OVER (PARTITION BY country ORDER BY month, row_id) AS x
        FROM ({LOG_ARRIVALS_PANEL})
    )
    """ for k in range(4))

COUNTRY_AIRCRAFT_CORRELATIONS = f"""
SELECT country, n_pairs, correlation AS aircraft_corr FROM ({COUNTRY_CORRELATIONS})
WHERE feature = 'aircraft_passengers' AND n_pairs >= 20
"""
