"""DuckDB SQL equivalents of the ``time_series`` jobs that don't fit a model."""

from panelkit.plans.sql_terms import LOG_ARRIVALS_PANEL

_NUMBERED_ROWS = f"""
SELECT *, row_number() OVER (PARTITION BY country ORDER BY month, row_id) AS position,
    count(*) OVER (PARTITION BY country) - 24 AS n_train
FROM ({LOG_ARRIVALS_PANEL}) WHERE log_arrivals IS NOT NULL
QUALIFY n_train >= 24
"""

TRAIN_TEST_SPLIT = f"""
SELECT row_id, country, month, CAST(position AS INTEGER) AS position,
    CASE WHEN position > n_train THEN 'test' ELSE 'train' END AS split, log_arrivals
FROM ({_NUMBERED_ROWS})
"""

SEASONAL_NAIVE_ERRORS = f"""
WITH numbered AS ({_NUMBERED_ROWS})
SELECT test.country, test.n_train, sqrt(avg((test.log_arrivals - train.log_arrivals) ** 2)) AS rmse_log,
    sqrt(avg((test.visitor_arrivals - train.visitor_arrivals) ** 2)) AS rmse_original
FROM numbered AS test JOIN numbered AS train
    ON train.country = test.country AND train.position = test.n_train - 11 + (test.position - test.n_train - 1) % 12
WHERE test.position > test.n_train
GROUP BY ALL
"""

SKIPPED_COUNTRIES = f"""
SELECT country,
    CASE WHEN count(*) < 36 THEN 'Not enough data (<36 rows)' ELSE 'Train/test split too small' END AS reason,
    count(*) AS n_rows, count(log_arrivals) AS n_usable
FROM ({LOG_ARRIVALS_PANEL}) GROUP BY country HAVING n_usable < 48
"""
