"""DuckDB SQL reference query for the ``sql_names`` job."""

from panelkit.plans.mart_layer_sql import FEATURE_MART
from panelkit.plans.raw_layer_sql import PUBLIC_HOLIDAYS
from panelkit.plans.sql_terms import apply_input_cutoff
from panelkit.plans.staging_layer_sql import STAGING_TABLES

_TABLES = {
    "raw.public_holidays": PUBLIC_HOLIDAYS,
    **{f"staging.{name}": query for name, query in STAGING_TABLES.items()},
    "mart.visitor_prediction_features": FEATURE_MART,
}

_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_no, column_name, data_type, n_rows, nulls[column_no] AS n_nulls
    FROM (
        SELECT CAST(row_number() OVER () AS INTEGER) AS column_no, column_name,
            replace(lower(column_type), 'varchar', 'string') AS data_type
        FROM (DESCRIBE {query})
    ), (SELECT n_rows, list_value(*COLUMNS(* EXCLUDE (n_rows))) AS nulls
        FROM (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM ({query})))
    """ for name, query in _TABLES.items())

PUBLISHED_COLUMNS = f"""
SELECT 1 AS run_no, * FROM ({apply_input_cutoff(_COLUMNS)}) UNION ALL SELECT 2, * FROM ({_COLUMNS})
"""
