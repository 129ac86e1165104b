"""DuckDB SQL reference queries for the ``staging_layer`` jobs."""

from panelkit.operators.staging import LABEL_HEADERS, REGIONS, TOTAL_LABEL
from panelkit.plans.raw_layer_sql import (
    CSV_TABLE_CELLS,
    ENVELOPE_RECORDS,
    FX_FILE_PRICES,
    PUBLIC_HOLIDAYS,
)
from panelkit.plans.sql_terms import (
    VALID_QUOTES,
    normalize_code,
    parse_header_month,
    is_truthy,
    to_sql_list,
    truncate_to_month,
    number,
    trim,
)


def unpivot_sheet_sql(sheet: str) -> str:
    return f"""
    SELECT _id, {trim("data_series")} AS label, column_name, column_no, month, cell, {number("cell")} AS value
    FROM {sheet} UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (_id, data_series))))
    JOIN (
        SELECT column_name, row_number() OVER () AS column_no, {parse_header_month("column_name")} AS month
        FROM (DESCRIBE {sheet})
    ) USING (column_name)
    WHERE month IS NOT NULL
    """


IS_COUNTRY = f"""
lower(label) NOT IN ('', 'nan') AND label NOT IN ({to_sql_list([TOTAL_LABEL, *REGIONS])})
AND NOT starts_with(label, 'Other Markets In')
"""

VISITOR_ARRIVALS = f"""
SELECT label AS country, month, value AS visitor_arrivals
FROM ({unpivot_sheet_sql("arrivals_wide")}) WHERE value IS NOT NULL AND {IS_COUNTRY}
"""

TOTAL_ARRIVALS = f"""
SELECT month, value AS total_visitor_arrivals
FROM ({unpivot_sheet_sql("arrivals_wide")}) WHERE value IS NOT NULL AND label = '{TOTAL_LABEL}'
"""

CURRENT_TOTALS = f"""
SELECT month, first(value ORDER BY _id DESC, column_no) AS total_visitor_arrivals
FROM ({unpivot_sheet_sql("arrivals_wide")}) WHERE value IS NOT NULL AND label = '{TOTAL_LABEL}' GROUP BY month
"""

MONTHLY_GDP = f"""
SELECT country, make_date(year, unnest(range(1, 13)), 1) AS month, gdp
FROM (
    SELECT {trim("string_field_0")} AS country, 1974 + CAST(split_part(field, '_', 3) AS INTEGER) AS year, gdp
    FROM gdp_wide UNPIVOT (gdp FOR field IN (COLUMNS('double_field_.*')))
) WHERE country IS NOT NULL AND year <= 2025 AND isfinite(gdp)
"""


def rates_by_country_sql(
    prices_query: str, join_key: str, metadata_table: str = "fx_metadata"
) -> str:
    """Build the monthly rates query from a query that returns ``join_key``, day and price."""
    return f"""
    SELECT country, code, month, exchange_rate
    FROM (
        SELECT feed, code, {truncate_to_month("day")} AS month,
            avg(CASE WHEN inverted THEN 1 / price ELSE price END) AS exchange_rate
        FROM (
            SELECT row_number() OVER () AS feed, {trim(join_key)} AS {join_key}, {normalize_code("code")} AS code,
                {is_truthy("needs_inversion")} AS inverted
            FROM {metadata_table}
        ) JOIN ({prices_query}) USING ({join_key})
        GROUP BY ALL
    ) JOIN (SELECT {trim("country")} AS country, {normalize_code("code")} AS code FROM currency_codes) USING (code)
    WHERE country IS NOT NULL
    """


MONTHLY_EXCHANGE_RATES = rates_by_country_sql(VALID_QUOTES, "ticker")

MONTHLY_AIRCRAFT = f"""
SELECT month, first(value ORDER BY column_no, _id) AS aircraft_passengers
FROM ({unpivot_sheet_sql("aircraft_wide")}) WHERE value IS NOT NULL AND label = 'Total Passengers' GROUP BY month
"""


def monthly_traffic_sql(annual_table: str) -> str:
    return f"""
    SELECT make_date(CAST(year AS INTEGER), unnest(range(1, 13)), 1) AS month, traffic_volume
    FROM (
        SELECT trunc({number("year")}) AS year, {number("ave_daily_traffic_volume_entering_city")} AS traffic_volume
        FROM {annual_table}
    ) WHERE year BETWEEN 1000 AND 9999 AND traffic_volume IS NOT NULL
    """


MONTHLY_TRAFFIC = monthly_traffic_sql("traffic_annual")


def monthly_hotel_sql(cells_query: str) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({cells_query}) WHERE value IS NOT NULL)
    SELECT month, rate.value AS hotel_rate, occupancy.value AS hotel_occupancy
    FROM cells AS rate JOIN cells AS occupancy USING (month)
    WHERE rate.label = 'Average Room Rate' AND occupancy.label = 'Average Hotel Occupancy Rate'
    """


MONTHLY_HOTEL = monthly_hotel_sql(unpivot_sheet_sql("hotel_wide"))

MONTHLY_HOLIDAYS = f"""
SELECT country_name AS country, {truncate_to_month("date")} AS month, count(*) AS public_holiday_count
FROM ({PUBLIC_HOLIDAYS}) WHERE lower(country_name) NOT IN ('', 'nan') AND date IS NOT NULL GROUP BY ALL
"""

STAGING_TABLES = {
    "visitor_arrivals_monthly": VISITOR_ARRIVALS,
    "total_visitor_arrivals_monthly": TOTAL_ARRIVALS,
    "gdp_monthly": MONTHLY_GDP,
    "exchange_rates_monthly": MONTHLY_EXCHANGE_RATES,
    "aircraft_monthly": MONTHLY_AIRCRAFT,
    "traffic_monthly": MONTHLY_TRAFFIC,
    "hotel_monthly": MONTHLY_HOTEL,
    "public_holidays_monthly": MONTHLY_HOLIDAYS,
}

STAGING_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT month) AS n_months,
        min(month) AS first_month, max(month) AS last_month
    FROM ({query})
    """ for name, query in STAGING_TABLES.items())


def unpivot_records_sql(dataset: str) -> str:
    return f"""
    WITH members AS (
        SELECT path, record_no, record_id, name, {trim("name")} AS header, member
        FROM (
            SELECT path, record_no, unnest(map_keys(members)) AS name, unnest(map_values(members)) AS member,
                coalesce(try_cast(record ->> '_id' AS BIGINT), record_no) AS record_id
            FROM (
                SELECT *, json_transform(record, '"MAP(VARCHAR, JSON)"') AS members
                FROM ({ENVELOPE_RECORDS}) WHERE dataset_name = '{dataset}'
            )
        )
    ), labels AS (
        SELECT path, record_no, CASE WHEN json_type(member) = 'VARCHAR' THEN {trim("member ->> '$'")} END AS label
        FROM members WHERE header IN ({to_sql_list(LABEL_HEADERS)})
        QUALIFY row_number() OVER (
            PARTITION BY path, record_no ORDER BY list_position([{to_sql_list(LABEL_HEADERS)}], header), name
        ) = 1
    )
    SELECT * FROM (
        SELECT record_id, name, label, {parse_header_month("header")} AS month, {number("member ->> '$'")} AS value
        FROM members JOIN labels USING (path, record_no)
    ) WHERE month IS NOT NULL AND value IS NOT NULL
    """


ARRIVALS_FROM_PAGES = f"""
SELECT label AS country, month, value AS visitor_arrivals
FROM ({unpivot_records_sql("monthly_visitor_arrivals_markets")}) WHERE {IS_COUNTRY}
"""

VALID_FILE_PRICES = f"""
SELECT dataset_name, quote_date AS day, adj_close AS price FROM ({FX_FILE_PRICES})
WHERE quote_date IS NOT NULL AND adj_close <> 0
"""

_TRAFFIC_RECORDS = f"""(
    SELECT record ->> 'year' AS year,
        record ->> 'ave_daily_traffic_volume_entering_city' AS ave_daily_traffic_volume_entering_city
    FROM ({ENVELOPE_RECORDS}) WHERE dataset_name = 'average_traffic_volume_entering'
)"""

# The mart's inputs, derived from the landed files instead of the wide tables.
STAGING_TABLES_FROM_LAKE = {
    "visitor_arrivals_monthly": ARRIVALS_FROM_PAGES,
    "gdp_monthly": f"""
        WITH cells AS (SELECT * FROM ({CSV_TABLE_CELLS}) WHERE starts_with(path, 'raw/gdp_1975_2025/'))
        SELECT country, make_date(year, unnest(range(1, 13)), 1) AS month, gdp
        FROM (SELECT path, row_no, {trim("value")} AS country FROM cells WHERE column_no = 1)
        JOIN (SELECT path, row_no, try_cast(column_name AS INTEGER) AS year, {number("value")} AS gdp FROM cells)
            USING (path, row_no)
        WHERE year BETWEEN 1975 AND 2025 AND country IS NOT NULL AND gdp IS NOT NULL
    """,
    "exchange_rates_monthly": rates_by_country_sql(VALID_FILE_PRICES, "dataset_name"),
    "aircraft_monthly": f"""
        SELECT month, first(value ORDER BY length(name), name, record_id, value) AS aircraft_passengers
        FROM ({unpivot_records_sql("monthly_aircraft_passengers")}) WHERE label = 'Total Passengers' GROUP BY month
    """,
    "traffic_monthly": monthly_traffic_sql(_TRAFFIC_RECORDS),
    "hotel_monthly": monthly_hotel_sql(
        unpivot_records_sql("monthly_average_hotel_rates")
    ),
    "public_holidays_monthly": MONTHLY_HOLIDAYS,
}

RATES_FROM_FILES = f"""
SELECT code, {truncate_to_month("day")} AS month, avg(CASE WHEN inverted THEN 1 / price ELSE price END) AS exchange_rate,
    count(*) AS n_quotes
FROM (
    SELECT row_number() OVER () AS feed, {trim("dataset_name")} AS dataset_name, {normalize_code("code")} AS code,
        {is_truthy("needs_inversion")} AS inverted
    FROM fx_metadata WHERE code IS NOT NULL
) JOIN ({VALID_FILE_PRICES}) USING (dataset_name)
GROUP BY feed, code, month
"""
