"""DuckDB SQL reference queries for the ``raw_layer`` load jobs."""

from panelkit.plans.sql_terms import (
    normalize_code,
    parse_iso_date,
    to_sql_list,
    number,
    trim,
)
from panelkit.sources.csv_files import DATE_HEADERS, FX_LOOKUP_FILES, PRICE_HEADERS
from panelkit.sources.envelopes import DATASETS

ENVELOPE_RECORDS = rf"""
SELECT * FROM (
    SELECT path, split_part(path, '/', 2) AS dataset_name,
        generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM (
        SELECT path, CASE WHEN json_valid(body) THEN json_extract(body, '$.result.records[*]') END AS records
        FROM lake_files WHERE regexp_full_match(path, 'raw/({"|".join(DATASETS)})/[^/]*\.json')
    )
) WHERE json_type(record) = 'OBJECT'
"""

ENVELOPE_FIELDS = f"""
SELECT path, CAST(record_no AS INTEGER) AS record_no, unnest(map_keys(members)) AS field, dataset_name,
    unnest(map_values(members)) AS value
FROM (SELECT *, json_transform(record, '"MAP(VARCHAR, VARCHAR)"') AS members FROM ({ENVELOPE_RECORDS}))
"""

# One row per field of every CSV file; row 0 is the header.
CSV_FIELDS = r"""
SELECT path, row_no, column_no,
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field
FROM (
    SELECT path, row_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM (
        SELECT path, row_no, regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1) AS fields
        FROM (
            SELECT path, generate_subscripts(records, 1) - 1 AS row_no,
                regexp_replace(unnest(records), '\r?\n$', '') AS record
            FROM (
                SELECT path, list_filter(
                    regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+\n?'), lambda line: line <> chr(13) || chr(10)
                ) AS records
                FROM lake_files WHERE ends_with(path, '.csv')
            )
        )
    )
)
"""

ALL_CSV_CELLS = rf"""
WITH fields AS ({CSV_FIELDS})
SELECT path, CAST(row_no AS INTEGER) AS row_no, CAST(column_no AS INTEGER) AS column_no,
    regexp_extract(path, '([^/]*)\.csv$', 1) AS table_name, column_name, nullif(field, '') AS value
FROM (SELECT DISTINCT path, row_no FROM fields)
JOIN (SELECT path, column_no, {trim("field")} AS column_name FROM fields WHERE row_no = 0) USING (path)
LEFT JOIN fields USING (path, row_no, column_no)
"""

CSV_TABLE_CELLS = f"""
SELECT * FROM ({ALL_CSV_CELLS})
WHERE row_no > 0 AND (
    starts_with(path, 'raw/gdp_1975_2025/') OR starts_with(path, 'raw/distance/')
    OR path IN ('raw/public_holidays/country_name_to_code.csv',
        {to_sql_list("raw/exchange_rates/" + name for name in FX_LOOKUP_FILES)})
)
"""

FX_FILE_PRICES = f"""
SELECT path, row_no, dataset_name, {parse_iso_date("day[1]")} AS quote_date, {number("price[1]")} AS adj_close
FROM (
    SELECT path, row_no, table_name AS dataset_name,
        list(value ORDER BY list_position([{to_sql_list(DATE_HEADERS)}], column_name), column_no)
            FILTER (WHERE column_name IN ({to_sql_list(DATE_HEADERS)})) AS day,
        list(value ORDER BY list_position([{to_sql_list(PRICE_HEADERS)}], column_name), column_no)
            FILTER (WHERE column_name IN ({to_sql_list(PRICE_HEADERS)})) AS price
    FROM ({ALL_CSV_CELLS})
    WHERE row_no > 0 AND starts_with(path, 'raw/exchange_rates/')
        AND table_name || '.csv' NOT IN ({to_sql_list(FX_LOOKUP_FILES)})
    GROUP BY ALL
) WHERE len(day) > 0 AND len(price) > 0
"""

CSV_COLUMN_TYPES = rf"""
SELECT path, column_no, column_name,
    CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d{{1,18}}')) THEN 'bigint'
        WHEN count({number("text")}) = count(text) THEN 'double'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN count({parse_iso_date("text")}) = count(text) AND max(length(text)) = 10 THEN 'date'
        ELSE 'string'
    END AS data_type,
    count(text) AS n_values
FROM (SELECT *, CASE WHEN row_no > 0 THEN nullif({trim("value")}, '') END AS text FROM ({ALL_CSV_CELLS}))
GROUP BY path, column_no, column_name
"""

CALENDAR_FILES = r"""
SELECT path, landed_at, split_part(path, '/', 3) AS folder_code,
    try_cast(regexp_extract(path, '(\d+)\.json$', 1) AS BIGINT) AS year,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN
        list_filter(json_extract(body, '$[*]'), lambda element: json_type(element) = 'OBJECT')
    END END AS holidays
FROM lake_files WHERE regexp_full_match(path, 'raw/public_holidays/[^/]*/\d{1,4}\.json')
"""

COUNTRY_NAMES_BY_CODE = f"""
SELECT {normalize_code("country_code")} AS folder_code, last({trim("country_name")} ORDER BY line_no) AS country_name
FROM country_codes GROUP BY ALL
"""

PUBLIC_HOLIDAYS = f"""
SELECT {normalize_code("folder_code")} AS country_code, country_name, year, {parse_iso_date("holiday ->> 'date'")} AS date,
    CASE WHEN json_type(holiday, 'localName') = 'VARCHAR' THEN holiday ->> 'localName' END AS local_name,
    CASE WHEN json_type(holiday, 'name') = 'VARCHAR' THEN holiday ->> 'name' END AS name,
    CASE WHEN json_type(holiday, 'global') = 'BOOLEAN' THEN (holiday ->> 'global') = 'true' END AS global_holiday,
    nullif(CAST(holiday -> 'counties' AS VARCHAR), 'null') AS counties,
    CASE WHEN launched = floor(launched) THEN try_cast(launched AS BIGINT) END AS launch_year,
    nullif(CAST(holiday -> 'types' AS VARCHAR), 'null') AS types
FROM (
    SELECT *, {number("holiday ->> 'launchYear'")} AS launched
    FROM (SELECT folder_code, year, unnest(holidays) AS holiday FROM ({CALENDAR_FILES}))
) LEFT JOIN ({COUNTRY_NAMES_BY_CODE}) USING (folder_code)
"""

LOAD_COUNTS = f"""
SELECT 'load_api_envelopes' AS job, count(DISTINCT path) AS n_files, count(*) AS n_rows FROM ({ENVELOPE_FIELDS})
UNION ALL SELECT 'load_csv_tables', count(DISTINCT path), count(*) FROM ({CSV_TABLE_CELLS})
UNION ALL SELECT 'load_fx_csv_files', count(DISTINCT path), count(*) FROM ({FX_FILE_PRICES})
UNION ALL SELECT 'load_public_holidays', count(DISTINCT path), count(*)
    FROM (SELECT path, unnest(holidays) FROM ({CALENDAR_FILES}))
"""

TYPED_CSV_CELLS = f"""
SELECT path, row_no, column_no, table_name, column_name, data_type,
    CAST(CASE WHEN data_type = 'bigint' THEN text END AS BIGINT) AS bigint_value,
    CAST(CASE WHEN data_type = 'double' THEN text END AS DOUBLE) AS double_value,
    CAST(CASE WHEN data_type = 'boolean' THEN text END AS BOOLEAN) AS boolean_value,
    CAST(CASE WHEN data_type = 'date' THEN text END AS DATE) AS date_value,
    CASE WHEN data_type = 'string' THEN value END AS string_value
FROM (SELECT *, nullif({trim("value")}, '') AS text FROM ({ALL_CSV_CELLS}) WHERE row_no > 0)
JOIN ({CSV_COLUMN_TYPES}) USING (path, column_no, column_name)
WHERE regexp_matches(path, '^raw/(gdp_1975_2025|distance|exchange_rates)/')
    OR path = 'raw/public_holidays/country_name_to_code.csv'
"""
