"""DuckDB expressions for the ``*_sql`` modules.

Those modules state in plain SQL what the jobs beside them return, over views named after the
input tables. No job runs them: they are a second, independent statement for the tests.
"""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"


def to_sql_list(texts: Iterable[str]) -> str:
    return ", ".join(f"'{text}'" for text in texts)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_code(text: str) -> str:
    return f"upper({trim(text)})"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def safe_log1p(value: str) -> str:
    return f"ln(1 + CASE WHEN isfinite({value}) AND {value} > -1 THEN {value} END)"


def number(text: str) -> str:
    written = (
        rf"regexp_extract({trim(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return finite_or_null(f"try_cast({written} AS DOUBLE)")


def parse_iso_date(text: str) -> str:
    day = rf"regexp_extract({trim(text)}, '^(\d{{4}}-\d\d-\d\d)($|[ T])', 1)"
    return f"CASE WHEN {day} >= '0001' THEN try_cast({day} AS DATE) END"


def truncate_to_month(day: str) -> str:
    return f"CAST(date_trunc('month', {day}) AS DATE)"


def parse_header_month(text: str) -> str:
    gap = f"(?:_|{_WHITESPACE_PATTERN})*"
    pattern = rf"'^{gap}(\d{{4}}){gap}([A-Za-z]{{3}}){gap}$'"
    spelled = f"regexp_extract({text}, {pattern}, 1) || ' ' || regexp_extract({text}, {pattern}, 2)"
    return f"CAST(try_strptime({spelled}, '%Y %b') AS DATE)"


def is_truthy(flag: str) -> str:
    return f"coalesce(lower({flag}) IN ('true', '1', 'yes'), false)"


def pearson(x: str, y: str) -> str:
    """The aggregates n_pairs and correlation."""
    both = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    varies = " AND ".join(f"min({side}) {both} < max({side}) {both}" for side in (x, y))
    return f"count(*) {both} AS n_pairs, CASE WHEN {varies} THEN corr({x}, {y}) END AS correlation"


def unpivot(table: str, columns: Iterable[str], keep: str = "") -> str:
    """A query with a row per row of ``table`` and column: ``feature``, ``x`` and ``keep``."""
    kept = f", {keep}" if keep else ""
    layers = (
        f"SELECT '{name}' AS feature, CAST({name} AS DOUBLE) AS x{kept} FROM {table}"
        for name in columns
    )
    return " UNION ALL ".join(layers)


def correlation_matrix(rows: str, columns: Iterable[str]) -> str:
    names = list(columns)
    cells = (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, {pearson(a, b)} FROM measured"
        for a in names
        for b in names
    )
    return f"WITH measured AS ({rows}) {' UNION ALL '.join(cells)}"


def apply_input_cutoff(query: str, comparison: str = "<") -> str:
    """The query over the quotes fetched before 2025 and the files landed before 15 March 2026, or over the others."""
    return f"""
    WITH fx_quotes AS (FROM main.fx_quotes WHERE fetched_at {comparison} TIMESTAMP '2025-01-01'),
        lake_files AS (FROM main.lake_files WHERE landed_at {comparison} TIMESTAMP '2026-03-15')
    FROM ({query})
    """


VALID_QUOTES = f"""
SELECT * FROM (
    SELECT ticker, fetched_at, {parse_iso_date("quote_date")} AS day, {number("adj_close")} AS price FROM fx_quotes
) WHERE day IS NOT NULL AND price <> 0
"""

CLEAN_PANEL = f"""
SELECT * REPLACE (
    {finite_or_null("visitor_arrivals")} AS visitor_arrivals, {finite_or_null("gdp")} AS gdp,
    {finite_or_null("exchange_rate")} AS exchange_rate, {finite_or_null("aircraft_passengers")} AS aircraft_passengers,
    {finite_or_null("traffic_volume")} AS traffic_volume, {finite_or_null("hotel_rate")} AS hotel_rate,
    {finite_or_null("hotel_occupancy")} AS hotel_occupancy
) FROM panel_snapshot
"""

LOG_ARRIVALS_PANEL = (
    f"SELECT *, {safe_log1p('visitor_arrivals')} AS log_arrivals FROM ({CLEAN_PANEL})"
)

MONTHLY_TOTALS = """
SELECT month, sum(visitor_arrivals) AS total_visitor_arrivals
FROM panel_snapshot WHERE isfinite(visitor_arrivals) GROUP BY month
"""
