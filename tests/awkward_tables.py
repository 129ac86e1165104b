"""Small input tables covering the data quality issues that the jobs must handle.

All names, codes, figures and malformed files here are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.operators.panel import MEASURES
from panelkit.operators.staging import TOTAL_LABEL

NAN, INF = math.nan, math.inf
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
EARLY = datetime(2024, 6, 1)
LATE = datetime(2025, 6, 1)

PANEL_SCHEMA = to_arrow_schema(
    StructType(
        [
            StructField("row_id", LongType()),
            StructField("country", StringType()),
            StructField("month", DateType()),
            *(
                StructField(
                    name, LongType() if name == "public_holiday_count" else DoubleType()
                )
                for name in MEASURES
            ),
        ]
    )
)
LAKE_SCHEMA = pa.schema(
    [("path", pa.string()), ("landed_at", pa.timestamp("us")), ("body", pa.string())]
)


def table(columns: str | list[str], rows: list[tuple]) -> pa.Table:
    names = columns.split() if isinstance(columns, str) else columns
    arrays = [pa.array(values) for values in zip(*rows)]
    return pa.table(
        [
            array.cast(pa.string()) if pa.types.is_null(array.type) else array
            for array in arrays
        ],
        names,
    )


def save(directory: Path | str, **tables: pa.Table) -> str:
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, Path(directory) / f"{name}.parquet")
    return str(directory)


def month(index: int) -> date:
    """Return the first day of the month ``index`` months after January 2000."""
    return date(2000 + index // 12, index % 12 + 1, 1)


def make_lake(files: dict[str, str | None]) -> pa.Table:
    """Build a table of lake files in which every third file arrives late."""
    landed_at = (datetime(2026, 4 if i % 3 == 2 else 3, 2) for i in range(len(files)))
    return pa.table(
        [list(files), list(landed_at), list(files.values())], schema=LAKE_SCHEMA
    )


def quotes(rows: list[tuple[str, str, str | None, datetime]]) -> pa.Table:
    """Build a quotes table from (ticker, quote_date, adj_close, fetched_at) tuples."""
    schema = pa.schema(
        {
            **dict.fromkeys(["ticker", "quote_date", "adj_close"], pa.string()),
            "fetched_at": pa.timestamp("us"),
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def generate_seasonal_arrivals(length: int, seed: int) -> list[float]:
    rng = np.random.default_rng(seed)
    seasonality = np.resize(rng.normal(0, 0.2, 12), length)
    log_arrivals = (
        8
        + seasonality
        + np.cumsum(rng.normal(0.002, 0.02, length))
        + rng.normal(0, 0.05, length)
    )
    return np.round(np.expm1(log_arrivals)).tolist()


def panel(series: dict[str, list[tuple[int, float | None]]], seed: int = 0) -> pa.Table:
    """Build a shuffled panel from each country's (month index, arrivals) pairs. Other measures are random."""
    rng = np.random.default_rng(seed)
    rows = []
    for country, points in series.items():
        for index, arrivals in points:
            gdp, fx_rate, passengers, traffic, room_rate, occupancy = np.round(
                rng.lognormal([9, 0, 14, 12, 5, 4], 0.3), 2
            ).tolist()
            if country == "Twin figures":
                traffic, room_rate = passengers * 3, 120.0
            rows.append(
                [
                    country,
                    month(index),
                    arrivals,
                    gdp,
                    fx_rate,
                    int(rng.poisson(0.8)),
                    passengers,
                    traffic,
                    room_rate,
                    occupancy,
                ]
            )
    for row in rows[::17]:
        row[int(rng.choice([3, 4, 6, 7, 8, 9]))] = [None, NAN, INF, -INF][
            int(rng.integers(4))
        ]
    row_ids = rng.permutation(len(rows)) * 1_000_003 - 5_000_000
    records = [
        dict(zip(PANEL_SCHEMA.names, [int(row_ids[i]), *rows[i]]))
        for i in rng.permutation(len(rows))
    ]
    return pa.Table.from_pylist(records, PANEL_SCHEMA)


def _make_panel() -> pa.Table:
    def make_series(start_month: int, values: list) -> list[tuple]:
        return list(enumerate(values, start_month))

    dirty_series = make_series(180, generate_seasonal_arrivals(130, 2))
    for index, value in {
        5: None,
        20: NAN,
        21: INF,
        40: -1.0,
        41: -7.0,
        60: 0.0,
        61: -0.5,
    }.items():
        dirty_series[index] = (dirty_series[index][0], value)
    return panel(
        {
            "Crowded": [
                (150 + i // 3, value)
                for i, value in enumerate(generate_seasonal_arrivals(480, 1))
            ],
            "Holes": [
                point
                for index, point in enumerate(dirty_series)
                if index not in (30, 31, 32, 90)
            ],
            'Line\r\nbreak, "quoted" \\': make_series(
                200, generate_seasonal_arrivals(110, 3)
            ),
            "Twin figures": make_series(240, generate_seasonal_arrivals(70, 4)),
            "Constant": make_series(200, [250.0] * 110),
            "Periodic": make_series(220, generate_seasonal_arrivals(12, 5) * 8),
            "NA": make_series(255, generate_seasonal_arrivals(48, 6)),
            " nan ": make_series(90, generate_seasonal_arrivals(47, 7)),
            "": make_series(250, [*generate_seasonal_arrivals(35, 8), *[None] * 15]),
            "No arrivals": make_series(280, [None] * 12),
            "Newcomer": make_series(302, [5.0, 7.0, 6.0]),
            "Single": [(10, 3.0)],
        }
    )


def _make_quotes() -> pa.Table:
    rows = [
        ("AAASGD=X", "2024-01-01", "1.0", EARLY),
        ("AAASGD=X", "2024-01-01", "1.0", EARLY),
        ("AAASGD=X", "2024-01-02T09:00:00-05:00", " 3.0\t", EARLY),
        ("AAASGD=X", "2024-01-02 23:59", "2.5", LATE),
        ("AAASGD=X", "2024-01-02", "2.75", LATE),
        ("AAASGD=X", f"{NO_BREAK_SPACE}2024-01-31\n", "+.5e1", EARLY),
        ("AAASGD=X", "2024-01-31", "0", LATE),
        ("AAASGD=X", "2024-02-01", "-0.0", EARLY),
        ("AAASGD=X", "2024-02-30", "9", EARLY),
        ("AAASGD=X", "2024-1-5", "9", EARLY),
        ("AAASGD=X", "2024-01-05x", "9", EARLY),
        ("AAASGD=X", "1974-12-31", "2.", EARLY),
        ("AAASGD=X", "2026-12-31", "4", LATE),
        ("AAASGD=X", "2023-05-05", '1,234 "p"\nsecond line', EARLY),
        ("AAASGD=X", "2023-05-06", "1e999", EARLY),
        ("AAASGD=X", "2023-05-07", "1d", EARLY),
        ("AAASGD=X", None, "7", LATE),
        ("SGDAAA=X", "2024-01-03", "0.5", EARLY),
        ("SGDBBB=X", "2024-01-01", "2", EARLY),
        ("SGDBBB=X", "2024-01-02", "4", datetime(2025, 1, 1)),
        ("SGDBBB=X", "2025-03-02", "-8", LATE),
        ("BBBSGD=X", "2023-12-31", "0.3", EARLY),
        ("A/B:%SGD=X", "2024-01-15", None, EARLY),
        (" AAASGD=X", "2024-01-01", "100", EARLY),
        ("", "Date", "NaN", LATE),
    ]
    return table(
        "ticker quote_date adj_close volume fetched_at",
        [(*row[:3], 0, row[3]) for row in rows],
    )


def _make_sheet(rows: list[tuple]) -> pa.Table:
    headers = [
        "_2024feb",
        "_2024jan",
        "2023 DEC",
        "_2024_jan",
        "_2019sept",
        "footnotes",
    ]
    return table(["_id", "data_series", *headers], [(*row, "8", "12") for row in rows])


def _make_envelope(records: object) -> str:
    return json.dumps({"result": {"records": records}})


def _make_edge_case_lake() -> pa.Table:
    holiday = {
        "date": "2024-01-01",
        "localName": "Néw",
        "name": " New ",
        "global": True,
        "launchYear": 1990,
        "types": ["A"],
    }
    edge_case_records = [
        holiday,
        holiday,
        None,
        3,
        json.dumps(holiday),
        [holiday],
        {},
        {
            "date": "2023-12-31T10:00",
            "localName": 5,
            "global": "true",
            "launchYear": " 1991 ",
            "counties": ["X-1", "X-2"],
        },
        {
            "date": "2024-02-30",
            "name": None,
            "launchYear": 1992.5,
            "counties": None,
            "types": "Public",
        },
        {"Date": "2024-03-01", "date": 20240301, "launchYear": 1993.0, "global": False},
    ]
    arrivals_prefix = "raw/monthly_visitor_arrivals_markets/"
    return make_lake(
        {
            "raw/public_holidays/AA/2024.json": json.dumps(edge_case_records, indent=1),
            "raw/public_holidays/AB/2024.json": json.dumps([holiday]),
            "raw/public_holidays/NA/24.json": json.dumps([holiday]),
            "raw/public_holidays/aa/2023.json": json.dumps([holiday]),
            "raw/public_holidays/ZZ/2024.json": json.dumps([holiday]),
            "raw/public_holidays/NN/2024.json": json.dumps([holiday]),
            "raw/public_holidays/AA/2023.json": " [] ",
            "raw/public_holidays/AA/2022.json": json.dumps([holiday])[:-9],
            "raw/public_holidays/AA/2021.json": json.dumps([holiday]) + " trailing",
            "raw/public_holidays/AA/2020.json": json.dumps(holiday),
            "raw/public_holidays/AA/2019.json": "null",
            "raw/public_holidays/AA/2018.json": "",
            "raw/public_holidays/AA/2017.json": None,
            "raw/public_holidays/AA/2016.json": "[{'date': '2016-01-01'}]",
            "raw/public_holidays/AA/20245.json": json.dumps([holiday]),
            "raw/public_holidays/AA/old/2024.json": json.dumps([holiday]),
            "raw/public_holidays/AA.json": "[]",
            "raw/public_holidays/AA/2015.JSON": "[]",
            "raw/public_holidays/country_name_to_code.csv": "name,code\nAlpha,NA\n",
            arrivals_prefix
            + "1.json": _make_envelope(
                [
                    {
                        "_id": 1,
                        "DataSeries": " Alpha ",
                        "2024Jan": "10",
                        "2024 Feb": "na",
                        " 2024  Mar ": 30,
                        "2019 Sept": "1",
                    },
                    None,
                    {"_id": 2, "DataSeries": "Europe", "2024Jan": "99"},
                    {
                        "_id": 3,
                        "Data Series ": "Beta",
                        "data_series": "Ignored",
                        "2024Jan": 2.5,
                        "2024Feb": None,
                    },
                    {
                        "_id": 4,
                        "Data Series": None,
                        "DataSeries": "Ignored",
                        "2024Jan": "1",
                    },
                    {"_id": 5, "DataSeries": 77, "2024Jan": "1"},
                    {"_id": 6, "DataSeries": TOTAL_LABEL, "2024Jan": "120"},
                    {},
                ]
            ),
            arrivals_prefix
            + "2.json": _make_envelope([{"Series": "Alpha", "2024Jan": "5"}]),
            arrivals_prefix + "3.json": _make_envelope([]),
            arrivals_prefix + "4.json": _make_envelope({"DataSeries": "Alpha"}),
            arrivals_prefix
            + "5.json": _make_envelope([{"DataSeries": "Alpha", "2024Jan": "5"}])[:-2],
            arrivals_prefix
            + "old/6.json": _make_envelope([{"DataSeries": "Alpha", "2024Jan": "5"}]),
            "raw/monthly_aircraft_passengers/a.json": _make_envelope(
                [{"DataSeries": "Total Passengers", "2024Jan": "900"}]
            ),
            "raw/monthly_average_hotel_rates/a.json": _make_envelope(
                [
                    {
                        "DataSeries": "Average Room Rate",
                        "2024Jan": "200",
                        "2024Mar": "210",
                    },
                    {
                        "DataSeries": "Average Hotel Occupancy Rate",
                        "2024Jan": "80",
                        "2024Mar": "na",
                    },
                ]
            ),
            "raw/average_traffic_volume_entering/a.json": _make_envelope(
                [
                    {
                        "_id": 1,
                        "year": "2024",
                        "ave_daily_traffic_volume_entering_city": "300",
                    },
                    {"_id": 2, "year": "x"},
                ]
            ),
            "raw/exchange_rates/aaa_sgd.csv": (
                "Close,Adj Close,date,Date\r\n1,1.5,x,2024-01-01\r\n\r\n1,0,x,2024-01-02\r\n1\r\n"
            ),
            "raw/exchange_rates/bbb_sgd.csv": (
                '\n"adj close", date \n"2",2024-01-01\n4," 2024-01-02 "\n4,2024-01-02\nx,y'
            ),
            "raw/exchange_rates/ccc_sgd.csv": "Date,Close\n2024-01-01,1\n",
            "raw/exchange_rates/ddd_sgd.csv": "Date,Adj_Close\n",
            "raw/exchange_rates/eee_sgd.csv": None,
            "raw/exchange_rates/aaa_sgd.csv.tmp": "Date,Adj_Close\n2024-01-01,1\n",
            "raw/exchange_rates/currency_code.csv": "Date,Adj Close\n2024-01-01,1\n",
            "raw/gdp_1975_2025/gdp.csv": 'Country,2023, 2024 ,2026,note\n" Alpha",10,11.5,1,x\nBeta,,n/a\n,5,5\n',
            "raw/distance/far.csv": 'a,"b,""c""",,a\n"x\r\ny","",  ,1,surplus\n""\n \n-1,"""",TRUE,+2\n',
            "raw/distance/kinds.csv": (
                "i,d,b,t,s,e\n1,1,true,2024-02-29,2023-02-29,\n-22,1234567890123456789,FALSE, 2024-01-01,1,"
            ),
            "raw/distance/empty.csv": "",
        }
    )


def write(directory: Path) -> str:
    gdp = [
        (" Alpha\t", 1.0, None, 3.0, 4.0, 9.0),
        ("Alpha", NAN, INF, 5.0, 6.0, 9.0),
        (None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    gdp += [
        ("ALPHA isles", None, 2.0, 8.0, 0.0, None),
        ("Unknown", 1.0, None, None, None, None),
        ("", None, None, 1.0, None, None),
    ]
    return save(
        directory,
        panel_snapshot=_make_panel(),
        fx_quotes=_make_quotes(),
        lake_files=_make_edge_case_lake(),
        fx_metadata=table(
            "dataset_name code currency ticker bucket_path needs_inversion",
            [
                ("aaa_sgd", " aaa ", "A", " AAASGD=X ", None, None),
                ("aaa_sgd", "AAA", "A", "AAASGD=X", None, " true"),
                (" bbb_sgd", "BBB", "B", "SGDBBB=X", None, "YES"),
                ("ccc_sgd", "CCC", "C", "CCCSGD=X", None, "1"),
                ("aaa_sgd", None, "A", "AAASGD=X", None, "False"),
                (None, "AAA", "A", "SGDAAA=X", None, "True"),
            ],
        ),
        currency_codes=table(
            "line_no country currency code",
            [
                (9, "Alpha", "Later name", "AAA"),
                (2, f"Beta{WIDE_SPACE}", None, " aaa"),
                (1, "Gamma", "No UNIVERSAL currency ", "AAA"),
                (3, None, " Bit ", "BBB"),
                (4, "ALPHA isles", "Bit", "bbb"),
                (5, "ALPHA isles", "Bit", "bbb"),
                (6, "Home", "Dollar", "SGD"),
                (7, "Fund", "Unit", "xsu"),
                (8, "Nowhere", "None", None),
                (10, "Delta", "", "DDD"),
                (11, "Odd", 'Slash, "quote"', "a/b:%"),
            ],
        ),
        country_codes=table(
            "line_no country_name country_code",
            [
                (5, " Alpha", "aa "),
                (1, "Earlier name", "AA"),
                (2, "Alpha", "AB"),
                (3, "Beta", "NA"),
                (4, "NaN", "NN"),
                (6, "Named first", "ZZ"),
                (7, None, "ZZ"),
                (8, "No code", None),
                (9, "Blank code", " "),
            ],
        ),
        country_aliases=table(
            "country country_mapping",
            [
                (" Alpha ", "Alphaland"),
                ("Alpha", "Alphaland "),
                ("ALPHA isles", "Alphaland"),
                ("Beta", "Betaland"),
                ("Beta", "Greater Beta"),
                ("Gamma", " "),
                ("Unknown", None),
                (None, "Nobody"),
            ],
        ),
        arrivals_wide=_make_sheet(
            [
                (1, f"{NO_BREAK_SPACE}Alpha", "10", " 20 ", "na", "1"),
                (2, "Alpha", "1e1", "1,234", "-", None),
                (3, "ALPHA isles", "", "5", "7", " na "),
                (4, "Beta", "inf", "NaN", "3", "12 (p)"),
                (5, "Gamma", "1", "NA", None, None),
                (6, "europe", "1", None, None, None),
                (7, "Europe", "1", "x", "1", "1"),
                (8, "Other Markets In Europe", "1", "1", "1", "1"),
                (9, f" {TOTAL_LABEL}", "100", "200", None, "201"),
                (10, "nAn", "1", "1", "1", "1"),
                (11, " ", "1", "1", "1", "1"),
                (12, None, "1", "?", "1", "1"),
            ]
        ),
        aircraft_wide=_make_sheet(
            [
                (7, "Total Passengers", "na", "700", "650", "1"),
                (3, " Total Passengers ", "na", "na", "900", "2"),
                (1, "total passengers", "5", "5", "5", "5"),
            ]
        ),
        hotel_wide=_make_sheet(
            [
                (1, "Average Room Rate", "210", "200", "190", "201"),
                (2, "Average Hotel Occupancy Rate", "na", "80", "70", None),
                (3, "Average Hotel Occupancy Rate ", None, "81", None, None),
            ]
        ),
        traffic_annual=table(
            "_id year ave_daily_traffic_volume_entering_city",
            [
                (1, " 2024 ", "300"),
                (2, "2024.9", "301"),
                (3, "FY2019", "5"),
                (4, "2021", "na"),
                (5, "999.9", "1"),
                (6, "1e30", "1"),
            ],
        ),
        gdp_wide=table(
            ["string_field_0", *(f"double_field_{i}" for i in (1, 2, 49, 50, 52))], gdp
        ),
    )
