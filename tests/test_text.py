"""Tests for parsing numbers, dates, headers, JSON and CSV. The edge-case inputs are synthetic."""

import csv
import io
import json
import random
import sys
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.functions import calendar, documents, numeric, text
from tests.compare import to_tuples


@pytest.fixture
def check(spark):
    def assert_outputs_match(column_fn, expected):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        assert dict(to_tuples(df.select("text", column_fn(F.col("text"))))) == expected

    return assert_outputs_match


def test_trims_unicode_whitespace(check):
    separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(text.WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
    check(
        text.trimmed,
        {
            f"{text.WHITESPACE}à b {text.WHITESPACE}": "à b",
            text.WHITESPACE: "",
            "": "",
            None: None,
        },
    )


def test_parses_numbers(check):
    valid = {
        "12": 12,
        " -.5\t": -0.5,
        "1e3": 1000,
        "+7.": 7,
        "1.2E-2\n": 0.012,
        "1e-999": 0,
    }
    invalid = ["na", "-", ".", "", "1,234", "12 (p)", "inf", "NaN", "1e999", "-1e999"]
    invalid += ["1d", "0x1A", "1 2", "e3", "٣", None]
    check(
        text.to_number,
        valid | {"9" * 305: 1e305, "9" * 400: None} | dict.fromkeys(invalid),
    )


def test_parses_integers(check):
    valid = {
        "1990": 1990,
        " 1.99e3 ": 1990,
        "-4.0": -4,
        "9007199254740993": 9007199254740993,
    }
    check(
        text.to_whole_number,
        valid | dict.fromkeys(["1990.5", "1e30", "1e999", "n/a", None]),
    )


def test_parses_iso_dates(check):
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29\n", "2024-02-29 x", "2024-02-29T23:00:00-11:00"],
        date(2024, 2, 29),
    )
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "29/02/2024",
        "2024-02-291",
        "2024-02",
        "0000-01-01",
        "x2024-02-29",
        "",
        None,
    ]
    check(
        text.to_iso_date,
        valid | {"1582-10-10": date(1582, 10, 10)} | dict.fromkeys(invalid),
    )


def test_parses_boolean_flags(check):
    check(
        text.is_set,
        {
            "True": True,
            "1": True,
            "YES": True,
            " true": False,
            "0": False,
            "y": False,
            None: False,
        },
    )


def test_parses_month_headers_in_python_and_spark(check):
    headers = dict.fromkeys(
        ["2025May", "_2025_may", " 2025  MAY_", "2025\tmay\n"], date(2025, 5, 1)
    )
    headers |= dict.fromkeys(
        ["2019 Sept", "2025 Mai", "25May", "May 2025", "0000jan", "_id", ""]
    )
    assert {
        header: calendar.parse_month_header(header) for header in headers
    } == headers
    check(calendar.header_to_month, headers)


def test_percentages_round_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 800), (3, 800), (1, 3), (0, 0)], "part long, whole long"
    )
    assert to_tuples(df.select(numeric.percent_of(df.part, df.whole))) == [
        (0.12,),
        (0.38,),
        (33.33,),
        (None,),
    ]


def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark):
    valid = ['{"a":1,"a":2}', " [1, {}]\n", '"text"', "null", '["\\u00e9"]']
    invalid = [
        "",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "[01]",
        "[NaN]",
        "{'a':1}",
        "{a:1}",
    ]
    invalid += ['["\t"]', '"open', "[1] // note", None]
    df = spark.createDataFrame(pa.table({"body": valid + invalid}))
    parsed = dict(
        to_tuples(
            documents.with_parsed_json(df, "body", "value").select(
                "body", F.to_json("value")
            )
        )
    )
    assert [json.loads(parsed[body]) for body in valid] == [
        json.loads(body) for body in valid
    ]
    assert [parsed[body] for body in invalid] == [None] * len(invalid)


def test_json_array_parsing_matches_python_on_fuzzed_input(spark):
    valid_json = '[{"date": "a", "Date": "b", "more": [1.5, {"date": "c"}]},\n null, {"date": "d", "date": "e"\n}, {}]'
    rng = random.Random(0)
    bodies = {
        valid_json,
        '[{"date": "a", "date": null}]',
        '[3, "", [], {"date": "a"}]',
        '[{"date": "a\n}]',
    }
    bodies |= {"{}", "null", ""}
    while len(bodies) < 3000:
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *"[]{},:\"'\\\n 0x"])
        bodies.add(
            valid_json[:offset]
            + inserted
            + valid_json[offset + rng.choice([0, 1, 2, 999]) :]
        )

    def extract_dates(body):
        try:
            document = json.loads(body)
        except ValueError:
            return None
        if isinstance(document, list):
            return [
                {"date": item.get("date")} if isinstance(item, dict) else None
                for item in document
            ]
        return None

    df = spark.createDataFrame(pa.table({"body": list(bodies)}))
    expected = {body: extract_dates(body) for body in bodies}
    assert (
        dict(
            to_tuples(
                documents.with_parsed_json_array(df, "body", {"date": "string"}, "list")
            )
        )
        == expected
    )
    variant_df = documents.with_parsed_json_array(
        df, "body", {"date": "string", "more": "variant"}, "list"
    )
    assert (
        dict(
            to_tuples(
                variant_df.select(
                    "body", F.transform("list", lambda item: item.dropFields("more"))
                )
            )
        )
        == expected
    )


def parse_csv(body):
    records = documents.csv_records(body)
    return F.transform(
        records,
        lambda record: F.transform(
            documents.split_csv_fields(record), documents.csv_unquoted
        ),
    )


def test_csv_round_trip_of_random_tables(check):
    rng, expected = random.Random(0), {}
    for _ in range(400):
        rows = [
            [
                "".join(
                    rng.choices(
                        ['"', ",", "\n", "\r\n", " ", "é", "\\"], k=rng.randrange(4)
                    )
                )
                for _ in range(n_fields)
            ]
            for n_fields in rng.choices(range(1, 5), k=rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerows(rows)
        expected[buffer.getvalue()] = rows
    check(parse_csv, expected)


def test_parses_csv_with_unescaped_quotes_and_long_records(check):
    long_field = 'a"\n' * 100_000
    check(
        parse_csv,
        {
            'size\n5" disk\n3" disk': [["size"], ['5" disk'], ['3" disk']],
            '"'
            + long_field.replace('"', '""')
            + '",'
            + "x," * 50_000: [[long_field, *["x"] * 50_000, ""]],
        },
    )
