"""Tests for the landing and load jobs: outputs, reporting, failure handling and restarts."""

import csv
import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelkit.errors import DataError, EmptyResultError, MissingColumnError
from panelkit.plans import audits, landing, landing_sql, raw_layer, raw_layer_sql
from panelkit.plans.workspace import get_layer
from panelkit.session import MAX_GROUP_ROWS_CONFIG_KEY, setting
from panelkit.sources import holidays
from panelkit.sources.inputs import read_table
from tests.awkward_tables import make_lake, quotes, save, table
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.work import counted_work


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_skip_reasons(raw, load_name):
    return {
        Path(row.path).name: row.reason
        for row in raw.read(f"{load_name}_files").dropna().collect()
    }


def test_ticker_selection(spark, awkward, out, caplog):
    caplog.set_level("INFO", "panelkit")
    selected_df = landing.select_fx_tickers(spark, awkward, out).select(
        "code", "currency", "selected_ticker", "needs_inversion"
    )
    expected = [
        ("AAA", None, "AAASGD=X", False),
        ("BBB", "Bit", "SGDBBB=X", True),
        ("DDD", "", None, False),
    ]
    assert_rows_equal(selected_df.filter("length(code) = 3"), expected)
    assert "{'primary': 2, 'inverse': 1, 'unavailable': 1}" in caplog.text


def test_currency_list_with_missing_column_raises(spark, awkward, tmp_path):
    shutil.copy(f"{awkward}/fx_quotes.parquet", tmp_path)
    with pytest.raises(MissingColumnError):
        landing.select_fx_tickers(
            spark,
            save(
                tmp_path,
                currency_codes=table("line_no country code", [(1, "A", "AAA")]),
            ),
        )


def test_manifest_points_to_unmodified_fx_histories(spark, awkward, out):
    for _ in range(2):
        landing.export_fx_histories(spark, awkward, out)
    (folder,) = (
        get_layer(spark, out, "landing").table("exchange_rate_metadata").data_paths()
    )
    histories = {
        entry["code"]: read_csv_rows(entry["bucket_path"])
        for entry in read_csv_rows(folder)
    }
    assert {code: len(rows) for code, rows in histories.items()} == {
        "AAA": 11,
        "BBB": 3,
        "A/B:%": 1,
    }
    prices = {(row["Date"], row["Adj Close"]) for row in histories["AAA"]}
    assert {
        ("2024-01-02", " 3.0\t"),
        ("2023-05-05", '1,234 "p"\nsecond line'),
    } <= prices


def test_task_count_is_bounded_for_many_small_histories(spark, tmp_path, out):
    cores = spark.sparkContext.defaultParallelism
    codes = [f"C{i}" for i in range(100 * cores)]
    day = date(2024, 1, 2)
    source = save(
        tmp_path,
        currency_codes=table(
            "line_no country currency code",
            [(n, "A", "B", code) for n, code in enumerate(codes)],
        ),
        fx_quotes=quotes(
            [(f"{code}SGD=X", str(day), "1.5", datetime(2024, 2, 1)) for code in codes]
        ),
    )
    with counted_work(spark) as metrics:
        summaries = to_tuples(landing.export_fx_histories(spark, source, out))
    assert sorted(summaries) == sorted(
        (code, f"{code.lower()}_sgd", 1, 1, day, day) for code in codes
    )
    assert metrics["widest_stage"] <= max(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@pytest.mark.parametrize(
    "headers", ["country_name country_code", "Country Code", "name code"]
)
def test_download_plan_accepts_supported_headers(spark, tmp_path, headers):
    codes = table([f" {name}" for name in headers.split()], [("A", "na ")])
    source = save(
        tmp_path,
        country_codes=codes,
        lake_files=make_lake({"raw/public_holidays/NA/1975.json": None}),
    )
    assert_rows_equal(
        landing.plan_holiday_downloads(spark, source, 1976),
        [("NA", 1976, "raw/public_holidays/NA/1976.json")],
    )


def test_download_plan_rejects_unsupported_headers(spark, tmp_path):
    source = save(
        tmp_path,
        country_codes=table("land iso", [("A", "AA")]),
        lake_files=make_lake({}),
    )
    with pytest.raises(MissingColumnError):
        landing.plan_holiday_downloads(spark, source)


@pytest.mark.parametrize("stopped_at", ["ingested_holidays", "holiday_manifest"])
def test_files_are_ingested_exactly_once(spark, awkward, out, stop_at, stopped_at):
    files = read_table(spark, awkward, "lake_files")
    raw = get_layer(spark, out, "raw")
    first_count = landing.ingest_holiday_files(files.filter("path LIKE '%/AB/%'"), raw)
    stop_at(stopped_at)
    with pytest.raises(InterruptedError):
        landing.ingest_holiday_files(files.filter("path LIKE '%/AA/%'"), raw)
    second_count, third_count = (
        landing.ingest_holiday_files(files, raw) for _ in range(2)
    )
    assert (first_count, second_count, third_count) == (1, 13, 0)
    assert_rows_equal(
        raw.read("holiday_manifest").groupBy("run_no").count(), [(1, 1), (2, 13)]
    )
    assert_rows_equal(
        raw.read("ingested_holidays"),
        to_tuples(
            holidays.extract_holidays(holidays.parse_files(files)).drop("folder_code")
        ),
    )


def test_history_export_with_too_many_currencies_to_broadcast(spark, awkward):
    with setting(spark, MAX_GROUP_ROWS_CONFIG_KEY, "1"):
        assert_matches_sql(
            landing.export_fx_histories(spark, awkward),
            awkward,
            landing_sql.EXPORTED_HISTORIES,
        )


def test_large_integers_keep_full_precision(spark, tmp_path):
    digits = "1234567890" * 4
    record = f'{{"a": {digits}, "b": "x\\" {digits}", "c": -{digits}, "d": true, "e": 0.{"0" * 50}, "f": 12}}'
    files = {
        "raw/monthly_aircraft_passengers/a.json": f'{{"result": {{"records": [{record}]}}}}'
    }
    fields = raw_layer.load_api_envelopes(
        spark, save(tmp_path, lake_files=make_lake(files))
    )
    values = dict(to_tuples(fields.select("field", "value")))
    assert float(values.pop("e")) == 0
    assert values == {
        "a": digits,
        "b": f'x" {digits}',
        "c": f"-{digits}",
        "d": "true",
        "f": "12",
    }


def test_irregular_json_fields_parse_the_same_with_or_without_non_object_elements(
    spark, awkward
):
    path = "raw/public_holidays/AA/2024.json"
    body = dict(
        to_tuples(
            pq.read_table(f"{awkward}/lake_files.parquet", columns=["path", "body"])
        )
    )[path]
    objects_only_body = json.dumps(
        [element for element in json.loads(body) if isinstance(element, dict)]
    )
    duplicate_keys_prefix = (
        '[{"name": "x", "name": "y", "types": {"k": 1, "k": 2}, "launchYear": 1.99e3},'
    )
    mixed_rows, objects_only_rows = (
        to_tuples(
            holidays.extract_holidays(
                holidays.parse_files(
                    spark.createDataFrame(
                        make_lake({path: duplicate_keys_prefix + text[1:]})
                    )
                )
            )
        )
        for text in (body, objects_only_body)
    )
    assert_rows_equal(objects_only_rows, mixed_rows)
    assert ("y", None, None, 1990, '{"k":2}') in [row[-5:] for row in objects_only_rows]


def test_envelope_values(spark, tmp_path):
    record = '{"a":"x","a":" y","big":123456789012345678901234,"no":null,"more":{"k":[1.5,true]}}'
    body = '{"result":{"records":[7,' + record + "]}}"
    source = save(
        tmp_path, lake_files=make_lake({"raw/monthly_aircraft_passengers/a.json": body})
    )
    fields = {
        row.field: row.value
        for row in raw_layer.load_api_envelopes(spark, source)
        .filter("record_no = 2")
        .collect()
    }
    assert json.loads(fields.pop("more")) == {"k": [1.5, True]}
    assert fields == {"a": " y", "big": "123456789012345678901234", "no": None}


def test_loads_report_skipped_files(spark, awkward, out):
    raw_layer.run_raw_load(spark, awkward, out)
    raw = get_layer(spark, out, "raw")
    assert read_skip_reasons(raw, "load_api_envelopes") == dict.fromkeys(
        ["3.json", "4.json", "5.json"], "no_records"
    )
    assert read_skip_reasons(raw, "load_csv_tables") == {
        "empty.csv": "no_rows",
        "fx_ticker_availability.csv": "absent",
        "exchange_rate_metadata.csv": "absent",
    }
    assert read_skip_reasons(raw, "load_fx_csv_files") == {
        "ccc_sgd.csv": "no_price_column",
        "ddd_sgd.csv": "no_rows",
        "eee_sgd.csv": "empty",
    }
    assert set(read_skip_reasons(raw, "load_public_holidays").values()) == {
        "unexpected_path",
        "non_year",
        "unparsable",
        "not_a_list",
        "no_holidays",
    }


def test_empty_loads_fail_without_publishing(spark, tmp_path, out):
    files = make_lake(
        {
            "raw/monthly_aircraft_passengers/a.json": "{}",
            "raw/public_holidays/AA/2024.json": "[]",
        }
    )
    source = save(tmp_path, lake_files=files)
    with pytest.raises(EmptyResultError):
        raw_layer.load_api_envelopes(spark, source, out)
    with pytest.raises(DataError, match="country_codes"):
        raw_layer.load_public_holidays(spark, source, out)
    save(tmp_path, country_codes=table("line_no name code", [(1, "A", "AA")]))
    with pytest.raises(EmptyResultError):
        raw_layer.load_public_holidays(spark, source, out)
    assert get_layer(spark, out, "raw").table_names() == []


def test_raw_load_resumes_from_interrupted_step(spark, awkward, out, stop_at):
    raw = get_layer(spark, out, "raw")
    stop_at("load_fx_csv_files_files")
    with pytest.raises(InterruptedError):
        raw_layer.run_raw_load(spark, awkward, out)
    committed_paths = raw.table("public_holidays").data_paths()
    assert_matches_sql(
        raw_layer.run_raw_load(spark, awkward, out), awkward, raw_layer_sql.LOAD_COUNTS
    )
    assert_matches_sql(raw.read("fx_prices"), awkward, raw_layer_sql.FX_FILE_PRICES)
    assert raw.table("public_holidays").data_paths() == committed_paths
    assert_matches_sql(
        raw_layer.run_raw_load(spark, awkward, out), awkward, raw_layer_sql.LOAD_COUNTS
    )
    assert raw.table("public_holidays").data_paths() != committed_paths


def test_read_csv_table_restores_schema(spark, awkward, out):
    raw_layer.load_csv_tables(spark, awkward, out)
    typed_df = raw_layer.read_csv_table(get_layer(spark, out, "raw"), "kinds").drop(
        "path", "row_no"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
        "string",
    ]
    expected = [
        (1, 1.0, True, date(2024, 2, 29), "2023-02-29", None),
        (-22, 1234567890123456789.0, False, date(2024, 1, 1), "1", None),
    ]
    assert_rows_equal(typed_df, expected)


def test_distance_file_columns_are_matched_by_name(spark, tmp_path):
    files = {
        "raw/distance/1.csv": 'country, km\n"A, B",10\nC\n',
        "raw/distance/2.csv": "km,direct,country\n2.5,TRUE,D\n",
    }
    distances = raw_layer.load_distance_table(
        spark, save(tmp_path, lake_files=make_lake(files))
    )
    assert_rows_equal(
        distances.select("country", "km", "direct"),
        [("A, B", 10.0, None), ("C", None, None), ("D", 2.5, True)],
    )


def test_quarantine_preserves_file_contents(spark, awkward, out):
    audits.rejected_holiday_files(spark, awkward, out)
    bodies = dict(
        to_tuples(
            pq.read_table(f"{awkward}/lake_files.parquet", columns=["path", "body"])
        )
    )
    quarantined = to_tuples(
        get_layer(spark, out, "quarantine").read("holiday_files").select("path", "body")
    )
    assert len(quarantined) == 10 and all(
        bodies[path] == body for path, body in quarantined
    )
