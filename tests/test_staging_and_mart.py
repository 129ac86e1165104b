"""Tests for the staging and mart layers, covering hand-computed results, failures and restarts."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelkit.errors import DataError, EmptyResultError, MissingColumnError
from panelkit.operators import staging
from panelkit.plans import (
    exploration,
    landing,
    mart_layer,
    mart_layer_sql,
    raw_layer,
    staging_layer,
    staging_layer_sql,
)
from panelkit.plans.workspace import get_layer
from panelkit.session import MAX_GROUP_ROWS_CONFIG_KEY, setting
from panelkit.sources import envelopes
from tests.awkward_tables import make_lake, save, table
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def get_data_paths(spark, out, layer_name):
    layer = get_layer(spark, out, layer_name)
    return {
        table_name: layer.table(table_name).data_paths()
        for table_name in layer.table_names()
    }


@pytest.mark.parametrize("label", ["Data Series", " DataSeries ", "data_series"])
def test_accepts_label_and_month_header_variants(spark, tmp_path, label):
    sheet = table(
        ["2024Jan", label, "2024 Feb", "it's.`odd`"],
        [(10, " Alpha ", "na", "1"), (99, "Europe", "99", "1")],
    )
    assert_rows_equal(
        staging_layer.stage_visitor_arrivals(
            spark, save(tmp_path, arrivals_wide=sheet)
        ),
        [("Alpha", JANUARY, 10.0)],
    )


def test_raises_on_missing_label_or_month_columns(spark, tmp_path):
    with pytest.raises(MissingColumnError):
        staging_layer.stage_total_arrivals(
            spark,
            save(tmp_path / "a", arrivals_wide=table("Series 2024Jan", [("A", "1")])),
        )
    with pytest.raises(EmptyResultError):
        staging_layer.stage_visitor_arrivals(
            spark,
            save(tmp_path / "b", arrivals_wide=table("DataSeries note", [("A", "1")])),
        )


def test_missing_metric_error_lists_first_twenty_labels(spark, tmp_path):
    sheet = table(
        "DataSeries 2024Jan",
        [("Average Room Rate", "1"), *((f"Metric {i:02}", "1") for i in range(30))],
    )
    source = save(tmp_path, aircraft_wide=sheet, hotel_wide=sheet)
    with pytest.raises(DataError, match="Total Passengers.*'Metric 18'\\]"):
        staging_layer.stage_aircraft_monthly(spark, source)
    with pytest.raises(DataError, match="Average Hotel Occupancy Rate"):
        staging_layer.stage_hotel_monthly(spark, source)


def test_deduplication_prefers_leftmost_column_then_first_record(spark, awkward):
    assert_rows_equal(
        staging_layer.stage_aircraft_monthly(spark, awkward),
        [(JANUARY, 700.0), (date(2023, 12, 1), 900.0)],
    )


def test_gdp_year_columns_are_staged_regardless_of_inferred_type(spark, tmp_path):
    sheet = table(
        "string_field_0 int64_field_1 string_field_2 double_field_3",
        [("A", 1, " 2.5", 3.0), ("B", None, "n/a", None)],
    )
    annual_gdp = staging_layer.stage_gdp_monthly(
        spark, save(tmp_path, gdp_wide=sheet)
    ).filter("month(month) = 12")
    assert_rows_equal(
        annual_gdp,
        [
            ("A", date(year, 12, 1), gdp)
            for year, gdp in [(1975, 1.0), (1976, 2.5), (1977, 3.0)]
        ],
    )


@pytest.mark.parametrize(
    "headers", ["Country Currency Code", "string_field_0 string_field_1 string_field_2"]
)
def test_inverted_rate_is_the_mean_of_reciprocals(spark, editable, out, headers):
    save(
        editable,
        currency_codes=table(headers, [("Y", "Bit", "bbb"), ("Z", "Bit", "BBB ")]),
    )
    rates = staging_layer.stage_exchange_rates_monthly(spark, editable, out).filter(
        "year(month) = 2024"
    )
    assert_rows_equal(
        rates, [("Y", "BBB", JANUARY, 0.375), ("Z", "BBB", JANUARY, 0.375)]
    )
    assert to_tuples(
        get_layer(spark, out, "staging").read("datasets_without_prices").select("code")
    ) == [("CCC",)]


def test_holidays_staged_from_raw_table_match_source_files(spark, awkward, out):
    raw_layer.load_public_holidays(spark, awkward, out)
    counts = staging_layer.stage_public_holidays_monthly(spark, f"{out}/raw")
    assert_matches_sql(counts, awkward, staging_layer_sql.MONTHLY_HOLIDAYS)
    with pytest.raises(MissingColumnError, match="date"):
        staging.count_loaded_holidays(
            get_layer(spark, out, "raw").read("public_holidays").drop("date")
        )


def test_pages_without_arrivals_are_reported(spark, awkward, out):
    staging_layer.arrivals_from_envelopes(spark, awkward, out)
    reasons_by_page = {
        Path(path).stem: reason
        for path, reason in to_tuples(
            get_layer(spark, out, "staging").read("pages_without_arrivals")
        )
    }
    assert reasons_by_page == {
        "2": "no_label",
        "3": "no_records",
        "4": "no_records",
        "5": "no_records",
    }


def test_mart_sums_counts_and_averages_gdp_and_rates(spark, awkward):
    df = mart_layer.build_feature_mart(spark, awkward).filter("country = 'Alphaland'")
    expected_rate = (2 * (1 + 1 + 3 + 2.5 + 2.75 + 5) / 6 + 2 + 2 * 0.375) / 5
    january = df.filter("month = '2024-01-01'")
    assert_rows_equal(
        january.select(
            "visitor_arrivals", "gdp", "exchange_rate", "public_holiday_count"
        ).distinct(),
        [(26.0, 10 / 3, expected_rate, 3)],
    )
    assert january.count() == 2 * 4
    february = df.filter("month = '2024-02-01'").drop("country", "month", "gdp")
    assert_rows_equal(
        february,
        [(20.0, None, 0, None, traffic, None, None) for traffic in (300.0, 301.0)],
    )


def test_high_fanout_alias_populates_every_mapped_country(spark, editable):
    aliases = [("Alpha", f"Name {i}") for i in range(20)]
    save(
        editable,
        country_aliases=table(
            "country country_mapping", [*aliases, ("ALPHA isles", "Name 0")]
        ),
    )
    assert_matches_sql(
        mart_layer.build_feature_mart(spark, editable),
        editable,
        mart_layer_sql.FEATURE_MART,
    )


def test_mart_is_unchanged_when_monthly_metrics_exceed_broadcast_limit(spark, awkward):
    with setting(spark, MAX_GROUP_ROWS_CONFIG_KEY, "1"):
        assert_matches_sql(
            mart_layer.build_feature_mart(spark, awkward),
            awkward,
            mart_layer_sql.FEATURE_MART,
        )


def test_empty_input_preserves_previous_version_and_blocks_downstream_layers(
    spark, editable, out
):
    expected = to_tuples(mart_layer.run_raw_to_features(spark, editable, out))
    initial_paths = {
        name: get_data_paths(spark, out, name)
        for name in ("staging", "mart", "features")
    }
    traffic = pq.read_table(f"{editable}/traffic_annual.parquet")
    save(editable, traffic_annual=traffic.slice(0, 0))
    with pytest.raises(EmptyResultError, match="traffic_monthly"):
        mart_layer.run_raw_to_features(spark, editable, out)
    failed_run_paths = get_data_paths(spark, out, "staging")
    assert (
        failed_run_paths["traffic_monthly"]
        == initial_paths["staging"]["traffic_monthly"]
    )
    assert all(
        get_data_paths(spark, out, name) == initial_paths[name]
        for name in ("mart", "features")
    )
    with pytest.raises(EmptyResultError, match="traffic_monthly"):
        mart_layer.run_raw_to_features(spark, editable, out)
    assert get_data_paths(spark, out, "staging") == failed_run_paths

    # Changing the inputs invalidates all output from the failed run.
    save(editable, traffic_annual=traffic)
    assert_rows_equal(mart_layer.run_raw_to_features(spark, editable, out), expected)
    assert all(
        paths != failed_run_paths[name]
        for name, paths in get_data_paths(spark, out, "staging").items()
    )


def test_restart_after_mart_builds_only_features(spark, awkward, out, stop_at):
    stop_at(mart_layer.FEATURES)
    with pytest.raises(InterruptedError):
        mart_layer.run_raw_to_features(spark, awkward, out)
    completed_paths = [get_data_paths(spark, out, name) for name in ("staging", "mart")]
    assert_matches_sql(
        mart_layer.run_raw_to_features(spark, awkward, out),
        awkward,
        mart_layer_sql.MART_KEY_FEATURES,
    )
    assert [
        get_data_paths(spark, out, name) for name in ("staging", "mart")
    ] == completed_paths


def test_staging_layer_writes_all_mart_inputs(spark, awkward, out):
    staging_layer.run_staging_layer(spark, awkward, out)
    for name, sql in staging_layer_sql.STAGING_TABLES.items():
        assert_matches_sql(get_layer(spark, out, "staging").read(name), awkward, sql)
    mart = mart_layer.build_feature_mart(spark, awkward, out, staging=f"{out}/staging")
    assert_matches_sql(mart, awkward, mart_layer_sql.FEATURE_MART)


def test_layers_can_be_built_separately(spark, awkward, out):
    raw_layer.run_raw_load(spark, awkward, out)
    staging_layer.run_staging_layer(spark, awkward, out, raw=f"{out}/raw")
    mart = mart_layer.build_feature_mart(spark, awkward, out, staging=f"{out}/staging")
    assert_matches_sql(mart, awkward, mart_layer_sql.MART_FROM_LAKE)


def test_stages_exchange_rates_from_export_manifest(spark, editable, out):
    landing.export_fx_histories(spark, editable, out)
    rates = staging_layer.stage_exchange_rates_monthly(
        spark, editable, out, landing=f"{out}/landing"
    )
    selected_tickers = [("AAA", "AAASGD=X", "False"), ("BBB", "SGDBBB=X", "True")]
    save(editable, fx_metadata=table("code ticker needs_inversion", selected_tickers))
    expected_sql = f"FROM ({staging_layer_sql.MONTHLY_EXCHANGE_RATES}) WHERE year(month) BETWEEN 1975 AND 2025"
    assert_matches_sql(rates, editable, expected_sql)


def test_builds_analysis_panel_from_lake_files(spark, source, out):
    panel = mart_layer.run_lake_to_panel(spark, source, out)
    assert_matches_sql(panel.drop("row_id"), source, mart_layer_sql.MART_FROM_LAKE)
    n_rows = panel.select("row_id").distinct().count()
    assert 0 < n_rows == panel.count()
    assert (
        sum(
            row.n_rows
            for row in exploration.country_month_coverage(
                spark, f"{out}/mart"
            ).collect()
        )
        == n_rows
    )


def test_json_records_and_exploded_fields_follow_sheet_staging_rules(spark):
    records = [
        {"_id": 9, "DataSeries": "Total Passengers", "2024Jan": "90", "2024Feb": "91"},
        {
            "_id": 1,
            "DataSeries": "Total Passengers",
            "2024Jan": "100",
            "2024 Feb": "11",
        },
        {"_id": 2, "DataSeries": 5, "2024Jan": "1"},
        {"_id": 3, "DataSeries": "5", "2024Jan": "2"},
        {"_id": 4, "DataSeries": 10**40, "2024Jan": "3"},
    ]
    files = spark.createDataFrame(
        make_lake({"raw/sheet/a.json": json.dumps({"result": {"records": records}})})
    )
    for cells in staging.records_to_cells(
        envelopes.records(files)
    ), staging.fields_to_cells(envelopes.explode_record_fields(files, "sheet")):
        assert_rows_equal(
            staging.extract_aircraft_passengers(cells),
            [(JANUARY, 100.0), (FEBRUARY, 91.0)],
        )
        assert_rows_equal(
            staging.visitor_arrivals(cells).filter("country != 'Total Passengers'"),
            [("5", JANUARY, 2.0)],
        )
