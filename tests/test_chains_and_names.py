"""Test the tickers-to-mart pipeline, incremental mart refresh and SQL catalog registration."""

from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pytest

from panelkit.errors import EmptyResultError
from panelkit.operators.staging import TOTAL_LABEL
from panelkit.plans import (
    mart_layer,
    mart_layer_sql,
    mart_refresh,
    mart_refresh_sql,
    raw_layer,
    sql_names,
    sql_names_sql,
    staging_layer,
)
from panelkit.plans.mart_layer import MART
from panelkit.plans.staging_inputs import CutoffTables, RawTables
from panelkit.plans.workspace import get_layer
from panelkit.sources import typed_csv
from panelkit.sources.tables import Table, create_view
from tests.awkward_tables import make_lake, quotes, save, table
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.work import counted_work


def rates(mart_df):
    return set(
        to_tuples(
            mart_df.filter("country = 'Betaland' AND exchange_rate IS NOT NULL").select(
                "month", "exchange_rate"
            )
        )
    )


def test_ticker_change_updates_mart_rate_and_failed_run_leaves_it_unchanged(
    spark, editable, out, stop_at
):
    def run_pipeline(*prices):
        rows = [
            (ticker, day, price, datetime(2024, 3, 1)) for ticker, day, price in prices
        ]
        return mart_layer.run_tickers_to_mart(
            spark, save(editable, fx_quotes=quotes(rows)), out
        )

    save(
        editable,
        arrivals_wide=pa.table(
            {"data_series": ["Beta", TOTAL_LABEL], "_2024feb": ["5", "6"]}
        ),
    )
    base_quotes = [
        ("AAASGD=X", "2024-02-01", "3"),
        ("SGDAAA=X", "2024-02-01", "4"),
        ("BBBSGD=X", "2024-01-01", "1"),
    ]
    direct, inverse = (
        (ticker, "2024-01-31", None) for ticker in ("AAASGD=X", "SGDAAA=X")
    )
    assert rates(run_pipeline(*base_quotes, direct, inverse)) == {
        (date(2024, 2, 1), 3.0)
    }
    with pytest.raises(EmptyResultError):
        run_pipeline(direct)
    stop_at(MART)
    with pytest.raises(InterruptedError):
        run_pipeline(*base_quotes)
    assert rates(get_layer(spark, out, "mart").read(MART)) == {(date(2024, 2, 1), 3.0)}
    # The interrupted run read different quotes, so it isn't resumed.
    assert rates(run_pipeline(*base_quotes, inverse)) == {(date(2024, 2, 1), 0.25)}
    assert rates(run_pipeline(*base_quotes)) == set()
    expected_tables = [
        "currency_code",
        "exchange_rate_metadata",
        "exchange_rates",
        "fx_ticker_availability",
    ]
    assert get_layer(spark, out, "raw").table_names() == expected_tables


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward, out, stop_at
):
    incremental_mart = mart_refresh.IncrementalMart(
        get_layer(spark, out, "live").table(MART), RawTables(spark, awkward)
    )
    incremental_mart.build(
        CutoffTables(
            spark, awkward, mart_refresh.FETCHED_BEFORE, mart_refresh.LANDED_BEFORE
        )
    )
    initial_rows = to_tuples(incremental_mart.table.read())
    stop_at(MART)
    with pytest.raises(InterruptedError):
        mart_refresh.refresh_feature_mart(spark, awkward, out)
    assert_rows_equal(incremental_mart.table.read(), initial_rows)
    for _ in range(2):
        affected_df = mart_refresh.refresh_feature_mart(spark, awkward, out)
        assert_matches_sql(
            affected_df, awkward, mart_refresh_sql.AFFECTED_COUNTRY_MONTHS
        )
    assert_matches_sql(
        incremental_mart.table.read(), awkward, mart_layer_sql.FEATURE_MART
    )


def test_incremental_batches_match_full_rebuild_in_any_split_and_order(
    spark, sample, out
):
    tables = RawTables(spark, sample)
    early_cutoff = datetime(1900, 1, 1)
    incremental_mart = mart_refresh.IncrementalMart(
        get_layer(spark, out, "live").table(MART), tables
    )
    incremental_mart.build(CutoffTables(spark, sample, early_cutoff, early_cutoff))
    for bucket in (2, 0, 2):
        incremental_mart.add(
            *(
                tables.read(name).filter(f"pmod(hash(*), 3) = {bucket}")
                for name in ("fx_quotes", "lake_files")
            )
        )
    incremental_mart.catch_up()
    assert_matches_sql(
        incremental_mart.table.read(), sample, mart_layer_sql.FEATURE_MART
    )


def test_registered_views_reflect_latest_successful_job(spark, editable, out):
    sql_names.publish_sql_tables(
        spark, editable, out, "own_raw", "own_staging", "own_mart"
    )
    assert_matches_sql(
        spark.sql(f"SELECT * FROM own_mart.{MART}"),
        editable,
        mart_layer_sql.FEATURE_MART,
    )
    headers = "year ave_daily_traffic_volume_entering_city"
    staging_layer.stage_traffic_monthly(
        spark, save(editable, traffic_annual=table(headers, [("2001", "7")])), out
    )
    with pytest.raises(EmptyResultError):
        staging_layer.stage_traffic_monthly(
            spark, save(editable, traffic_annual=table(headers, [("x", "8")])), out
        )
    assert (
        to_tuples(
            spark.newSession().sql(
                "SELECT traffic_volume FROM own_staging.traffic_monthly"
            )
        )
        == [(7.0,)] * 12
    )


def test_published_tables_are_profiled_without_rescanning(
    spark, awkward, out, monkeypatch
):
    monkeypatch.setattr(
        sql_names, "materialize", materialize_spy := Mock(wraps=sql_names.materialize)
    )
    profile_df = sql_names.publish_sql_tables(
        spark, awkward, out, "once_raw", "once_staging", "once_mart"
    )
    assert [call.args[0].inputFiles() for call in materialize_spy.call_args_list] == [
        [],
        [],
    ]
    assert_matches_sql(profile_df, awkward, sql_names_sql.PUBLISHED_COLUMNS)


def test_profile_reflects_data_the_view_resolves_to(
    spark, awkward, out, tmp_path, monkeypatch
):
    external_path = str(tmp_path / "elsewhere")
    early_cutoff = datetime(1900, 1, 1)
    edge_case_rows = [(None, 7.0), (None, 7.0), (None, None)]
    spark.createDataFrame(
        edge_case_rows, "month date, traffic_volume double"
    ).write.parquet(external_path)

    def register_static_view(published_table, database, name):
        create_view(
            spark,
            database,
            name,
            ["*"],
            (
                [external_path]
                if name == "traffic_monthly"
                else published_table.data_paths()
            ),
        )

    monkeypatch.setattr(Table, "register", register_static_view)
    profile_df = sql_names.publish_sql_tables(
        spark,
        awkward,
        out,
        "old_raw",
        "old_staging",
        "old_mart",
        early_cutoff,
        early_cutoff,
    )
    for run_no in (1, 2):
        column_stats = {
            (row[1], row[3]): row[5:]
            for row in to_tuples(profile_df)
            if row[0] == run_no
        }
        assert (
            column_stats["raw.public_holidays", "date"]
            == column_stats["staging.exchange_rates_monthly", "code"]
            == (0, 0)
        )
        assert (
            column_stats[f"mart.{MART}", "exchange_rate"]
            == (spark.table(f"old_mart.{MART}").count(),) * 2
        )
        assert [
            column_stats["staging.traffic_monthly", name]
            for name in ("month", "traffic_volume")
        ] == [(3, 3), (3, 1)]


def test_csv_files_are_registered_as_typed_tables_and_dropped_when_removed(
    spark, tmp_path, out, caplog
):
    def load(files):
        raw_layer.load_typed_csv_tables(
            spark, save(tmp_path, lake_files=make_lake(files)), out, "typed"
        )
        return dict(
            to_tuples(spark.sql("SELECT path, sql_name FROM typed.csv_catalog"))
        )

    colliding_files = {
        "raw/distance/twin.csv": "v\n1\n",
        "raw/gdp_1975_2025/Twin.csv": "v\nx\n",
    }
    edge_case_csv = "km,KM,,a`b.c,day\n+7, 1e3 ,TRUE, x ,2024-02-29\n \n"
    table_names = load(
        {
            "raw/distance/far-away.csv": edge_case_csv,
            "raw/distance/bare.csv": "a\n",
            **colliding_files,
        }
    )
    assert spark.table("typed.far_away").dtypes == [
        ("km", "bigint"),
        ("KM_2", "double"),
        ("column_3", "boolean"),
        ("a`b.c", "string"),
        ("day", "date"),
    ]
    assert_rows_equal(
        spark.table("typed.far_away"),
        [(7, 1000.0, True, " x ", date(2024, 2, 29)), (None,) * 5],
    )
    assert [
        to_tuples(spark.table(f"typed.{table_names[path]}")) for path in colliding_files
    ] == [[(1,)], [("x",)]]
    assert len(table_names) == 3 and "fx_ticker_availability.csv" in caplog.text

    load({"raw/distance/far-away.csv": "miles\n2.5\n"})
    assert spark.table("typed.far_away").first().asDict() == {"miles": 2.5}
    assert sorted(entry.name for entry in spark.catalog.listTables("typed")) == [
        "csv_catalog",
        "far_away",
    ]
    assert load({}) == {}


def test_job_and_output_file_counts_do_not_scale_with_csv_file_count(spark, tmp_path):
    def load(n_files):
        files = {
            f"raw/distance/d{number}.csv": f"km_{number}\n{number}\n"
            for number in range(n_files)
        }
        source = save(tmp_path, lake_files=make_lake(files))
        out = str(tmp_path / f"out{n_files}")
        with counted_work(spark) as metrics:
            raw_layer.load_typed_csv_tables(spark, source, out, "many")
        return metrics["jobs"], len(
            get_layer(spark, out, "raw").read("csv_records").inputFiles()
        )

    # Fetching the catalog runs one job per partition, so both loads use enough files to fill every partition.
    (small_load_jobs, _), (large_load_jobs, n_output_files) = load(100), load(200)
    assert large_load_jobs <= small_load_jobs + 5
    assert n_output_files <= spark.sparkContext.defaultParallelism
    assert [row.asDict() for row in spark.newSession().table("many.d77").collect()] == [
        {"km_77": 77}
    ]


def test_csv_table_is_isolated_from_other_files_and_interrupted_loads(
    spark, tmp_path, out, monkeypatch
):
    def load(wide_csv):
        files = {"raw/distance/wide.csv": wide_csv, "raw/distance/narrow.csv": "a\n0\n"}
        return raw_layer.load_typed_csv_tables(
            spark, save(tmp_path, lake_files=make_lake(files)), out, "apart"
        )

    first_load_df = load("a,b\n2,3\n")
    assert_rows_equal(
        spark.sql("SELECT * FROM apart.wide WHERE 4 / a = 2 AND b = 3"), [(2, 3)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(typed_csv, "replace_view", Mock(side_effect=InterruptedError))
        load("c\nx\n")
    assert_rows_equal(spark.table("apart.wide"), [(2, 3)])
    load("c\nx\n")
    assert_rows_equal(spark.table("apart.wide"), [("x",)])
    assert (
        spark.sql("SHOW TABLES IN apart_csv_storage").filter("NOT isTemporary").count()
        == 1
    )
    assert first_load_df.count() == 3
