"""Incremental and streaming jobs must match a full run regardless of batching, ordering, replays or interruptions."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelkit.plans import (
    feature_tables_sql,
    increments,
    increments_sql,
    staging_layer_sql,
)
from panelkit.plans.workspace import get_layer, read_panel
from panelkit.sources.inputs import read_table, stream_table
from panelkit.sources.tables import Batch
from panelkit.streaming import jobs, jobs_sql
from tests import awkward_tables
from tests.awkward_tables import EARLY, LATE, save
from tests.compare import assert_matches_sql, to_tuples

STREAMS = {
    "public_holidays_monthly": (
        jobs.stream_holiday_counts,
        "lake_files",
        staging_layer_sql.MONTHLY_HOLIDAYS,
    ),
    "exchange_rates_monthly": (
        jobs.stream_fx_monthly_rates,
        "fx_quotes",
        jobs_sql.MONTHLY_RATES_BY_CODE,
    ),
    "next_month_features": (
        jobs.stream_next_month_features,
        "panel_snapshot",
        jobs_sql.NEXT_MONTH_FEATURES,
    ),
}


def test_quote_upsert_handles_out_of_order_batches_and_interruption(
    spark, source, out, stop_at
):
    quotes = read_table(spark, source, "fx_quotes")
    table = get_layer(spark, out, "raw").table("quotes")
    first, second, third = (quotes.filter(f"pmod(hash(*), 3) = {i}") for i in range(3))
    increments.merge_quotes(table, third)
    stop_at("quotes")
    with pytest.raises(InterruptedError):
        increments.merge_quotes(table, first)
    for batch in (first, second, third):
        increments.merge_quotes(table, batch)
    assert_matches_sql(table.read(), source, increments_sql.CURRENT_QUOTES)


def test_monthly_means_apply_each_batch_exactly_once(spark, source, out, stop_at):
    stop_at("fx_monthly_mean_changes")
    with pytest.raises(InterruptedError):
        increments.refresh_fx_monthly(spark, source, out)
    stop_at("fx_monthly_means")
    with pytest.raises(InterruptedError):
        increments.refresh_fx_monthly(spark, source, out)
    for _ in range(2):
        assert_matches_sql(
            increments.refresh_fx_monthly(spark, source, out),
            source,
            increments_sql.MONTHLY_MEAN_CHANGES,
        )
    means = get_layer(spark, out, "staging").read("fx_monthly_means")
    assert_matches_sql(means.drop("price_sum"), source, increments_sql.MONTHLY_MEANS)


def test_monthly_means_include_new_source_rows_regardless_of_cutoff(
    spark, awkward, tmp_path, out
):
    quotes = pq.read_table(f"{awkward}/fx_quotes.parquet")
    for snapshot in (
        quotes.slice(0, 0),
        quotes.filter(pc.field("fetched_at") == EARLY),
    ):
        changes = increments.refresh_fx_monthly(
            spark, save(tmp_path, fx_quotes=snapshot), out
        )
        assert_matches_sql(changes, str(tmp_path), increments_sql.MONTHLY_MEAN_CHANGES)
    for cutoff in (LATE, EARLY, datetime(2030, 1, 1)):
        increments.refresh_fx_monthly(spark, awkward, out, cutoff)
        means = get_layer(spark, out, "staging").read("fx_monthly_means")
        assert_matches_sql(
            means.drop("price_sum"), awkward, increments_sql.MONTHLY_MEANS
        )


def test_monthly_means_include_quotes_regardless_of_timestamp(spark, tmp_path, out):
    events = [
        ("2", LATE),
        ("bad", datetime(2999, 1, 1)),
        ("10", LATE),
        ("30", EARLY),
        ("2", LATE),
    ]
    for count, expected in [(2, (1, 2.0)), (4, (3, 14.0)), (5, (4, 11.0))]:
        rows = [("AAASGD=X", "2024-01-02", *event) for event in events[:count]]
        changes = increments.refresh_fx_monthly(
            spark, save(tmp_path, fx_quotes=awkward_tables.quotes(rows)), out
        )
        assert to_tuples(changes.select("n_quotes", "new_mean")) == [expected]
        assert to_tuples(
            get_layer(spark, out, "staging")
            .read("fx_monthly_means")
            .select("n_quotes", "mean")
        ) == [expected]


def test_quote_batches_are_deduplicated_by_content_or_name(spark, out):
    staging = get_layer(spark, out, "staging")

    def add_batch(prices, batch=None):
        rows = awkward_tables.quotes(
            [("AAASGD=X", "2024-01-02", price, EARLY) for price in prices]
        )
        increments.add_to_monthly_means(staging, spark.createDataFrame(rows), batch)
        return staging.read("fx_monthly_means").first().n_quotes

    assert [
        add_batch("12"),
        add_batch("3"),
        add_batch("21"),
        add_batch("3", Batch("second")),
        add_batch("3", Batch("second")),
    ] == [2, 3, 3, 4, 4]


def test_micro_batches_are_buffered_before_state_compaction(
    spark, awkward, tmp_path, out, stop_at
):
    rows = pq.read_table(f"{awkward}/panel_snapshot.parquet")
    input_dir = tmp_path / "panel_snapshot.parquet"
    input_dir.mkdir()
    aggregation = jobs.build_next_month_aggregation(
        stream_table(spark, str(tmp_path), "panel_snapshot"), fold_every=3
    )
    table = get_layer(spark, out, "live").table("features")
    compacted_batch_ids = []
    for batch_id, row_indices in enumerate(np.array_split(np.arange(len(rows)), 5)):
        pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
        if batch_id == 3:
            stop_at("features")
            with pytest.raises(StreamingQueryException):
                aggregation.catch_up(table)
        assert_matches_sql(
            aggregation.catch_up(table).drop("recent"),
            str(tmp_path),
            jobs_sql.NEXT_MONTH_FEATURES,
        )
        compacted_batch_ids.append(table.last_batch("stream"))
    assert compacted_batch_ids == [0, 0, 0, 3, 3]


def test_appended_features_match_full_rebuild(spark, awkward, out, stop_at):
    panel_df = read_panel(spark, awkward)
    table = get_layer(spark, out, "features").table("features")
    increments.append_features(table, panel_df.filter("month < '2019-03-01'"))
    initial_paths = table.data_paths()
    stop_at("features")
    with pytest.raises(InterruptedError):
        increments.append_features(table, panel_df.filter("month = '2019-03-01'"))
    for predicate in (
        "month = '2019-03-01'",
        "month = '2019-03-01'",
        "month > '2019-01-01'",
    ):
        increments.append_features(table, panel_df.filter(predicate))
    assert_matches_sql(table.read(), awkward, feature_tables_sql.PANEL_FEATURES)
    assert table.data_paths()[:1] == initial_paths and len(table.data_paths()) == 3


def test_append_features_rejects_late_arriving_rows(spark, awkward, out):
    panel_df = read_panel(spark, awkward)
    table = get_layer(spark, out, "features").table("features")
    increments.append_features(table, panel_df.filter("month != '2019-03-01'"))
    with pytest.raises(Exception, match="from before the stored ones"):
        increments.append_features(table, panel_df)
    assert len(table.data_paths()) == 1


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts(
    spark, source, tmp_path, out, stop_at, name
):
    job, input_table, sql = STREAMS[name]
    for lookup in ("country_codes", "fx_metadata"):
        shutil.copy(f"{source}/{lookup}.parquet", tmp_path)
    input_dir = tmp_path / f"{input_table}.parquet"
    input_dir.mkdir()
    rows = pq.read_table(f"{source}/{input_table}.parquet")
    row_indices_by_file = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 3
    )

    def write_input_file(index):
        pq.write_table(
            rows.take(row_indices_by_file[index]), input_dir / f"{index}.parquet"
        )

    assert job(spark, str(tmp_path), out).isEmpty()
    write_input_file(0)
    job(spark, str(tmp_path), out)
    write_input_file(1)
    stop_at("_gathered" if job is jobs.stream_next_month_features else name)
    with pytest.raises(StreamingQueryException):
        job(spark, str(tmp_path), out)
    job(spark, str(tmp_path), out)
    # Delete the checkpoint's last commit file so Spark replays a micro-batch already written to the table.
    for commit_file in Path(out, "live", name, "_progress", "commits").glob("*1*"):
        commit_file.unlink()
    write_input_file(2)
    assert_matches_sql(job(spark, str(tmp_path), out), source, sql)
    assert_matches_sql(job(spark, str(tmp_path), out), source, sql)
