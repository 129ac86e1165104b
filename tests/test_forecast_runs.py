"""Tests for end-to-end forecasting runs, compared with the standalone jobs, and for prediction intervals."""

import numpy as np
import pyarrow as pa
import pytest

from panelkit import cli
from panelkit.operators import staging
from panelkit.plans import forecast_runs, time_series
from panelkit.plans.staging_layer_sql import CURRENT_TOTALS
from panelkit.plans.workspace import get_layer
from tests import awkward_tables, brute_force
from tests.compare import assert_rows_equal, run_duckdb_query, to_tuples


def test_latest_record_overrides_total(spark):
    rows = [
        (2, staging.TOTAL_LABEL, "na", "21", "22"),
        (1, staging.TOTAL_LABEL, "10", "20", None),
    ]
    sheet = spark.createDataFrame(
        awkward_tables.table("_id DataSeries 2000Jan 2000Feb _2000_feb", rows)
    )
    expected = [(awkward_tables.month(0), 10.0), (awkward_tables.month(1), 21.0)]
    assert_rows_equal(
        staging.extract_latest_totals(staging.unpivot_sheet(sheet)), expected
    )


def test_published_total_study_matches_single_country_panel(
    spark, sample, tmp_path, out
):
    totals = to_tuples(run_duckdb_query(sample, CURRENT_TOTALS))
    rows = [
        {"row_id": i, "country": "All", "month": month, "visitor_arrivals": n}
        for i, (month, n) in enumerate(totals)
    ]
    source = awkward_tables.save(
        tmp_path, panel_snapshot=pa.Table.from_pylist(rows, awkward_tables.PANEL_SCHEMA)
    )
    assert (
        forecast_runs.run_published_total_study(spark, sample, out).dropna().count()
        == 4
    )
    study = get_layer(spark, out, "published_total")
    assert len(study.table_names()) == 8
    for name in study.table_names():
        assert_rows_equal(
            study.read(name), to_tuples(cli.discover_jobs()[name](spark, source))
        )


def test_published_total_study_skips_short_series(spark, awkward):
    assert forecast_runs.run_published_total_study(spark, awkward).isEmpty()


def test_country_forecast_run_matches_standalone_jobs(spark, awkward, out):
    scorecard = forecast_runs.run_country_forecasts(spark, awkward, out).toPandas()
    assert sorted(scorecard.country) == sorted(
        set(brute_force.read_panel(awkward).country)
    )
    assert (scorecard.reason.isna() == scorecard.naive_rmse_log.notna()).all()
    jobs = {
        "grid_scores": time_series.sarima_country_grid_scores,
        "best_models": time_series.sarima_country_best_models,
        "held_out_forecasts": time_series.sarima_country_forecasts,
        "seasonal_naive_scores": time_series.seasonal_naive_scores,
        "skipped_countries": time_series.forecast_failure_ledger,
    }
    for name, job in jobs.items():
        assert_rows_equal(
            get_layer(spark, out, "forecasts").read(name),
            to_tuples(job(spark, awkward)),
        )


def test_intervals_achieve_nominal_coverage_on_holdout(spark, tmp_path):
    ar = brute_force.lag_polynomial(0.4, 0.2, 0)
    ma = brute_force.lag_polynomial(0, 0, -0.6)
    arrivals = {
        str(seed): np.expm1(brute_force.simulate_sarima(324, ar, ma, seed))
        for seed in range(200)
    }
    panel = awkward_tables.panel(
        {name: list(enumerate(values[:-24])) for name, values in arrivals.items()}
    )
    source = awkward_tables.save(tmp_path, panel_snapshot=panel)
    rows = time_series.sarima_forecast_intervals(spark, source, coverage=0.8).collect()
    covered = [
        row.lower <= arrivals[row.country][row.step - 25] <= row.upper for row in rows
    ]
    assert len(rows) == 200 * 24 and np.mean(covered) == pytest.approx(0.8, abs=0.05)


def test_intervals_contain_forecasts_and_std_errors_never_decrease(spark, awkward):
    intervals = time_series.sarima_forecast_intervals(spark, awkward)
    forecasts = time_series.sarima_future_forecast(spark, awkward)
    assert_rows_equal(intervals.select(forecasts.columns), to_tuples(forecasts))
    rows = intervals.toPandas().sort_values("step")
    assert rows.predicted.between(rows.lower, rows.upper).all()
    assert rows.groupby("country").std_error_log.is_monotonic_increasing.all()
    assert (rows.std_error_log[rows.country == "Constant"] == 0).all()
