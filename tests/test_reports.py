"""Tests for features, distributions and the output files of reporting jobs."""

import csv
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from panelkit.operators import distribution, series
from panelkit.operators.panel import MEASURES
from panelkit.operators.staging import TOTAL_LABEL
from panelkit.plans import audits, exploration, feature_tables, mart_layer
from panelkit.plans.sql_terms import parse_iso_date
from panelkit.plans.workspace import get_layer
from tests import brute_force
from tests.awkward_tables import panel, save, table
from tests.compare import assert_rows_equal, run_duckdb_query, to_tuples


def written(spark, out, layer_name, table_name):
    """Read the rows of a published CSV table in file order."""
    (data_dir,) = get_layer(spark, out, layer_name).table(table_name).data_paths()
    rows = []
    for path in sorted(Path(data_dir).glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_features_of_a_doubling_series(spark, tmp_path):
    values = [1.0, 3.0, 7.0, 15.0, 31.0]
    rows_by_country = {
        "A": list(enumerate(values)),
        "Null": list(enumerate([1.0, 3.0, None, 15.0, 31.0])),
        "Gap": [(0, 1.0), (2, 3.0)],
    }
    source = save(tmp_path, panel_snapshot=panel(rows_by_country))
    log_step = math.log(2)
    columns = [
        "country",
        "log_arrivals_lag_1",
        "log_arrivals_rollmean_3",
        "log_arrivals_rollstd_3",
        "arrivals_pct_change_1",
    ]
    latest_df = feature_tables.engineer_panel_features(spark, source).filter(
        "month_num = 5 OR (country = 'Gap' AND month_num = 3)"
    )
    assert_rows_equal(
        latest_df.select(columns),
        [
            ("A", 4 * log_step, 3 * log_step, log_step, 16 / 15),
            ("Null", 4 * log_step, None, None, 16 / 15),
            ("Gap", log_step, None, None, 2.0),
        ],
    )
    calendar_lags = feature_tables.calendar_lag_features(spark, source).filter(
        "country = 'Gap' AND month(month) = 3"
    )
    assert_rows_equal(
        calendar_lags.select("log_arrivals_lag_1", "log_arrivals_lag_2"),
        [(None, log_step)],
    )


def test_feature_ranking_handles_constant_targets_and_near_constant_features(
    spark, tmp_path
):
    rows_by_country = {
        "Flat": [(i, 5.0) for i in range(10)],
        "Short": [(i, float(i)) for i in range(9)],
        "June and December": [(5 + 6 * i, 1.1**i * 100 - 1) for i in range(12)],
    }
    scores = feature_tables.rank_features_by_country(
        spark, save(tmp_path, panel_snapshot=panel(rows_by_country))
    )
    r2 = {(row.country, row.feature): row.r2 for row in scores.collect()}
    assert r2["Flat", "year"] == 1 and ("Short", "year") not in r2
    assert (
        r2["June and December", "month_sin"]
        == r2["June and December", "log_arrivals_diff_1"]
        == 0
    )
    assert r2["June and December", "log_arrivals_lag_1"] == pytest.approx(1)


def test_csv_exports_are_sorted(spark, awkward, out):
    feature_tables.rank_features_by_country(spark, awkward, out)
    ranking = [
        (row["country"], -float(row["r2"]))
        for row in written(spark, out, "features", "important_features")
    ]
    mart_layer.export_panel_snapshot(spark, awkward, out)
    snapshot = [
        (row["country"], row["month"])
        for row in written(
            spark, out, "exports", "visitor_prediction_features_snapshot"
        )
    ]
    totals = written(spark, out, "exports", "total_visitor_arrivals_monthly")
    for sort_keys in (ranking, snapshot, [row["month"] for row in totals]):
        assert sort_keys and sort_keys == sorted(sort_keys)
    expected_totals = (
        brute_force.read_panel(awkward)
        .groupby("month")
        .visitor_arrivals.sum(min_count=1)
        .dropna()
    )
    assert [
        float(row["total_visitor_arrivals"]) for row in totals
    ] == expected_totals.tolist()


def test_report_is_fully_overwritten_and_matches_job_outputs(
    spark, awkward, out, tmp_path
):
    exploration.run_eda_report(
        spark, save(tmp_path, panel_snapshot=panel({"Only": [(0, 1.0)]})), out
    )
    exploration.run_eda_report(spark, awkward, out)
    report = get_layer(spark, out, "eda_report")
    assert len(report.table_names()) == 13
    for name in set(report.table_names()) - {"panel_overview"}:
        assert_rows_equal(
            report.read(name), to_tuples(getattr(exploration, name)(spark, awkward))
        )


def test_exact_percentiles_of_pathological_distributions(spark, either_way):
    rng = np.random.default_rng(0)
    groups = {
        "one value": np.array([7.0]),
        "ties": rng.integers(-2, 3, 999).astype(float),
        "narrow": 1e9 + rng.integers(0, 10**6, 5000) * 2.0**-23,
        "nested": 1
        + np.concatenate([rng.random(700) * 10.0**-power for power in (2, 6, 10, 14)]),
        "vast": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
    }
    names = [name for name, values in groups.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    )
    percentiles = [0, 1, 25, 50, 60, 99, 100]
    for name, n_values, actual in distribution.compute_exact_percentiles(
        df, ["name"], percentiles
    ).collect():
        assert n_values == len(groups[name])
        np.testing.assert_allclose(
            actual,
            np.percentile(groups.pop(name), percentiles),
            rtol=1e-9 if name == "vast" else 1e-15,
        )
    assert not groups


def test_quantile_binning_deduplicates_edges_and_skips_constant_groups(spark):
    rows = [("a", float(value)) for value in (1, 1, 1, 2, 3, 4, 5)] + [
        ("constant", 2.0)
    ] * 3
    df = spark.createDataFrame(rows, "name string, value double")
    edges = df.join(distribution.compute_quantile_edges(df, ["name"]), "name")
    binned = edges.withColumn(
        "bin", distribution.assign_quantile_bin("value")
    ).selectExpr("bin", "edges[bin] AS upper_edge")
    expected = [(1, 1.4, 3), (2, 2.6, 1), (3, 3.8, 1), (4, 5.0, 2)]
    assert_rows_equal(binned.groupBy("bin", "upper_edge").count(), expected)


def test_histogram_includes_maximum_in_last_bin_and_pads_zero_width_range(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", 10.0), ("constant", 2.0)], "name string, value double"
    )
    expected = [
        ("a", 1, 0.0, 5.0, 1),
        ("a", 2, 5.0, 10.0, 1),
        ("constant", 1, 1.5, 2.0, 0),
        ("constant", 2, 2.0, 2.5, 1),
    ]
    assert_rows_equal(distribution.compute_histogram(df, "name", 2), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, source):
    pdf = brute_force.read_panel(source)
    estimates = exploration.approx_feature_quantiles(spark, source).collect()
    assert len(estimates) == 7 * len(MEASURES)
    for feature, percentile, n_values, estimate in estimates:
        values = np.sort(pdf[feature].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            n_values == len(values)
            and abs(ranks - n_values * percentile / 100).min() <= 0.001 * n_values + 1
        )


def test_approx_coverage_matches_exact_counts(spark, source):
    exact = run_duckdb_query(
        source,
        f"""SELECT year(day), count(*), count(DISTINCT ticker), count(DISTINCT (ticker, day))
        FROM (SELECT ticker, {parse_iso_date("quote_date")} AS day FROM fx_quotes) WHERE day IS NOT NULL GROUP BY 1""",
    )
    assert_rows_equal(audits.approx_fx_coverage(spark, source), to_tuples(exact))


def test_approx_coverage_above_sketch_capacity_ignores_order_and_duplicates(spark):
    quotes = spark.range(200_000).selectExpr(
        "string(id DIV 4) AS ticker", "concat('2024-01-0', id % 4 + 1) AS quote_date"
    )
    baseline, duplicated = (
        audits.fx.estimate_coverage(df).first()
        for df in (quotes, quotes.union(quotes).repartition(3))
    )
    assert baseline[2:] == duplicated[2:] == pytest.approx((50_000, 200_000), rel=0.05)


@pytest.mark.parametrize("listed_keys", [1000, 1])
def test_row_numbers_for_long_series_with_null_keys_and_ties(
    spark, tiny_groups, monkeypatch, listed_keys
):
    monkeypatch.setattr(series, "MAX_LISTED_KEYS", listed_keys)
    lengths = {None: 150, "long": 400, "short": 5}
    df = spark.createDataFrame(
        [(key, i // 3) for key, n in lengths.items() for i in range(n)],
        "key string, time int",
    )
    expected = [(key, i // 3, i + 1, n) for key, n in lengths.items() for i in range(n)]
    assert_rows_equal(
        series.Series.of(df.repartition(5), "key", ["time"]).numbered(), expected
    )


def test_published_total_report_excludes_country_rows_and_counts_restatements(
    spark, tmp_path, out
):
    rows = [
        ("Alpha", "1", "1", "1"),
        (TOTAL_LABEL, "300", "0", "100"),
        (TOTAL_LABEL, "na", None, "50"),
    ]
    source = save(
        tmp_path, arrivals_wide=table("data_series _2024jan _2020feb _2022jan", rows)
    )
    report = exploration.run_published_total_report(spark, source, out)
    expected = [
        ("season", 1, 3, 150.0, None),
        ("season", 2, 1, 0.0, None),
        ("year", 2020, 1, 0.0, None),
    ]
    expected += [("year", 2022, 2, 150.0, None), ("year", 2024, 1, 300.0, 100.0)]
    assert_rows_equal(
        report.filter("lower_edge IS NULL").select(report.columns[:5]), expected
    )
    nonempty_bins = report.filter("section = 'histogram' AND n_values = 1")
    assert sorted(row.position for row in nonempty_bins.collect()) == [1, 7, 14, 40]
    exported = written(
        spark, out, "published_total_report", "total_visitor_arrivals_monthly"
    )
    assert [(row["month"], row["total_visitor_arrivals"]) for row in exported] == [
        ("2020-02-01", "0.0"),
        ("2022-01-01", "50.0"),
        ("2022-01-01", "100.0"),
        ("2024-01-01", "300.0"),
    ]
