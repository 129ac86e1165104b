"""Tests comparing regressions and permutation importance with a least-squares reference implementation."""

import numpy as np
import pyarrow as pa

from panelkit.operators import regression
from panelkit.operators.panel import DRIVERS
from panelkit.plans import driver_analysis, driver_analysis_sql
from panelkit.plans.workspace import get_layer
from tests import awkward_tables, brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    to_tuples,
)


def read_complete_rows(source):
    return brute_force.read_panel(source).dropna(subset=["y", *DRIVERS])


def fit(pdf):
    return brute_force.fit_standardized_ols(
        pdf[list(DRIVERS)].to_numpy(), pdf.y.to_numpy()
    )


def test_pooled_regression(spark, source):
    pdf = read_complete_rows(source)
    weights, r2 = fit(pdf)
    expected = [
        (name, weight, pdf.y.mean(), r2, len(pdf))
        for name, weight in zip(DRIVERS, weights)
    ]
    assert_rows_equal(
        driver_analysis.standardized_driver_regression(spark, source), expected
    )


def test_regression_per_country_with_constant_and_collinear_columns(spark, source):
    expected = []
    for country, pdf in read_complete_rows(source).groupby("country"):
        if len(pdf) >= 20:
            weights, r2 = fit(pdf)
            expected.append((country, len(pdf), r2, *weights))
    assert_rows_equal(
        driver_analysis.country_driver_regressions(spark, source), expected
    )


def test_standardized_regression_is_scale_invariant(spark, awkward, tmp_path):
    pdf = brute_force.read_panel(awkward).assign(
        hotel_rate=lambda df: df.hotel_rate * 1e-20,
        traffic_volume=lambda df: df.traffic_volume * 1e20,
    )
    rescaled = awkward_tables.save(
        tmp_path, panel_snapshot=pa.Table.from_pandas(pdf, awkward_tables.PANEL_SCHEMA)
    )
    job = driver_analysis.standardized_driver_regression
    assert_rows_equal(job(spark, rescaled), to_tuples(job(spark, awkward)))


def test_permutation_importance_is_near_expected_value_and_deterministic(
    spark, source, either_way
):
    pdf = read_complete_rows(source)
    var_ratios = dict(zip(DRIVERS, fit(pdf)[0] ** 2 / np.var(pdf.y)))
    result = to_tuples(driver_analysis.driver_permutation_importance(spark, source))
    assert_rows_equal(
        [(row[0], *row[2:]) for row in result],
        [(name, 2 * ratio, len(pdf)) for name, ratio in var_ratios.items()],
    )
    for name, importance, expected, n in result:
        assert importance != expected
        assert abs(importance - expected) < 4 * np.sqrt(
            var_ratios[name] * (1 + var_ratios[name]) / n
        )
    assert_rows_equal(
        driver_analysis.driver_permutation_importance(spark, source), result
    )


def test_permutations_are_global_regardless_of_partitioning(spark, sample, either_way):
    pdf = read_complete_rows(sample).set_index("row_id")
    effects = (
        (pdf[list(DRIVERS)] - pdf[list(DRIVERS)].mean())
        / pdf[list(DRIVERS)].std(ddof=0)
    ) * fit(pdf)[0]
    residuals = pdf.y - pdf.y.mean() - effects.sum(axis=1)
    ids = spark.createDataFrame(pa.table({"row_id": pdf.index}))
    sort_keys = ids.selectExpr(
        "row_id", *(f"xxhash64(row_id, 42, {i})" for i in range(11))
    ).toPandas()
    base_order, *permutations = (
        sort_keys.sort_values(name).row_id for name in sort_keys.columns[1:]
    )
    errors = [
        residuals[base_order].to_numpy()[:, None]
        + effects.loc[base_order].to_numpy()
        - effects.loc[perm].to_numpy()
        for perm in permutations
    ]
    r2_drops = (
        np.mean(np.square(errors), axis=(0, 1)) - np.mean(residuals**2)
    ) / np.var(pdf.y)
    actual = driver_analysis.driver_permutation_importance(spark, sample)
    assert_rows_equal(actual.select("feature", "importance"), zip(DRIVERS, r2_drops))


def test_permutations_keep_duplicates_and_skip_rows_with_missing_ids_or_values(spark):
    valid_rows = [
        (i, float(i % 7), 1e9 + i * i % 11, float(i % 5 + i % 7))
        for i in [*range(40), 3, 3, 8]
    ]
    invalid_rows = [
        (None, 9.0, 1e9, 2.0),
        (50, None, 1e9, 2.0),
        (51, 1.0, float("nan"), 2.0),
        (52, 1.0, 1e9, None),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "row_id long, a double, b double, y double"
    )
    model = regression.fit_pooled(df, ["a", "b"], "y")

    def compute_importance(input_df):
        return regression.compute_permutation_importance(
            input_df, model, ["a", "b"], "y", "row_id", repeats=3
        )

    hashed_rows = np.array(
        to_tuples(
            df.dropna().selectExpr(
                "*", *(f"xxhash64(row_id, 42, {i})" for i in range(4))
            )
        )
    )
    effects = (hashed_rows[:, 1:3] - model.means) * model.slopes
    residuals = hashed_rows[:, 3] - model.target_mean - effects.sum(axis=1)
    base_order, *permutations = np.argsort(hashed_rows[:, 4:], axis=0).T
    errors = [
        residuals[base_order, None] + effects[base_order] - effects[perm]
        for perm in permutations
    ]
    r2_drops = (
        np.mean(np.square(errors), axis=(0, 1)) - np.mean(residuals**2)
    ) / model.target_variance
    assert_rows_equal(
        compute_importance(df).select("feature", "importance"), zip("ab", r2_drops)
    )
    assert compute_importance(df.where("row_id IS NULL")).isEmpty()


def test_pooled_lag_regression(spark, source, either_way):
    pdf = brute_force.read_panel(source)
    angle = 2 * np.pi * pdf.month.map(lambda day: day.month) / 12
    features = {f"lag_{k}": pdf.groupby("country").y.shift(k) for k in (1, 2, 3, 6, 12)}
    features |= {"sin": np.sin(angle), "cos": np.cos(angle), "one": 1.0}
    pdf = pdf.assign(
        **features, held_out=pdf.groupby("country").cumcount(ascending=False) < 24
    )
    pdf = pdf.dropna(subset=["y", *features])
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    predicted = (
        test[list(features)] @ np.linalg.lstsq(train[list(features)], train.y)[0]
    )
    expected = zip(test.row_id.tolist(), test.country, test.month, test.y, predicted)
    assert_rows_equal(driver_analysis.pooled_lag_regression(spark, source), expected)


def test_constant_arrivals(spark, tmp_path):
    source = awkward_tables.save(
        tmp_path,
        panel_snapshot=awkward_tables.panel({"A": [(i, 9.0) for i in range(60)]}),
    )
    coefficients = driver_analysis.standardized_driver_regression(
        spark, source
    ).collect()
    assert {(row.coefficient, row.r2) for row in coefficients} == {(0, 1)}
    assert driver_analysis.driver_permutation_importance(spark, source).isEmpty()
    assert [
        row.predicted_log
        for row in driver_analysis.pooled_lag_regression(spark, source).collect()
    ] == [None] * 24


def test_scorecard_and_report_tables(spark, source, out):
    scorecard = driver_analysis.run_driver_analysis(spark, source, out)
    corr_matrix = to_tuples(
        run_duckdb_query(source, driver_analysis_sql.DRIVER_CORRELATIONS)
    )
    pooled = {
        a: correlation for a, b, _, correlation in corr_matrix if b == "log_arrivals"
    }
    means = {
        name: (mean, n)
        for level, name, n, mean in to_tuples(
            run_duckdb_query(source, driver_analysis_sql.MEAN_CORRELATIONS)
        )
    }
    weights = fit(read_complete_rows(source))[0]
    assert_rows_equal(
        scorecard,
        [
            (name, pooled[name], *means[name], weight)
            for name, weight in zip(DRIVERS, weights)
        ],
    )

    report = get_layer(spark, out, "driver_analysis")
    assert_matches_sql(
        report.read("country_aircraft_correlation"),
        source,
        driver_analysis_sql.COUNTRY_AIRCRAFT_CORRELATIONS,
    )
    assert len(report.table_names()) == 7
    for name in report.table_names():
        assert_rows_equal(
            report.read(name), to_tuples(getattr(driver_analysis, name)(spark, source))
        )
