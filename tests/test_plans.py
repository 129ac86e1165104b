"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from panelkit import session
from panelkit.operators import features, forecasting, fx, joins, mart, panel
from panelkit.operators.series import Series, number_rows_by_range_partition
from panelkit.plans import (
    audits,
    driver_analysis,
    exploration,
    feature_tables,
    landing,
    mart_layer,
    raw_layer,
    time_series,
)
from panelkit.plans.staging_inputs import RawTables
from panelkit.plans.workspace import read_panel
from panelkit.sources import holidays, inputs
from panelkit.sources.inputs import read_table
from tests.compare import assert_rows_equal, to_tuples


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def test_features_use_one_shuffle_and_one_window(spark, sample, plan):
    plan_text = plan(features.build_panel_features(read_panel(spark, sample)))
    assert (
        count("Exchange", plan_text),
        count("Sort", plan_text),
        count("Window", plan_text),
    ) == (1, 1, 1)


def test_mart_avoids_python_udfs_and_cross_joins(spark, sample, plan):
    tables = RawTables(spark, sample)
    plan_text = plan(
        mart.build_mart(
            tables.all_staged(*mart_layer.MART_INPUTS), tables.read("country_aliases")
        )
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(("n_names", "shuffles"), [(2, 1), (100, 2)])
def test_mart_preaggregates_before_high_fanout_alias_join(
    spark, awkward, plan, n_names, shuffles
):
    aliases = spark.range(n_names).selectExpr(
        "'Alpha' AS country", "string(id) AS country_mapping"
    )
    plan_text = plan(
        mart.build_mart(
            RawTables(spark, awkward).all_staged(*mart_layer.MART_INPUTS), aliases
        )
    )
    # The holiday count adds one more shuffle on the same keys.
    assert (
        len(re.findall(r"hashpartitioning\(country#\d+, month#\d+", plan_text))
        == shuffles + 1
    )


def test_sheet_is_filtered_by_label_before_unpivot(spark, sample, plan):
    plan_text = plan(RawTables(spark, sample).staged("total_visitor_arrivals_monthly"))
    assert plan_text.index("Total International") < plan_text.index("posexplode")
    assert (
        "StringContains(data_series,Total International" in plan_text
        and count("Exchange", plan_text) == 0
    )


def test_only_small_tables_are_repartitioned(spark, sample, plan):
    sheet = read_table(spark, sample, "arrivals_wide")
    assert count("Exchange", plan(session.repartition_if_small(sheet))) == 1
    assert (
        count("Exchange", plan(session.repartition_if_small(sheet, bytes_per_task=100)))
        == 0
    )


def test_correlations_shuffle_only_partial_aggregates(spark, sample, plan):
    plan_text = plan(exploration.mart_correlation_matrix(spark, sample))
    assert count("Exchange", plan_text) == 1 and "partial_covar_pop" in plan_text
    assert not re.search(r"Condition : .*array_distinct", plan_text)


def test_permutations_are_aggregated_by_position_before_shuffle(spark, sample, plan):
    importance = driver_analysis.driver_permutation_importance(spark, sample)
    n_rows = importance.collect()[0].n_rows
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        plan(importance),
    )
    assert 0.9 * n_rows < sum(map(float, shuffle_row_counts)) < 2 * n_rows


@pytest.mark.parametrize(
    ("limit", "strategy"), [(12, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_aligned_series_ranges_respect_broadcast_limit(
    spark, plan, monkeypatch, limit, strategy
):
    monkeypatch.setattr("panelkit.operators.series.MAX_BROADCAST_RANGES", limit)
    df = spark.range(90).selectExpr("id", "nullif(id % 3, 2) AS key")
    with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        numbered = number_rows_by_range_partition(
            df, "key", [-F.col("id")], n_ranges=4, few_keys=True, n_aligned=3
        )
        assert count(strategy, plan(numbered)) == 1
        assert_rows_equal(
            numbered.drop("key"), [(i, 30 - i // 3, 30) for i in range(90)]
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan):
    assert "GreaterThanOrEqual(month,2008-01-01)" in plan(
        exploration.target_correlations(spark, sample)
    )
    assert "ReadSchema: struct<country:string,visitor_arrivals:double>" in plan(
        exploration.top_countries_by_arrivals(spark, sample)
    )


def test_reports_read_only_required_countries_and_months(spark, sample, plan):
    assert "In(country, " in plan(exploration.top_country_trends(spark, sample))
    months_read = set(
        re.findall(
            r"_\d{4}\w+(?=:string)", plan(audits.mart_fanout_audit(spark, sample))
        )
    )
    assert 0 < len(months_read) < 100


def test_each_document_and_quote_is_parsed_once(spark, sample, plan):
    plan_text = plan(
        holidays.parse_holiday_dates(read_table(spark, sample, "lake_files"))
    )
    assert (
        plan_text.count("parseJson") == 1
        and "StringStartsWith(path,raw/public_holidays/)" in plan_text
    )
    plan_text = plan(fx.filter_valid_quotes(read_table(spark, sample, "fx_quotes")))
    assert count("Generate", plan_text) == 1 and not re.search(
        r"Condition : .*regexp", plan_text
    )


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (exploration.run_eda_report, "panel_snapshot", 10),
        (driver_analysis.run_driver_analysis, "panel_snapshot", 5),
        (feature_tables.engineer_panel_features, "panel_snapshot", 2),
        (landing.export_fx_histories, "fx_quotes", 2),
        (raw_layer.load_public_holidays, "lake_files", 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_stay_within_large_table_scan_limit(
    spark, sample, monkeypatch, job, table, most
):
    n_rows_read = spark.sparkContext.accumulator(0)
    read_optional = inputs.read_optional
    df = read_table(spark, sample, table)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    instrumented_df = df.mapInArrow(count_rows, df.schema)
    monkeypatch.setattr(
        inputs,
        "read_optional",
        lambda *args: instrumented_df if args[-1] == table else read_optional(*args),
    )
    job(spark, sample).toArrow()
    assert 0 < n_rows_read.value / df.count() <= most


def test_holdout_rows_are_limited_before_shuffle(spark, sample, plan):
    series = panel.to_country_series(
        panel.filter_valid_arrivals(read_panel(spark, sample))
    )
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", plan(forecasting.get_holdout_rows(series))
    )


def test_models_are_fitted_and_scored_from_one_scan(spark, sample, plan):
    plan_text = plan(time_series.sarima_country_forecasts(spark, sample))
    assert count("Scan", plan_text) == 1 and "Join" not in plan_text


def test_window_partitions_are_bounded_by_chunk_size_plus_lookback(
    spark, sample, tiny_groups
):
    panel_df = read_panel(spark, sample).withColumn("country", F.lit("One for all"))

    def add_row_number(df, window):
        return df.withColumn("seen", F.row_number().over(window))

    series = Series.of(panel_df, "country", panel.SORT_COLUMNS)
    numbered = series.windowed(add_row_number, look_back=12)
    assert series.piece_rows <= tiny_groups
    assert tuple(numbered.agg(F.max("seen"), F.count("seen")).first()) == (
        series.piece_rows + 12,
        panel_df.count(),
    )


def test_only_skewed_keys_are_salted(spark):
    skewed_df = spark.range(1003).selectExpr(
        "id", "IF(id < 1000, 'crowded', 'plain') AS key"
    )
    salted, replicated = joins.salt_skewed_keys(
        skewed_df, skewed_df.select("key").distinct(), "key", 100
    )
    assert dict(replicated.groupBy("key").count().collect()) == {
        "crowded": 10,
        "plain": 1,
    }
    bucket_sizes = [
        row["count"]
        for row in salted.join(replicated, ["key", joins.SALT_COLUMN])
        .groupBy("key", joins.SALT_COLUMN)
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 1003 and max(bucket_sizes) < 150


@pytest.mark.parametrize(
    ("limit", "strategy"), [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_lookup_respects_broadcast_limit_and_matches_left_join(
    spark, plan, limit, strategy
):
    lookup_df = spark.createDataFrame(
        [(0, 1.0), (0, 1.0), (1, None), (None, 2.0)], "month long, figure double"
    )
    df = spark.range(90).selectExpr("nullif(id % 4, 3) AS month", "id AS country")
    with (
        session.setting(spark, session.MAX_GROUP_ROWS_CONFIG_KEY, str(limit)),
        session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined = joins.LookupTable.of(lookup_df, "month").attach_to(
            df, spread_by="country"
        )
        assert count(strategy, plan(joined)) == 1
        assert_rows_equal(joined, to_tuples(df.join(lookup_df, "month", "left")))


def test_join_with_empty_lookup_returns_nulls(spark):
    lookup = joins.LookupTable.of(
        spark.range(3).filter("id < 0").selectExpr("id", "current_date() AS figure"),
        "id",
    )
    assert_rows_equal(lookup.attach_to(spark.range(1), spread_by="id"), [(0, None)])
