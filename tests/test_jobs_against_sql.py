"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from panelkit.plans import (
    audits,
    audits_sql,
    driver_analysis,
    driver_analysis_sql,
    exploration,
    exploration_sql,
    feature_tables,
    feature_tables_sql,
    increments,
    increments_sql,
    landing,
    landing_sql,
    mart_layer,
    mart_layer_sql,
    mart_refresh,
    mart_refresh_sql,
    raw_layer,
    raw_layer_sql,
    sql_names,
    sql_names_sql,
    staging_layer,
    staging_layer_sql,
    time_series,
    time_series_sql,
)
from panelkit.streaming import jobs as streams
from panelkit.streaming import jobs_sql as streams_sql
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    landing.select_fx_tickers: landing_sql.CHOSEN_TICKERS,
    landing.export_fx_histories: landing_sql.EXPORTED_HISTORIES,
    landing.plan_holiday_downloads: landing_sql.MISSING_CALENDARS,
    landing.ingest_new_holiday_files: landing_sql.HOLIDAY_MANIFEST,
    raw_layer.load_api_envelopes: raw_layer_sql.ENVELOPE_FIELDS,
    raw_layer.load_csv_tables: raw_layer_sql.CSV_TABLE_CELLS,
    raw_layer.load_fx_csv_files: raw_layer_sql.FX_FILE_PRICES,
    raw_layer.load_public_holidays: raw_layer_sql.PUBLIC_HOLIDAYS,
    raw_layer.run_raw_load: raw_layer_sql.LOAD_COUNTS,
    raw_layer.load_typed_csv_tables: raw_layer_sql.TYPED_CSV_CELLS,
    raw_layer.infer_csv_schemas: raw_layer_sql.CSV_COLUMN_TYPES,
    staging_layer.stage_visitor_arrivals: staging_layer_sql.VISITOR_ARRIVALS,
    staging_layer.stage_total_arrivals: staging_layer_sql.TOTAL_ARRIVALS,
    staging_layer.stage_gdp_monthly: staging_layer_sql.MONTHLY_GDP,
    staging_layer.stage_exchange_rates_monthly: staging_layer_sql.MONTHLY_EXCHANGE_RATES,
    staging_layer.stage_aircraft_monthly: staging_layer_sql.MONTHLY_AIRCRAFT,
    staging_layer.stage_traffic_monthly: staging_layer_sql.MONTHLY_TRAFFIC,
    staging_layer.stage_hotel_monthly: staging_layer_sql.MONTHLY_HOTEL,
    staging_layer.stage_public_holidays_monthly: staging_layer_sql.MONTHLY_HOLIDAYS,
    staging_layer.run_staging_layer: staging_layer_sql.STAGING_SUMMARY,
    staging_layer.arrivals_from_envelopes: staging_layer_sql.ARRIVALS_FROM_PAGES,
    staging_layer.fx_monthly_from_files: staging_layer_sql.RATES_FROM_FILES,
    mart_layer.build_feature_mart: mart_layer_sql.FEATURE_MART,
    mart_layer.run_raw_to_features: mart_layer_sql.MART_KEY_FEATURES,
    mart_layer.run_tickers_to_mart: mart_layer_sql.MART_FROM_SELECTED_TICKERS,
    mart_layer.export_panel_snapshot: mart_layer_sql.EXPORTED_PANEL,
    sql_names.publish_sql_tables: sql_names_sql.PUBLISHED_COLUMNS,
    feature_tables.engineer_panel_features: feature_tables_sql.PANEL_FEATURES,
    feature_tables.engineer_holiday_features: feature_tables_sql.HOLIDAY_FEATURES,
    feature_tables.engineer_total_features: feature_tables_sql.TOTAL_FEATURES,
    feature_tables.rank_features_by_country: feature_tables_sql.COUNTRY_FEATURE_SCORES,
    feature_tables.rank_total_features: feature_tables_sql.TOTAL_FEATURE_SCORES,
    feature_tables.calendar_lag_features: feature_tables_sql.CALENDAR_LAGS,
    exploration.run_eda_report: exploration_sql.PANEL_OVERVIEW,
    exploration.run_published_total_report: exploration_sql.PUBLISHED_TOTAL_REPORT,
    exploration.panel_null_profile: exploration_sql.NULL_PROFILE,
    exploration.top_countries_by_arrivals: exploration_sql.TOP_COUNTRIES,
    exploration.top_country_trends: exploration_sql.TOP_COUNTRY_ROWS,
    exploration.seasonal_profile: exploration_sql.SEASONAL_MEANS,
    exploration.arrivals_histograms: exploration_sql.ARRIVAL_HISTOGRAMS,
    exploration.mart_correlation_matrix: exploration_sql.MEASURE_CORRELATIONS,
    exploration.target_correlations: exploration_sql.ARRIVAL_CORRELATIONS,
    exploration.country_month_coverage: exploration_sql.COUNTRY_COVERAGE,
    exploration.coverage_summary: exploration_sql.COVERAGE_SUMMARY,
    exploration.panel_month_gaps: exploration_sql.MONTH_GAPS,
    exploration.feature_box_stats: exploration_sql.FEATURE_BOXES,
    exploration.arrivals_by_feature_quintile: exploration_sql.ARRIVAL_BOXES_BY_QUINTILE,
    exploration.arrivals_scatter_density: exploration_sql.ARRIVAL_SCATTER,
    exploration.arrivals_box_by_calendar_month: exploration_sql.ARRIVAL_BOXES_BY_MONTH,
    exploration.yearly_feature_change: exploration_sql.YEARLY_MEANS,
    exploration.yearly_total_change: exploration_sql.YEARLY_TOTALS,
    driver_analysis.driver_correlation_matrix: driver_analysis_sql.DRIVER_CORRELATIONS,
    driver_analysis.country_driver_correlations: driver_analysis_sql.COUNTRY_CORRELATIONS,
    driver_analysis.mean_driver_correlations: driver_analysis_sql.MEAN_CORRELATIONS,
    driver_analysis.interaction_correlations: driver_analysis_sql.INTERACTION_CORRELATIONS,
    driver_analysis.aircraft_lag_correlations: driver_analysis_sql.AIRCRAFT_LAG_CORRELATIONS,
    driver_analysis.country_aircraft_correlation: driver_analysis_sql.COUNTRY_AIRCRAFT_CORRELATIONS,
    time_series.holdout_split: time_series_sql.TRAIN_TEST_SPLIT,
    time_series.seasonal_naive_scores: time_series_sql.SEASONAL_NAIVE_ERRORS,
    time_series.forecast_failure_ledger: time_series_sql.SKIPPED_COUNTRIES,
    audits.rejected_holiday_files: audits_sql.REJECTED_HOLIDAY_FILES,
    audits.arrivals_cell_rejects: audits_sql.UNREADABLE_ARRIVAL_CELLS,
    audits.reconcile_total_arrivals: audits_sql.TOTAL_AGAINST_MARKETS,
    audits.series_label_counts: audits_sql.LABEL_COUNTS,
    audits.fx_quote_quality: audits_sql.QUOTE_QUALITY,
    audits.fx_metadata_drift: audits_sql.METADATA_DRIFT,
    audits.country_alias_conflicts: audits_sql.ALIAS_CONFLICTS,
    audits.unmapped_countries: audits_sql.UNMAPPED_COUNTRIES,
    audits.mart_fanout_audit: audits_sql.MART_FANOUT,
    increments.upsert_fx_quotes: increments_sql.CURRENT_QUOTES,
    increments.refresh_fx_monthly: increments_sql.MONTHLY_MEAN_CHANGES,
    increments.append_panel_features: increments_sql.APPENDED_FEATURES,
    mart_refresh.refresh_feature_mart: mart_refresh_sql.AFFECTED_COUNTRY_MONTHS,
    streams.stream_holiday_counts: staging_layer_sql.MONTHLY_HOLIDAYS,
    streams.stream_fx_monthly_rates: streams_sql.MONTHLY_RATES_BY_CODE,
    streams.stream_next_month_features: streams_sql.NEXT_MONTH_FEATURES,
}

# Jobs that use a different code path when a group is too large for a single task.
GROUP_SPLITTING_JOBS = [
    staging_layer.stage_exchange_rates_monthly,
    mart_layer.run_raw_to_features,
    feature_tables.engineer_panel_features,
    feature_tables.rank_features_by_country,
    exploration.feature_box_stats,
    exploration.arrivals_by_feature_quintile,
    exploration.arrivals_box_by_calendar_month,
    driver_analysis.aircraft_lag_correlations,
    time_series.holdout_split,
    time_series.seasonal_naive_scores,
    increments.append_panel_features,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, source, job):
    assert_matches_sql(job(spark, source), source, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize("job", GROUP_SPLITTING_JOBS, ids=lambda job: job.__name__)
def test_splitting_large_groups_preserves_results(spark, sample, tiny_groups, job):
    assert_matches_sql(job(spark, sample), sample, REFERENCE_SQL_BY_JOB[job])
