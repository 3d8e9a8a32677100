"""Jobs with exactly defined results match their reference SQL on typical and edge-case panels."""

import pytest

from tests.checks import assert_matches_sql
from wagepanel.plans import (
    diagnostics,
    diagnostics_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    panel,
    panel_sql,
    quality,
    quality_sql,
    segmentation,
    segmentation_sql,
    training,
    training_sql,
)
from wagepanel.streaming import deliveries, deliveries_sql, fieldwork, fieldwork_sql

SQL = {
    ingest.load_waves: ingest_sql.LOADED_WAVES,
    ingest.records_per_wave: ingest_sql.RECORDS_PER_WAVE,
    ingest.harmonised_records: ingest_sql.HARMONISED_RECORDS,
    ingest.prepare_population: ingest_sql.PREPARED_POPULATION,
    ingest.replace_wave: ingest_sql.STORE_TOTALS,
    ingest.validate_delivery_files: ingest_sql.FILE_VALIDATION_RESULTS,
    ingest.unknown_periods: ingest_sql.UNKNOWN_PERIODS,
    ingest.load_deliveries: ingest_sql.DELIVERED_ROWS,
    ingest.delivery_outcomes: ingest_sql.DELIVERY_OUTCOMES,
    ingest.merge_deliveries: ingest_sql.MERGED_WAVES,
    quality.period_audit: quality_sql.PERIOD_AUDIT,
    quality.numeric_coercion_audit: quality_sql.NUMERIC_COERCION_AUDIT,
    quality.code_harmonisation_audit: quality_sql.CODE_HARMONISATION_AUDIT,
    quality.missingness_report: quality_sql.MISSINGNESS_REPORT,
    quality.missingness_by_cause: quality_sql.MISSINGNESS_BY_CAUSE,
    quality.complete_cases: quality_sql.COMPLETE_CASES,
    quality.key_uniqueness: quality_sql.KEY_UNIQUENESS,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.duplicate_records: quality_sql.DUPLICATE_RECORDS,
    quality.distinct_records: quality_sql.DISTINCT_RECORDS,
    quality.exclusion_waterfall: quality_sql.EXCLUSION_WATERFALL,
    quality.excluded_records: quality_sql.EXCLUDED_RECORDS,
    quality.retention_by_wave: quality_sql.RETENTION_BY_WAVE,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.category_distribution: exploration_sql.CATEGORY_DISTRIBUTION,
    exploration.mean_median_gap: exploration_sql.MEAN_MEDIAN_GAP,
    exploration.salary_quantile_table: exploration_sql.SALARY_QUANTILE_TABLE,
    exploration.weighted_salary_estimates: exploration_sql.WEIGHTED_SALARY_ESTIMATES,
    exploration.salary_histogram: exploration_sql.SALARY_HISTOGRAM,
    exploration.wave_drift: exploration_sql.WAVE_DRIFT,
    exploration.top_salaries: exploration_sql.TOP_SALARIES,
    exploration.decode_labels: exploration_sql.LABELLED_RECORDS,
    panel.panel_depth: panel_sql.PANEL_DEPTH,
    panel.panel_transitions: panel_sql.PANEL_TRANSITIONS,
    panel.panel_salary_change: panel_sql.PANEL_SALARY_CHANGE,
    features.standardise_features: features_sql.STANDARDISED_FEATURES,
    features.category_index: features_sql.CATEGORY_INDEX,
    features.encode_features: features_sql.ENCODED_FEATURES,
    features.temporal_split: features_sql.TEMPORAL_SPLIT,
    segmentation.assign_segments: segmentation_sql.SEGMENT_ASSIGNMENTS,
    segmentation.segment_profile: segmentation_sql.SEGMENT_PROFILE,
    training.baseline_models: training_sql.BASELINE_ERRORS,
    diagnostics.score_residuals: diagnostics_sql.RESIDUALS,
    diagnostics.regression_metrics: diagnostics_sql.REGRESSION_METRICS,
    diagnostics.error_by_group: diagnostics_sql.ERROR_BY_GROUP,
    diagnostics.error_by_salary_band: diagnostics_sql.ERROR_BY_SALARY_BAND,
    diagnostics.error_by_segment: diagnostics_sql.ERROR_BY_SEGMENT,
    diagnostics.actual_vs_predicted_bins: diagnostics_sql.ACTUAL_VS_PREDICTED_BINS,
    diagnostics.residual_bins: diagnostics_sql.RESIDUAL_BINS,
    deliveries.stream_prepare_deliveries: deliveries_sql.PREPARED_DELIVERIES,
    deliveries.stream_latest_records: deliveries_sql.LATEST_RECORDS,
    fieldwork.stream_exclusion_waterfall: fieldwork_sql.WATERFALL_BY_AREA,
    fieldwork.stream_duplicate_keys: fieldwork_sql.FLAGGED_KEYS,
    fieldwork.stream_error_monitor: fieldwork_sql.DAILY_ERRORS,
}

# Jobs that divide by a variance, standard deviation or range.
JOBS_REQUIRING_VARIANCE = [
    exploration.numeric_summary,
    exploration.correlation_matrix,
    exploration.salary_histogram,
    features.standardise_features,
    segmentation.assign_segments,
    training.baseline_models,
    diagnostics.regression_metrics,
]

# Jobs that use a lookup table.
JOBS_REQUIRING_LOOKUPS = [
    exploration.decode_labels,
    segmentation.assign_segments,
    segmentation.segment_profile,
    diagnostics.score_residuals,
    diagnostics.regression_metrics,
    diagnostics.error_by_segment,
    fieldwork.stream_error_monitor,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(SQL)
def test_matches_sql_on_sample_panel(spark, small_panel, job):
    assert_matches_sql(job(spark, small_panel), small_panel, SQL[job])


@parametrize_jobs(SQL)
def test_matches_sql_on_dirty_skewed_data_non_utc(
    spark, awkward_panel, as_if_large, configure, job
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert_matches_sql(job(spark, awkward_panel), awkward_panel, SQL[job])


@parametrize_jobs(SQL)
def test_matches_sql_on_empty_panel(spark, empty_panel, job):
    assert_matches_sql(job(spark, empty_panel), empty_panel, SQL[job])


@parametrize_jobs(JOBS_REQUIRING_VARIANCE)
def test_matches_sql_with_zero_variance(spark, constant_panel, job):
    assert_matches_sql(job(spark, constant_panel), constant_panel, SQL[job])


@parametrize_jobs(JOBS_REQUIRING_LOOKUPS)
def test_matches_sql_with_empty_lookup_tables(spark, bare_panel, job):
    assert_matches_sql(job(spark, bare_panel), bare_panel, SQL[job])
