"""Jobs compared with independent DuckDB statements on the smallest tables
and on the table copy with nulls, repeated rows and repeated keys."""

import pytest

from panelatlas.plans import jobs
from panelatlas.plans import reference_sql as ref

from .compare import assert_same_rows
from .conftest import tables

# A mean rounded to two decimals may land 0.01 apart when the unrounded
# means of two engines straddle a rounding boundary by summation order.
ROUNDED = 0.0100001

CASES = [
    (jobs.ingest_panel, ref.INGESTED_PANEL_SQL),
    (jobs.validate_panel, ref.PANEL_PROBLEMS_SQL),
    (jobs.load_boundaries, ref.LOADED_FEATURES_SQL),
    (jobs.validate_boundaries, ref.QUARANTINED_FEATURES_SQL),
    (jobs.normalize_names, ref.NORMALIZED_NAMES_SQL),
    (jobs.derive_feature_keys, ref.STAGE_ONE_FEATURE_KEYS_SQL),
    (jobs.ensure_feature_key, ref.STAGE_TWO_FEATURE_KEYS_SQL),
    (jobs.coerce_numeric, ref.PARSED_INDICATORS_SQL),
    (jobs.fill_sentinel, ref.SENTINEL_TEXT_SQL),
    (jobs.keep_matched, ref.MATCHED_ROWS_SQL),
    (jobs.table_counts, ref.TABLE_COUNTS_SQL),
    (jobs.distinct_keys, ref.DISTINCT_KEYS_SQL),
    (jobs.matched_keys, ref.MATCHED_KEYS_SQL),
    (jobs.unmatched_keys, ref.UNMATCHED_KEYS_SQL),
    (jobs.unmatched_sample, ref.UNMATCHED_SAMPLE_SQL),
    (jobs.reconciliation_report, ref.RECONCILIATION_REPORT_SQL),
    (jobs.key_collisions, ref.KEY_COLLISIONS_SQL),
    (jobs.repeated_key_years, ref.REPEATED_KEY_YEARS_SQL),
    (jobs.missing_counts, ref.MISSING_COUNTS_SQL),
    (jobs.order_panel, ref.ORDERED_ROWS_SQL),
    (jobs.interpolate_linear, ref.INTERPOLATED_ROWS_SQL),
    (jobs.fill_median, ref.FILL_MEDIANS_SQL),
    (jobs.prepare_panel_keep, ref.PROCESSED_PANEL_KEEP_SQL),
    (jobs.prepare_panel_impute, ref.PROCESSED_PANEL_IMPUTE_SQL),
    (jobs.entity_label, ref.KEPT_LABELS_SQL),
    (jobs.entity_mean, ref.KEPT_MEANS_SQL),
    (jobs.entity_latest, ref.KEPT_LATEST_SQL),
    (jobs.entity_trend, ref.KEPT_TRENDS_SQL),
    (jobs.entity_profile, ref.KEPT_PROFILES_SQL),
    (jobs.entity_profile_imputed, ref.IMPUTED_PROFILES_SQL),
    (jobs.complete_cases, ref.COMPLETE_PROFILES_SQL),
    (jobs.imputation_effect, ref.IMPUTATION_EFFECT_SQL),
    (jobs.format_metrics, ref.ROUNDED_MEASURES_SQL, ROUNDED),
    (jobs.latest_period, ref.LATEST_YEAR_ROWS_SQL),
    (jobs.latest_period_means, ref.LATEST_YEAR_MEANS_SQL, ROUNDED),
    (jobs.distinct_periods, ref.DISTINCT_YEARS_SQL),
    (jobs.nest_series, ref.NESTED_SERIES_SQL),
    (jobs.extremes, ref.EXTREMES_SQL, ROUNDED),
    (jobs.features_without_data, ref.FEATURES_WITHOUT_DATA_SQL),
    (jobs.assemble_features, ref.CLUSTERING_FEATURES_SQL),
    (jobs.standardize_features, ref.STANDARDIZED_FEATURES_SQL),
    (jobs.kmeans_quantile_init, ref.QUANTILE_START_CLUSTERS_SQL),
    (jobs.current_region_years, ref.CURRENT_REGION_YEARS_SQL),
    (jobs.compare_releases, ref.RELEASE_CHANGES_SQL),
    (jobs.propose_name_matches, ref.NAME_PROPOSALS_SQL),
    (jobs.province_report, ref.PROVINCE_YEARS_SQL, 2e-6),
    (jobs.project_indicators, ref.PROJECTIONS_SQL, 2e-6),
]


CASES = [c if len(c) == 3 else (*c, 1e-9) for c in CASES]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql, tol):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder, tol)
