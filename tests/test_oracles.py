"""Every job with a SQL statement of its result is checked against DuckDB.

Runs on the smallest scale and on the copy of the tables with nulls, repeats and repeated
keys, so the dirty cases (NULL keys, malformed counts, repeated deliveries) are covered.
"""

from __future__ import annotations

import pytest

from civicflow.plans import ages as A
from civicflow.plans import census as C
from civicflow.plans import checks as K
from tests.oracle import assert_same

CASES = [
    (C.standardize_rows, C.STANDARDIZE_ROWS_SQL),
    (C.effective_counts, C.EFFECTIVE_COUNTS_SQL),
    (C.province_totals_by_period, C.PROVINCE_TOTALS_SQL),
    (C.national_totals_by_period, C.NATIONAL_TOTALS_SQL),
    (C.regional_rollup_by_period, C.REGIONAL_ROLLUP_SQL),
    (C.year_over_year_change, C.YEAR_OVER_YEAR_SQL),
    (C.flag_population_jumps, C.FLAG_JUMPS_SQL),
    (C.population_rank_within_province, C.RANK_WITHIN_PROVINCE_SQL),
    (C.top_growing_municipalities, C.TOP_GROWING_SQL),
    (C.depopulation_streaks, C.DEPOPULATION_STREAKS_SQL),
    (C.sex_ratio_by_municipality, C.SEX_RATIO_SQL),
    (C.women_share_by_province, C.WOMEN_SHARE_SQL),
    (C.population_wide_by_period, C.POPULATION_WIDE_SQL),
    (C.municipality_size_bands, C.SIZE_BANDS_SQL),
    (C.province_concentration_share, C.CONCENTRATION_SQL),
    (C.population_density, C.DENSITY_SQL),
    (C.impute_missing_parts, C.IMPUTE_SQL),
    (C.reconcile_all_periods, C.RECONCILE_ALL_SQL),
    (C.snapshot_diff_by_code, C.SNAPSHOT_DIFF_BY_CODE_SQL),
    (C.forecast_next_period, C.FORECAST_SQL),
    (C.resolve_successor_chains, C.SUCCESSOR_CHAINS_SQL),
    (C.population_on_current_boundaries, C.CURRENT_BOUNDARIES_SQL),
    (C.register_consistency, C.REGISTER_CONSISTENCY_SQL),
    (C.missing_municipalities_report, C.MISSING_MUNICIPALITIES_SQL),
    (C.municipality_name_history, C.NAME_HISTORY_SQL),
    (C.revision_changes, C.REVISION_CHANGES_SQL),
    (C.municipality_merger_impact, C.MERGER_IMPACT_SQL),
    (C.revision_effect_on_totals, C.REVISION_EFFECT_SQL),
    (C.cluster_municipality_trajectories, C.TRAJECTORIES_SQL),
    (C.migration_balance_proxy, C.MIGRATION_BALANCE_SQL),
    (C.link_names_to_register, C.LINK_NAMES_SQL),
    (C.complete_yearly_series, C.YEARLY_SERIES_SQL),
    (A.age_group_counts, A.AGE_GROUP_COUNTS_SQL),
    (A.age_structure_indicators, A.AGE_STRUCTURE_SQL),
    (A.reconcile_age_counts, A.RECONCILE_AGES_SQL),
    (A.project_population_by_age, A.PROJECT_BY_AGE_SQL),
    (A.estimate_ages_between_deliveries, A.ESTIMATE_BETWEEN_SQL),
    (A.net_migration_by_age, A.NET_MIGRATION_SQL),
    (K.add_fields_in_order, K.ADD_FIELDS_SQL),
    (K.filter_rows_predicate, K.FILTER_ROWS_SQL),
    (K.coerce_total_to_number, K.COERCE_TOTAL_SQL),
    (K.stamp_load_metadata, K.STAMP_LOAD_SQL),
    (K.select_category_slice, K.SELECT_SLICE_SQL),
    (K.align_snapshots, K.ALIGN_SNAPSHOTS_SQL),
    (K.attach_parts, K.ATTACH_PARTS_SQL),
    (K.snapshot_diff, K.SNAPSHOT_DIFF_SQL),
    (K.reconcile_totals, K.RECONCILE_TOTALS_SQL),
    (K.check_summary, K.CHECK_SUMMARY_SQL),
    (K.census_check_suite, K.CENSUS_CHECK_SUITE_SQL),
    (K.latest_per_key, K.LATEST_PER_KEY_SQL),
    (K.batch_row_counts, K.BATCH_ROW_COUNTS_SQL),
    (K.require_columns, K.REQUIRE_COLUMNS_SQL),
    (K.per_batch_window_fields, K.PER_BATCH_WINDOWS_SQL),
    (K.duplicate_key_report, K.DUPLICATE_KEYS_SQL),
    (K.duplicate_deliveries, K.DUPLICATE_DELIVERIES_SQL),
    (K.target_vs_latest_diff, K.TARGET_VS_LATEST_SQL),
    (K.delivery_lateness_report, K.DELIVERY_LATENESS_SQL),
    (K.name_spelling_variants, K.NAME_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
