"""Physical plan shapes that matter at scale: scans pruned and filtered, no avoidable sort
aggregation, window or driver-side work on the hot paths."""

from __future__ import annotations

from civicflow.plans import census, checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_effective_counts_hash_aggregates_and_prunes_columns(spark, small_dir):
    df = census.effective_counts(spark, small_dir)
    plan = _plan(df)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "ArrowEvalPython" not in plan  # the name normalisation is pruned when unused
    assert "provincia" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_snapshot_diff_pushes_file_filter_into_scan(spark, small_dir):
    plan = _plan(checks.snapshot_diff(spark, small_dir))
    assert plan.count("FileScan parquet") == 2
    assert "EqualTo(source_file,poblacion2024.csv)" in plan
    assert "EqualTo(source_file,poblacion2025.csv)" in plan


def test_rank_within_province_windows_over_distinct_values(spark, small_dir):
    df = census.population_rank_within_province(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The ranking window's input is the per-(province, population) aggregate.
    window_input = plan.split("Window [sum(n")[1]
    assert "Aggregate [prov_code" in window_input


def test_top_k_per_province_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(census.top_growing_municipalities(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_year_over_year_computes_counts_once(spark, small_dir):
    plan = _plan(census.year_over_year_change(spark, small_dir))
    assert plan.count("padron_rows.parquet") == 1
