"""Physical plan checks: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from sparkscrub.plans import hospitals, indicators, validation

PLANNED = [
    (indicators, "clean_city_indicators"),
    (indicators, "impute_indicator_values"),
    (indicators, "resolve_indicator_duplicates"),
    (indicators, "indicator_value_zscores"),
    (indicators, "source_token_counts"),
    (indicators, "city_knn_scores"),
    (hospitals, "clean_hospital_measures"),
    (hospitals, "hospital_knn_scores"),
    (hospitals, "knn_scores_bucketed"),
    (hospitals, "hospital_z_state_share"),
    (validation, "flag_correct_hospitals"),
    (validation, "flight_majority_values"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", PLANNED)
def test_no_python_or_cartesian(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans a {bad}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = indicators.indicator_group_means(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "source" not in text.split("ReadSchema")[1].split("\n")[0]


def test_filter_reaches_scan(spark, small_dir):
    df = validation.flight_reports(spark, small_dir).where("src = 'airtrail'")
    assert "PushedFilters: [IsNotNull(src), EqualTo(src,airtrail)]" in plan_text(df)
