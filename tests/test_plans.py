"""Physical plans: no Python evaluation or Cartesian products on the main
paths, bounded top-k operators, filters and pruning pushed to the scan."""

from __future__ import annotations

import pytest

from shoplens.plans import  category_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_global_top_is_bounded(spark, small_dir):
    assert "TakeOrderedAndProject" in optimized_of(category_reports.category_top10(spark, small_dir))


def test_date_bounds_reach_the_scan(spark, small_dir):
    plan = optimized_of(category_reports.category_top10(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-03)" in plan


def test_all_tasks_meet_counts_by_equal_keys(spark, small_dir):
    assert "BroadcastNestedLoopJoin" not in plan_of(category_reports.category_top10_all_tasks(spark, small_dir))
