"""Physical-plan shapes that keep the jobs scalable."""

from __future__ import annotations

import pytest

from caskline import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


def test_newest_version_is_limited_before_the_shuffle(spark, source):
    plan = plan_of(jobs.stage_sales(spark, source))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    # The partial limit sits below (after, in the printed tree) the exchange.
    assert plan.find("Exchange hashpartitioning(invoice_line_no") < plan.rfind("Partial")


def test_alias_lookups_are_broadcast(spark, source):
    plan = plan_of(jobs.build_fact_sales(spark, source))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", ["vendor_mart", "county_mart", "approx_active_stores",
                                 "check_grid", "vendor_pareto"])
def test_no_cartesian_products(spark, source, job):
    plan = plan_of(getattr(jobs, job)(spark, source))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_month_slice_filter_reaches_the_scan(spark, source):
    plan = plan_of(jobs.month_slice(spark, source))
    scan = plan[plan.find("FileScan"):]
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-12-01)" in scan


def test_profile_reads_only_raw_columns_once(spark, source):
    plan = plan_of(jobs.profile_columns(spark, source))
    assert plan.count("FileScan") == 1


def test_correlations_take_one_pass(spark, source):
    plan = plan_of(jobs.correlation_matrix(spark, source))
    assert plan.count("FileScan") == 1
    scan_line = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<state_bottle_cost:string,state_bottle_retail:string," in scan_line
    assert "invoice_line_no" not in scan_line and "vendor_name" not in scan_line
