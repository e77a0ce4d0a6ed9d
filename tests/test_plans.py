"""Plan shape: no cartesian products, no Python evaluation, pushdown and pruning."""

from __future__ import annotations

import os

import pytest

from usagelens import jobs

JOBS = [
    jobs.usage_metrics,
    jobs.monthly_user_activity,
    jobs.dashboard_leaderboard,
    jobs.visit_month_join,
    jobs.user_onboarding,
    jobs.top_active_users,
    jobs.activity_share_by_role,
    jobs.visit_drop_reasons,
    jobs.ungranted_visits,
    jobs.tenant_calendar,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_tenant_filter_reaches_the_scan(spark, data_dir):
    df = jobs.tenant_row_filter(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(org), EqualTo(org,2048)]" in plan


def test_watermark_reads_only_needed_columns(spark, data_dir):
    df = jobs.tenant_high_watermark(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<org:string,dttm:timestamp_ntz,action:string>" in plan


def test_marts_scan_log_without_wide_columns(spark, data_dir):
    plan = _plan(jobs.usage_metrics(spark, os.path.join(data_dir, "sf0.001")))
    for line in plan.splitlines():
        if "logs.parquet" in line and "ReadSchema" in line:
            assert "json" not in line and "referrer" not in line
