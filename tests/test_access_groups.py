"""Reports count users per access group: no report needs a row for every user and dashboard."""

from __future__ import annotations

import os

import pytest

from tests import golden
from usagelens import jobs
from usagelens.plans.models import Options, UsageModels

REPORTS = [
    jobs.usage_metrics,
    jobs.active_percent,
    jobs.active_users_trend,
    jobs.cross_filter,
    jobs.dashboard_visit_totals,
    jobs.dataset_row_count,
    jobs.filter_options,
    jobs.headline_value,
    jobs.last_visitor,
    jobs.latest_month_filter,
    jobs.new_users_trend,
    jobs.role_activity,
    jobs.safe_ratio,
    jobs.top_visited_dashboards,
    jobs.usage_metrics_corrected,
    jobs.user_onboarding,
    jobs.versioned_mart_write,
    jobs.metric_restatements,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_need_no_row_per_user_and_dashboard(spark, monkeypatch, job):
    def expanded(models):
        raise AssertionError("a row per user and dashboard")

    for name in ("cube", "grid", "monthly"):
        monkeypatch.setattr(UsageModels, name, property(expanded))
    monkeypatch.setattr(jobs, "models", lambda spark, root, **options: golden.models(spark, Options(**options)))
    assert job(spark, "").columns


def test_ungranted_visits_do_not_list_allowed_pairs(spark, data_dir):
    """Members meet visits, never the grants of their roles."""
    plan = jobs.ungranted_visits(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_overlap" in plan
    assert "LeftAnti" not in plan


@pytest.mark.parametrize("name", ["cube", "grid"])
def test_rows_of_all_users_are_not_shuffled(spark, name):
    plan = getattr(golden.models(spark), name)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Join")[0]
