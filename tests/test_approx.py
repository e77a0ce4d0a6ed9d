"""Approximate distinct visitors stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from usagelens import jobs
from usagelens.functions import month_start


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_approx_active_users_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    current = jobs.models(spark, root).current_visits
    exact = (
        current.where(F.col("user_id").isNotNull() & F.col("dttm").isNotNull())
        .groupBy("org", month_start("dttm").alias("month_start_date"))
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    got = jobs.approx_active_users(spark, root).join(exact, ["org", "month_start_date"], "full")
    rows = got.collect()
    assert rows and all(r.exact is not None and r.approx_visitors is not None for r in rows)
    assert all(abs(r.approx_visitors - r.exact) <= 0.05 * r.exact for r in rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_approx_dashboard_reach(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    current = jobs.models(spark, root).current_visits
    exact = (
        current.where(F.col("dashboard_id").isNotNull())
        .groupBy("org", "dashboard_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("exact"))
    )
    rows = jobs.approx_dashboard_reach(spark, root).join(exact, ["org", "dashboard_id"], "full").collect()
    assert rows and all(r.visits == r.n for r in rows)
    assert all(abs(r.approx_visitors - r.exact) <= 0.05 * r.exact for r in rows)
    assert all(r.approx_visitors == 0 for r in rows if r.exact == 0)
