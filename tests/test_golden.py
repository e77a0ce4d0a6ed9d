"""The flagship figures on the hand-made two-tenant set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import golden
from usagelens.operators import visits
from usagelens.plans.models import Options

FEB = dt.date(2024, 2, 1)


def _feb_a(df):
    return df.where((F.col("org") == "a") & (F.col("month_start_date") == F.lit(FEB)))


def test_row_counts(spark):
    m = golden.models(spark)
    assert m.members.count() == 6
    assert m.facts.count() == 12
    assert m.entitlements.count() == 7
    assert m.cube.count() == 22
    assert m.calendar.count() == 5
    assert m.grid.count() == 48
    assert m.visit_cube.count() == 39
    assert m.monthly.count() == 48
    assert m.metrics.count() == 32
    assert m.leaderboard.count() == 19


def test_calendar(spark):
    rows = {(r.org, r.month_start_date) for r in golden.models(spark).calendar.collect()}
    assert rows == {
        ("a", dt.date(2024, 1, 1)),
        ("a", dt.date(2024, 2, 1)),
        ("b", dt.date(2024, 1, 1)),
        ("b", dt.date(2024, 2, 1)),
        ("b", dt.date(2024, 3, 1)),
    }


EXPECTED_METRICS = {
    ("Admin", "Sales"): (1, 2, 1, 100.0, 2.0),
    ("Admin", "Ops"): (1, 1, 1, 100.0, 1.0),
    ("Admin", "Draft"): (1, 0, 0, 0.0, 0.0),
    ("Admin", "All"): (1, 3, 1, 100.0, 3.0),
    ("Viewer", "Sales"): (3, 3, 2, 66.0, 1.5),
    ("Viewer", "All"): (3, 2, 1, 33.0, 2.0),
    ("All", "Sales"): (3, 3, 2, 66.0, 1.5),
    ("All", "Ops"): (1, 1, 1, 100.0, 1.0),
    ("All", "Draft"): (1, 0, 0, 0.0, 0.0),
    ("All", "All"): (3, 5, 2, 66.0, 2.5),
}


def _metrics_map(df):
    return {
        (r.role_name, r.dashboard_title): (
            r.total_users,
            r.total_visits,
            r.active_users,
            r.active_over_total_ratio,
            r.visits_per_active_user,
        )
        for r in _feb_a(df).collect()
    }


def test_usage_metrics_february(spark):
    assert _metrics_map(golden.models(spark).metrics) == EXPECTED_METRICS


def test_usage_metrics_corrected(spark):
    opts = Options(full_last_day=True, credit_all_roles=True, exact_percent=True)
    got = _metrics_map(golden.models(spark, opts).metrics)
    assert got[("Viewer", "All")] == (3, 6, 2, 66.67, 3.0)
    assert got[("All", "All")] == (3, 6, 2, 66.67, 3.0)


EXPECTED_LEADERBOARD = {
    ("Admin", "Sales", "Sales"): (2, "2024-02-20 09:00", "Ann Lee"),
    ("Admin", "Ops", "Ops"): (1, "2024-02-06 09:00", "Ann Lee"),
    ("Admin", "All", "Sales"): (2, "2024-02-20 09:00", "Ann Lee"),
    ("Admin", "All", "Ops"): (1, "2024-02-06 09:00", "Ann Lee"),
    ("Viewer", "Sales", "Sales"): (3, "2024-02-29 00:00", " Roy"),
    ("Viewer", "All", "Sales"): (1, "2024-02-29 00:00", " Roy"),
    ("Viewer", "All", "Ops"): (1, "2024-02-10 09:00", " Roy"),
    ("All", "Sales", "Sales"): (3, "2024-02-29 00:00", " Roy"),
    ("All", "Ops", "Ops"): (1, "2024-02-06 09:00", "Ann Lee"),
    ("All", "All", "Sales"): (3, "2024-02-29 00:00", " Roy"),
    ("All", "All", "Ops"): (2, "2024-02-10 09:00", " Roy"),
}


def test_leaderboard_february(spark):
    rows = _feb_a(golden.models(spark).leaderboard).collect()
    got = {
        (r.role_name, r.dashboard_title, r.dashboard_name): (
            r.total_visits,
            r.last_visited_at.strftime("%Y-%m-%d %H:%M"),
            r.last_visited_by,
        )
        for r in rows
    }
    assert got == EXPECTED_LEADERBOARD


def test_tenant_b_months(spark):
    m = golden.models(spark)
    rows = m.metrics.where(F.col("org") == "b").collect()
    assert len(rows) == 12
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month_start_date, set()).add(r.total_visits)
    assert by_month == {dt.date(2024, 1, 1): {1}, dt.date(2024, 2, 1): {0}, dt.date(2024, 3, 1): {1}}


def test_same_titled_dashboard_doubles_detail(spark):
    extra = [{"org": "a", "id": 14, "dashboard_title": "Sales", "published": True}]
    got = _metrics_map(golden.models(spark, dashboards_extra=extra).metrics)
    assert got[("Viewer", "Sales")][1] == 6
    assert got[("All", "Sales")][1] == 6
    assert got[("All", "All")][1] == 5


def test_null_title_matches_nothing(spark):
    m = golden.models(spark, title_overrides={("a", 11): None})
    got = _metrics_map(m.metrics)
    assert got[("All", "All")][1] == 3
    assert got[(None if False else "Admin", None)][1] == 0


def test_latest_visitor_tie_takes_greatest_name(spark):
    # A made-up visit at the same instant as the last one of " Roy" on that dashboard.
    extra = [
        {"org": "a", "id": 30, "user_id": 3, "dashboard_id": 10, "dttm": golden.ts("2024-02-29 00:00"),
         "action": golden.VISIT, "synced_at": golden.ts("2024-04-01 00:00")},
    ]
    m = golden.models(spark, logs_extra=extra)
    row = _feb_a(m.leaderboard).where(
        (F.col("role_name") == "Viewer") & (F.col("dashboard_title") == "Sales")
    ).collect()
    assert len(row) == 1
    assert row[0].last_visited_by == "Cy Fox"
    cells = m.dashboard_cells.where(
        (F.col("org") == "a") & (F.col("role_name") == "All") & (F.col("dashboard_title") == "Sales")
    ).collect()
    assert cells[0].total_visits == 4


def test_no_logs_gives_empty_marts_with_schema(spark):
    m = golden.models(spark)
    empty = m.logs.limit(0)
    from usagelens.plans.models import UsageModels

    m2 = UsageModels(empty, m.users, m.roles, m.user_roles, m.dashboards, m.dashboard_roles)
    assert m2.metrics.count() == 0
    assert m2.leaderboard.count() == 0
    assert m2.metrics.columns == m.metrics.columns


def test_aggregated_marts_equal_pairwise_marts(spark):
    """The aggregated plan equals grouping the explicit grid-visit pairs."""
    for opts in (Options(), Options(full_last_day=True, credit_all_roles=True)):
        m = golden.models(spark, opts)
        pairs = m.pairs
        brute = pairs.groupBy(
            "role_name", "dashboard_title", "month_start_date", "month_end_date", "org", "user_id", "user_name", "email"
        ).agg(F.coalesce(F.sum("action_count"), F.lit(0)).cast("long").alias("action_count"))
        fast = m.monthly.drop("is_active")
        assert sorted(brute.collect()) == sorted(fast.select(*brute.columns).collect())
        matched = pairs.where(F.col("action_id").isNotNull())
        brute_totals = matched.groupBy(
            "org", "month_start_date", "month_end_date", "role_name", "dashboard_title", "dashboard_name"
        ).agg(F.count(F.lit(1)).alias("total_visits"), F.max("action_date").alias("last_visited_at"))
        fast_totals = m.dashboard_cells.drop("last_visited_by")
        assert sorted(brute_totals.collect()) == sorted(fast_totals.select(*brute_totals.columns).collect())


def test_dedup_picks_lowest_role(spark):
    m = golden.models(spark)
    one = visits.dedup_visits(m.facts).where((F.col("org") == "a") & (F.col("action_id") == 1)).collect()
    assert [r.role_name for r in one] == ["Admin"]


def test_salted_paths_equal_plain_paths(spark):
    """With a tiny hot-key threshold every salted join is exercised and must not change rows."""
    from usagelens.operators.access import ungranted_visits

    plain = golden.models(spark)
    salted = golden.models(spark, Options(min_rows=2))
    for name in ("qualified", "facts", "entitlements", "pairs"):
        a = sorted(map(repr, getattr(plain, name).collect()))
        b = sorted(map(repr, getattr(salted, name).collect()))
        assert a == b, name
    u1 = ungranted_visits(plain.qualified, plain.members, plain.dashboard_roles)
    u2 = ungranted_visits(salted.qualified, salted.members, salted.dashboard_roles, min_rows=2)
    assert sorted(map(repr, u1.collect())) == sorted(map(repr, u2.collect()))
    assert sorted(r.action_id for r in u1.where("org = 'a'").collect()) == [5, 9]


def test_input_row_order_does_not_matter(spark):
    from usagelens.plans.models import UsageModels

    tables = golden.tables(spark)
    reordered = {name: df.repartition(5).orderBy(F.rand(7)) for name, df in tables.items()}
    a = UsageModels(**tables)
    b = UsageModels(**reordered)
    for name in ("metrics", "leaderboard", "monthly"):
        assert sorted(map(repr, getattr(a, name).collect())) == sorted(map(repr, getattr(b, name).collect())), name
