"""Retention, late losses and daily summaries on rows worked out by hand and against exact figures."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

from usagelens import jobs, schemas
from usagelens.operators import duckdb_sql, summaries
from usagelens.operators.audits import delivery_anomalies, late_visit_losses, restated_cells
from usagelens.operators.cohorts import user_retention
from tests import oracle

VISIT = "DashboardRestApi.get"
D, T = dt.date, dt.datetime


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_late_losses_by_hand(spark):
    def row(i, org, at, synced, action=VISIT):
        return (i, org, at, action, 1, 10, None, None, None, None, synced)

    logs = [
        row(1, "a", T(2024, 1, 31, 9), T(2024, 2, 1, 1)),  # taken at 02:00 of February 1, the first load
        row(2, "a", T(2024, 1, 31, 8), T(2024, 2, 1, 1, 59, 59)),  # older, but in the same load
        row(3, "a", T(2024, 1, 31, 9), T(2024, 2, 1, 2)),  # the next load: not later than what it compares with
        row(4, "a", T(2024, 2, 1, 9), T(2024, 2, 1, 20)),
        row(5, "a", T(2024, 2, 1, 8), T(2024, 2, 2, 20)),  # late
        row(5, "a", T(2024, 2, 3, 8), T(2024, 2, 4, 20)),  # but a later version of it is taken
        row(6, "a", T(2023, 12, 31), T(2024, 2, 9)),
        row(6, "a", T(2023, 12, 31), T(2024, 2, 9)),
        row(6, "b", T(2020, 5, 1), T(2024, 2, 9)),  # another tenant's first load
        row(7, "a", None, T(2024, 2, 9)),
        row(8, "a", T(2020, 1, 1), T(2024, 2, 9), "log"),
    ]
    found = _rows(late_visit_losses(spark.createDataFrame(logs, schemas.LOGS)))
    assert found == [("a", D(2023, 12, 1), 1, 1), ("a", D(2024, 1, 1), 3, 1), ("a", D(2024, 2, 1), 2, 0), ("b", D(2020, 5, 1), 1, 0)]


def test_retention_by_hand(spark):
    visits = [
        ("a", 1, 10, T(2024, 1, 31, 23, 59)), ("a", 1, 10, T(2024, 3, 1)), ("a", 1, 10, T(2024, 3, 2)),
        ("a", 2, 10, T(2024, 1, 1)), ("a", 3, 10, T(2024, 3, 5)),
        ("a", 2, 99, T(2024, 2, 1)),  # not a visible dashboard
        ("a", 9, 10, T(2024, 1, 1)),  # not a member
        ("a", 1, 10, None), ("a", None, 10, T(2024, 1, 1)), ("b", 1, 10, T(2024, 3, 1)),
    ]
    current = spark.createDataFrame([(o, i, u, d, t) for i, (o, u, d, t) in enumerate(visits)], "org string, id long, user_id long, dashboard_id long, dttm timestamp_ntz")
    visible = spark.createDataFrame([("a", 10), ("b", 10)], "org string, id long")
    members = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 1)], "org string, user_id long")
    january, march = D(2024, 1, 1), D(2024, 3, 1)
    assert _rows(user_retention(current, visible, members)) == [
        ("a", january, january, 2, 2, 1.0), ("a", january, march, 2, 1, 0.5), ("a", march, march, 1, 1, 1.0), ("b", march, march, 1, 1, 1.0),
    ]


def test_rolling_visitors_by_hand(spark):
    visits = [("a", 1, T(2024, 1, 1)), ("a", 1, T(2024, 1, 3)), ("a", 2, T(2024, 1, 3)), ("a", 3, T(2024, 3, 1)), ("b", 1, T(2024, 1, 2))]
    current = spark.createDataFrame(visits, "org string, user_id long, dttm timestamp_ntz")
    found = {(r[0], r[1]): r[2:] for r in summaries.rolling_visitors(summaries.daily_visitors(current)).collect()}
    day = lambda n: ("a", D(2024, 1, 1) + dt.timedelta(n))
    assert found[day(0)] == found[day(1)] == (1.0, 1.0)
    assert found[day(2)] == found[day(8)] == (2.0, 2.0) and found[day(9)] == found[day(29)] == (0.0, 2.0)
    assert found["a", D(2024, 3, 1)] == (1.0, 1.0) and found["b", D(2024, 1, 2)] == (1.0, 1.0)
    assert len(found) == 30 + 1 + 1


def test_rolling_visitors_of_a_large_tenant_are_close(spark):
    ids = spark.range(60_000).selectExpr("'a' AS org", "id AS user_id", "timestamp_ntz'2024-01-01' + make_dt_interval(CAST(id % 20 AS INT)) AS dttm")
    last = summaries.rolling_visitors(summaries.daily_visitors(ids)).where("activity_date = '2024-01-20'").first()
    assert abs(last.visitors_7d / 21_000 - 1) < 0.05 and abs(last.visitors_28d / 60_000 - 1) < 0.05


def test_rolling_visitors_match_exact_counts_on_the_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = {r[:2]: r[2:] for r in oracle.connect(root).execute(duckdb_sql.ROLLING_VISITORS_SQL).fetchall()}
    found = {(r[0], r[1]): r[2:] for r in jobs.rolling_active_users(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for k in exact for a, b in zip(found[k], exact[k], strict=True))


def test_load_times_lie_within_a_percentage_point_of_rank(spark):
    # Three days of 9,000 timed visits each, every row delivered twice.
    numbers = spark.range(27_000).selectExpr(
        "id", "'a' AS org", "timestamp_ntz'2024-01-30' + make_dt_interval(CAST(id % 3 AS INT), 23) AS dttm", f"'{VISIT}' AS action",
        "1L AS user_id", "7L AS dashboard_id", "NULL AS slice_id", "(id * 7919) % 27000 AS duration_ms", "timestamp_ntz'2024-02-09' AS synced_at",
    )
    logs = numbers.unionByName(numbers)
    found = _rows(summaries.load_times(summaries.daily_load_times(logs), jobs.month_start("load_date"), "month"))
    exact = defaultdict(list)
    for n in range(27_000):
        exact[D(2024, 1, 1) if n % 3 < 2 else D(2024, 2, 1)].append(n * 7919 % 27_000)
    assert [(r[2], r[3]) for r in found] == [(D(2024, 1, 1), 18_000), (D(2024, 2, 1), 9_000)]
    for _, _, month, loads, *values in found:
        for value, rank in zip(values, (0.5, 0.95), strict=True):
            assert sum(x < value for x in exact[month]) / loads <= rank + 0.01
            assert sum(x <= value for x in exact[month]) / loads >= rank - 0.01


def test_restated_cells_by_hand(spark):
    may, july = D(2025, 5, 1), D(2025, 7, 1)
    schema = "org string, role_name string, dashboard_title string, month_start_date date, month_end_date date, total_users long, total_visits long, active_users long"

    def metrics(*cells):
        return spark.createDataFrame([("a", "r", title, month, month.replace(day=31), *figures) for title, month, figures in cells], schema)

    old = metrics((None, may, (5, 1, 1)), ("same", may, (5, 0, 0)), ("gone", may, (1, 0, 0)), ("open", july, (1, 0, 0)))
    new = metrics((None, may, (5, 2, 1)), ("same", may, (5, 0, 0)), ("new", may, (3, 0, 0)), ("open", july, (2, 0, 0)))
    found = {r["dashboard_title"]: tuple(r)[4:] for r in restated_cells(old, new, "2025-07-01").collect()}
    assert found == {
        None: ("changed", 5, 5, 1, 2, 1, 1), "gone": ("removed", 1, None, 0, None, 0, None), "new": ("added", None, 3, None, 0, None, 0),
    }
    assert restated_cells(old, old, "2025-07-01").count() == 0


def test_delivery_anomalies_by_hand(spark):
    # Tenant a delivers 2 rows a day, then 3, nothing and 2; tenant b once, on the first day.
    days = [2] * 14 + [3, 0, 2]
    rows = [("a", T(2024, 1, 1 + k, 3)) for k, n in enumerate(days) for _ in range(n)] + [("b", T(2024, 1, 1))]
    logs = spark.createDataFrame(rows, "org string, synced_at timestamp_ntz")
    found = _rows(delivery_anomalies(logs))
    assert found == [("a", D(2024, 1, 15), 3, 2.0), ("a", D(2024, 1, 16), 0, 29 / 14)]
    assert [r[:2] for r in _rows(delivery_anomalies(logs.unionByName(logs)))] == [r[:2] for r in found]
    assert delivery_anomalies(logs.limit(0)).count() == 0


def test_three_deviations_exactly_are_normal(spark):
    # The first 14 days have the mean 10 and a standard deviation of 2.
    for last, abnormal in ((16, 0), (17, 1), (4, 0), (3, 1)):
        rows = [("a", k, n) for k, n in enumerate([15, 5, 11, 9] + [10] * 10 + [last])]
        logs = spark.createDataFrame(rows, "org string, k int, n int").selectExpr(
            "org", "explode(array_repeat(timestamp_ntz'2024-01-01' + make_dt_interval(k), n)) AS synced_at"
        )
        assert delivery_anomalies(logs).count() == abnormal
