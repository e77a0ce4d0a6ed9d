"""Property tests: random visit logs over the hand-made dimensions.

The generated logs are made up for the test: visits and other actions by known,
unknown and anonymous users, on known and unknown dashboards, at random instants that
include month-end midnights and later times on a month's last day, with repeated ids.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import golden, oracle
from usagelens import schemas
from usagelens.operators import duckdb_sql
from usagelens.plans.models import UsageModels

_INSTANTS = st.one_of(
    st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 6, 30, 23, 59)),
    st.sampled_from([dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 0, 0, 1), dt.datetime(2024, 3, 31, 23, 0)]),
    st.none(),
)

_ROW = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(1, 12),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from([10, 11, 12, 13, 99])),
    _INSTANTS,
    st.sampled_from([golden.VISIT, golden.VISIT, "log", "DashboardRestApi.get_charts"]),
    st.integers(0, 3),
)


def _logs(spark, rows):
    base = dt.datetime(2024, 7, 1)
    data = [
        (i, org, ts, action, user, dash, None, None, None, None, base + dt.timedelta(days=late))
        for org, i, user, dash, ts, action, late in rows
    ]
    return spark.createDataFrame(data, schemas.LOGS)


def _write(tables: dict, names: dict) -> str:
    root = tempfile.mkdtemp(prefix="usagelens-prop-")
    for key, df in tables.items():
        df.write.parquet(os.path.join(root, f"{names[key]}.parquet"))
    return root


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_ROW, min_size=1, max_size=40))
def test_random_logs_match_reference_and_laws(spark, rows):
    tables = golden.tables(spark)
    tables["logs"] = _logs(spark, rows)
    models = UsageModels(**tables)
    metrics = models.metrics

    assert metrics.where(F.col("active_users") > F.col("total_users")).count() == 0
    months = models.calendar.groupBy("org").agg(
        F.count(F.lit(1)).alias("n"),
        F.months_between(F.max("month_start_date"), F.min("month_start_date")).alias("span"),
    )
    assert months.where(F.col("n") != F.col("span") + 1).count() == 0

    names = {k: schemas.SOURCES[k][0] for k in tables}
    root = _write(tables, names)
    con = oracle.connect(root)
    oracle.assert_same(metrics, con, duckdb_sql.USAGE_METRICS_SQL)
    oracle.assert_same(models.leaderboard, con, duckdb_sql.DASHBOARD_LEADERBOARD_SQL)


def test_adding_a_tenant_keeps_other_figures(spark):
    base = golden.models(spark)
    tables = golden.tables(spark)
    # A made-up third tenant whose visits start after everyone else's.
    extra_logs = _logs(spark, [("c", 1, 1, 10, dt.datetime(2024, 5, 3, 9), golden.VISIT, 0)])
    extra_users = spark.createDataFrame(
        [(1, "c", "Cat", "Ng", "cat", None, True) + (None,) * 9], schemas.USERS
    )
    tables["logs"] = tables["logs"].unionByName(extra_logs)
    tables["users"] = tables["users"].unionByName(extra_users)
    grown = UsageModels(**tables)
    keep = F.col("org").isin("a", "b")
    assert sorted(map(repr, base.metrics.collect())) == sorted(map(repr, grown.metrics.where(keep).collect()))
