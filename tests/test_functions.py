"""Column functions on small hand-made rows, NULLs included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from usagelens import functions as uf


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_full_name_keeps_space(spark):
    got = _one(
        spark,
        uf.full_name("f", "l"),
        [("Ann", "Lee"), (None, "Roy"), ("Ann", None), (None, None), (" x ", "y ")],
        "f string, l string",
    )
    assert got == ["Ann Lee", " Roy", "Ann ", " ", " x  y "]


def test_all_label(spark):
    got = _one(spark, uf.all_label("t"), [("Sales",), ("",), (" ",), (None,)], "t string")
    assert got == ["All", "All", "All", None]


def test_percent_truncates_or_rounds(spark):
    rows = [(2, 3), (1, 3), (0, 0), (3, 3), (1, 8)]
    schema = "a long, t long"
    assert _one(spark, uf.active_percent("a", "t"), rows, schema) == [66.0, 33.0, 0.0, 100.0, 12.0]
    assert _one(spark, uf.active_percent("a", "t", exact=True), rows, schema) == [66.67, 33.33, 0.0, 100.0, 12.5]


def test_safe_ratio_rounds_half_up_exactly(spark):
    rows = [(201, 200), (1, 8), (5, 2), (0, 0), (3, 0), (2, 3)]
    got = _one(spark, uf.safe_ratio("v", "a"), rows, "v long, a long")
    assert got == [1.01, 0.13, 2.5, 0.0, 0.0, 0.67]


def test_activity_flag(spark):
    assert _one(spark, uf.activity_flag("c"), [(3,), (0,), (None,)], "c long") == ["yes", "no", "no"]


def test_month_bounds_and_spine(spark):
    rows = [(dt.datetime(2024, 2, 29, 10, 0), dt.datetime(2024, 5, 1, 0, 0)), (None, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    start, end = uf.month_bounds(F.col("a"))
    got = df.select(start, end, uf.month_spine("a", "b")).collect()
    assert got[0][0] == dt.date(2024, 2, 1) and got[0][1] == dt.date(2024, 2, 29)
    assert got[0][2] == [dt.date(2024, m, 1) for m in (2, 3, 4, 5)]
    assert got[1][0] is None and got[1][2] is None


def test_month_end_gap(spark):
    rows = [
        (dt.datetime(2024, 2, 29, 0, 0),),
        (dt.datetime(2024, 2, 29, 0, 0, 0, 1),),
        (dt.datetime(2024, 2, 28, 23, 0),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz")
    got = df.select(uf.in_reported_month("a"), uf.month_end_gap("a"), uf.in_reported_month("a", True)).collect()
    assert [tuple(r) for r in got] == [
        (True, False, True),
        (False, True, True),
        (True, False, True),
        (False, False, False),
    ]


def test_is_visit_is_exact(spark):
    got = _one(
        spark,
        uf.is_visit("a"),
        [("DashboardRestApi.get",), ("DashboardRestApi.get_charts",), ("dashboardrestapi.get",), (None,)],
        "a string",
    )
    assert got == [True, False, False, None]
