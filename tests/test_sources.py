"""Typed reads, tenant configuration checks and the current log version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens import schemas
from usagelens.sources import tables


def test_conform_ignores_extra_and_fails_on_missing(spark):
    df = spark.createDataFrame([(1, "a", 2, 3, "x")], "id long, org string, user_id long, role_id long, extra string")
    out = tables.conform(df, schemas.USER_ROLES)
    assert out.columns == ["id", "org", "user_id", "role_id"]
    with pytest.raises(tables.MissingColumnError):
        tables.conform(df.drop("role_id"), schemas.USER_ROLES)


def test_numeric_slug_stays_text(spark):
    df = spark.createDataFrame([(1, "2048", 1, 1)], "id long, org string, user_id long, role_id long")
    out = tables.conform(df, schemas.USER_ROLES).where(F.col("org") == "2048")
    assert out.schema["org"].dataType.simpleString() == "string"
    assert out.count() == 1


def test_tenant_union_tags_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 5), (1, 5)], "id long, user_id long")
    b = spark.createDataFrame([(1, 6)], "id long, user_id long")
    empty = spark.createDataFrame([], "id long, user_id long")
    out = tables.tenant_union({"a": a, "b-2": b, "c": empty})
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 5), ("a", 1, 5), ("b-2", 1, 6)]


def test_source_check_trims_and_ignores_case(spark):
    tenants = spark.createDataFrame(
        [("a", "Shared ", dt.date(2024, 1, 1)), ("b", "shared", dt.date(2024, 1, 1)), ("c", "own", dt.date(2024, 1, 1))],
        schemas.TENANTS,
    )
    got = sorted(tuple(r) for r in tables.tenant_source_check(tenants).collect())
    assert got == [("a", "Shared ", 2), ("b", "shared", 2)]
    with pytest.raises(tables.SharedSourceError):
        tables.assert_distinct_sources(tenants)
    tables.assert_distinct_sources(tenants.where(F.col("org") != "b"))


def test_current_log_takes_latest_version(spark):
    t = dt.datetime
    rows = [
        (1, "a", t(2024, 1, 1), "DashboardRestApi.get", 1, 10, None, 5, None, None, t(2024, 1, 2)),
        (1, "a", t(2024, 1, 3), "DashboardRestApi.get", 1, 10, None, 9, None, None, t(2024, 1, 4)),
        (1, "b", None, "DashboardRestApi.get", 1, 10, None, 1, None, None, t(2024, 1, 9)),
        (1, "b", t(2024, 1, 1), "DashboardRestApi.get", 1, 10, None, 2, None, None, t(2024, 1, 2)),
        (2, "a", t(2024, 1, 1), "DashboardRestApi.get", None, 10, None, 3, None, None, t(2024, 1, 2)),
        (2, "a", t(2024, 1, 1), "DashboardRestApi.get", 7, 10, None, 3, None, None, t(2024, 1, 2)),
    ]
    logs = spark.createDataFrame(rows, schemas.LOGS)
    got = {(r.org, r.id): (r.duration_ms, r.user_id) for r in tables.current_log(logs).collect()}
    assert got == {("a", 1): (9, 1), ("b", 1): (2, 1), ("a", 2): (3, 7)}



def test_read_source_fails_on_a_missing_column(spark, work_dir):
    import os

    logs = spark.createDataFrame([], schemas.LOGS).drop("json")
    logs.write.parquet(os.path.join(work_dir, "logs.parquet"))
    with pytest.raises(tables.MissingColumnError, match="json"):
        tables.read_source(spark, work_dir, "logs")


def test_read_source_ignores_extra_columns(spark, work_dir):
    import os

    t = dt.datetime(2024, 1, 1)
    rows = [(1, "2048", t, "x", None, None, None, None, None, None, t, "extra")]
    schema = T.StructType(schemas.LOGS.fields + [T.StructField("unexpected", T.StringType())])
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(work_dir, "logs.parquet"))
    df = tables.read_source(spark, work_dir, "logs")
    assert df.columns == schemas.LOGS.fieldNames()
    assert df.collect()[0].org == "2048"
