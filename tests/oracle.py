"""Compare a Spark result with a DuckDB query over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("logs", "ab_user", "ab_user_role", "ab_role", "dashboards", "dashboard_roles", "slices", "tenants")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, round(value, 6))
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, int):
        return (1, float(value))
    if isinstance(value, dt.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    if hasattr(value, "__float__") and not isinstance(value, str):
        return (1, round(float(value), 6))
    return (5, str(value))


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted(tuple(_norm(v) for v in row) for row in res.fetchall())


def assert_same(df, con, sql: str, approx: float | None = None) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    if got != expected:
        diff = [(g, e) for g, e in zip(got, expected) if g != e][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
