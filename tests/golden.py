"""A small hand-made set of two tenants whose figures were worked out by hand.

All names and rows are invented for the tests. Tenant ``a`` has three roles, five users
(one inactive, one without grants, one without a first name) and four dashboards (one
draft, one without grants); tenant ``b`` reuses ids of ``a`` so joins that forget the
tenant mix them up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from usagelens import schemas

VISIT = "DashboardRestApi.get"


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def tables(spark: SparkSession, logs_extra: list[dict] | None = None, dashboards_extra: list[dict] | None = None,
           title_overrides: dict | None = None) -> dict[str, DataFrame]:
    roles = [
        {"org": "a", "id": 1, "name": "Admin"},
        {"org": "a", "id": 2, "name": "Viewer"},
        {"org": "a", "id": 3, "name": "Guest"},
        {"org": "b", "id": 1, "name": "Admin"},
    ]
    users = [
        {"org": "a", "id": 1, "first_name": "Ann", "last_name": "Lee", "active": True, "username": "ann"},
        {"org": "a", "id": 2, "first_name": None, "last_name": "Roy", "active": True, "username": "roy"},
        {"org": "a", "id": 3, "first_name": "Cy", "last_name": "Fox", "active": True, "username": "cy"},
        {"org": "a", "id": 4, "first_name": "Di", "last_name": "Orr", "active": False, "username": "di"},
        {"org": "a", "id": 5, "first_name": "Ed", "last_name": "Poe", "active": True, "username": "ed"},
        {"org": "b", "id": 1, "first_name": "Bo", "last_name": "Kim", "active": True, "username": "bo"},
    ]
    user_roles = [
        {"org": "a", "id": 1, "user_id": 1, "role_id": 1},
        {"org": "a", "id": 2, "user_id": 1, "role_id": 2},
        {"org": "a", "id": 3, "user_id": 2, "role_id": 2},
        {"org": "a", "id": 4, "user_id": 3, "role_id": 2},
        {"org": "a", "id": 5, "user_id": 4, "role_id": 2},
        {"org": "a", "id": 6, "user_id": 5, "role_id": 3},
        {"org": "b", "id": 1, "user_id": 1, "role_id": 1},
    ]
    dashboards = [
        {"org": "a", "id": 10, "dashboard_title": "Sales", "published": True},
        {"org": "a", "id": 11, "dashboard_title": "Ops", "published": True},
        {"org": "a", "id": 12, "dashboard_title": "Draft", "published": False},
        {"org": "a", "id": 13, "dashboard_title": "Open", "published": True},
        {"org": "b", "id": 10, "dashboard_title": "Home", "published": True},
    ] + list(dashboards_extra or [])
    for d in dashboards:
        key = (d["org"], d["id"])
        if title_overrides and key in title_overrides:
            d["dashboard_title"] = title_overrides[key]
    grants = [
        {"org": "a", "id": 1, "dashboard_id": 10, "role_id": 1},
        {"org": "a", "id": 2, "dashboard_id": 10, "role_id": 2},
        {"org": "a", "id": 3, "dashboard_id": 11, "role_id": 1},
        {"org": "a", "id": 4, "dashboard_id": 12, "role_id": 1},
        {"org": "b", "id": 1, "dashboard_id": 10, "role_id": 1},
    ]
    if dashboards_extra:
        grants += [{"org": d["org"], "id": 100 + d["id"], "dashboard_id": d["id"], "role_id": 2} for d in dashboards_extra]
    synced = ts("2024-04-01 00:00")
    log_rows = [
        ("a", 1, 1, 10, "2024-02-05 09:00", VISIT),
        ("a", 2, 1, 11, "2024-02-06 09:00", VISIT),
        ("a", 3, 2, 10, "2024-02-29 00:00", VISIT),
        ("a", 4, 2, 10, "2024-02-29 10:00", VISIT),
        ("a", 5, 2, 11, "2024-02-10 09:00", VISIT),
        ("a", 6, 1, 12, "2024-02-11 09:00", VISIT),
        ("a", 7, 1, 13, "2024-02-12 09:00", VISIT),
        ("a", 8, 4, 10, "2024-02-13 09:00", VISIT),
        ("a", 9, 5, 10, "2024-02-14 09:00", VISIT),
        ("a", 10, 1, 10, "2024-02-15 09:00", "log"),
        ("a", 11, None, 10, "2024-02-16 09:00", VISIT),
        ("a", 12, 1, 10, "2024-02-20 09:00", VISIT),
        ("b", 1, 1, 10, "2024-01-15 09:00", VISIT),
        ("b", 20, 1, 10, "2024-03-02 09:00", VISIT),
    ]
    logs = [
        {"org": o, "id": i, "user_id": u, "dashboard_id": d, "dttm": ts(t), "action": a, "synced_at": synced}
        for o, i, u, d, t, a in log_rows
    ] + list(logs_extra or [])
    return {
        "logs": _frame(spark, schemas.LOGS, logs),
        "users": _frame(spark, schemas.USERS, users),
        "roles": _frame(spark, schemas.ROLES, roles),
        "user_roles": _frame(spark, schemas.USER_ROLES, user_roles),
        "dashboards": _frame(spark, schemas.DASHBOARDS, dashboards),
        "dashboard_roles": _frame(spark, schemas.DASHBOARD_ROLES, grants),
    }


def models(spark: SparkSession, options=None, **kwargs):
    from usagelens.plans.models import Options, UsageModels

    return UsageModels(**tables(spark, **kwargs), options=options or Options())
