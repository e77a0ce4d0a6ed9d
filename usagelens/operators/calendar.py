"""Tenant calendars: the dense months each tenant is reported for.

All aggregates here reduce the visit log to one row per tenant with map-side combining,
so a large tenant costs no more than a small one after the first stage. The resulting
tables have one row per tenant (or tenant and month) and are broadcast where they meet
larger tables: their size is bounded by the configured tenants times the months spanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_visit, month_spine, month_start

CALENDAR_COLUMNS = ["org", "month_start_date", "month_end_date"]


def tenant_high_watermark(logs: DataFrame, cursor: str = "dttm") -> DataFrame:
    """Latest ``cursor`` value of each tenant's dashboard visits: the incremental cursor.

    NULLs are ignored; a tenant whose visits all lack a time gets NULL. ``logs`` is the
    raw or staged log: repeated rows do not matter for a maximum.
    """
    src = logs.where(is_visit("action")) if "action" in logs.columns else logs
    return src.groupBy("org").agg(F.max(cursor).alias("high_watermark"))


def _dated_visits(visits: DataFrame, ts: str) -> DataFrame:
    return visits.where(F.col(ts).isNotNull())


def visit_month_range(visits: DataFrame, ts: str = "dttm") -> DataFrame:
    """First and last visit month of each tenant (visits with a time only)."""
    return (
        _dated_visits(visits, ts)
        .groupBy("org")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
        .select("org", month_start("_first").alias("first_month"), month_start("_last").alias("last_month"))
    )


def tenant_activity_bounds(visits: DataFrame, ts: str = "dttm") -> DataFrame:
    """Start of the month before each tenant's first visit and of the month after its last."""
    r = visit_month_range(visits, ts)
    return r.select(
        "org",
        F.add_months("first_month", -1).alias("org_start_date"),
        F.add_months("last_month", 1).alias("org_end_date"),
    )


def month_spine_rows(visits: DataFrame, ts: str = "dttm") -> DataFrame:
    """One row per tenant and month from its first through its last visit month."""
    r = visit_month_range(visits, ts)
    return r.select("org", F.explode(month_spine("first_month", "last_month")).alias("month_start_date"))


def tenant_calendar(visits: DataFrame, ts: str = "dttm") -> DataFrame:
    """Model ``params``: the months each tenant is reported for.

    A tenant's months run from the month before its first visit, but not before the
    first visit month of any tenant, through the month of its last visit. Tenants
    without visits have none. ``visits`` are all current visits, before any other
    filter. The global start is a window over the one-row-per-tenant range table.
    """
    r = visit_month_range(visits, ts).withColumn("_global_first", F.min("first_month").over(Window.partitionBy()))
    start = F.greatest(F.col("_global_first"), F.add_months("first_month", -1))
    months = r.select("org", F.explode(month_spine(start, F.col("last_month"))).alias("month_start_date"))
    return months.select("org", "month_start_date", F.last_day("month_start_date").alias("month_end_date"))


def user_month_grid(cube: DataFrame, calendar: DataFrame) -> DataFrame:
    """Model ``params_user``: every entitlement cube row once per month of its tenant.

    Today's users and grants apply to all months, so users appear before they were
    created. The calendar is broadcast (tenants x months), so the cube keeps its
    partitioning and is never shuffled on ``org`` alone.
    """
    return cube.join(F.broadcast(calendar.select(*CALENDAR_COLUMNS)), "org").select(
        "month_start_date",
        "month_end_date",
        "org",
        "dashboard_id",
        "dashboard_title",
        "role_id",
        "role_name",
        "user_id",
        "user_name",
        "email",
        "user_created_on",
    )
