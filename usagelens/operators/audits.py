"""Audits that explain where visits and references are lost on the way to the monthly figures.

They count first and join the counts, so a hot user or dashboard is few rows in a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ALL, activity_flag, is_visit, month_end_gap, month_start

# Reasons a current visit does or does not reach the monthly figures, in the order they
# are tested.
DROP_REASONS = (
    "anonymous",
    "no_time",
    "no_dashboard",
    "draft",
    "no_grant",
    "not_member",
    "month_end_gap",
    "counted",
)


def month_end_gap_visits(current: DataFrame, visible: DataFrame) -> DataFrame:
    """Visits to visible dashboards on a month's last day after 00:00:00, which count in no month."""
    counts = (
        current.where(month_end_gap("dttm"))
        .groupBy("org", "dashboard_id", month_start("dttm").alias("month_start_date"))
        .agg(F.count(F.lit(1)).alias("_visits"))
    )
    return (
        counts.join(visible.select("org", F.col("id").alias("dashboard_id")), ["org", "dashboard_id"])
        .groupBy("org", "month_start_date")
        .agg(F.sum("_visits").alias("gap_visits"))
    )


def dashboard_activity(dashboards: DataFrame, current: DataFrame) -> DataFrame:
    """Visit count and ``'yes'``/``'no'`` flag of every dashboard, 0 when never visited.

    Published state and grants are ignored. Visits are counted per dashboard before
    the join, so one heavily used dashboard is one row.
    """
    counts = (
        current.where(F.col("dashboard_id").isNotNull())
        .groupBy("org", "dashboard_id")
        .agg(F.count(F.lit(1)).alias("_visits"))
        .withColumnRenamed("dashboard_id", "id")
    )
    visits = F.coalesce(F.col("_visits"), F.lit(0)).cast("long")
    return dashboards.select("org", "id").join(counts, ["org", "id"], "left").select(
        "org", "id", visits.alias("visits"), activity_flag(visits).alias("is_active")
    )


def visit_drop_reasons(
    current: DataFrame, dashboards: DataFrame, dashboard_roles: DataFrame, members: DataFrame
) -> DataFrame:
    """Current visits counted per tenant and the first reason in :data:`DROP_REASONS` that applies.

    Visits are grouped by everything the reasons depend on (user, dashboard, whether the
    time is missing or in a month-end gap) before any lookup, so the joins meet one row
    per such key and the counts of a tenant add up to its current visits.
    """
    keyed = current.groupBy(
        "org",
        "user_id",
        "dashboard_id",
        F.col("dttm").isNull().alias("_no_time"),
        F.coalesce(month_end_gap("dttm"), F.lit(False)).alias("_gap"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    dash = dashboards.select(
        "org",
        F.col("id").alias("dashboard_id"),
        F.lit(True).alias("_exists"),
        F.coalesce(F.col("published") == F.lit(True), F.lit(False)).alias("_published"),
    )
    granted = dashboard_roles.select("org", "dashboard_id").distinct().withColumn("_granted", F.lit(True))
    member = members.select("org", "user_id").distinct().withColumn("_member", F.lit(True))
    j = keyed.join(dash, ["org", "dashboard_id"], "left").join(granted, ["org", "dashboard_id"], "left").join(
        member, ["org", "user_id"], "left"
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("anonymous"))
        .when(F.col("_no_time"), F.lit("no_time"))
        .when(F.col("_exists").isNull(), F.lit("no_dashboard"))
        .when(~F.col("_published"), F.lit("draft"))
        .when(F.col("_granted").isNull(), F.lit("no_grant"))
        .when(F.col("_member").isNull(), F.lit("not_member"))
        .when(F.col("_gap"), F.lit("month_end_gap"))
        .otherwise(F.lit("counted"))
    )
    return j.groupBy("org", reason.alias("reason")).agg(F.sum("_n").cast("long").alias("visits"))


def approx_active_users(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per tenant and month (HyperLogLog++).

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    return (
        current.where(F.col("user_id").isNotNull() & F.col("dttm").isNotNull())
        .groupBy("org", month_start("dttm").alias("month_start_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors"))
    )


def approx_dashboard_reach(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact visits and approximate distinct visitors per dashboard over all time."""
    return (
        current.where(F.col("dashboard_id").isNotNull())
        .groupBy("org", "dashboard_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors"),
        )
    )


def monthly_visit_reconciliation(
    raw_logs: DataFrame, current: DataFrame, visible: DataFrame, members: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Where the monthly figure loses visits, per tenant and month.

    Counts, for each tenant and calendar month of the visit time: raw visit log rows,
    current visits (one version per ``(org, id)``), qualified visits (visible
    dashboard), member visits (the visitor holds a role) and the visits counted at the
    (All, All) cell of the usage metrics. Current visits are counted per user, dashboard
    and month before they meet dashboards and members; missing counts are 0.
    """
    month = month_start("dttm").alias("month_start_date")
    timed = F.col("dttm").isNotNull()
    raw = raw_logs.where(is_visit("action") & timed).groupBy("org", month).agg(F.count(F.lit(1)).alias("raw_visits"))

    keyed = current.where(timed).groupBy("org", "user_id", "dashboard_id", month).agg(F.count(F.lit(1)).alias("_n"))
    shown = visible.groupBy("org", F.col("id").alias("dashboard_id")).agg(F.count(F.lit(1)).alias("_shown"))
    member = members.select("org", "user_id").distinct().withColumn("_member", F.lit(True))
    steps = keyed.join(shown, ["org", "dashboard_id"], "left").join(member, ["org", "user_id"], "left")
    steps = steps.groupBy("org", "month_start_date").agg(
        F.sum("_n").alias("current_visits"),
        F.sum(F.col("_n") * F.col("_shown")).alias("qualified_visits"),
        F.sum(F.when(F.col("_member") & F.col("_shown").isNotNull(), F.col("_n"))).alias("member_visits"),
    )
    counted = metrics.where((F.col("role_name") == F.lit(ALL)) & (F.col("dashboard_title") == F.lit(ALL))).select(
        "org", "month_start_date", F.col("total_visits").alias("counted_visits")
    )
    parts = [raw, steps, counted]
    keys = parts[0].select("org", "month_start_date")
    for p in parts[1:]:
        keys = keys.unionByName(p.select("org", "month_start_date"))
    out = keys.distinct()
    names = ["raw_visits", "current_visits", "qualified_visits", "member_visits", "counted_visits"]
    for p in parts:
        out = out.join(p, ["org", "month_start_date"], "left")
    return out.select("org", "month_start_date", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


#: Source column, and the table and column that it refers to within the tenant.
REFERENCES = (
    ("ab_user_role", "user_id", "ab_user"),
    ("logs", "user_id", "ab_user"),
    ("ab_user_role", "role_id", "ab_role"),
    ("dashboard_roles", "role_id", "ab_role"),
    ("dashboard_roles", "dashboard_id", "dashboards"),
    ("logs", "dashboard_id", "dashboards"),
)


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per tenant and reference, those without one, and those whose target doesn't exist.

    ``tables`` holds the source tables by name. Rows are counted per referenced id before the join, so
    a hot user or dashboard is one row in it.
    """
    checks = []
    for table, column, target in REFERENCES:
        counted = tables[table].groupBy("org", F.col(column).alias("id")).agg(F.count("*").alias("rows"))
        known = tables[target].select("org", "id", F.lit(True).alias("known")).distinct()
        joined = counted.join(known, ["org", "id"], "left")
        missing = F.col("id").isNotNull() & F.col("known").isNull()
        total = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("rows"))), F.lit(0)).alias
        checks.append(
            joined.groupBy("org").agg(
                F.lit(table).alias("source_table"),
                F.lit(column).alias("source_column"),
                F.sum("rows").alias("row_count"),
                total(F.col("id").isNull())("null_rows"),
                total(missing)("broken_rows"),
            )
        )
    return reduce(DataFrame.unionByName, checks)


def late_visit_losses(logs: DataFrame, load_hour: int = 2) -> DataFrame:
    """Visits per tenant and month, and how many of them the daily incremental load never picks up.

    A load runs every day at ``load_hour``. It takes the rows that arrived since the one before, but only those later than every
    visit time of the tenant that arrived earlier. A visit is lost if none of its rows is taken. Visits count in the
    month of their latest time; those without a time and rows without a delivery time are left out.

    What a load compares with is a running maximum over the tenant's daily maxima: tenants times days, which are broadcast
    to the log. No window sees the rows of a tenant.
    """
    arrival = F.date_add((F.col("synced_at") - F.expr(f"INTERVAL {load_hour} HOURS")).cast("date"), 1)
    rows = logs.where(is_visit("action") & F.col("dttm").isNotNull() & F.col("synced_at").isNotNull())
    rows = rows.select("org", "id", "dttm", arrival.alias("_load"))
    latest = rows.groupBy("org", "_load").agg(F.max("dttm").alias("_latest"))
    before = Window.partitionBy("org").orderBy("_load").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("org", "_load", F.max("_latest").over(before).alias("_mark"))
    taken = F.col("_mark").isNull() | (F.col("dttm") > F.col("_mark"))
    visits = rows.join(F.broadcast(marks), ["org", "_load"]).groupBy("org", "id").agg(
        month_start(F.max("dttm")).alias("month_start_date"), F.bool_or(taken).alias("_taken")
    )
    return visits.groupBy("org", "month_start_date").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(~F.col("_taken")).alias("lost_visits")
    )


def delivery_anomalies(logs: DataFrame, days: int = 14, deviations: int = 3) -> DataFrame:
    """Days on which a tenant's log delivery was unusually small or large.

    A day's delivery is judged by the ``days`` before it: it is abnormal if it differs from their mean by more than
    ``deviations`` sample standard deviations. Both sides are compared as whole numbers, so rounding decides nothing. A
    tenant is judged up to the last delivery of any tenant, also after its own deliveries end. The windows run over
    one row per tenant and day.
    """
    counts = logs.groupBy("org", F.col("synced_at").cast("date").alias("delivery_date")).agg(F.count(F.lit(1)).alias("delivered_rows"))
    counts = counts.where("delivery_date IS NOT NULL")
    first = counts.groupBy("org").agg(F.min("delivery_date").alias("_first"))
    last = counts.agg(F.max("delivery_date").alias("_last"))
    calendar = first.crossJoin(F.broadcast(last)).select("org", "_first", F.explode(F.sequence("_first", "_last")).alias("delivery_date"))
    rows = F.coalesce("delivered_rows", F.lit(0)).cast("decimal(18,0)")
    daily = calendar.join(counts, ["org", "delivery_date"], "left").withColumn("_rows", rows)
    before = Window.partitionBy("org").orderBy("delivery_date").rowsBetween(-days, -1)
    whole = lambda column: column.cast("decimal(38,0)")
    judged = daily.withColumns({"_sum": whole(F.sum("_rows").over(before)), "_squares": whole(F.sum(whole(F.col("_rows") * F.col("_rows"))).over(before))})
    off = whole(days * F.col("_rows") - F.col("_sum"))
    spread = whole(days * F.col("_squares")) - whole(F.col("_sum") * F.col("_sum"))
    abnormal = whole(off * off) * (days - 1) > spread * (days * deviations**2)
    return judged.where((F.date_diff("delivery_date", "_first") >= days) & abnormal).select(
        "org", "delivery_date", F.col("_rows").cast("long").alias("delivered_rows"), (F.col("_sum").cast("double") / days).alias("expected_rows")
    )


#: What identifies a cell of the usage metrics, and the counts by which two builds are compared.
CELL = ("org", "role_name", "dashboard_title", "month_start_date")
CELL_COUNTS = ("total_users", "total_visits", "active_users")


def restated_cells(old: DataFrame, new: DataFrame, closed_before: str) -> DataFrame:
    """Cells of months that ended before a day and that a later build added, removed or changed.

    Both builds' metrics meet in one aggregate by cell, in which NULL titles are equal.
    """
    def side(metrics: DataFrame, name: str, other: str) -> DataFrame:
        closed = metrics.where(F.col("month_end_date") < F.lit(closed_before).cast("date"))
        figures = F.struct(*CELL_COUNTS).alias(name)
        return closed.select(*CELL, figures).withColumn(other, F.lit(None).cast(closed.select(figures).schema[0].dataType))

    cells = side(old, "_old", "_new").unionByName(side(new, "_new", "_old"))
    cells = cells.groupBy(*CELL).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    figures = [F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in CELL_COUNTS for side in ("old", "new")]
    return cells.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*CELL, change.alias("change"), *figures)
