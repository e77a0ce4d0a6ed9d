"""Reporting datasets and chart queries over the marts.

The datasets reshape the marts for the usage dashboard; the chart functions apply a
chart's filters, grouping, metric, order and row limit. Every ranking has a total
order. Per-tenant rankings use ``row_number() <= k``, which Spark plans with a partial
per-partition limit before the shuffle, so a large tenant never sends more than ``k``
rows per map task to one reducer. Per-tenant totals are aggregated first (one row per
tenant) and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ALL


def _not_all(column: str) -> F.Column:
    return ~F.col(column).eqNullSafe(F.lit(ALL))


def role_activity(metrics: DataFrame) -> DataFrame:
    """Dataset ``activity_role``: visits and active users per real role, label and month.

    The ``'All'`` role is left out so share charts never count the subtotal as a role.
    """
    return metrics.where(_not_all("role_name")).select(
        "org",
        F.col("role_name").alias("role"),
        "dashboard_title",
        "month_start_date",
        "month_end_date",
        F.col("total_visits").alias("action_count"),
        "active_users",
    )


def active_dashboards(leaderboard: DataFrame, metrics: DataFrame) -> DataFrame:
    """Dataset ``dashboard_metrics``: distinct dashboards visited per tenant, role label and month.

    One row per usage-metrics cell at dashboard ``'All'``; 0 when nothing was visited.
    Same-titled dashboards count once.
    """
    visited = (
        leaderboard.where(F.col("dashboard_title") == F.lit(ALL))
        .groupBy("org", "role_name", "month_start_date")
        .agg(F.count_distinct("dashboard_name").alias("_n"))
    )
    cells = metrics.where(F.col("dashboard_title") == F.lit(ALL)).select(
        "org", "role_name", "month_start_date", "month_end_date"
    )
    return cells.join(visited, ["org", "role_name", "month_start_date"], "left").select(
        "org",
        "role_name",
        "month_start_date",
        "month_end_date",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("active_dashboards"),
    )


def user_onboarding(cells: DataFrame, groups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Dataset ``user_metrics``: active users and users created in the month, per cell.

    ``new_users`` counts distinct entitled users of the cell created on a date inside the
    month. A grid row exists for every calendar month of the tenant, so users are counted
    per access group and creation month, meet the cells of their group and are joined to
    the metric cells; NULL labels compare equal.
    """
    month = F.trunc(F.col("user_created_on").cast("date"), "month").alias("month_start_date")
    created = (
        groups.where(F.col("user_created_on").isNotNull())
        .groupBy("org", "access", month)
        .agg(F.count_distinct("user_id").alias("_new"))
        .join(cells, ["org", "access"])
        .groupBy("org", "role_name", "dashboard_title", "month_start_date")
        .agg(F.sum("_new").alias("_new"))
    )
    m = metrics.alias("m")
    c = created.alias("c")
    cond = [
        F.col("m.org") == F.col("c.org"),
        F.col("m.role_name").eqNullSafe(F.col("c.role_name")),
        F.col("m.dashboard_title").eqNullSafe(F.col("c.dashboard_title")),
        F.col("m.month_start_date") == F.col("c.month_start_date"),
    ]
    return m.join(c, cond, "left").select(
        F.col("m.org").alias("org"),
        F.col("m.dashboard_title").alias("dashboard_title"),
        F.col("m.role_name").alias("role_name"),
        F.col("m.month_start_date").alias("month_start_date"),
        F.col("m.month_end_date").alias("month_end_date"),
        F.col("m.active_users").alias("active_users"),
        F.coalesce(F.col("c._new"), F.lit(0)).cast("long").alias("new_users"),
    )


def user_visit_counts(monthly: DataFrame) -> DataFrame:
    """Dataset ``top_users``: visits per entitled user and cell, zero rows kept."""
    return monthly.select(
        "org", "dashboard_title", "role_name", "month_start_date", "month_end_date", "action_count", "user_id", "user_name"
    )


def dashboard_visit_counts(leaderboard: DataFrame) -> DataFrame:
    """Dataset ``top_dashboards``: visits per real dashboard, role label and month."""
    return leaderboard.where(F.col("dashboard_title") == F.lit(ALL)).select(
        "org",
        "dashboard_name",
        "role_name",
        "month_start_date",
        "month_end_date",
        F.col("total_visits").alias("visits"),
    )


def dataset_row_count(df: DataFrame, by: Sequence[str] = ("org",)) -> DataFrame:
    """The saved ``COUNT(*)`` metric of a dataset, per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def filter_options(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Distinct values a single-choice filter offers per tenant, with their position.

    Positions follow ordinal text order (case and spaces count).
    """
    order = F.col(column).desc() if descending else F.col(column).asc()
    w = Window.partitionBy("org").orderBy(order)
    return (
        df.select("org", column)
        .distinct()
        .withColumn("position", F.row_number().over(w).cast("long"))
    )


def pivot_flatten(df: DataFrame, index: Sequence[str], metric: str, columns: Sequence[str] = ()) -> DataFrame:
    """Chart post-processing: mean of ``metric`` per index value, flattened names.

    With ``columns`` the values are pivoted into one column per distinct value, named
    ``<metric>, <value>``; the saved charts use none.
    """
    if not columns:
        return df.groupBy(*index).agg(F.avg(metric).cast("double").alias(metric))
    pivot_col = columns[0] if len(columns) == 1 else "_pivot"
    src = df if len(columns) == 1 else df.withColumn("_pivot", F.concat_ws(", ", *columns))
    wide = src.groupBy(*index).pivot(pivot_col).agg(F.avg(metric))
    return wide.select(*index, *[F.col(f"`{c}`").alias(f"{metric}, {c}") for c in wide.columns if c not in index])


def contribution_share(df: DataFrame, metric: str, by: Sequence[str] = ("org",), name: str = "share") -> DataFrame:
    """Each value as a fraction of its group's total; NULL when the total is 0.

    Totals are aggregated to one row per group and broadcast back, so the rows are
    never shuffled on the group key alone.
    """
    totals = df.groupBy(*by).agg(F.sum(metric).alias("_total"))
    share = F.when(F.col("_total") != 0, F.col(metric) / F.col("_total"))
    return df.join(F.broadcast(totals), list(by)).withColumn(name, share.cast("double")).drop("_total")


def grid_newest_first(grid: DataFrame) -> DataFrame:
    """The user-month grid ordered by month, newest first.

    The other columns follow in the order, so that the rows of a month can spread over tasks.
    """
    return grid.orderBy(F.col("month_start_date").desc(), *[c for c in grid.columns if c != "month_start_date"])


def cell_filter(df: DataFrame, role: str | None = ALL, dashboard: str | None = ALL) -> DataFrame:
    """Single-choice role and dashboard filters: exact text match; ``None`` skips a filter."""
    out = df
    if role is not None:
        out = out.where(F.col("role_name") == F.lit(role))
    if dashboard is not None:
        out = out.where(F.col("dashboard_title") == F.lit(dashboard))
    return out


def monthly_trend(dataset: DataFrame, metric: str, role: str | None = ALL, dashboard: str | None = ALL) -> DataFrame:
    """Sum of a metric per tenant and month for the chosen role and dashboard cell."""
    return (
        cell_filter(dataset, role, dashboard)
        .groupBy("org", "month_start_date")
        .agg(F.sum(metric).cast("long").alias(metric))
    )


def headline_value(trend: DataFrame, metric: str) -> DataFrame:
    """Big-number chart: each tenant's latest month and the metric's value in it."""
    return trend.groupBy("org").agg(
        F.max("month_start_date").alias("month_start_date"),
        F.max_by(metric, "month_start_date").alias(metric),
    )


def latest_months(metrics: DataFrame) -> DataFrame:
    """Each tenant's newest month in the metrics: one row per tenant."""
    return metrics.groupBy("org").agg(F.max("month_start_date").alias("month_start_date"))


def top_k(df: DataFrame, order: Sequence[F.Column], k: int, name: str = "rank", by: Sequence[str] = ("org",)) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= F.lit(k))


def top_active_users(visit_counts: DataFrame, latest: DataFrame, role: str = ALL, dashboard: str = ALL, k: int = 10) -> DataFrame:
    """Table chart: the ``k`` most active users of each tenant's latest month.

    Groups by name and count, as the chart does, so two namesakes with 3 visits each
    form one row of 6. Ties break by name, then count.
    """
    picked = cell_filter(visit_counts, role, dashboard).join(F.broadcast(latest), ["org", "month_start_date"], "left_semi")
    groups = picked.groupBy("org", "user_name", "action_count").agg(
        F.sum("action_count").cast("long").alias("total_action_count")
    )
    order = [F.col("total_action_count").desc(), F.col("user_name").asc(), F.col("action_count").asc()]
    return top_k(groups, order, k).select("org", "rank", "user_name", "action_count", "total_action_count")


def top_visited_dashboards(dashboard_counts: DataFrame, latest: DataFrame, role: str = ALL, k: int = 10) -> DataFrame:
    """Table chart: the ``k`` most visited dashboards of each tenant's latest month."""
    picked = cell_filter(dashboard_counts, role, None).join(F.broadcast(latest), ["org", "month_start_date"], "left_semi")
    groups = picked.groupBy("org", "dashboard_name", "visits").agg(F.sum("visits").cast("long").alias("total_visits"))
    order = [F.col("total_visits").desc(), F.col("dashboard_name").asc(), F.col("visits").asc()]
    return top_k(groups, order, k).select("org", "rank", "dashboard_name", "visits", "total_visits")


def active_users_by_role(activity: DataFrame, dashboard: str = ALL, k: int = 100) -> DataFrame:
    """Pie chart: active user-months per real role, largest ``k`` per tenant."""
    groups = (
        activity.where(F.col("dashboard_title") == F.lit(dashboard))
        .groupBy("org", "role")
        .agg(F.sum("active_users").cast("long").alias("active_users"))
    )
    order = [F.col("active_users").desc(), F.col("role").asc()]
    return top_k(groups, order, k).select("org", "rank", "role", "active_users")


def activity_share_by_role(activity: DataFrame, dashboard: str = ALL, k: int = 10_000) -> DataFrame:
    """Bar chart: each real role's share of the visits, smallest share first.

    Keeps the ``k`` roles with most visits per tenant, then divides by the kept total.
    """
    groups = (
        activity.where(F.col("dashboard_title") == F.lit(dashboard))
        .groupBy("org", "role")
        .agg(F.sum("action_count").cast("long").alias("action_count"))
    )
    kept = top_k(groups, [F.col("action_count").desc(), F.col("role").asc()], k, name="_kept")
    shared = contribution_share(kept.drop("_kept"), "action_count")
    w = Window.partitionBy("org").orderBy(F.col("share").asc_nulls_first(), F.col("role").asc())
    return shared.withColumn("position", F.row_number().over(w).cast("long")).select(
        "org", "position", "role", "action_count", "share"
    )


def slice_inventory(slices: DataFrame) -> DataFrame:
    """Charts per tenant and visualization type: count, distinct datasets, last save."""
    return slices.groupBy("org", "viz_type").agg(
        F.count(F.lit(1)).alias("charts"),
        F.count_distinct("datasource_id").alias("datasets"),
        F.max("last_saved_at").alias("last_saved_at"),
    )
