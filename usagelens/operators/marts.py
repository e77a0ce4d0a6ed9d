"""The production marts: monthly user activity, usage metrics and the dashboard leaderboard.

The grid (entitled users x labels x months) is the large table and grows whatever the
visit count, so it is never broadcast and never expanded before it is needed. The marts
are computed from three inputs:

* the entitlement cube, reduced to a multiplicity per user and label pair (duplicate
  bridge rows or grants make one grid cell appear several times, and each copy counts),
* the tenant calendar, broadcast (tenants x months), and
* :func:`usagelens.operators.visits.visit_cube_counts`, visits already reduced per user.

Because every grid row of one group has the same join keys, the visit count of a group
is its multiplicity times the visits of its keys, so one equi-join on aggregated rows
replaces the range join of every grid row with every visit.

Users of a tenant who hold the same roles have the same cells. The usage metrics and the
leaderboard therefore count users and visits per such access group
(:func:`usagelens.operators.access.access_groups`) and never build the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from usagelens.functions import active_percent, activity_flag, safe_ratio
from usagelens.operators.calendar import CALENDAR_COLUMNS

MONTHLY_COLUMNS = [
    "role_name",
    "dashboard_title",
    "month_start_date",
    "month_end_date",
    "org",
    "user_id",
    "user_name",
    "email",
    "action_count",
    "is_active",
]

METRIC_COLUMNS = [
    "org",
    "role_name",
    "dashboard_title",
    "month_start_date",
    "month_end_date",
    "total_users",
    "total_visits",
    "active_users",
    "active_over_total_ratio",
    "visits_per_active_user",
]

LEADERBOARD_COLUMNS = [
    "role_name",
    "month_start_date",
    "month_end_date",
    "org",
    "dashboard_title",
    "dashboard_name",
    "total_visits",
    "last_visited_at",
    "last_visited_by",
]

_CELL_KEYS = ["org", "user_id", "role_name", "dashboard_title"]
_GROUP_KEYS = ["org", "access", "role_name", "dashboard_title"]


def grid_multiplicity(cube: DataFrame) -> DataFrame:
    """Number of cube rows per user and label pair: how often each grid cell repeats."""
    return cube.groupBy("org", "user_id", "user_name", "email", "role_name", "dashboard_title").agg(
        F.count(F.lit(1)).alias("multiplicity")
    )


def monthly_user_activity(cube: DataFrame, calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Model ``monthly_actions``: visits of each entitled user per month and labels, zeros included.

    ``action_count`` sums the visits matched by every grid row of the group, so repeated
    grid rows and same-titled dashboards multiply; ``is_active`` is ``'yes'`` above 0.
    NULL labels match no visit and stay at 0.
    """
    grid = grid_multiplicity(cube).join(F.broadcast(calendar.select(*CALENDAR_COLUMNS)), "org")
    per_cell = counts.groupBy(*_CELL_KEYS, "month_start_date").agg(F.sum("visits").alias("_visits"))
    joined = grid.join(per_cell, _CELL_KEYS + ["month_start_date"], "left")
    action_count = F.coalesce(F.col("multiplicity") * F.col("_visits"), F.lit(0)).cast("long")
    return joined.select(
        "role_name",
        "dashboard_title",
        "month_start_date",
        "month_end_date",
        "org",
        "user_id",
        "user_name",
        "email",
        action_count.alias("action_count"),
        activity_flag(action_count).alias("is_active"),
    )


def group_cells(group_cube: DataFrame) -> DataFrame:
    """How often each label pair repeats for a user of each access group: ``org, access, role_name, dashboard_title``."""
    return grid_multiplicity(group_cube).select(
        "org", F.col("user_name").alias("access"), "role_name", "dashboard_title", "multiplicity"
    )


def _group_visits(groups: DataFrame, counts: DataFrame, *keys: str) -> GroupedData:
    """Visit counts grouped by the visitor's access group, labels, month and ``keys``."""
    visitors = groups.select("org", "user_id", "access")
    return counts.join(visitors, ["org", "user_id"]).groupBy(*_GROUP_KEYS, "month_start_date", *keys)


def usage_metrics(
    cells: DataFrame, groups: DataFrame, calendar: DataFrame, counts: DataFrame, exact_percent: bool = False
) -> DataFrame:
    """Model ``user_metrics``: entitled users, visits and active users per cell.

    Equal to grouping :func:`monthly_user_activity` by cell, without a row for each user,
    label pair and month: users are counted per access group (``cells`` as
    :func:`group_cells` returns them), and only users with visits are looked at by month.
    ``total_users`` counts grid rows (not distinct users); the percentage is truncated
    unless ``exact_percent``; visits per active user are rounded half up to hundredths.
    """
    sizes = groups.groupBy("org", "access").agg(F.count("user_id").alias("_users"))
    entitled = (
        cells.join(sizes, ["org", "access"])
        .groupBy("org", "role_name", "dashboard_title")
        .agg(F.sum("_users").alias("total_users"))
        .join(F.broadcast(calendar.select(*CALENDAR_COLUMNS)), "org")
    )
    per_user = counts.groupBy(*_CELL_KEYS, "month_start_date").agg(F.sum("visits").alias("visits"))
    cell = ["org", "role_name", "dashboard_title", "month_start_date"]
    visited = (
        _group_visits(groups, per_user)
        .agg(F.sum("visits").alias("_visits"), F.count(F.lit(1)).alias("_active"))
        .join(cells, _GROUP_KEYS)
        .groupBy(*cell)
        .agg(F.sum(F.col("multiplicity") * F.col("_visits")).alias("_visits"), F.sum("_active").alias("_active"))
    )
    return entitled.join(visited, cell, "left").select(
        "org",
        "role_name",
        "dashboard_title",
        "month_start_date",
        "month_end_date",
        "total_users",
        F.coalesce("_visits", F.lit(0)).cast("long").alias("total_visits"),
        F.coalesce("_active", F.lit(0)).cast("long").alias("active_users"),
    ).select(
        *METRIC_COLUMNS[:-2],
        active_percent("active_users", "total_users", exact=exact_percent).alias("active_over_total_ratio"),
        safe_ratio("total_visits", "active_users").alias("visits_per_active_user"),
    )


def dashboard_cells(cells: DataFrame, groups: DataFrame, calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Per cell and real dashboard: matched visits, latest visit time and latest visitor.

    Visits are reduced per access group before they meet its cells. The greatest pair of
    visit time and name breaks time ties by the greatest name.
    """
    latest = F.struct("last_visit", "user_name")
    pairs = (
        _group_visits(groups, counts, "dashboard_name")
        .agg(F.sum("visits").alias("visits"), F.max(latest).alias("latest"))
        .join(cells, _GROUP_KEYS)
        .join(F.broadcast(calendar.select(*CALENDAR_COLUMNS)), ["org", "month_start_date"])
    )
    return pairs.groupBy(
        "org", "month_start_date", "month_end_date", "role_name", "dashboard_title", "dashboard_name"
    ).agg(
        F.sum(F.col("multiplicity") * F.col("visits")).cast("long").alias("total_visits"),
        F.max("latest.last_visit").alias("last_visited_at"),
        F.max("latest")["user_name"].alias("last_visited_by"),
    )


def dashboard_visit_totals(cells: DataFrame) -> DataFrame:
    """Visits and latest visit time per grid cell and real dashboard visited.

    Only matched grid-visit pairs count, so every row has at least one visit.
    """
    return cells.select(
        "org",
        "month_start_date",
        "month_end_date",
        "role_name",
        "dashboard_title",
        "dashboard_name",
        "total_visits",
        "last_visited_at",
    )


def last_visitor(cells: DataFrame) -> DataFrame:
    """Name of the latest visitor per cell and real dashboard; ties go to the greatest name."""
    return cells.select(
        "org",
        "month_start_date",
        "role_name",
        "dashboard_title",
        "dashboard_name",
        "last_visited_at",
        "last_visited_by",
    )


def dashboard_leaderboard(cells: DataFrame) -> DataFrame:
    """Model ``top_dashboards``: visits, last visit time and last visitor per cell and dashboard.

    ``dashboard_title`` is the filter label (``'All'`` or a real title) and
    ``dashboard_name`` the real title. No ranking, no limit and no zero rows. Totals and
    the last visitor come from one aggregate instead of a second join.
    """
    return cells.select(*LEADERBOARD_COLUMNS)
