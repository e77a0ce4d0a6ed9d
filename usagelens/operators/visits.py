"""The visit cube: visits at the detail level and at the three ``'All'`` levels.

Two forms are provided. The row forms (:func:`dedup_visits`, :func:`visit_cube`,
:func:`visit_month_join`) return one row per visit, visit and role, or grid-visit pair,
for inspection and export. The marts use :func:`visit_cube_counts` instead, which
reduces visits per user, label pair, real dashboard and month *before* any join, so a
user with millions of visits becomes a handful of rows and no join carries raw visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ALL, all_label, in_reported_month, month_start
from usagelens.operators.access import FACT_COLUMNS
from usagelens.operators.skew import DEFAULT_MIN_ROWS, skew_left_join_right_hot

CUBE_COLUMNS = [
    "org",
    "action_id",
    "user_id",
    "user_name",
    "role_name",
    "dashboard_title",
    "dashboard_name",
    "action_date",
    "action_count",
]

PAIR_COLUMNS = [
    "month_start_date",
    "month_end_date",
    "org",
    "role_name",
    "dashboard_title",
    "user_id",
    "user_name",
    "email",
    "action_id",
    "dashboard_name",
    "action_date",
    "action_count",
]


def dedup_visits(facts: DataFrame, keys: Sequence[str] = ("org", "action_id")) -> DataFrame:
    """One fact row per visit, undoing the fan-out over the visitor's roles.

    The row with the lowest ``role_name`` (ordinal text order) represents the visit.
    The window partitions on the visit key, which has no hot values.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("role_name").asc_nulls_last())
    return (
        facts.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
        .select(*FACT_COLUMNS)
    )


def visit_cube(facts: DataFrame, credit_all_roles: bool = False) -> DataFrame:
    """Detail facts plus one row per visit at (role, All), (All, dashboard) and (All, All).

    The subtotal rows come from :func:`dedup_visits`, so a multi-role visitor's visit
    counts once, under the lowest role name. With ``credit_all_roles`` the (role, All)
    level credits each distinct role the visitor holds instead. A NULL title keeps a
    NULL label. ``dashboard_name`` is always the real title.
    """
    base = facts.select(
        "org", "action_id", "user_id", "user_name", "role_name", "dashboard_title", "action_date", "action_count"
    )
    detail = base.select(
        "org",
        "action_id",
        "user_id",
        "user_name",
        "role_name",
        "dashboard_title",
        F.col("dashboard_title").alias("dashboard_name"),
        "action_date",
        "action_count",
    )
    one = dedup_visits(facts).select(*base.columns)
    level_structs = [
        F.struct(F.col("role_name").alias("r"), all_label("dashboard_title").alias("d")),
        F.struct(F.lit(ALL).alias("r"), F.col("dashboard_title").alias("d")),
        F.struct(F.lit(ALL).alias("r"), all_label("dashboard_title").alias("d")),
    ]
    if credit_all_roles:
        per_role = (
            base.dropDuplicates(["org", "action_id", "role_name"])
            .select(
                "org",
                "action_id",
                "user_id",
                "user_name",
                "role_name",
                all_label("dashboard_title").alias("_label"),
                F.col("dashboard_title").alias("dashboard_name"),
                "action_date",
                "action_count",
            )
            .withColumnRenamed("_label", "dashboard_title")
        )
        level_structs = level_structs[1:]
    levels = one.select(
        "org",
        "action_id",
        "user_id",
        "user_name",
        F.col("dashboard_title").alias("dashboard_name"),
        "action_date",
        "action_count",
        F.explode(F.array(*level_structs)).alias("_lv"),
    ).select(
        "org",
        "action_id",
        "user_id",
        "user_name",
        F.col("_lv.r").alias("role_name"),
        F.col("_lv.d").alias("dashboard_title"),
        "dashboard_name",
        "action_date",
        "action_count",
    )
    out = detail.unionByName(levels)
    if credit_all_roles:
        out = out.unionByName(per_role.select(*CUBE_COLUMNS))
    return out.select(*CUBE_COLUMNS)


def visit_month_join(
    grid: DataFrame,
    cube: DataFrame,
    full_last_day: bool = False,
    min_rows: int = DEFAULT_MIN_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Each grid row with the cube rows of the same user, labels and month.

    The range condition ``month_start_date <= action_date <= month_end_date`` becomes an
    equi-join on the visit's month: a visit belongs to the month that contains it unless
    it falls on the month's last day after 00:00:00 (the date compares as midnight).
    Plain equality, so NULL labels match nothing. Unmatched grid rows appear once with
    NULL visit columns; duplicates on either side multiply pairs. Hot users on the cube
    side are salted; ``hot`` may name them in advance by ``(org, user_id)``.
    """
    visits = cube.select(
        "org",
        "user_id",
        "role_name",
        "dashboard_title",
        F.when(in_reported_month("action_date", full_last_day), month_start("action_date")).alias(
            "month_start_date"
        ),
        "action_id",
        "dashboard_name",
        "action_date",
        "action_count",
    ).where(F.col("month_start_date").isNotNull())
    keys = ["org", "user_id", "role_name", "dashboard_title", "month_start_date"]
    left = grid.select(
        "month_start_date", "month_end_date", "org", "role_name", "dashboard_title", "user_id", "user_name", "email"
    )
    return skew_left_join_right_hot(left, visits, keys, min_rows=min_rows, hot=hot).select(*PAIR_COLUMNS)


def visit_cube_counts(
    current: DataFrame,
    visible: DataFrame,
    members: DataFrame,
    credit_all_roles: bool = False,
    full_last_day: bool = False,
) -> DataFrame:
    """The visit cube reduced to visits and latest visit per user, labels, dashboard and month.

    ``current`` holds current visits (``org, id, user_id, dashboard_id, dttm``),
    ``visible`` the visible dashboards and ``members`` the user-role rows. Equal to
    grouping :func:`visit_cube` rows that fall in a reported month by
    ``(org, user_id, role_name, dashboard_title, dashboard_name, month_start_date)`` with
    ``visits = sum(action_count)`` and ``last_visit = max(action_date)``.

    Visits are first counted per user, dashboard and month (map-side combined, so a hot
    user or dashboard costs one row per map task), then meet the dashboards and the
    user's roles. A bridge row stored k times multiplies detail visits by k, as the fact
    fan-out does. The lowest role name of a user represents it at the (role, All) level.
    """
    per_dashboard = (
        current.where(F.col("user_id").isNotNull() & in_reported_month("dttm", full_last_day))
        .groupBy("org", "user_id", "dashboard_id", month_start("dttm").alias("month_start_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("dttm").alias("last_visit"))
    )
    titles = visible.select("org", F.col("id").alias("dashboard_id"), "dashboard_title")
    per_title = (
        per_dashboard.join(titles, ["org", "dashboard_id"])
        .groupBy("org", "user_id", "dashboard_title", "month_start_date")
        .agg(F.sum("n").alias("n"), F.max("last_visit").alias("last_visit"))
    )
    roles = members.groupBy("org", "user_id", "role_name").agg(
        F.count(F.lit(1)).alias("k"), F.max("user_name").alias("user_name")
    )
    roles = roles.withColumn("_lowest", F.min("role_name").over(Window.partitionBy("org", "user_id")))
    joined = per_title.join(roles, ["org", "user_id"])
    title = F.col("dashboard_title")
    is_lowest = F.col("role_name") == F.col("_lowest")
    role_all_keep = F.lit(True) if credit_all_roles else is_lowest

    def level(role, label, count, keep):
        return F.struct(role.alias("r"), label.alias("d"), count.alias("c"), keep.alias("keep"))

    levels = F.array(
        level(F.col("role_name"), title, F.col("n") * F.col("k"), F.lit(True)),
        level(F.col("role_name"), all_label(title), F.col("n"), role_all_keep),
        level(F.lit(ALL), title, F.col("n"), is_lowest),
        level(F.lit(ALL), all_label(title), F.col("n"), is_lowest),
    )
    exploded = joined.select(
        "org",
        "user_id",
        "user_name",
        title.alias("dashboard_name"),
        "month_start_date",
        "last_visit",
        F.inline(F.filter(levels, lambda s: s["keep"])),
    )
    return exploded.groupBy(
        "org",
        "user_id",
        "user_name",
        F.col("r").alias("role_name"),
        F.col("d").alias("dashboard_title"),
        "dashboard_name",
        "month_start_date",
    ).agg(F.sum("c").alias("visits"), F.max("last_visit").alias("last_visit"))
