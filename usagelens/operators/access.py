"""Who belongs to which role, which dashboards can be visited and by whom.

Ids repeat across tenants, so every join carries ``org``. Dimension tables are joined
with plain equi-joins and left to the optimizer (Spark broadcasts them itself when
their measured size is below ``spark.sql.autoBroadcastJoinThreshold``); the visit side
goes through :mod:`usagelens.operators.skew`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import ALL, VISIT_ACTION, full_name, is_visit
from usagelens.operators.skew import DEFAULT_MIN_ROWS, skew_join
from usagelens.sources.tables import current_log

MEMBER_COLUMNS = ["user_id", "org", "user_name", "email", "role_name", "role_id", "user_created_on"]

FACT_COLUMNS = [
    "action_id",
    "user_id",
    "user_name",
    "user_created_on",
    "role_name",
    "org",
    "action",
    "action_count",
    "action_date",
    "dashboard_title",
    "dashboard_created_on",
]

ENTITLEMENT_COLUMNS = [
    "org",
    "dashboard_id",
    "dashboard_title",
    "role_id",
    "role_name",
    "user_id",
    "user_name",
    "email",
    "user_created_on",
]

USER_COLUMNS = ["org", "user_id", "user_name", "email", "user_created_on"]

# Each user of an access group gives as many rows as the group has cells, so smaller groups than usual are spread.
GROUP_ROWS = 1_000


def user_role_members(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Model ``userroles``: active users with each of their roles.

    One row per bridge row whose role exists and whose user is active (``active``
    exactly true), so a pair stored twice gives two rows. Users without a role and
    dangling bridge rows give nothing.
    """
    bridge = user_roles.select("org", "user_id", "role_id").join(
        roles.select("org", F.col("id").alias("role_id"), F.col("name").alias("role_name")),
        ["org", "role_id"],
    )
    active = users.where(F.col("active") == F.lit(True)).select(
        "org",
        F.col("id").alias("user_id"),
        full_name("first_name", "last_name").alias("user_name"),
        "email",
        F.col("created_on").alias("user_created_on"),
    )
    return active.join(bridge, ["org", "user_id"]).select(*MEMBER_COLUMNS)


def visible_dashboards(dashboards: DataFrame, dashboard_roles: DataFrame) -> DataFrame:
    """Dashboards that can be visited: published exactly true, with at least one grant.

    Written as a semi join, so several grants still give one row. The granted role
    need not exist.
    """
    grants = dashboard_roles.select("org", F.col("dashboard_id").alias("id"))
    return (
        dashboards.where(F.col("published") == F.lit(True))
        .select("org", "id", "dashboard_title", "created_on")
        .join(grants, ["org", "id"], "left_semi")
    )


def current_visits(logs: DataFrame) -> DataFrame:
    """Current dashboard visits: the latest version of each ``(org, id)`` that is a visit.

    Only the columns the models read (and the version order needs) cross the
    deduplicating shuffle; the wide text columns stay behind.
    """
    narrow = logs.select("org", "id", "dttm", "synced_at", "action", "user_id", "dashboard_id")
    return current_log(narrow).where(is_visit("action")).select("org", "id", "user_id", "dashboard_id", "dttm")


def qualified_visits(
    current: DataFrame, visible: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Current visits to a visible dashboard, with its title and creation time.

    ``current`` holds current visits as :func:`current_visits` returns them. The
    dashboard side has one row per ``(org, id)``. One dashboard (a kiosk screen) can
    draw a large share of all visits, so hot dashboards are salted; ``hot`` may name
    them in advance (a :func:`usagelens.operators.skew.hot_keys` table).
    """
    dash = visible.select(
        "org",
        F.col("id").alias("dashboard_id"),
        "dashboard_title",
        F.col("created_on").alias("dashboard_created_on"),
    )
    return skew_join(current, dash, ["org", "dashboard_id"], "inner", min_rows=min_rows, hot=hot).select(
        F.col("id").alias("action_id"),
        "org",
        "user_id",
        "dashboard_id",
        F.col("dttm").alias("action_date"),
        "dashboard_title",
        "dashboard_created_on",
    )


def visit_facts(
    visits: DataFrame, members: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Model ``actions``: each qualified visit once per role the visitor holds.

    An inner join on ``(org, user_id)``: anonymous visits and visits by inactive,
    deleted or role-less users drop, and the visitor's own grants are not checked. One
    user can hold a large share of the visits, so the join salts hot users.
    """
    facts = skew_join(
        visits.select("org", "user_id", "action_id", "action_date", "dashboard_title", "dashboard_created_on"),
        members.select("org", "user_id", "user_name", "user_created_on", "role_name"),
        ["org", "user_id"],
        "inner",
        min_rows=min_rows,
        hot=hot,
    )
    return facts.select(
        "action_id",
        "user_id",
        "user_name",
        "user_created_on",
        "role_name",
        "org",
        F.lit(VISIT_ACTION).alias("action"),
        F.lit(1).cast("long").alias("action_count"),
        "action_date",
        "dashboard_title",
        "dashboard_created_on",
    )


def entitlements(
    dashboards: DataFrame,
    dashboard_roles: DataFrame,
    members: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Who may see which dashboard through which role, drafts included.

    Repeated grants or bridge rows multiply rows; nothing is made distinct. The join of
    members with grants is many-to-many on the role, and one role (everyone's viewer
    role) can hold most members of a large tenant, so members of hot roles are salted.
    """
    grants = dashboards.select("org", F.col("id").alias("dashboard_id"), "dashboard_title").join(
        dashboard_roles.select("org", "dashboard_id", "role_id"), ["org", "dashboard_id"]
    )
    return skew_join(members, grants, ["org", "role_id"], "inner", min_rows=min_rows, hot=hot).select(
        *ENTITLEMENT_COLUMNS
    )


def entitlement_cube(ents: DataFrame) -> DataFrame:
    """Entitlements plus one subtotal row per distinct user at three ``'All'`` levels.

    The detail rows stay as they are (duplicates kept). The levels are (role, All),
    (All, dashboard) and (All, All), each distinct over its columns with the rolled-up
    ids NULL. Where the title is NULL the (All, dashboard) row keeps the NULL title.

    All four come from one ``GROUPING SETS`` aggregate, a single shuffle of the
    entitlements: the detail set groups by every column and counts the copies, which
    are restored afterwards, so repeated grants or bridge rows stay repeated.
    """
    user = ["org", "user_id", "user_name", "email", "user_created_on"]
    sets = [
        list(ENTITLEMENT_COLUMNS),
        user + ["role_id", "role_name"],
        user + ["dashboard_id", "dashboard_title"],
        user,
    ]
    grouped = ents.groupingSets(sets, *ENTITLEMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.grouping("role_id").alias("_role_rolled"),
        F.grouping("dashboard_id").alias("_dash_rolled"),
    )
    role_rolled = F.col("_role_rolled") == 1
    dash_rolled = F.col("_dash_rolled") == 1
    copies = F.when(role_rolled | dash_rolled, F.lit(1)).otherwise(F.col("_copies")).cast("int")
    return grouped.select(
        "org",
        F.when(dash_rolled, F.lit(None).cast("long")).otherwise(F.col("dashboard_id")).alias("dashboard_id"),
        F.when(dash_rolled, F.lit(ALL)).otherwise(F.col("dashboard_title")).alias("dashboard_title"),
        F.when(role_rolled, F.lit(None).cast("long")).otherwise(F.col("role_id")).alias("role_id"),
        F.when(role_rolled, F.lit(ALL)).otherwise(F.col("role_name")).alias("role_name"),
        "user_id",
        "user_name",
        "email",
        "user_created_on",
        F.explode(F.array_repeat(F.lit(True), copies)).alias("_copy"),
    ).drop("_copy")


def access_groups(members: DataFrame) -> DataFrame:
    """Each member once, with its roles and with ``access``, the ids of those roles as text.

    Members of a tenant with equal ``access`` may see the same dashboards through the same
    roles. There are few such groups however many users there are, so what a group may see
    is worked out once (:func:`group_members`) instead of once per user.
    """
    held = F.sort_array(F.collect_list(F.struct("role_id", "role_name")))
    return members.groupBy(*USER_COLUMNS).agg(held.alias("roles")).withColumn(
        "access", F.concat_ws(",", F.col("roles.role_id").cast("array<string>"))
    )


def group_members(groups: DataFrame) -> DataFrame:
    """One member for each access group, named by its ``access``, in the layout of :func:`user_role_members`."""
    return (
        groups.groupBy("org", "access")
        .agg(F.min("roles").alias("roles"))
        .select("org", F.col("access").alias("user_name"), F.inline("roles"))
        .select(
            F.lit(None).cast("long").alias("user_id"),
            "org",
            "user_name",
            F.lit(None).cast("string").alias("email"),
            "role_name",
            "role_id",
            F.lit(None).cast("timestamp_ntz").alias("user_created_on"),
        )
    )


def cube_of_users(groups: DataFrame, group_cube: DataFrame, min_rows: int = GROUP_ROWS) -> DataFrame:
    """The entitlement cube of every user, from the cube of the access groups.

    The result has users times dashboards rows, so it is never shuffled: users meet the
    cube of their group in one join, and large groups are spread over tasks.
    """
    cells = group_cube.select(
        "org", F.col("user_name").alias("access"), "dashboard_id", "dashboard_title", "role_id", "role_name"
    )
    users = groups.select(*USER_COLUMNS, "access")
    return skew_join(users, cells, ["org", "access"], "inner", min_rows=min_rows).select(*ENTITLEMENT_COLUMNS)


def visiting_members(
    visits: DataFrame, members: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Visits whose visitor is a member (has at least one role), with the visitor's role ids; one row per visit."""
    held = members.groupBy("org", "user_id").agg(F.collect_set("role_id").alias("held_roles"))
    return skew_join(visits, held, ["org", "user_id"], "inner", min_rows=min_rows, hot=hot)


def ungranted_visits(
    visits: DataFrame,
    members: DataFrame,
    dashboard_roles: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    hot: DataFrame | None = None,
    hot_dashboards: DataFrame | None = None,
) -> DataFrame:
    """Member visits to a dashboard none of the visitor's roles is granted.

    They count under dashboard ``'All'`` but under no title. Each visit meets the roles of
    its visitor and those of its dashboard, so the pairs of users and dashboards that the
    grants allow are never listed. Hot users (``hot``) and dashboards are salted.
    """
    granted = dashboard_roles.groupBy("org", "dashboard_id").agg(F.collect_set("role_id").alias("granted_roles"))
    narrow = visits.select("org", "action_id", "user_id", "dashboard_id", "action_date")
    member_visits = visiting_members(narrow, members, min_rows, hot)
    allowed = F.coalesce(F.arrays_overlap("held_roles", "granted_roles"), F.lit(False))
    return (
        skew_join(member_visits, granted, ["org", "dashboard_id"], "left", min_rows=min_rows, hot=hot_dashboards)
        .where(~allowed)
        .select(*narrow.columns)
    )
