"""Staging models: typed copies of the raw tables with the columns later models read.

Each function takes the warehouse table of one kind (all tenants, tagged with ``org``)
and returns the staged relation with its column order. Nothing is deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import VISIT_ACTION

STAGED_LOG_COLUMNS = [
    "duration_ms",
    "referrer",
    "user_id",
    "dttm",
    "json",
    "action",
    "id",
    "slice_id",
    "dashboard_id",
    "action_date",
    "org",
]

STAGED_USER_COLUMNS = [
    "created_by_fk",
    "last_login",
    "active",
    "last_name",
    "fail_login_count",
    "login_count",
    "password",
    "blob",
    "created_on",
    "changed_by_fk",
    "id",
    "first_name",
    "email",
    "changed_on",
    "username",
    "org",
]

STAGED_DASHBOARD_COLUMNS = [
    "created_by_fk",
    "css",
    "description",
    "certified_by",
    "published",
    "uuid",
    "external_url",
    "dashboard_title",
    "created_on",
    "position_json",
    "is_managed_externally",
    "id",
    "slug",
    "changed_on",
    "json_metadata",
    "certification_details",
    "org",
]

STAGED_SLICE_COLUMNS = [
    "created_by_fk",
    "datasource_id",
    "perm",
    "cache_timeout",
    "last_saved_at",
    "description",
    "certified_by",
    "viz_type",
    "params",
    "query_context",
    "uuid",
    "schema_perm",
    "slice_name",
    "external_url",
    "created_on",
    "datasource_type",
    "changed_by_fk",
    "last_saved_by_fk",
    "is_managed_externally",
    "datasource_name",
    "id",
    "changed_on",
    "certification_details",
    "org",
]


def stage_logs(logs: DataFrame, actions: tuple[str, ...] = (VISIT_ACTION,)) -> DataFrame:
    """Dashboard visits of the raw log, with ``dttm`` copied as ``action_date``.

    The action must equal one of ``actions`` exactly. The filter is a plain column
    predicate, so it is pushed into the Parquet scan.
    """
    action = F.col("action")
    keep = action == F.lit(actions[0]) if len(actions) == 1 else action.isin(*actions)
    return logs.where(keep).withColumn("action_date", F.col("dttm")).select(*STAGED_LOG_COLUMNS)


def stage_users(users: DataFrame, keep_password: bool = False) -> DataFrame:
    """Active users only (``active`` exactly true; false and NULL drop).

    The password hash is left out unless ``keep_password``: no model reads it.
    """
    cols = [c for c in STAGED_USER_COLUMNS if keep_password or c != "password"]
    return users.where(F.col("active") == F.lit(True)).select(*cols)


def stage_roles(roles: DataFrame) -> DataFrame:
    """Role name, id and tenant, names kept with their case and spaces."""
    return roles.select("name", "id", "org")


def stage_user_roles(user_roles: DataFrame) -> DataFrame:
    """The user-role bridge, dangling and repeated pairs included."""
    return user_roles.select("role_id", "user_id", "id", "org")


def stage_dashboards(dashboards: DataFrame) -> DataFrame:
    """All dashboards, drafts included; JSON columns pass through as text."""
    return dashboards.select(*STAGED_DASHBOARD_COLUMNS)


def stage_dashboard_roles(dashboard_roles: DataFrame) -> DataFrame:
    """Dashboard grants, repeated and dangling ones included."""
    return dashboard_roles.select("role_id", "id", "dashboard_id", "org")


def stage_slices(slices: DataFrame) -> DataFrame:
    """Chart metadata; staged for completeness though no report reads it."""
    return slices.select(*STAGED_SLICE_COLUMNS)
