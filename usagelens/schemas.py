"""Declared schemas of the raw tenant tables.

Each tenant's BI server has seven metadata tables; a connector copies them into one
warehouse table per kind, tagged with the tenant slug ``org``. Ids are serial per tenant,
so every key below is only unique together with ``org``. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOGS = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("dttm", NTZ),
    ("action", T.StringType()),
    ("user_id", T.LongType()),
    ("dashboard_id", T.LongType()),
    ("slice_id", T.LongType()),
    ("duration_ms", T.LongType()),
    ("referrer", T.StringType()),
    ("json", T.StringType()),
    ("synced_at", NTZ),
)

USERS = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("username", T.StringType()),
    ("email", T.StringType()),
    ("active", T.BooleanType()),
    ("created_on", NTZ),
    ("changed_on", NTZ),
    ("last_login", NTZ),
    ("login_count", T.LongType()),
    ("fail_login_count", T.LongType()),
    ("created_by_fk", T.LongType()),
    ("changed_by_fk", T.LongType()),
    ("password", T.StringType()),
    ("blob", T.StringType()),
)

ROLES = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("name", T.StringType()),
)

USER_ROLES = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("user_id", T.LongType()),
    ("role_id", T.LongType()),
)

DASHBOARDS = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("dashboard_title", T.StringType()),
    ("slug", T.StringType()),
    ("published", T.BooleanType()),
    ("created_on", NTZ),
    ("changed_on", NTZ),
    ("created_by_fk", T.LongType()),
    ("css", T.StringType()),
    ("description", T.StringType()),
    ("certified_by", T.StringType()),
    ("certification_details", T.StringType()),
    ("uuid", T.StringType()),
    ("external_url", T.StringType()),
    ("position_json", T.StringType()),
    ("json_metadata", T.StringType()),
    ("is_managed_externally", T.BooleanType()),
)

DASHBOARD_ROLES = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("dashboard_id", T.LongType()),
    ("role_id", T.LongType()),
)

SLICES = _schema(
    ("id", T.LongType()),
    ("org", T.StringType()),
    ("slice_name", T.StringType()),
    ("viz_type", T.StringType()),
    ("datasource_id", T.LongType()),
    ("datasource_type", T.StringType()),
    ("datasource_name", T.StringType()),
    ("perm", T.StringType()),
    ("schema_perm", T.StringType()),
    ("params", T.StringType()),
    ("query_context", T.StringType()),
    ("cache_timeout", T.LongType()),
    ("description", T.StringType()),
    ("certified_by", T.StringType()),
    ("certification_details", T.StringType()),
    ("uuid", T.StringType()),
    ("external_url", T.StringType()),
    ("created_on", NTZ),
    ("changed_on", NTZ),
    ("last_saved_at", NTZ),
    ("created_by_fk", T.LongType()),
    ("changed_by_fk", T.LongType()),
    ("last_saved_by_fk", T.LongType()),
    ("is_managed_externally", T.BooleanType()),
)

TENANTS = _schema(
    ("org", T.StringType()),
    ("source_schema", T.StringType()),
    ("added_on", T.DateType()),
)

# Logical table name -> (physical warehouse name, declared schema). The BI server calls
# its user, role and bridge tables ab_user, ab_role and ab_user_role.
SOURCES: dict[str, tuple[str, T.StructType]] = {
    "logs": ("logs", LOGS),
    "users": ("ab_user", USERS),
    "roles": ("ab_role", ROLES),
    "user_roles": ("ab_user_role", USER_ROLES),
    "dashboards": ("dashboards", DASHBOARDS),
    "dashboard_roles": ("dashboard_roles", DASHBOARD_ROLES),
    "slices": ("slices", SLICES),
    "tenants": ("tenants", TENANTS),
}
