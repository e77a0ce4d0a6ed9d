"""Reference SQL for DuckDB over the warehouse tables (registered as views under their
names), used to check the typed reads and tenant configuration checks on small data."""

from __future__ import annotations

RAW_LOG_SQL = """
SELECT id, org, dttm, action, user_id, dashboard_id, slice_id, duration_ms, referrer, json, synced_at FROM logs
"""

TENANT_LIST_SQL = "SELECT DISTINCT org FROM tenants"

TENANT_SOURCE_CHECK_SQL = """
SELECT org, source_schema, shared_by FROM (
    SELECT org, source_schema,
           CAST(COUNT(*) OVER (PARTITION BY lower(trim(source_schema))) AS BIGINT) AS shared_by
    FROM tenants
) WHERE shared_by > 1
"""
