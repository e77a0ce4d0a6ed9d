"""Reference SQL for DuckDB over the warehouse tables (registered as views under their
names), used to check the column functions on small data."""

from __future__ import annotations

FULL_NAME_SQL = """
SELECT org, id, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS user_name FROM ab_user
"""

ALL_LABEL_SQL = """
SELECT org, id, CASE WHEN dashboard_title IS NOT NULL THEN 'All' END AS dashboard_label FROM dashboards
"""
