"""usagelens: multi-tenant BI usage analytics on Spark.

Turns the metadata tables of many BI tenants (activity logs, users, roles, dashboards
and grants) into monthly adoption figures: visits per entitled user, active and
entitled users per role and dashboard with 'All' subtotals, and the most visited
dashboards with their latest visitors. Everything is DataFrame and Structured
Streaming code; see :mod:`usagelens.jobs` for the runnable jobs.
"""

__version__ = "0.1.0"
