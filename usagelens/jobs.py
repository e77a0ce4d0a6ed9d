"""Runnable jobs: one function per result, each taking ``(spark, root)``.

``root`` is the folder that holds the warehouse tables (``logs.parquet``,
``ab_user.parquet`` and so on, one Parquet dataset per kind, all tenants together).
Every job reads those tables with their declared schemas and returns a lazy DataFrame;
jobs that write (the builds and sinks) write below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import ALL, month_end, month_start
from usagelens.functions import active_percent as percent_col
from usagelens.functions import all_label as all_label_col
from usagelens.functions import full_name as full_name_col
from usagelens.functions import safe_ratio as ratio_col
from usagelens.operators.access import ungranted_visits as ungranted
from usagelens.operators import audits, calendar, cohorts, impact, marts, reports, sessions, staging, summaries, visits
from usagelens.operators import filters as flt
from usagelens.plans.build import build_marts
from usagelens.plans.models import Options, UsageModels
from usagelens.session import fresh_dir
from usagelens.sources import sinks
from usagelens.sources.tables import current_log, read_source, tenant_dimension, tenant_source_check as source_check

log = logging.getLogger(__name__)

# The tenant used by the row-level security example; slugs are text even when numeric.
EXAMPLE_TENANT = "2048"
# Default single-choice filter values of the dashboard's role and dashboard filters.
EXAMPLE_ROLE = "Viewer"
# Half-open example range for the time filter.
RANGE_START = "2025-01-01 00:00:00"
RANGE_END = "2025-07-01 00:00:00"
# The day on which the figures that a later build is compared with were published.
PUBLISHED = "2025-07-01"


def models(spark: SparkSession, root: str, **options) -> UsageModels:
    """The model graph over the tables below ``root``."""
    return UsageModels.from_root(spark, root, Options(**options))


# --- staging -----------------------------------------------------------------------


def stage_logs(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard visits of the raw log with ``action_date``; repeated rows stay."""
    return staging.stage_logs(read_source(spark, root, "logs"))


def stage_users(spark: SparkSession, root: str) -> DataFrame:
    """Active users, password left out."""
    return staging.stage_users(read_source(spark, root, "users"))


def stage_roles(spark: SparkSession, root: str) -> DataFrame:
    """Roles: name, id and tenant."""
    return staging.stage_roles(read_source(spark, root, "roles"))


def stage_user_roles(spark: SparkSession, root: str) -> DataFrame:
    """The user-role bridge as stored."""
    return staging.stage_user_roles(read_source(spark, root, "user_roles"))


def stage_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """All dashboards, drafts included."""
    return staging.stage_dashboards(read_source(spark, root, "dashboards"))


def stage_dashboard_roles(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard grants as stored."""
    return staging.stage_dashboard_roles(read_source(spark, root, "dashboard_roles"))


def stage_slices(spark: SparkSession, root: str) -> DataFrame:
    """Chart metadata as stored."""
    return staging.stage_slices(read_source(spark, root, "slices"))


# --- sources and tenants -----------------------------------------------------------


def tenant_source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw log typed by its declared schema."""
    return read_source(spark, root, "logs")


def tenant_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per configured tenant, with or without data."""
    return tenant_dimension(read_source(spark, root, "tenants"))


def tenant_source_check(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose source location another tenant also uses."""
    return source_check(read_source(spark, root, "tenants"))


def tenant_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """The raw log as one tenant may see it."""
    return flt.tenant_row_filter(read_source(spark, root, "logs"), EXAMPLE_TENANT)


def full_name(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every user, active or not."""
    users = read_source(spark, root, "users")
    return users.select("org", "id", full_name_col("first_name", "last_name").alias("user_name"))


def all_label(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal label of every dashboard."""
    dashboards = read_source(spark, root, "dashboards")
    return dashboards.select("org", "id", all_label_col("dashboard_title").alias("dashboard_label"))


# --- access and calendars ----------------------------------------------------------


def user_role_members(spark: SparkSession, root: str) -> DataFrame:
    """Active users with each of their roles."""
    return models(spark, root).members


def visible_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Published dashboards with at least one grant."""
    return models(spark, root).visible


def qualified_visits(spark: SparkSession, root: str) -> DataFrame:
    """Current visits to visible dashboards."""
    return models(spark, root).qualified


def visit_facts(spark: SparkSession, root: str) -> DataFrame:
    """Qualified visits once per role of the visitor."""
    return models(spark, root).facts


def entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Who may see which dashboard through which role."""
    return models(spark, root).entitlements


def entitlement_cube(spark: SparkSession, root: str) -> DataFrame:
    """Entitlements with the three 'All' subtotal levels."""
    return models(spark, root).cube


def tenant_high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Latest visit time per tenant over the raw log."""
    return calendar.tenant_high_watermark(read_source(spark, root, "logs"))


def tenant_activity_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Month before the first and month after the last visit, per tenant."""
    return calendar.tenant_activity_bounds(models(spark, root).current_visits)


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every month from each tenant's first to last visit month."""
    return calendar.month_spine_rows(models(spark, root).current_visits)


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of the month of each current visit."""
    return models(spark, root).current_visits.select(
        "org", "id", month_start("dttm").alias("month_start_date"), month_end("dttm").alias("month_end_date")
    )


def tenant_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The dense reported months of each tenant."""
    return models(spark, root).calendar


def user_month_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every cube row once per month of its tenant."""
    return models(spark, root).grid


def grid_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The grid, newest month first."""
    return reports.grid_newest_first(models(spark, root).grid)


# --- the visit cube and the marts --------------------------------------------------


def dedup_visits(spark: SparkSession, root: str) -> DataFrame:
    """One fact per visit, the lowest role name representing it."""
    return visits.dedup_visits(models(spark, root).facts)


def visit_cube(spark: SparkSession, root: str) -> DataFrame:
    """Visit facts plus the three 'All' levels."""
    return models(spark, root).visit_cube


def visit_month_join(spark: SparkSession, root: str) -> DataFrame:
    """Grid rows with their matching visits, unmatched rows kept once."""
    return models(spark, root).pairs


def monthly_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every entitled user per month and cell, zeros included."""
    return models(spark, root).monthly


def usage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Entitled users, active users and visits per tenant, month, role and dashboard."""
    return models(spark, root).metrics


def usage_metrics_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Usage metrics with the whole last day, every role credited and exact percentages."""
    return models(spark, root, full_last_day=True, credit_all_roles=True, exact_percent=True).metrics


def dashboard_visit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Visits and latest visit per cell and real dashboard."""
    return marts.dashboard_visit_totals(models(spark, root).dashboard_cells)


def last_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Latest visitor per cell and real dashboard."""
    return marts.last_visitor(models(spark, root).dashboard_cells)


def dashboard_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Visits, last visit and last visitor per cell and visited dashboard."""
    return models(spark, root).leaderboard


# --- reporting datasets and charts -------------------------------------------------


def role_activity(spark: SparkSession, root: str) -> DataFrame:
    """Visits and active users per real role, dashboard label and month."""
    return reports.role_activity(models(spark, root).metrics)


def active_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dashboards visited per tenant, role label and month."""
    m = models(spark, root)
    return reports.active_dashboards(m.leaderboard, m.metrics)


def user_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Active users and newly created entitled users per cell."""
    m = models(spark, root)
    return reports.user_onboarding(m.cells, m.access_groups, m.metrics)


def user_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per entitled user and cell."""
    return reports.user_visit_counts(models(spark, root).monthly)


def dashboard_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per real dashboard, role label and month."""
    return reports.dashboard_visit_counts(models(spark, root).leaderboard)


def dataset_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the usage metrics per tenant."""
    return reports.dataset_row_count(models(spark, root).metrics)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Options of the role filter per tenant, in ordinal order."""
    return reports.filter_options(models(spark, root).metrics, "role_name")


def _role_activity_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.role_activity(models(spark, root).metrics).where(F.col("dashboard_title") == F.lit(ALL))


def pivot_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Mean visits per tenant and role over all months (no pivot columns)."""
    return reports.pivot_flatten(_role_activity_all(spark, root), ["org", "role"], "action_count")


def contribution_share(spark: SparkSession, root: str) -> DataFrame:
    """Each role-month's share of its tenant's visits at dashboard 'All'."""
    df = _role_activity_all(spark, root).select("org", "role", "month_start_date", "action_count")
    return reports.contribution_share(df, "action_count")


def active_users_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active users per month for role and dashboard 'All'."""
    m = models(spark, root)
    return reports.monthly_trend(reports.user_onboarding(m.cells, m.access_groups, m.metrics), "active_users")


def new_users_trend(spark: SparkSession, root: str) -> DataFrame:
    """New entitled users per month for role and dashboard 'All'."""
    m = models(spark, root)
    return reports.monthly_trend(reports.user_onboarding(m.cells, m.access_groups, m.metrics), "new_users")


def active_dashboards_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboards visited per month for role 'All'."""
    m = models(spark, root)
    return reports.monthly_trend(reports.active_dashboards(m.leaderboard, m.metrics), "active_dashboards", ALL, None)


def headline_value(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's latest month and its active users."""
    return reports.headline_value(active_users_trend(spark, root), "active_users")


def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten most active users of each tenant's latest month."""
    m = models(spark, root)
    return reports.top_active_users(reports.user_visit_counts(m.monthly), reports.latest_months(m.metrics))


def top_visited_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Ten most visited dashboards of each tenant's latest month."""
    m = models(spark, root)
    return reports.top_visited_dashboards(
        reports.dashboard_visit_counts(m.leaderboard), reports.latest_months(m.metrics)
    )


def active_users_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Active user-months per real role, largest 100 per tenant."""
    return reports.active_users_by_role(reports.role_activity(models(spark, root).metrics))


def activity_share_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Each real role's share of visits, smallest first."""
    return reports.activity_share_by_role(reports.role_activity(models(spark, root).metrics))


# --- filters -----------------------------------------------------------------------


def cube_cell_filter(spark: SparkSession, root: str) -> DataFrame:
    """The usage metrics of one role and dashboard cell."""
    return flt.select_filter(models(spark, root).metrics, EXAMPLE_ROLE, ALL)


def latest_month_filter(spark: SparkSession, root: str) -> DataFrame:
    """The usage metrics of each tenant's newest month."""
    return flt.latest_month_filter(models(spark, root).metrics)


def temporal_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Staged visits inside a half-open time range."""
    return flt.temporal_range_filter(stage_logs(spark, root), "action_date", RANGE_START, RANGE_END)


def cross_filter(spark: SparkSession, root: str) -> DataFrame:
    """Usage metrics filtered by the top role of the active-users pie chart."""
    m = models(spark, root)
    pie = reports.active_users_by_role(reports.role_activity(m.metrics))
    selection = pie.where(F.col("rank") == 1).select("org", F.col("role").alias("role_name"))
    return flt.cross_filter(m.metrics, selection, ["org", "role_name"])


# --- column functions over the metrics ---------------------------------------------


def activity_flag(spark: SparkSession, root: str) -> DataFrame:
    """Visit count and yes/no flag of every dashboard."""
    return audits.dashboard_activity(read_source(spark, root, "dashboards"), models(spark, root).current_visits)


def active_percent(spark: SparkSession, root: str) -> DataFrame:
    """Truncated and exact active percentage of every metrics cell."""
    return models(spark, root).metrics.select(
        "org",
        "role_name",
        "dashboard_title",
        "month_start_date",
        percent_col("active_users", "total_users").alias("percent"),
        percent_col("active_users", "total_users", exact=True).alias("exact_percent"),
    )


def safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Visits per active user of every metrics cell."""
    return models(spark, root).metrics.select(
        "org", "role_name", "dashboard_title", "month_start_date", ratio_col("total_visits", "active_users").alias("ratio")
    )


# --- audits and monitoring ---------------------------------------------------------


def month_end_gap_visits(spark: SparkSession, root: str) -> DataFrame:
    """Qualified visits lost on a month's last day after midnight."""
    m = models(spark, root)
    return audits.month_end_gap_visits(m.current_visits, m.visible)


def ungranted_visits(spark: SparkSession, root: str) -> DataFrame:
    """Member visits to dashboards none of the visitor's roles is granted."""
    m = models(spark, root)
    return ungranted(
        m.qualified, m.members, m.dashboard_roles, m.options.min_rows, m.hot_users, m.hot_dashboards
    )


def visit_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Current visits per tenant and the reason they do or do not count."""
    m = models(spark, root)
    return audits.visit_drop_reasons(m.current_visits, m.dashboards, m.dashboard_roles, m.members)


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per tenant and month."""
    return audits.approx_active_users(models(spark, root).current_visits)


def approx_dashboard_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact visits and approximate distinct visitors per dashboard."""
    return audits.approx_dashboard_reach(models(spark, root).current_visits)


def monthly_visit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Visits per tenant and month at each step from the raw log to the counted figure."""
    m = models(spark, root)
    return audits.monthly_visit_reconciliation(m.logs, m.current_visits, m.visible, m.members, m.metrics)


def tenant_slice_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Charts per tenant and visualization type from the staged chart metadata."""
    return reports.slice_inventory(staging.stage_slices(read_source(spark, root, "slices")))


# --- builds and sinks --------------------------------------------------------------


def usage_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """The full daily build into a fresh output root; returns the usage metrics written.

    Shared source locations are reported, not fatal: the warehouse tables are already
    tagged by tenant, so a shared location cannot copy rows under a second slug here.
    """
    out = fresh_dir(spark, "usage-build")
    return build_marts(spark, root, out, shared_sources="report").metrics


def versioned_mart_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the usage metrics as ``usage_prod_v1/user_metrics`` and read them back."""
    metrics = models(spark, root).metrics
    out = fresh_dir(spark, "versioned-write")
    path = sinks.versioned_table_sink(metrics, out, "usage_prod", "user_metrics")
    return sinks.read_partitioned(spark, path, metrics.schema)


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows per tenant that refer to users, roles or dashboards that don't exist."""
    names = {"logs": "logs", "users": "ab_user", "roles": "ab_role", "user_roles": "ab_user_role"}
    names |= {"dashboards": "dashboards", "dashboard_roles": "dashboard_roles"}
    return audits.broken_references({name: read_source(spark, root, kind) for kind, name in names.items()})


def late_visit_losses(spark: SparkSession, root: str) -> DataFrame:
    """Visits per tenant and month that the daily incremental load never picks up."""
    return audits.late_visit_losses(read_source(spark, root, "logs"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users by the month of their first visit, and how many of them came in each later month."""
    m = models(spark, root)
    return cohorts.user_retention(m.current_visits, m.visible, m.members)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate visitors of the last 7 and 28 days per tenant and day, from stored daily summaries."""
    return summaries.rolling_visitors(_stored(summaries.daily_visitors(models(spark, root).current_visits), "daily-visitors"))


def dashboard_load_times(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of load times per dashboard and month, from stored daily summaries."""
    daily = _stored(summaries.daily_load_times(read_source(spark, root, "logs")), "daily-load-times")
    return summaries.load_times(daily, month_start("load_date"), "month_start_date")


def delivery_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a tenant's log delivery was unusually small or large."""
    return audits.delivery_anomalies(read_source(spark, root, "logs"))


def dataset_impact(spark: SparkSession, root: str) -> DataFrame:
    """Charts, dashboards and users that depend on each dataset; warns of layouts that can't be read."""
    m = models(spark, root)
    unreadable = impact.unreadable_layouts(m.dashboards).count()
    if unreadable:
        log.warning("%d dashboards have a layout that can't be read; unreadable_layouts lists them", unreadable)
    return impact.dataset_impact(read_source(spark, root, "slices"), m.dashboards, m.current_visits)


def unreadable_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Dashboards whose layout can't be read, so that what they depend on is unknown."""
    return impact.unreadable_layouts(read_source(spark, root, "dashboards"))


def metric_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Figures of closed months that changed since they were published.

    The metrics of the log as it had arrived by then and as it is now are stored as two versions and compared.
    """
    out, stored = fresh_dir(spark, "restatements"), []
    for version in (1, 2):
        m = models(spark, root)
        if version == 1:
            m.logs = m.logs.where(F.col("synced_at") < F.lit(PUBLISHED).cast("timestamp_ntz"))
        path = sinks.versioned_table_sink(m.metrics, out, "usage_prod", "user_metrics", version)
        stored.append(sinks.read_partitioned(spark, path, m.metrics.schema))
    return audits.restated_cells(*stored, PUBLISHED)


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sittings in which a user looks at dashboards, from the whole log at once."""
    return sessions.visit_sessions(current_log(read_source(spark, root, "logs").select(*sessions.COLUMNS)))
