"""The model graph: staged tables, intermediate models and marts, built lazily.

:class:`UsageModels` wires the operators together the way the daily build runs them.
Each attribute is a DataFrame computed on first access and shared afterwards, so the
plans of related models reuse the same sub-plans (and Spark reuses their exchanges).
Nothing is executed until a caller writes or collects a result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from usagelens.functions import is_visit
from usagelens.operators import access, calendar, marts, skew, visits
from usagelens.sources.tables import read_source


@dataclass
class Options:
    """Corrections of the standard monthly figures, all off by default.

    ``full_last_day`` counts visits on a month's last day after midnight;
    ``credit_all_roles`` credits a visit to every role of the visitor at the (role, All)
    level; ``exact_percent`` rounds the active percentage instead of truncating it.
    """

    full_last_day: bool = False
    credit_all_roles: bool = False
    exact_percent: bool = False
    min_rows: int = skew.DEFAULT_MIN_ROWS


@dataclass
class UsageModels:
    """All models over one set of source tables (all tenants, tagged by ``org``).

    ``logs`` is the raw log with every version of a row; ``current`` visits are derived
    from it. Pass ``logs_are_current=True`` when ``logs`` already holds one version per
    ``(org, id)``, for example the staged visits of an incremental load.
    """

    logs: DataFrame
    users: DataFrame
    roles: DataFrame
    user_roles: DataFrame
    dashboards: DataFrame
    dashboard_roles: DataFrame
    options: Options = field(default_factory=Options)
    logs_are_current: bool = False

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, options: Options | None = None) -> UsageModels:
        """Models over the warehouse tables below ``root``, read with declared schemas."""
        return cls(
            # Joins on org imply the filter; stated here, all uses of the log share one scan.
            logs=read_source(spark, root, "logs").where("org IS NOT NULL"),
            users=read_source(spark, root, "users"),
            roles=read_source(spark, root, "roles"),
            user_roles=read_source(spark, root, "user_roles"),
            dashboards=read_source(spark, root, "dashboards"),
            dashboard_roles=read_source(spark, root, "dashboard_roles"),
            options=options or Options(),
        )

    @cached_property
    def current_visits(self) -> DataFrame:
        """Current visits: ``org, id, user_id, dashboard_id, dttm``."""
        if self.logs_are_current:
            return self.logs.where(is_visit("action")).select("org", "id", "user_id", "dashboard_id", "dttm")
        return access.current_visits(self.logs)

    @cached_property
    def hot_users(self) -> DataFrame:
        """Users with at least ``min_rows`` log rows, counted on the log's key columns only."""
        return skew.hot_keys(self.logs.select("org", "user_id"), ["org", "user_id"], self.options.min_rows)

    @cached_property
    def hot_dashboards(self) -> DataFrame:
        """Dashboards with at least ``min_rows`` log rows, counted on the log's key columns only."""
        return skew.hot_keys(self.logs.select("org", "dashboard_id"), ["org", "dashboard_id"], self.options.min_rows)

    @cached_property
    def hot_roles(self) -> DataFrame:
        """Roles with at least ``min_rows`` bridge rows, counted on the bridge table."""
        return skew.hot_keys(self.user_roles.select("org", "role_id"), ["org", "role_id"], self.options.min_rows)

    @cached_property
    def members(self) -> DataFrame:
        return access.user_role_members(self.users, self.user_roles, self.roles)

    @cached_property
    def visible(self) -> DataFrame:
        return access.visible_dashboards(self.dashboards, self.dashboard_roles)

    @cached_property
    def qualified(self) -> DataFrame:
        return access.qualified_visits(self.current_visits, self.visible, self.options.min_rows, self.hot_dashboards)

    @cached_property
    def facts(self) -> DataFrame:
        return access.visit_facts(self.qualified, self.members, self.options.min_rows, self.hot_users)

    @cached_property
    def entitlements(self) -> DataFrame:
        return access.entitlements(
            self.dashboards, self.dashboard_roles, self.members, self.options.min_rows, self.hot_roles
        )

    @cached_property
    def access_groups(self) -> DataFrame:
        """Each member once, with the text that users of equal roles share."""
        return access.access_groups(self.members)

    @cached_property
    def group_cube(self) -> DataFrame:
        """The entitlement cube of one member for each access group."""
        members = access.group_members(self.access_groups)
        return access.entitlement_cube(
            access.entitlements(self.dashboards, self.dashboard_roles, members, self.options.min_rows, self.hot_roles)
        )

    @cached_property
    def cells(self) -> DataFrame:
        return marts.group_cells(self.group_cube)

    @cached_property
    def cube(self) -> DataFrame:
        return access.cube_of_users(self.access_groups, self.group_cube)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.tenant_calendar(self.current_visits)

    @cached_property
    def grid(self) -> DataFrame:
        return calendar.user_month_grid(self.cube, self.calendar)

    @cached_property
    def visit_cube(self) -> DataFrame:
        return visits.visit_cube(self.facts, self.options.credit_all_roles)

    @cached_property
    def pairs(self) -> DataFrame:
        return visits.visit_month_join(
            self.grid, self.visit_cube, self.options.full_last_day, self.options.min_rows, self.hot_users
        )

    @cached_property
    def counts(self) -> DataFrame:
        return visits.visit_cube_counts(
            self.current_visits, self.visible, self.members, self.options.credit_all_roles, self.options.full_last_day
        )

    @cached_property
    def monthly(self) -> DataFrame:
        return marts.monthly_user_activity(self.cube, self.calendar, self.counts)

    @cached_property
    def metrics(self) -> DataFrame:
        return marts.usage_metrics(
            self.cells, self.access_groups, self.calendar, self.counts, self.options.exact_percent
        )

    @cached_property
    def dashboard_cells(self) -> DataFrame:
        return marts.dashboard_cells(self.cells, self.access_groups, self.calendar, self.counts)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return marts.dashboard_leaderboard(self.dashboard_cells)

    def override(self, **frames: DataFrame) -> UsageModels:
        """Replace models with given frames (for example tables already written and read back).

        Models derived from a replaced one and not yet accessed will use the new frame.
        """
        for name, df in frames.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"unknown model: {name}")
            self.__dict__[name] = df
        return self
