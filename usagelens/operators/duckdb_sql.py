"""Reference SQL for DuckDB, used to check the Spark jobs on small data.

Each constant is one query over the warehouse tables registered as views under their
names (``logs``, ``ab_user``, ``ab_user_role``, ``ab_role``, ``dashboards``,
``dashboard_roles``, ``slices``, ``tenants``). The SQL is written in the plain form of
the models: a range join of every grid row with every visit, four stacked cube levels
and windows, so it checks the rewrites the Spark plans make (equi-join on the month,
pre-aggregated visits, one aggregate for totals and last visitor).
"""

from __future__ import annotations

from usagelens.sources.duckdb_sql import RAW_LOG_SQL

VISIT = "'DashboardRestApi.get'"

_CURRENT_LOG = """
current_log AS (
    SELECT * FROM logs
    QUALIFY row_number() OVER (
        PARTITION BY org, id
        ORDER BY dttm DESC NULLS LAST, synced_at DESC NULLS LAST,
                 (action = 'DashboardRestApi.get') DESC NULLS LAST, action DESC NULLS LAST,
                 user_id DESC NULLS LAST, dashboard_id DESC NULLS LAST, slice_id DESC NULLS LAST,
                 duration_ms DESC NULLS LAST, referrer DESC NULLS LAST, json DESC NULLS LAST) = 1
),
current_visits AS (
    SELECT org, id, user_id, dashboard_id, dttm FROM current_log WHERE action = 'DashboardRestApi.get'
)"""

_ACCESS = """
members AS (
    SELECT u.id AS user_id, u.org,
           concat(coalesce(u.first_name, ''), ' ', coalesce(u.last_name, '')) AS user_name,
           u.email, r.name AS role_name, ur.role_id, u.created_on AS user_created_on
    FROM ab_user_role ur
    JOIN ab_role r ON r.org = ur.org AND r.id = ur.role_id
    JOIN ab_user u ON u.org = ur.org AND u.id = ur.user_id
    WHERE u.active IS TRUE
),
visible AS (
    SELECT d.org, d.id, d.dashboard_title, d.created_on
    FROM dashboards d
    WHERE d.published IS TRUE
      AND EXISTS (SELECT 1 FROM dashboard_roles g WHERE g.org = d.org AND g.dashboard_id = d.id)
),
qualified AS (
    SELECT v.id AS action_id, v.org, v.user_id, v.dashboard_id, v.dttm AS action_date,
           d.dashboard_title, d.created_on AS dashboard_created_on
    FROM current_visits v JOIN visible d ON d.org = v.org AND d.id = v.dashboard_id
),
facts AS (
    SELECT q.action_id, m.user_id, m.user_name, m.user_created_on, m.role_name, m.org,
           'DashboardRestApi.get' AS action, CAST(1 AS BIGINT) AS action_count, q.action_date,
           q.dashboard_title, q.dashboard_created_on
    FROM qualified q JOIN members m ON m.org = q.org AND m.user_id = q.user_id
),
ents AS (
    SELECT d.org, d.id AS dashboard_id, d.dashboard_title, g.role_id, m.role_name,
           m.user_id, m.user_name, m.email, m.user_created_on
    FROM dashboards d
    JOIN dashboard_roles g ON g.org = d.org AND g.dashboard_id = d.id
    JOIN members m ON m.org = g.org AND m.role_id = g.role_id
),
cube AS (
    SELECT * FROM ents
    UNION ALL
    SELECT DISTINCT org, CAST(NULL AS BIGINT), 'All', role_id, role_name,
           user_id, user_name, email, user_created_on FROM ents
    UNION ALL
    SELECT DISTINCT org, dashboard_id, dashboard_title, CAST(NULL AS BIGINT), 'All',
           user_id, user_name, email, user_created_on FROM ents
    UNION ALL
    SELECT DISTINCT org, CAST(NULL AS BIGINT), 'All', CAST(NULL AS BIGINT), 'All',
           user_id, user_name, email, user_created_on FROM ents
)"""

_CALENDAR = """
visit_months AS (
    SELECT org,
           CAST(date_trunc('month', min(dttm)) AS DATE) AS first_month,
           CAST(date_trunc('month', max(dttm)) AS DATE) AS last_month
    FROM current_visits WHERE dttm IS NOT NULL GROUP BY org
),
calendar AS (
    SELECT org, CAST(ms AS DATE) AS month_start_date, last_day(CAST(ms AS DATE)) AS month_end_date
    FROM (
        SELECT b.org,
               unnest(generate_series(
                   CAST(greatest(gm.g, CAST(b.first_month - INTERVAL 1 MONTH AS DATE)) AS TIMESTAMP),
                   CAST(b.last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS ms
        FROM visit_months b, (SELECT min(first_month) AS g FROM visit_months) gm
    )
),
grid AS (
    SELECT c.month_start_date, c.month_end_date, k.org, k.dashboard_id, k.dashboard_title,
           k.role_id, k.role_name, k.user_id, k.user_name, k.email, k.user_created_on
    FROM cube k JOIN calendar c ON c.org = k.org
)"""

_ROLE_ALL_LOWEST = """
    SELECT org, action_id, user_id, user_name, role_name,
           CASE WHEN dashboard_title IS NOT NULL THEN 'All' END, dashboard_title, action_date, action_count
    FROM dedup"""

_ROLE_ALL_EVERY = """
    SELECT DISTINCT ON (org, action_id, role_name) org, action_id, user_id, user_name, role_name,
           CASE WHEN dashboard_title IS NOT NULL THEN 'All' END, dashboard_title, action_date, action_count
    FROM facts"""

_CUBE = """
dedup AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (PARTITION BY org, action_id ORDER BY role_name) = 1
),
vcube AS (
    SELECT org, action_id, user_id, user_name, role_name, dashboard_title,
           dashboard_title AS dashboard_name, action_date, action_count
    FROM facts
    UNION ALL{role_all}
    UNION ALL
    SELECT org, action_id, user_id, user_name, 'All', dashboard_title, dashboard_title, action_date, action_count
    FROM dedup
    UNION ALL
    SELECT org, action_id, user_id, user_name, 'All', CASE WHEN dashboard_title IS NOT NULL THEN 'All' END,
           dashboard_title, action_date, action_count
    FROM dedup
),
pairs AS (
    SELECT p.month_start_date, p.month_end_date, p.org, p.role_name, p.dashboard_title,
           p.user_id, p.user_name, p.email, a.action_id, a.dashboard_name, a.action_date, a.action_count
    FROM grid p
    LEFT JOIN vcube a
      ON p.org = a.org AND p.user_id = a.user_id
     AND p.role_name = a.role_name AND p.dashboard_title = a.dashboard_title
     AND a.action_date >= p.month_start_date AND {month_end_test}
)"""

_MARTS = """
monthly AS (
    SELECT role_name, dashboard_title, month_start_date, month_end_date, org, user_id, user_name, email,
           CAST(COALESCE(SUM(action_count), 0) AS BIGINT) AS action_count,
           CASE WHEN COALESCE(SUM(action_count), 0) > 0 THEN 'yes' ELSE 'no' END AS is_active
    FROM pairs
    GROUP BY role_name, dashboard_title, month_start_date, month_end_date, org, user_id, user_name, email
),
metric_counts AS (
    SELECT org, role_name, dashboard_title, month_start_date, month_end_date,
           CAST(COUNT(user_id) AS BIGINT) AS total_users,
           CAST(SUM(action_count) AS BIGINT) AS total_visits,
           CAST(SUM(CASE WHEN is_active = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS active_users
    FROM monthly
    GROUP BY org, role_name, dashboard_title, month_start_date, month_end_date
),
metrics AS (
    SELECT org, role_name, dashboard_title, month_start_date, month_end_date,
           total_users, total_visits, active_users,
           CASE WHEN total_users = 0 THEN 0.0 ELSE {percent} END AS active_over_total_ratio,
           CASE WHEN active_users = 0 THEN 0.0
                ELSE CAST((200 * total_visits + active_users) // (2 * active_users) AS DOUBLE) / 100 END
               AS visits_per_active_user
    FROM metric_counts
),
matched AS (SELECT * FROM pairs WHERE action_id IS NOT NULL),
totals AS (
    SELECT org, month_start_date, month_end_date, role_name, dashboard_title, dashboard_name,
           CAST(COUNT(*) AS BIGINT) AS total_visits, MAX(action_date) AS last_visited_at
    FROM matched
    GROUP BY org, month_start_date, month_end_date, role_name, dashboard_title, dashboard_name
),
last_by AS (
    SELECT org, month_start_date, role_name, dashboard_title, dashboard_name,
           action_date AS last_visited_at, user_name AS last_visited_by
    FROM matched
    QUALIFY row_number() OVER (
        PARTITION BY org, month_start_date, role_name, dashboard_title, dashboard_name
        ORDER BY action_date DESC, user_name DESC) = 1
),
leaderboard AS (
    SELECT t.role_name, t.month_start_date, t.month_end_date, t.org, t.dashboard_title, t.dashboard_name,
           t.total_visits, t.last_visited_at, l.last_visited_by
    FROM totals t JOIN last_by l
      ON t.org = l.org AND t.month_start_date = l.month_start_date AND t.role_name = l.role_name
     AND t.dashboard_title = l.dashboard_title AND t.dashboard_name = l.dashboard_name
),
role_activity AS (
    SELECT org, role_name AS role, dashboard_title, month_start_date, month_end_date,
           total_visits AS action_count, active_users
    FROM metrics WHERE role_name IS DISTINCT FROM 'All'
),
onboarding AS (
    SELECT m.org, m.dashboard_title, m.role_name, m.month_start_date, m.month_end_date, m.active_users,
           CAST((SELECT COUNT(DISTINCT g.user_id) FROM grid g
                 WHERE g.org = m.org AND g.role_name IS NOT DISTINCT FROM m.role_name
                   AND g.dashboard_title IS NOT DISTINCT FROM m.dashboard_title
                   AND g.month_start_date = m.month_start_date
                   AND CAST(g.user_created_on AS DATE) BETWEEN m.month_start_date AND m.month_end_date)
                AS BIGINT) AS new_users
    FROM metrics m
),
dashboard_counts AS (
    SELECT m.org, m.role_name, m.month_start_date, m.month_end_date,
           CAST(COALESCE(v.n, 0) AS BIGINT) AS active_dashboards
    FROM metrics m
    LEFT JOIN (
        SELECT org, role_name, month_start_date, COUNT(DISTINCT dashboard_name) AS n
        FROM leaderboard WHERE dashboard_title = 'All' GROUP BY org, role_name, month_start_date
    ) v ON v.org = m.org AND v.role_name = m.role_name AND v.month_start_date = m.month_start_date
    WHERE m.dashboard_title = 'All'
),
latest AS (SELECT org, max(month_start_date) AS month_start_date FROM metrics GROUP BY org),
pie AS (
    SELECT org, rank, role, active_users FROM (
        SELECT org, role, active_users,
               row_number() OVER (PARTITION BY org ORDER BY active_users DESC, role ASC) AS rank
        FROM (SELECT org, role, CAST(SUM(active_users) AS BIGINT) AS active_users
              FROM role_activity WHERE dashboard_title = 'All' GROUP BY org, role)
    ) WHERE rank <= 100
)"""

_PERCENT_TRUNCATED = "CAST(100 * active_users // total_users AS DOUBLE)"
_PERCENT_EXACT = "CAST((20000 * active_users + total_users) // (2 * total_users) AS DOUBLE) / 100"


def _chain(corrected: bool = False, current: str = _CURRENT_LOG) -> str:
    cube = _CUBE.format(
        role_all=_ROLE_ALL_EVERY if corrected else _ROLE_ALL_LOWEST,
        month_end_test=(
            "CAST(a.action_date AS DATE) <= p.month_end_date" if corrected else "a.action_date <= p.month_end_date"
        ),
    )
    marts = _MARTS.format(percent=_PERCENT_EXACT if corrected else _PERCENT_TRUNCATED)
    return "WITH " + ",".join([current, _ACCESS, _CALENDAR, cube, marts]) + "\n"


def chain_over(current_visits_cte: str) -> str:
    """The model chain with another definition of ``current_log`` and ``current_visits``."""
    return _chain(False, current_visits_cte)


CHAIN = _chain()
CORRECTED_CHAIN = _chain(corrected=True)

METRIC_COLUMNS = (
    "org, role_name, dashboard_title, month_start_date, month_end_date, total_users, total_visits, "
    "active_users, active_over_total_ratio, visits_per_active_user"
)

# --- staging -----------------------------------------------------------

STAGE_LOGS_SQL = f"""
SELECT duration_ms, referrer, user_id, dttm, json, action, id, slice_id, dashboard_id, dttm AS action_date, org
FROM logs WHERE action = {VISIT}
"""

STAGE_USERS_SQL = """
SELECT created_by_fk, last_login, active, last_name, fail_login_count, login_count, blob, created_on,
       changed_by_fk, id, first_name, email, changed_on, username, org
FROM ab_user WHERE active IS TRUE
"""

STAGE_ROLES_SQL = "SELECT name, id, org FROM ab_role"

STAGE_USER_ROLES_SQL = "SELECT role_id, user_id, id, org FROM ab_user_role"

STAGE_DASHBOARDS_SQL = """
SELECT created_by_fk, css, description, certified_by, published, uuid, external_url, dashboard_title,
       created_on, position_json, is_managed_externally, id, slug, changed_on, json_metadata,
       certification_details, org
FROM dashboards
"""

STAGE_DASHBOARD_ROLES_SQL = "SELECT role_id, id, dashboard_id, org FROM dashboard_roles"

STAGE_SLICES_SQL = """
SELECT created_by_fk, datasource_id, perm, cache_timeout, last_saved_at, description, certified_by, viz_type,
       params, query_context, uuid, schema_perm, slice_name, external_url, created_on, datasource_type,
       changed_by_fk, last_saved_by_fk, is_managed_externally, datasource_name, id, changed_on,
       certification_details, org
FROM slices
"""

# --- filters and the high-water mark ------------------------------------------------

TENANT_ROW_FILTER_SQL = RAW_LOG_SQL.strip() + " WHERE org = '2048'"

TEMPORAL_RANGE_FILTER_SQL = (
    STAGE_LOGS_SQL.strip()
    + " AND dttm >= TIMESTAMP '2025-01-01 00:00:00' AND dttm < TIMESTAMP '2025-07-01 00:00:00'"
)

TENANT_HIGH_WATERMARK_SQL = f"""
SELECT org, max(dttm) AS high_watermark FROM logs WHERE action = {VISIT} GROUP BY org
"""

# --- access, calendars and the cube --------------------------------------------------

USER_ROLE_MEMBERS_SQL = CHAIN + "SELECT user_id, org, user_name, email, role_name, role_id, user_created_on FROM members"

VISIBLE_DASHBOARDS_SQL = CHAIN + "SELECT org, id, dashboard_title, created_on FROM visible"

QUALIFIED_VISITS_SQL = CHAIN + """
SELECT action_id, org, user_id, dashboard_id, action_date, dashboard_title, dashboard_created_on FROM qualified
"""

_FACT_COLUMNS = (
    "action_id, user_id, user_name, user_created_on, role_name, org, action, action_count, action_date, "
    "dashboard_title, dashboard_created_on"
)

VISIT_FACTS_SQL = CHAIN + f"SELECT {_FACT_COLUMNS} FROM facts"

DEDUP_VISITS_SQL = CHAIN + f"SELECT {_FACT_COLUMNS} FROM dedup"

_ENT_COLUMNS = "org, dashboard_id, dashboard_title, role_id, role_name, user_id, user_name, email, user_created_on"

ENTITLEMENTS_SQL = CHAIN + f"SELECT {_ENT_COLUMNS} FROM ents"

ENTITLEMENT_CUBE_SQL = CHAIN + f"SELECT {_ENT_COLUMNS} FROM cube"

TENANT_CALENDAR_SQL = CHAIN + "SELECT org, month_start_date, month_end_date FROM calendar"

_GRID_COLUMNS = "month_start_date, month_end_date, " + _ENT_COLUMNS

USER_MONTH_GRID_SQL = CHAIN + f"SELECT {_GRID_COLUMNS} FROM grid"

GRID_NEWEST_FIRST_SQL = CHAIN + f"SELECT {_GRID_COLUMNS} FROM grid ORDER BY month_start_date DESC"

TENANT_ACTIVITY_BOUNDS_SQL = CHAIN + """
SELECT org, CAST(first_month - INTERVAL 1 MONTH AS DATE) AS org_start_date,
       CAST(last_month + INTERVAL 1 MONTH AS DATE) AS org_end_date
FROM visit_months
"""

MONTH_SPINE_SQL = CHAIN + """
SELECT org, CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS DATE) AS month_start_date
FROM visit_months
"""

MONTH_BOUNDS_SQL = CHAIN + """
SELECT org, id, CAST(date_trunc('month', dttm) AS DATE) AS month_start_date,
       last_day(CAST(dttm AS DATE)) AS month_end_date
FROM current_visits
"""

VISIT_CUBE_SQL = CHAIN + """
SELECT org, action_id, user_id, user_name, role_name, dashboard_title, dashboard_name, action_date, action_count
FROM vcube
"""

VISIT_MONTH_JOIN_SQL = CHAIN + """
SELECT month_start_date, month_end_date, org, role_name, dashboard_title, user_id, user_name, email,
       action_id, dashboard_name, action_date, action_count
FROM pairs
"""

# --- marts ---------------------------------------------------------------------------

MONTHLY_USER_ACTIVITY_SQL = CHAIN + """
SELECT role_name, dashboard_title, month_start_date, month_end_date, org, user_id, user_name, email,
       action_count, is_active
FROM monthly
"""

USAGE_METRICS_SQL = CHAIN + f"SELECT {METRIC_COLUMNS} FROM metrics"

USAGE_METRICS_CORRECTED_SQL = CORRECTED_CHAIN + f"SELECT {METRIC_COLUMNS} FROM metrics"

DASHBOARD_VISIT_TOTALS_SQL = CHAIN + """
SELECT org, month_start_date, month_end_date, role_name, dashboard_title, dashboard_name, total_visits,
       last_visited_at
FROM totals
"""

LAST_VISITOR_SQL = CHAIN + """
SELECT org, month_start_date, role_name, dashboard_title, dashboard_name, last_visited_at, last_visited_by
FROM last_by
"""

DASHBOARD_LEADERBOARD_SQL = CHAIN + """
SELECT role_name, month_start_date, month_end_date, org, dashboard_title, dashboard_name, total_visits,
       last_visited_at, last_visited_by
FROM leaderboard
"""

# --- reporting datasets, charts and filters ----------------------------------------

ROLE_ACTIVITY_SQL = CHAIN + """
SELECT org, role, dashboard_title, month_start_date, month_end_date, action_count, active_users FROM role_activity
"""

ACTIVE_DASHBOARDS_SQL = CHAIN + """
SELECT org, role_name, month_start_date, month_end_date, active_dashboards FROM dashboard_counts
"""

USER_ONBOARDING_SQL = CHAIN + """
SELECT org, dashboard_title, role_name, month_start_date, month_end_date, active_users, new_users FROM onboarding
"""

USER_VISIT_COUNTS_SQL = CHAIN + """
SELECT org, dashboard_title, role_name, month_start_date, month_end_date, action_count, user_id, user_name
FROM monthly
"""

DASHBOARD_VISIT_COUNTS_SQL = CHAIN + """
SELECT org, dashboard_name, role_name, month_start_date, month_end_date, total_visits AS visits
FROM leaderboard WHERE dashboard_title = 'All'
"""

DATASET_ROW_COUNT_SQL = CHAIN + "SELECT org, CAST(COUNT(*) AS BIGINT) AS row_count FROM metrics GROUP BY org"

FILTER_OPTIONS_SQL = CHAIN + """
SELECT org, role_name, CAST(row_number() OVER (PARTITION BY org ORDER BY role_name) AS BIGINT) AS position
FROM (SELECT DISTINCT org, role_name FROM metrics)
"""

PIVOT_FLATTEN_SQL = CHAIN + """
SELECT org, role, CAST(AVG(action_count) AS DOUBLE) AS action_count
FROM role_activity WHERE dashboard_title = 'All' GROUP BY org, role
"""

CONTRIBUTION_SHARE_SQL = CHAIN + """
SELECT org, role, month_start_date, action_count,
       CASE WHEN SUM(action_count) OVER (PARTITION BY org) = 0 THEN NULL
            ELSE action_count / SUM(action_count) OVER (PARTITION BY org) END AS share
FROM role_activity WHERE dashboard_title = 'All'
"""

ACTIVE_USERS_TREND_SQL = CHAIN + """
SELECT org, month_start_date, CAST(SUM(active_users) AS BIGINT) AS active_users
FROM onboarding WHERE role_name = 'All' AND dashboard_title = 'All' GROUP BY org, month_start_date
"""

NEW_USERS_TREND_SQL = CHAIN + """
SELECT org, month_start_date, CAST(SUM(new_users) AS BIGINT) AS new_users
FROM onboarding WHERE role_name = 'All' AND dashboard_title = 'All' GROUP BY org, month_start_date
"""

ACTIVE_DASHBOARDS_TREND_SQL = CHAIN + """
SELECT org, month_start_date, CAST(SUM(active_dashboards) AS BIGINT) AS active_dashboards
FROM dashboard_counts WHERE role_name = 'All' GROUP BY org, month_start_date
"""

HEADLINE_VALUE_SQL = CHAIN + """
SELECT org, max(month_start_date) AS month_start_date, arg_max(active_users, month_start_date) AS active_users
FROM (SELECT org, month_start_date, CAST(SUM(active_users) AS BIGINT) AS active_users
      FROM onboarding WHERE role_name = 'All' AND dashboard_title = 'All' GROUP BY org, month_start_date)
GROUP BY org
"""

TOP_ACTIVE_USERS_SQL = CHAIN + """
SELECT org, rank, user_name, action_count, total_action_count FROM (
    SELECT org, user_name, action_count, total_action_count,
           CAST(row_number() OVER (PARTITION BY org
                ORDER BY total_action_count DESC, user_name ASC, action_count ASC) AS BIGINT) AS rank
    FROM (
        SELECT u.org, u.user_name, u.action_count, CAST(SUM(u.action_count) AS BIGINT) AS total_action_count
        FROM monthly u JOIN latest l ON l.org = u.org AND l.month_start_date = u.month_start_date
        WHERE u.role_name = 'All' AND u.dashboard_title = 'All'
        GROUP BY u.org, u.user_name, u.action_count
    )
) WHERE rank <= 10
"""

TOP_VISITED_DASHBOARDS_SQL = CHAIN + """
SELECT org, rank, dashboard_name, visits, total_visits FROM (
    SELECT org, dashboard_name, visits, total_visits,
           CAST(row_number() OVER (PARTITION BY org
                ORDER BY total_visits DESC, dashboard_name ASC, visits ASC) AS BIGINT) AS rank
    FROM (
        SELECT b.org, b.dashboard_name, b.total_visits AS visits, CAST(SUM(b.total_visits) AS BIGINT) AS total_visits
        FROM leaderboard b JOIN latest l ON l.org = b.org AND l.month_start_date = b.month_start_date
        WHERE b.dashboard_title = 'All' AND b.role_name = 'All'
        GROUP BY b.org, b.dashboard_name, b.total_visits
    )
) WHERE rank <= 10
"""

ACTIVE_USERS_BY_ROLE_SQL = CHAIN + "SELECT org, CAST(rank AS BIGINT) AS rank, role, active_users FROM pie"

ACTIVITY_SHARE_BY_ROLE_SQL = CHAIN + """
SELECT org, CAST(row_number() OVER (PARTITION BY org ORDER BY share ASC NULLS FIRST, role ASC) AS BIGINT)
           AS position, role, action_count, share
FROM (
    SELECT org, role, action_count,
           CASE WHEN SUM(action_count) OVER (PARTITION BY org) = 0 THEN NULL
                ELSE action_count / SUM(action_count) OVER (PARTITION BY org) END AS share
    FROM (
        SELECT org, role, action_count,
               row_number() OVER (PARTITION BY org ORDER BY action_count DESC, role ASC) AS kept
        FROM (SELECT org, role, CAST(SUM(action_count) AS BIGINT) AS action_count
              FROM role_activity WHERE dashboard_title = 'All' GROUP BY org, role)
    ) WHERE kept <= 10000
)
"""

CUBE_CELL_FILTER_SQL = CHAIN + f"""
SELECT {METRIC_COLUMNS} FROM metrics WHERE role_name = 'Viewer' AND dashboard_title = 'All'
"""

LATEST_MONTH_FILTER_SQL = CHAIN + f"""
SELECT {METRIC_COLUMNS} FROM metrics m
WHERE month_start_date = (SELECT l.month_start_date FROM latest l WHERE l.org = m.org)
"""

CROSS_FILTER_SQL = CHAIN + f"""
SELECT {METRIC_COLUMNS} FROM metrics m
WHERE EXISTS (SELECT 1 FROM pie p WHERE p.rank = 1 AND p.org = m.org AND p.role = m.role_name)
"""

ACTIVE_PERCENT_SQL = CHAIN + """
SELECT org, role_name, dashboard_title, month_start_date,
       CASE WHEN total_users = 0 THEN 0.0 ELSE CAST(100 * active_users // total_users AS DOUBLE) END AS percent,
       CASE WHEN total_users = 0 THEN 0.0
            ELSE CAST((20000 * active_users + total_users) // (2 * total_users) AS DOUBLE) / 100 END
           AS exact_percent
FROM metrics
"""

SAFE_RATIO_SQL = CHAIN + """
SELECT org, role_name, dashboard_title, month_start_date, visits_per_active_user AS ratio FROM metrics
"""

# --- audits ----------------------------------------------------------------------------

ACTIVITY_FLAG_SQL = CHAIN + """
SELECT d.org, d.id, CAST(COALESCE(v.n, 0) AS BIGINT) AS visits,
       CASE WHEN COALESCE(v.n, 0) > 0 THEN 'yes' ELSE 'no' END AS is_active
FROM dashboards d
LEFT JOIN (SELECT org, dashboard_id, COUNT(*) AS n FROM current_visits GROUP BY org, dashboard_id) v
  ON v.org = d.org AND v.dashboard_id = d.id
"""

MONTH_END_GAP_VISITS_SQL = CHAIN + """
SELECT org, CAST(date_trunc('month', action_date) AS DATE) AS month_start_date,
       CAST(COUNT(*) AS BIGINT) AS gap_visits
FROM qualified
WHERE action_date IS NOT NULL
  AND CAST(action_date AS DATE) = last_day(CAST(action_date AS DATE))
  AND action_date > CAST(CAST(action_date AS DATE) AS TIMESTAMP)
GROUP BY org, CAST(date_trunc('month', action_date) AS DATE)
"""

UNGRANTED_VISITS_SQL = CHAIN + """
SELECT q.org, q.action_id, q.user_id, q.dashboard_id, q.action_date
FROM qualified q
WHERE EXISTS (SELECT 1 FROM members m WHERE m.org = q.org AND m.user_id = q.user_id)
  AND NOT EXISTS (
      SELECT 1 FROM members m JOIN dashboard_roles g ON g.org = m.org AND g.role_id = m.role_id
      WHERE m.org = q.org AND m.user_id = q.user_id AND g.dashboard_id = q.dashboard_id)
"""

VISIT_DROP_REASONS_SQL = CHAIN + """
SELECT org, reason, CAST(COUNT(*) AS BIGINT) AS visits FROM (
    SELECT v.org,
           CASE
               WHEN v.user_id IS NULL THEN 'anonymous'
               WHEN v.dttm IS NULL THEN 'no_time'
               WHEN d.id IS NULL THEN 'no_dashboard'
               WHEN d.published IS NOT TRUE THEN 'draft'
               WHEN NOT EXISTS (SELECT 1 FROM dashboard_roles g WHERE g.org = v.org AND g.dashboard_id = v.dashboard_id)
                   THEN 'no_grant'
               WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.org = v.org AND m.user_id = v.user_id)
                   THEN 'not_member'
               WHEN CAST(v.dttm AS DATE) = last_day(CAST(v.dttm AS DATE))
                    AND v.dttm > CAST(CAST(v.dttm AS DATE) AS TIMESTAMP) THEN 'month_end_gap'
               ELSE 'counted'
           END AS reason
    FROM current_visits v LEFT JOIN dashboards d ON d.org = v.org AND d.id = v.dashboard_id
) GROUP BY org, reason
"""

MONTHLY_VISIT_RECONCILIATION_SQL = CHAIN + """,
raw_m AS (
    SELECT org, CAST(date_trunc('month', dttm) AS DATE) AS month_start_date, COUNT(*) AS raw_visits
    FROM logs WHERE action = 'DashboardRestApi.get' AND dttm IS NOT NULL GROUP BY ALL
),
cur_m AS (
    SELECT org, CAST(date_trunc('month', dttm) AS DATE) AS month_start_date, COUNT(*) AS current_visits
    FROM current_visits WHERE dttm IS NOT NULL GROUP BY ALL
),
qual_m AS (
    SELECT org, CAST(date_trunc('month', action_date) AS DATE) AS month_start_date, COUNT(*) AS qualified_visits
    FROM qualified WHERE action_date IS NOT NULL GROUP BY ALL
),
mem_m AS (
    SELECT org, CAST(date_trunc('month', action_date) AS DATE) AS month_start_date,
           COUNT(DISTINCT action_id) AS member_visits
    FROM facts WHERE action_date IS NOT NULL GROUP BY ALL
),
cnt_m AS (
    SELECT org, month_start_date, total_visits AS counted_visits
    FROM metrics WHERE role_name = 'All' AND dashboard_title = 'All'
),
keys AS (
    SELECT org, month_start_date FROM raw_m UNION SELECT org, month_start_date FROM cur_m
    UNION SELECT org, month_start_date FROM qual_m UNION SELECT org, month_start_date FROM mem_m
    UNION SELECT org, month_start_date FROM cnt_m
)
SELECT k.org, k.month_start_date,
       CAST(COALESCE(r.raw_visits, 0) AS BIGINT) AS raw_visits,
       CAST(COALESCE(c.current_visits, 0) AS BIGINT) AS current_visits,
       CAST(COALESCE(q.qualified_visits, 0) AS BIGINT) AS qualified_visits,
       CAST(COALESCE(m.member_visits, 0) AS BIGINT) AS member_visits,
       CAST(COALESCE(n.counted_visits, 0) AS BIGINT) AS counted_visits
FROM keys k
LEFT JOIN raw_m r USING (org, month_start_date)
LEFT JOIN cur_m c USING (org, month_start_date)
LEFT JOIN qual_m q USING (org, month_start_date)
LEFT JOIN mem_m m USING (org, month_start_date)
LEFT JOIN cnt_m n USING (org, month_start_date)
"""

TENANT_SLICE_INVENTORY_SQL = """
SELECT org, viz_type, CAST(COUNT(*) AS BIGINT) AS charts, CAST(COUNT(DISTINCT datasource_id) AS BIGINT) AS datasets,
       max(last_saved_at) AS last_saved_at
FROM slices GROUP BY org, viz_type
"""


def _reference_check(table: str, column: str, target: str) -> str:
    return f"""
SELECT s.org, '{table}' AS source_table, '{column}' AS source_column, count(*) AS row_count,
       count(*) FILTER (s.{column} IS NULL) AS null_rows,
       count(*) FILTER (s.{column} IS NOT NULL AND t.id IS NULL) AS broken_rows
FROM {table} s LEFT JOIN (SELECT DISTINCT org, id FROM {target}) t ON t.org = s.org AND t.id = s.{column}
GROUP BY s.org"""


BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    _reference_check(*reference)
    for reference in [
        ("ab_user_role", "user_id", "ab_user"),
        ("ab_user_role", "role_id", "ab_role"),
        ("dashboard_roles", "role_id", "ab_role"),
        ("dashboard_roles", "dashboard_id", "dashboards"),
        ("logs", "user_id", "ab_user"),
        ("logs", "dashboard_id", "dashboards"),
    ]
)

USER_RETENTION_SQL = CHAIN + """,
seen AS (
    SELECT DISTINCT org, user_id, CAST(date_trunc('month', action_date) AS DATE) AS m
    FROM facts WHERE action_date IS NOT NULL
),
firsts AS (SELECT org, user_id, min(m) AS cohort_month FROM seen GROUP BY org, user_id),
sizes AS (SELECT org, cohort_month, count(*) AS cohort_users FROM firsts GROUP BY org, cohort_month)
SELECT s.org, f.cohort_month, s.m AS month_start_date, z.cohort_users, count(*) AS active_users,
       count(*) / z.cohort_users AS retention
FROM seen s JOIN firsts f ON f.org = s.org AND f.user_id = s.user_id
JOIN sizes z ON z.org = s.org AND z.cohort_month = f.cohort_month
GROUP BY s.org, f.cohort_month, s.m, z.cohort_users
"""

LATE_VISIT_LOSSES_SQL = f"""
WITH counted AS (
    SELECT org, id, dttm, CAST(date_trunc('day', synced_at - INTERVAL 2 HOURS) AS DATE) AS arrived
    FROM logs WHERE action = {VISIT} AND dttm IS NOT NULL
),
judged AS (
    SELECT c.*, max(dttm) OVER (
        PARTITION BY org ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM counted c
),
visits AS (
    SELECT org, id, max(dttm) AS dttm, bool_or(mark IS NULL OR dttm > mark) AS taken FROM judged GROUP BY org, id
)
SELECT org, CAST(date_trunc('month', dttm) AS DATE) AS month_start_date, count(*) AS visits,
       count(*) FILTER (NOT taken) AS lost_visits
FROM visits GROUP BY ALL
"""

# Exact distinct visitors of the last 7 and 28 days, to measure the estimates by.
ROLLING_VISITORS_SQL = CHAIN + """,
seen AS (
    SELECT DISTINCT org, user_id, CAST(dttm AS DATE) AS d FROM current_visits WHERE user_id IS NOT NULL AND dttm IS NOT NULL
),
reached AS (
    SELECT org, user_id, age, CAST(d + age AS DATE) AS activity_date
    FROM (SELECT *, max(d) OVER (PARTITION BY org) AS last FROM seen), (SELECT CAST(range AS INTEGER) AS age FROM range(28))
    WHERE d + age <= last
)
SELECT org, activity_date, count(DISTINCT user_id) FILTER (age < 7) AS visitors_7d, count(DISTINCT user_id) AS visitors_28d
FROM reached GROUP BY ALL
"""

DELIVERY_ANOMALIES_SQL = """
WITH counts AS (SELECT org, CAST(synced_at AS DATE) AS d, count(*) AS n FROM logs GROUP BY ALL),
days AS (
    SELECT org, first, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT org, min(d) AS first FROM counts GROUP BY org), (SELECT max(d) AS last FROM counts)
),
filled AS (SELECT y.org, y.first, y.d, CAST(coalesce(c.n, 0) AS HUGEINT) AS n FROM days y LEFT JOIN counts c ON c.org = y.org AND c.d = y.d),
judged AS (
    SELECT *, sum(n) OVER w AS s, sum(n * n) OVER w AS q
    FROM filled WINDOW w AS (PARTITION BY org ORDER BY d ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT org, d AS delivery_date, CAST(n AS BIGINT) AS delivered_rows, CAST(s AS DOUBLE) / 14 AS expected_rows
FROM judged WHERE d - first >= 14 AND (14 * n - s) * (14 * n - s) * 14 * 13 > 9 * 14 * 14 * (14 * q - s * s)
"""

DATASET_IMPACT_SQL = CHAIN + """,
layouts AS (
    SELECT org, id, CAST(position_json AS JSON) AS layout FROM dashboards
    WHERE json_valid(position_json) AND json_type(position_json) = 'OBJECT'
),
parts AS (SELECT l.org, l.id, e.value AS member FROM layouts l, json_each(l.layout) e),
shown AS (
    SELECT DISTINCT org, id AS dashboard_id, TRY_CAST(json_extract_string(member, '$.meta.chartId') AS BIGINT) AS slice_id
    FROM parts WHERE json_extract_string(member, '$.type') = 'CHART'
),
uses AS (
    SELECT DISTINCT s.org, s.datasource_name, h.dashboard_id
    FROM slices s JOIN shown h ON h.org = s.org AND h.slice_id = s.id
),
used AS (
    SELECT u.org, u.datasource_name, count(DISTINCT u.dashboard_id) AS dashboards, count(v.id) AS visits,
           count(DISTINCT v.user_id) AS visitors, max(v.dttm) AS last_visited_at
    FROM uses u LEFT JOIN current_visits v ON v.org = u.org AND v.dashboard_id = u.dashboard_id GROUP BY ALL
),
datasets AS (SELECT org, datasource_name, count(*) AS charts FROM slices GROUP BY ALL)
SELECT d.org, d.datasource_name, d.charts, coalesce(dashboards, 0) AS dashboards, coalesce(visits, 0) AS visits,
       coalesce(visitors, 0) AS visitors, last_visited_at
FROM datasets d LEFT JOIN used u ON u.org = d.org AND u.datasource_name IS NOT DISTINCT FROM d.datasource_name
"""

VISIT_SESSIONS_SQL = f"""
WITH {_CURRENT_LOG},
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY org, user_id ORDER BY dttm, id) AS session
    FROM (
        SELECT *, CASE WHEN dttm < lag(dttm) OVER (PARTITION BY org, user_id ORDER BY dttm, id) + INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS starts
        FROM current_visits WHERE user_id IS NOT NULL AND dttm IS NOT NULL
    )
)
SELECT org, user_id, min(dttm) AS session_start, max(dttm) AS session_end,
       count(*) AS visits, count(DISTINCT dashboard_id) AS dashboards
FROM numbered GROUP BY org, user_id, session
"""
