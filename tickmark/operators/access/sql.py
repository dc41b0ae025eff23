"""DuckDB SQL equivalents of the access queries, named to match. Free-text columns are omitted."""

from tickmark.functions.sql import (
    AS_OF,
    SEVERITY_COUNTS,
    fold,
    format_date,
    time,
    whole_days_between,
)
from tickmark.operators.sql import ROSTER

_PRIVILEGED_PATTERN = "'admin|superuser|root|privileged|dba|owner'"
_HIGH_RISK_SYSTEMS = (
    "ERP",
    "Financial System",
    "Payroll",
    "HR System",
    "Active Directory",
)


def _build_review_ctes(
    table: str,
    as_of: str,
    days: int = 90,
    privileged: str = _PRIVILEGED_PATTERN,
    systems: tuple = _HIGH_RISK_SYSTEMS,
) -> str:
    return f"""
entitlements AS (
    SELECT * REPLACE ({format_date("last_login")} AS last_login),
        greatest(coalesce({whole_days_between(time("last_login"), as_of)}, 9999), 0) AS days_since_login,
        {fold("status")} = 'terminated' AS terminated,
        regexp_matches({fold("role")}, {privileged}) AS privileged,
        coalesce(system, '') IN {systems} AS high_risk,
        {fold("mfa_enabled")} IN ('no', 'false', '0', '') AS mfa_off,
        {fold("department")} AS unit, {fold("access_level")} AS rights,
        count(*) OVER account AS record_count, row_id = min(row_id) OVER account AS is_first
    FROM {table} WINDOW account AS (PARTITION BY user_id, system)),
access_breaches(row_id, finding_type, severity) AS (
    SELECT row_id, 'Terminated User — Active Access', 'Critical' FROM entitlements WHERE terminated
    UNION ALL SELECT row_id, 'Dormant Account', if(high_risk, 'High', 'Medium')
    FROM entitlements WHERE NOT terminated AND days_since_login > {days}
    UNION ALL SELECT row_id, 'MFA Not Enabled — Privileged/Sensitive System',
        if(privileged, 'Critical', 'High')
    FROM entitlements WHERE mfa_off AND (privileged OR high_risk)
    UNION ALL SELECT row_id, 'MFA Not Enabled', 'Medium'
    FROM entitlements WHERE mfa_off AND NOT privileged AND NOT high_risk
    UNION ALL SELECT row_id, 'Excessive Privilege — Non-IT Admin Access', 'High'
    FROM entitlements WHERE rights LIKE '%admin%' AND NOT privileged
        AND unit NOT IN ('it', 'information technology', 'cybersecurity', 'security')
    UNION ALL SELECT row_id, 'Contractor — Elevated Access', 'High'
    FROM entitlements WHERE unit = 'contractor' AND regexp_matches(rights, 'read/write|admin')
    UNION ALL SELECT row_id, 'Duplicate Access — Same User, Same System', 'High'
    FROM entitlements WHERE is_first AND record_count > 1),
access_findings AS (
    SELECT * REPLACE (if(finding_type LIKE 'Duplicate%', 'Multiple', access_level) AS access_level)
    FROM entitlements JOIN access_breaches USING (row_id))"""


REVIEW_CTES = _build_review_ctes("access_records", AS_OF)
PROPOSED_REVIEW_CTES = _build_review_ctes(
    "access_records",
    AS_OF,
    days=60,
    privileged="'admin|superuser|privileged|dba|deploy|approval'",
    systems=("ERP", "Financial System", "Payroll", "Active Directory"),
)

ACCESS_POLICY_IMPACT = f"""
SELECT row_id, finding_type, user_id, role, system,
    if(b.severity IS NULL, 'new', if(a.severity IS NULL, 'cleared', 'regraded')) AS effect,
    b.severity AS severity_before, a.severity AS severity_after
FROM (WITH {REVIEW_CTES} FROM access_breaches) b
    FULL JOIN (WITH {PROPOSED_REVIEW_CTES} FROM access_breaches) a USING (row_id, finding_type)
    JOIN access_records USING (row_id)
WHERE b.severity IS DISTINCT FROM a.severity"""

_REPORT_COLUMNS = """row_id, user_id, name, email, department, role, system, access_level, last_login,
    days_since_login, status, mfa_enabled"""


def _build_findings_query(type_pattern: str, columns: str = _REPORT_COLUMNS) -> str:
    return f"""WITH {REVIEW_CTES} SELECT {columns}, finding_type, severity FROM access_findings
        WHERE regexp_matches(finding_type, '{type_pattern}')"""


ACCESS_FINDINGS = _build_findings_query("")
ACCESS_TERMINATED = _build_findings_query("^Terminated")
ACCESS_DORMANT = _build_findings_query("^Dormant")
ACCESS_MFA_SENSITIVE = _build_findings_query("Sensitive System$")
ACCESS_MFA_STANDARD = _build_findings_query("Not Enabled$")
ACCESS_EXCESS_PRIVILEGE = _build_findings_query("^Excessive")
ACCESS_CONTRACTOR = _build_findings_query("^Contractor")
ACCESS_TERMINATED_DORMANT = _build_findings_query(
    "^Terminated|^Dormant", "row_id, user_id, system, days_since_login"
)
ACCESS_MFA_GAPS = _build_findings_query("^MFA", "row_id, user_id, role, system")
ACCESS_PRIVILEGE_FINDINGS = _build_findings_query(
    "^Excessive|^Contractor", "row_id, user_id, department, role, system, access_level"
)
ACCESS_DUPLICATES = _build_findings_query(
    "^Duplicate",
    "row_id, user_id, system, name, department, role, access_level, record_count",
)

ACCESS_LISTING = f"""
SELECT * REPLACE (nullif({format_date("last_login")}, '') AS last_login) FROM access_records"""

ACCESS_LOGIN_RECENCY = f"""
WITH {REVIEW_CTES}
SELECT row_id, a.user_id, a.system, {time("a.last_login")} AS last_login, days_since_login
FROM access_records a JOIN entitlements USING (row_id)"""

ACCESS_SUMMARY = f"""
WITH {REVIEW_CTES}
SELECT finding_type, {SEVERITY_COUNTS}, count(*) AS total FROM access_findings GROUP BY 1"""

ACCESS_TOTALS = f"""
WITH {REVIEW_CTES}
SELECT (SELECT count(*) FROM access_records) AS records_tested, count(*) AS findings,
    {SEVERITY_COUNTS},
    count(DISTINCT user_id) AS affected_users, count(DISTINCT system) AS flagged_systems
FROM access_findings"""

ACCESS_DORMANCY_THRESHOLDS = f"""
WITH {REVIEW_CTES},
candidates AS (
    SELECT threshold_days, unnest([true, false]) AS high_risk
    FROM unnest([30, 60, 90, 180, 365]) AS days(threshold_days))
SELECT threshold_days, c.high_risk, count(row_id) AS entitlements,
    count(*) FILTER (days_since_login > threshold_days) AS dormant,
    count(DISTINCT user_id) FILTER (days_since_login > threshold_days) AS dormant_users
FROM candidates c LEFT JOIN entitlements e ON e.high_risk = c.high_risk AND NOT terminated
GROUP BY 1, 2"""

ACCESS_REVIEW_SAMPLE = f"""
SELECT stratum,
    row_number() OVER (PARTITION BY stratum ORDER BY sha256('42:' || row_id)) AS sample_number,
    count(*) OVER (PARTITION BY stratum) AS population, row_id, user_id, role, access_level
FROM (SELECT *, {fold("system")} AS stratum FROM access_records)
QUALIFY sample_number <= if(population >= 100, 40, 25)"""

ACCESS_HR_RECONCILIATION = f"""
WITH {ROSTER}
SELECT row_id, user_id, system, status,
    CASE WHEN employee IS NULL THEN 'No HR record'
        WHEN terminated_at < {AS_OF} - INTERVAL 24 HOURS THEN 'Not removed within 24 hours'
        WHEN {fold("status")} = 'terminated' AND coalesce(terminated_at > {AS_OF}, true)
        THEN 'Terminated only in export' END AS issue,
    terminated_at,
    if(issue LIKE 'Not removed%', {whole_days_between("terminated_at")}, NULL) AS days_since_termination
FROM access_records LEFT JOIN employees ON employee = {fold("user_id")}
WHERE issue IS NOT NULL"""

_REPORTING_LINES_CTES = f"""{ROSTER},
lines(employee, superior, passed) AS (
    SELECT employee, employee, [employee] FROM employees
    UNION ALL
    SELECT l.employee, above.employee, list_append(passed, above.employee)
    FROM lines l JOIN employees e ON e.employee = l.superior
        JOIN employees above ON above.employee = e.manager
    WHERE NOT list_contains(passed, above.employee))"""

ACCESS_REVIEWER_ASSIGNMENT = f"""
WITH RECURSIVE {_REPORTING_LINES_CTES},
nearest AS (
    SELECT l.employee, arg_min(superior, len(passed)) AS reviewer_id,
        (min(len(passed)) - 1)::INTEGER AS levels_up
    FROM lines l JOIN employees e ON e.employee = superior
    WHERE len(passed) > 1 AND coalesce(terminated_at > {AS_OF}, true) GROUP BY 1)
SELECT employee AS user_id, count(*) AS entitlements, reviewer_id, levels_up
FROM access_records JOIN employees ON employee = {fold("user_id")}
    LEFT JOIN nearest USING (employee)
GROUP BY employee, reviewer_id, levels_up"""

ACCESS_FINDINGS_BY_MANAGER = f"""
WITH RECURSIVE {_REPORTING_LINES_CTES}, {REVIEW_CTES}
SELECT superior AS manager_id,
    count(DISTINCT employee) FILTER (len(passed) = 2) AS direct_reports,
    count(DISTINCT employee) AS staff,
    count(DISTINCT employee) FILTER (row_id IS NOT NULL) AS staff_with_findings,
    count(row_id) AS findings, count(*) FILTER (severity = 'Critical') AS critical_findings
FROM lines LEFT JOIN access_findings ON employee = {fold("user_id")}
WHERE len(passed) > 1 GROUP BY 1"""

_ACCOUNT_KEY_COLUMNS = f"{fold('user_id')} AS user_id, {fold('system')} AS system"

ACCESS_LAST_LOGIN_CHECK = f"""
WITH exported AS (
    SELECT {_ACCOUNT_KEY_COLUMNS}, max({time("last_login")})::DATE AS export_date
    FROM access_records GROUP BY 1, 2),
logged AS (
    SELECT {_ACCOUNT_KEY_COLUMNS},
        (max(event_time) FILTER (outcome = 'success' AND event_time < {AS_OF}))::DATE AS log_date
    FROM login_events GROUP BY 1, 2)
SELECT user_id, system, export_date, log_date,
    CASE WHEN log_date IS NULL THEN 'no logged sign-in'
        WHEN export_date IS NULL THEN 'no export date'
        WHEN log_date = export_date THEN 'agrees'
        WHEN log_date > export_date THEN 'log later' ELSE 'export later' END AS verdict,
    log_date - export_date AS gap_days
FROM exported LEFT JOIN logged USING (user_id, system)
WHERE user_id <> '' AND system <> '' AND system IN (SELECT system FROM logged)"""

ACCESS_MFA_CLAIM_CHECK = f"""
WITH {REVIEW_CTES}
SELECT user_id, system, count(*) AS sign_ins_without_mfa, min(event_time) AS first_without_mfa,
    max(event_time) AS last_without_mfa
FROM (SELECT DISTINCT * REPLACE ({_ACCOUNT_KEY_COLUMNS}) FROM login_events)
    JOIN (SELECT {_ACCOUNT_KEY_COLUMNS} FROM entitlements GROUP BY 1, 2 HAVING NOT bool_or(mfa_off))
    USING (user_id, system)
WHERE outcome = 'success' AND NOT mfa_used AND event_time < {AS_OF} AND '' NOT IN (user_id, system)
GROUP BY 1, 2"""


def _failure_streaks_sql(table: str) -> str:
    return f"""
WITH attempts AS (
    SELECT *, lead(outcome) OVER account AS following,
        row_number() OVER account AS place, place - row_number() OVER alike AS run
    FROM (SELECT DISTINCT * REPLACE ({_ACCOUNT_KEY_COLUMNS}) FROM {table})
    WINDOW account AS (PARTITION BY user_id, system ORDER BY event_time, event_id),
        alike AS (PARTITION BY user_id, system, outcome ORDER BY event_time, event_id))
SELECT user_id, system, min(event_time) AS first_failure, max(event_time) AS last_failure,
    count(*) AS failures, last(following ORDER BY place) AS ended_by
FROM attempts WHERE outcome = 'failure' AND '' NOT IN (user_id, system)
GROUP BY user_id, system, run"""


ACCESS_LOCKOUT_CHECK = f"{_failure_streaks_sql('login_events')} HAVING failures > 3"

ACCESS_LOCKOUT_POLICY_CHECK = f"""
SELECT * FROM (
    SELECT *, (
        SELECT max_failures FROM lockout_policies p
        WHERE {fold("p.system")} = r.system AND effective_from <= first_failure
        ORDER BY effective_from DESC, policy_id DESC LIMIT 1) AS max_failures
    FROM ({_failure_streaks_sql("local_login_events")}) r)
WHERE failures > coalesce(max_failures, 3)"""


def _held(table: str) -> str:
    return f"""(SELECT {_ACCOUNT_KEY_COLUMNS}, list_sort(list(DISTINCT {fold("role")})) AS roles,
        list_sort(list(DISTINCT {fold("access_level")})) AS levels,
        bool_or({fold("access_level")} LIKE '%admin%') AS has_admin FROM {table} GROUP BY 1, 2)"""


ACCESS_QUARTER_DRIFT = f"""
SELECT user_id, system,
    CASE WHEN b.roles IS NULL THEN 'granted' WHEN a.roles IS NULL THEN 'revoked'
        WHEN a.roles <> b.roles OR a.levels <> b.levels THEN 'changed' END AS drift,
    coalesce(b.roles, []) AS roles_before, coalesce(a.roles, []) AS roles_after,
    coalesce(b.levels, []) AS levels_before, coalesce(a.levels, []) AS levels_after,
    a.has_admin IS TRUE AND b.has_admin IS NOT TRUE AS gained_admin
FROM {_held("access_records_prior")} b FULL JOIN {_held("access_records")} a USING (user_id, system)
WHERE user_id <> '' AND system <> '' AND drift IS NOT NULL"""


def _findings_snapshot_sql(table: str, review_date: str) -> str:
    return f"""(WITH {_build_review_ctes(table, f"TIMESTAMP '{review_date}'")}
        SELECT {_ACCOUNT_KEY_COLUMNS}, finding_type, DATE '{review_date}' AS seen,
            arg_min(severity, list_position(['Critical', 'High', 'Medium'], severity)) AS severity
        FROM access_findings GROUP BY 1, 2, 3)"""


ACCESS_REMEDIATION_TRACKER = f"""
SELECT user_id, system, finding_type,
    CASE WHEN b.seen IS NULL THEN 'new' WHEN a.seen IS NULL THEN 'resolved' ELSE 'repeat' END
        AS tracker_state,
    coalesce(a.severity, b.severity) AS severity, coalesce(b.seen, a.seen) AS first_seen,
    coalesce(a.seen, b.seen) AS last_seen,
    if(a.seen IS NULL, DATE '2026-06-30', NULL) AS resolved_on
FROM {_findings_snapshot_sql("access_records_prior", "2026-03-31")} b
    FULL JOIN {_findings_snapshot_sql("access_records", "2026-06-30")} a USING (user_id, system, finding_type)"""

_ROLE_CLOSURE_CTES = f"""
links AS (
    SELECT DISTINCT {fold("role_name")} AS outer_role, {fold("included_role")} AS inner_role
    FROM role_links WHERE outer_role <> '' AND inner_role <> ''),
search(held, frontier, seen, hops) AS (
    SELECT DISTINCT {fold("role")}, [{fold("role")}], [{fold("role")}], 0 FROM access_records
    UNION ALL
    SELECT held, list(DISTINCT inner_role), seen || list(DISTINCT inner_role), hops + 1
    FROM (SELECT *, unnest(frontier) AS outer_role FROM search) JOIN links USING (outer_role)
    WHERE NOT list_contains(seen, inner_role) GROUP BY held, seen, hops),
reach AS (SELECT held, unnest(frontier) AS reached, hops FROM search WHERE held <> '')"""

ACCESS_INHERITED_PRIVILEGE = f"""
WITH RECURSIVE {_ROLE_CLOSURE_CTES}
SELECT row_id, user_id, system, role, count(*) AS privileged_roles,
    first(reached ORDER BY hops, reached) AS nearest_role, min(hops) AS hops
FROM access_records JOIN reach ON held = {fold("role")}
WHERE regexp_matches(reached, {_PRIVILEGED_PATTERN}) AND NOT regexp_matches(held, {_PRIVILEGED_PATTERN})
GROUP BY 1, 2, 3, 4"""

ACCESS_SOD_CONFLICTS = f"""
WITH RECURSIVE {_ROLE_CLOSURE_CTES},
holds AS (
    SELECT {fold("user_id")} AS user_id, reached, min(hops) AS hops
    FROM access_records JOIN reach ON held = {fold("role")} GROUP BY 1, 2)
SELECT a.user_id, rule_id, severity, a.hops AS hops_a, b.hops AS hops_b
FROM sod_rules JOIN holds a ON a.reached = {fold("role_a")}
    JOIN holds b ON b.reached = {fold("role_b")} AND b.user_id = a.user_id
WHERE a.user_id <> ''"""

ACCESS_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE ids AS (
    SELECT DISTINCT {fold("user_id")} AS id, {fold("email")} AS mailbox,
        {fold("status")} = 'terminated' AS terminated
    FROM access_records WHERE id <> ''),
linked(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT l.id, b.id FROM linked l JOIN ids a ON a.id = l.other JOIN ids b USING (mailbox)
    WHERE mailbox <> ''),
members AS (
    SELECT id, min(other) AS cluster_id, count(*) AS cluster_size,
        id IN (SELECT id FROM ids WHERE terminated) AS is_terminated
    FROM linked GROUP BY id)
SELECT id AS user_id, cluster_id, cluster_size, is_terminated,
    count(*) FILTER (is_terminated) OVER (PARTITION BY cluster_id) AS terminated_ids
FROM members WHERE cluster_size > 1"""

ACCESS_PEER_OUTLIERS = f"""
WITH holdings AS (
    SELECT DISTINCT {fold("department")} AS department, {_ACCOUNT_KEY_COLUMNS},
        {fold("access_level")} AS access_level
    FROM access_records)
SELECT *, count(*) OVER (PARTITION BY department, system, access_level) AS holders,
    count(DISTINCT user_id) OVER (PARTITION BY department) AS department_users,
    holders / department_users AS peer_share
FROM holdings WHERE '' NOT IN (department, user_id, system, access_level)
QUALIFY department_users >= 10 AND (holders = 1 OR holders * 1000 <= department_users)"""

ACCESS_ROLE_MINING = f"""
WITH RECURSIVE held AS (
    SELECT * FROM (SELECT DISTINCT {_ACCOUNT_KEY_COLUMNS} FROM access_records)
    WHERE user_id <> '' AND system <> ''),
everyone AS (SELECT count(DISTINCT user_id) AS users FROM held),
holders(user_id, systems) AS (
    SELECT user_id, [system] FROM held
    UNION ALL
    SELECT user_id, list_append(systems, system) FROM holders JOIN held USING (user_id)
    WHERE system > systems[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY systems, system)
        >= (SELECT greatest(users, 200) FROM everyone)),
found AS (SELECT systems, count(*) AS users FROM holders WHERE len(systems) > 1 GROUP BY 1)
SELECT systems, len(systems)::INTEGER AS set_size, users,
    users / (SELECT users FROM everyone) AS support,
    NOT EXISTS (
        SELECT 1 FROM found larger
        WHERE len(larger.systems) > len(f.systems) AND list_has_all(larger.systems, f.systems)
    ) AS is_maximal
FROM found f"""
