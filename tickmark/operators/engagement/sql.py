"""DuckDB SQL for the engagement-level reports, with each constant named after its query."""

from tickmark.functions.sql import SEVERITY_COUNTS, fold, total
from tickmark.operators.access.sql import REVIEW_CTES
from tickmark.operators.changes.sql import CHANGE_FINDINGS_CTES
from tickmark.operators.receivables.sql import AGING_CTES
from tickmark.operators.risk.sql import SCORING
from tickmark.operators.sql import ROSTER


def register(review_ctes: str) -> str:
    """Build the CTEs that union the findings from all audit areas.

    ``review_ctes`` must define ``access_findings``, the source of the access findings.
    """
    return f"""{review_ctes}, {CHANGE_FINDINGS_CTES}, {SCORING}, {AGING_CTES},
register(audit_area, row_id, subject, finding_type, severity) AS (
    SELECT 'access', row_id, user_id, finding_type, severity FROM access_findings
    UNION ALL SELECT 'change', row_id, change_id, finding_type, severity FROM change_findings
    UNION ALL SELECT 'risk', row_id, risk_id, finding_type, severity FROM risk_findings
    UNION ALL SELECT 'receivables', row_id, customer, finding_type, severity
    FROM ledger_findings)"""


_REGISTER_CTES = register(REVIEW_CTES)

AUDIT_FINDINGS_REGISTER = (
    f"WITH {_REGISTER_CTES} SELECT DATE '2026-06-30' AS as_of, * FROM register"
)

AUDIT_SEVERITY_ROLLUP = f"""
WITH {_REGISTER_CTES}
SELECT audit_area, finding_type, {SEVERITY_COUNTS}, count(*) AS total FROM register GROUP BY 1, 2
UNION ALL SELECT audit_area, 'ALL', {SEVERITY_COUNTS}, count(severity)
FROM unnest(['access', 'change', 'risk', 'receivables']) AS areas(audit_area)
    LEFT JOIN register USING (audit_area)
GROUP BY audit_area
UNION ALL SELECT 'ALL', 'ALL', {SEVERITY_COUNTS}, count(*) FROM register"""

CONTROL_DEVIATION_RATES = f"""
WITH {_REGISTER_CTES},
populations(audit_area, finding_types, population) AS (
    SELECT 'access', [
        'Terminated User \u2014 Active Access', 'Dormant Account',
        'MFA Not Enabled \u2014 Privileged/Sensitive System', 'MFA Not Enabled',
        'Excessive Privilege \u2014 Non-IT Admin Access', 'Contractor \u2014 Elevated Access'], count(*)
    FROM access_records
    UNION ALL SELECT 'access', ['Duplicate Access \u2014 Same User, Same System'], count(*)
    FROM (SELECT DISTINCT user_id, system FROM access_records)
    UNION ALL SELECT 'change', (SELECT list(finding_type) FROM change_rules), count(*)
    FROM change_log
    UNION ALL SELECT 'risk', [
        'No Owner Assigned', 'No Controls in Place', 'Overdue Mitigation',
        'High Residual Risk \u2014 Weak Controls', 'Stale Open Risk \u2014 90+ Days Overdue'], count(*)
    FROM risks
    UNION ALL SELECT 'receivables', [
        'Missing Due Date', 'Credit Balance / Negative AR', 'Severely Aged Receivable',
        'Significantly Overdue Receivable'], count(*)
    FROM items
    UNION ALL SELECT 'receivables', ['Concentration Risk \u2014 High Overdue Exposure'], count(*)
    FROM customers)
SELECT audit_area, finding_type, population, count(severity) AS exceptions,
    exceptions / nullif(population, 0) AS deviation_rate,
    if(population = 0, 'Not tested', if(exceptions = 0, 'Effective', 'Exception noted'))
        AS conclusion
FROM (SELECT *, unnest(finding_types) AS finding_type FROM populations)
    LEFT JOIN register USING (audit_area, finding_type)
GROUP BY 1, 2, 3"""

CONTROL_AREA_CONCLUSIONS = f"""
SELECT coalesce(audit_area, 'ALL') AS audit_area, count(*) AS controls,
    count(*) FILTER (r.conclusion <> 'Not tested') AS tested,
    count(*) FILTER (r.conclusion = 'Effective') AS effective,
    tested - effective AS with_exceptions,
    if(tested = 0, 'Not tested', if(tested = effective, 'Effective', 'Exception noted'))
        AS conclusion
FROM ({CONTROL_DEVIATION_RATES}) r GROUP BY ROLLUP (r.audit_area)"""

AUDIT_POPULATION_RECONCILIATION = f"""
WITH {SCORING}, {AGING_CTES},
disposed AS (
    SELECT balance, CASE
        WHEN status IN ('paid', 'closed', 'settled', 'void', 'cancelled', 'canceled', 'written off',
            'write off') THEN 'closed'
        WHEN status NOT IN ('', 'open', 'outstanding', 'unpaid', 'pending', 'active')
        THEN 'unlisted status'
        WHEN balance = 0 THEN 'zero balance' ELSE 'tested' END AS disposition
    FROM ledger)
SELECT 'receivables' AS audit_area, disposition, count(balance) AS row_count,
    {total("balance")} AS net_balance
FROM unnest(['closed', 'unlisted status', 'zero balance', 'tested']) AS kinds(disposition)
    LEFT JOIN disposed USING (disposition)
GROUP BY disposition
UNION ALL SELECT 'risk', 'tested', count(*), NULL FROM risks
UNION ALL SELECT 'risk', 'invalid score', count(*), NULL
FROM risk_register ANTI JOIN risks USING (row_id)"""

AUDIT_PERSON_EXPOSURE = f"""
WITH {REVIEW_CTES}, {CHANGE_FINDINGS_CTES}, {SCORING}, {ROSTER},
attributed(employee, area, severity) AS (
    SELECT {fold("user_id")}, 'access', severity FROM access_findings
    UNION ALL SELECT employee, 'change', severity
    FROM change_findings JOIN logins ON login = implementer
    UNION ALL SELECT employee, 'risk', severity
    FROM risk_findings JOIN logins ON login = {fold("owner")})
SELECT employee AS user_id, full_name, count(*) FILTER (area = 'access') AS access_findings,
    count(*) FILTER (area = 'change') AS change_findings,
    count(*) FILTER (area = 'risk') AS risk_findings,
    count(*) FILTER (severity = 'Critical') AS critical_findings,
    row_number() OVER (ORDER BY critical_findings DESC, count(*) DESC, employee) AS exposure_rank
FROM attributed JOIN employees USING (employee) GROUP BY employee, full_name"""


def _system_counts_sql(source_table: str, findings_table: str) -> str:
    return f"""(SELECT {fold("t.system")} AS system, count(DISTINCT t.row_id) AS n,
        count(DISTINCT f.row_id) AS flagged, count(*) FILTER (severity = 'Critical') AS critical
        FROM {source_table} t LEFT JOIN {findings_table} f ON f.row_id = t.row_id GROUP BY 1)"""


SYSTEM_CONTROL_SCORECARD = f"""
WITH {REVIEW_CTES}, {CHANGE_FINDINGS_CTES}
SELECT system, coalesce(a.n, 0) AS entitlements, coalesce(a.flagged, 0) AS flagged_entitlements,
    coalesce(c.n, 0) AS changes, coalesce(c.flagged, 0) AS flagged_changes,
    coalesce(a.critical, 0) + coalesce(c.critical, 0) AS critical_findings,
    a.flagged / a.n AS access_rate, c.flagged / c.n AS change_rate
FROM {_system_counts_sql("access_records", "access_findings")} a
    FULL JOIN {_system_counts_sql("change_log", "change_findings")} c USING (system)"""
