"""DuckDB SQL equivalents of the change queries, named to match. Free-text columns are omitted."""

from tickmark.functions.sql import fold, severity_counts, format_date, time, trim
from tickmark.operators.sql import ROSTER

_DATE_COLUMNS = ("request_date", "approval_date", "implementation_date")
_FORMATTED_DATES = ", ".join(f"{format_date(name)} AS {name}" for name in _DATE_COLUMNS)

CHANGE_FINDINGS_CTES = f"""
tickets AS (
    SELECT *, {fold("requested_by")} AS requester, {fold("approved_by")} AS approver,
        {fold("implemented_by")} AS implementer, {time("request_date")} AS requested,
        {time("approval_date")} AS approved, {time("implementation_date")} AS implemented,
        {fold("is_emergency")} = 'yes' AS emergency, {fold("status")} = 'completed' AS completed
    FROM change_log),
change_rules(rule, finding_type, severity) AS (VALUES
    (1, 'Missing Approval', 'Critical'),
    (2, 'SOD Violation — Requester = Implementer', 'High'),
    (3, 'SOD Violation — Approver = Implementer', 'High'),
    (4, 'Implemented Before Approval', 'Critical'),
    (5, 'Same-Day Change — Not Emergency', 'Medium'),
    (6, 'Change Not Tested', 'High'),
    (7, 'Completed Change — No Implementation Date', 'Medium')),
change_findings AS (
    SELECT * FROM (
        SELECT *, unnest([
            if(approver = '', 1, 0),
            if(requester = implementer AND requester <> '', 2, 0),
            if(approver = implementer AND approver <> '', 3, 0),
            if(implemented < approved, 4, 0),
            if(requested = approved AND requested = implemented AND NOT emergency, 5, 0),
            if({fold("tested")} IN ('no', 'false', '0', ''), 6, 0),
            if(completed AND implemented IS NULL, 7, 0)]) AS rule
        FROM tickets)
    JOIN change_rules USING (rule))"""


def _exceptions_sql(predicate: str) -> str:
    return f"""WITH {CHANGE_FINDINGS_CTES} SELECT row_id, change_id, description, category, finding_type, severity
        FROM change_findings WHERE {predicate}"""


CHANGE_EXCEPTIONS = _exceptions_sql("true")
CHANGE_NO_APPROVAL = _exceptions_sql("rule = 1")
CHANGE_SOD_REQUESTER = _exceptions_sql("rule = 2")
CHANGE_SOD_APPROVER = _exceptions_sql("rule = 3")
CHANGE_BEFORE_APPROVAL = _exceptions_sql("rule = 4")
CHANGE_SAME_DAY = _exceptions_sql("rule = 5")
CHANGE_UNTESTED = _exceptions_sql("rule = 6")
CHANGE_NO_IMPL_DATE = _exceptions_sql("rule = 7")
CHANGE_SEVERITY_COUNTS = severity_counts(CHANGE_EXCEPTIONS)

CHANGE_LISTING = f"SELECT * REPLACE ({_FORMATTED_DATES}) FROM change_log"

COERCE_TIMESTAMPS = f"""
SELECT * REPLACE ({", ".join(f"{time(name)} AS {name}" for name in _DATE_COLUMNS)}) FROM change_log"""

_TEN_PERCENT_SIZE = "ceil(count(*) / 10)::BIGINT"
_STANDARD_SIZE = "CASE WHEN count(*) >= 100 THEN 40 ELSE least(count(*), 25) END"


def _sample_ctes(size_expr: str) -> str:
    return f"""{CHANGE_FINDINGS_CTES},
sample_plan AS (
    SELECT count(*) AS population, {size_expr} AS planned_size, count(*) FILTER (emergency) AS targeted,
        greatest(planned_size - targeted, 0) AS random_picks, targeted + random_picks AS selected
    FROM tickets),
picks AS (
    SELECT *,
        if(emergency, 'Targeted — Emergency Change', 'Random Sample (seed=42)') AS selection_method
    FROM tickets
    QUALIFY emergency OR (SELECT random_picks FROM sample_plan) >= row_number() OVER (
        PARTITION BY emergency ORDER BY sha256(concat_ws(':', '42', change_id)), row_id)),
drawn AS (
    SELECT *, row_number() OVER (ORDER BY change_id NULLS LAST, row_id) AS sample_number
    FROM picks)"""


_EVIDENCE_SELECT = f"""
SELECT row_id, sample_number, change_id, selection_method, requested_by, approved_by,
    implemented_by, {_FORMATTED_DATES}, status, tested
FROM drawn"""

_SAMPLED_CHANGES_SELECT = (
    "SELECT change_log.*, selection_method FROM change_log JOIN picks USING (row_id)"
)

CHANGE_SAMPLE_PLAN = f"WITH {_sample_ctes(_STANDARD_SIZE)} SELECT * FROM sample_plan"
CHANGE_TARGETED = (
    f"WITH {_sample_ctes(_TEN_PERCENT_SIZE)} {_SAMPLED_CHANGES_SELECT} WHERE emergency"
)
CHANGE_RANDOM_SAMPLE = f"WITH {_sample_ctes(_TEN_PERCENT_SIZE)} {_SAMPLED_CHANGES_SELECT} WHERE NOT emergency"
CHANGE_SAMPLE = f"WITH {_sample_ctes(_TEN_PERCENT_SIZE)} {_EVIDENCE_SELECT}"
CHANGE_EVIDENCE = f"WITH {_sample_ctes(_STANDARD_SIZE)} {_EVIDENCE_SELECT}"

CHANGE_WORKPAPER = f"""
WITH {_sample_ctes(_TEN_PERCENT_SIZE)},
flagged AS (SELECT change_id AS id, min(rule) AS first_rule FROM change_findings GROUP BY 1)
SELECT row_id, sample_number, change_id, description, category, is_emergency, selection_method,
    if(first_rule = 1, 'No ⚠️', 'Yes') AS approval_documented,
    '' AS testing_evidence, '' AS sod_verified, '' AS impl_date_matches,
    if(first_rule IS NULL, '', '⚠️ See Exceptions Sheet') AS auditor_notes,
    '' AS workpaper_conclusion, '' AS auditor_initials, '' AS review_date
FROM drawn LEFT JOIN flagged ON id IS NOT DISTINCT FROM change_id"""

CHANGE_SAMPLE_EVALUATION = f"""
WITH {_sample_ctes(_TEN_PERCENT_SIZE)},
counted AS (
    SELECT r.finding_type, (SELECT random_picks FROM sample_plan) AS sample_size,
        count(*) FILTER (row_id IN (SELECT row_id FROM picks)) AS deviations,
        (SELECT population - targeted FROM sample_plan) AS population, count(row_id) AS failing
    FROM change_rules r LEFT JOIN change_findings f ON f.rule = r.rule AND NOT emergency
    GROUP BY 1)
SELECT finding_type, sample_size, deviations, p AS sample_rate,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS upper_limit,
    population, failing / nullif(population, 0) AS population_rate
FROM (
    SELECT *, nullif(sample_size, 0) AS n, deviations / n AS p, 1.645::DOUBLE AS z FROM counted)"""

CHANGE_SUMMARY = f"""
WITH {_sample_ctes(_STANDARD_SIZE)}
SELECT DATE '2026-06-30' AS run_date, population, targeted AS emergency_changes,
    population - targeted AS normal_changes, planned_size, targeted, random_picks, selected,
    (SELECT count(*) FROM change_findings) AS exceptions,
    (SELECT count(*) FROM change_findings WHERE severity = 'Critical') AS critical,
    (SELECT count(*) FROM change_findings WHERE severity = 'High') AS high,
    (SELECT count(*) FROM change_findings WHERE severity = 'Medium') AS medium
FROM sample_plan"""

CHANGE_MONTHLY_TREND = f"""
WITH {CHANGE_FINDINGS_CTES},
months AS (
    SELECT date_trunc('month', requested)::DATE AS request_month, {fold("category")} AS category,
        count(*) AS changes, count(*) FILTER (emergency) AS emergencies,
        count(found) AS flagged_changes, coalesce(sum(found), 0)::BIGINT AS exceptions,
        flagged_changes / changes AS flagged_rate
    FROM tickets
        LEFT JOIN (SELECT row_id, count(*) AS found FROM change_findings GROUP BY 1) USING (row_id)
    GROUP BY 1, 2)
SELECT m.*, earlier.flagged_rate AS previous_rate
FROM months m LEFT JOIN months earlier
    ON earlier.category = m.category
    AND earlier.request_month + INTERVAL 1 MONTH = m.request_month"""

CHANGE_SEQUENCE_CHECK = f"""
WITH numbers AS (
    SELECT try_cast(regexp_extract({trim("change_id")}, '^CR-([0-9]{{1,18}})$', 1) AS BIGINT) AS n,
        count(*) AS tickets
    FROM change_log GROUP BY 1)
SELECT 'gap' AS issue, lag(n) OVER (ORDER BY n) + 1 AS first_number, n - 1 AS last_number,
    n - first_number AS tickets
FROM numbers QUALIFY first_number < n
UNION ALL SELECT 'repeat', n, n, tickets FROM numbers WHERE n IS NOT NULL AND tickets > 1
UNION ALL SELECT 'malformed', NULL, NULL, coalesce(max(tickets), 0) FROM numbers WHERE n IS NULL"""

CHANGE_ACTOR_CHECK = f"""
WITH {CHANGE_FINDINGS_CTES}, {ROSTER},
duties(row_id, duty, actor, acted_at) AS (
    SELECT row_id, 'requester', requester, requested FROM tickets
    UNION ALL SELECT row_id, 'approver', approver, approved FROM tickets
    UNION ALL SELECT row_id, 'implementer', implementer, implemented FROM tickets)
SELECT duties.*, if(employee IS NULL, 'Not on roster', 'Already terminated') AS issue,
    employee AS user_id, terminated_at
FROM duties LEFT JOIN logins ON login = actor
WHERE actor NOT IN ('', 'change.board', 'deploy.robot')
    AND (employee IS NULL OR acted_at > terminated_at)"""

CHANGE_IMPLEMENTER_ACCESS = f"""
WITH {CHANGE_FINDINGS_CTES}, {ROSTER}
SELECT t.row_id, change_id, implementer, employee AS user_id, {fold("t.system")} AS system,
    if(count(a.row_id) = 0, 'No access', 'No write access') AS issue
FROM tickets t JOIN logins ON login = implementer
    LEFT JOIN access_records a
        ON {fold("a.user_id")} = employee AND {fold("a.system")} = {fold("t.system")}
WHERE completed AND {fold("t.system")} <> ''
GROUP BY 1, 2, 3, 4, 5
HAVING NOT bool_or(regexp_matches({fold("access_level")}, 'write|admin'))"""

CHANGE_APPROVAL_RINGS = f"""
WITH RECURSIVE {CHANGE_FINDINGS_CTES},
approvals AS (
    SELECT approver, requester, count(*) AS times FROM tickets
    WHERE approver <> '' AND requester <> '' AND approver <> requester GROUP BY 1, 2),
reach(person, other) AS (
    SELECT approver, requester FROM approvals
    UNION SELECT person, requester FROM reach JOIN approvals ON approver = other),
members AS (
    SELECT person, min(other) AS ring_id, count(*) AS ring_size
    FROM (SELECT person, other FROM reach INTERSECT SELECT other, person FROM reach) GROUP BY 1),
inside AS (
    SELECT approvals.* FROM approvals JOIN reach ON person = requester AND other = approver)
SELECT *,
    (SELECT sum(times)::BIGINT FROM inside WHERE approver = person) AS approvals_given,
    (SELECT sum(times)::BIGINT FROM inside WHERE requester = person) AS approvals_received,
    (SELECT count(*) FROM inside a JOIN inside b ON b.approver = a.requester
        WHERE a.approver = person AND b.requester = person) AS mutual_partners
FROM members"""
