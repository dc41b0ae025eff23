"""DuckDB SQL equivalents of the report queries, excluding free-text columns."""

from tickmark.operators.access.sql import PROPOSED_REVIEW_CTES
from tickmark.operators.changes.sql import CHANGE_FINDINGS_CTES
from tickmark.operators.engagement.sql import register

AUDIT_FINAL_REPORT = f"""
WITH {register(PROPOSED_REVIEW_CTES)},
graded AS (
    SELECT *, list_position(['Critical', 'High', 'Medium'], severity) AS gravity,
        count(*) OVER (PARTITION BY finding_type) AS exceptions
    FROM register
    QUALIFY 1 = row_number() OVER (
        PARTITION BY finding_type ORDER BY gravity, row_id NULLS LAST, subject NULLS LAST))
SELECT printf('F-%03d', row_number() OVER (ORDER BY gravity, exceptions DESC, finding_type))
        AS finding_id,
    audit_area, finding_type, severity, exceptions,
    CASE WHEN finding_type LIKE 'Terminated%' THEN ['NIST AC-2', 'SOC 2 CC6.2', 'COBIT DSS05']
        WHEN finding_type LIKE 'MFA%Sensitive%'
        THEN ['NIST IA-2', 'NIST AC-6', 'SOC 2 CC6.1', 'SOC 2 CC6.6']
        WHEN audit_area = 'change' THEN ['NIST CM-3', 'SOC 2 CC7.1', 'COBIT BAI06']
        WHEN audit_area = 'risk' THEN ['NIST RA-5', 'NIST SI-2', 'COBIT APO12']
        ELSE [] END AS criteria,
    row_id AS example_row_id, subject AS example_subject
FROM graded"""


def _log_binomial_sql(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


# At these rates the required sample size is below 200 for any population. The 1e-12 tolerance
# covers floating-point error when the probability is exactly 5%.
CHANGE_ATTRIBUTE_TEST = f"""
WITH {CHANGE_FINDINGS_CTES},
population AS (
    SELECT count(*) FILTER (emergency) AS targeted, count(*) - targeted AS normal_changes,
        (normal_changes + 19) // 20 AS bad, normal_changes - bad AS good
    FROM tickets),
outcomes AS (
    SELECT *, unnest(range(n // 50 + 1)) AS found
    FROM (SELECT *, unnest(range(1, least(normal_changes, 200) + 1)) AS n FROM population)),
chances AS (
    SELECT n, sum(CASE WHEN found <= bad AND n - found <= good
        THEN exp({_log_binomial_sql("bad", "found")} + {_log_binomial_sql("good", "n - found")}
            - {_log_binomial_sql("normal_changes", "n")}) ELSE 0 END) AS chance
    FROM outcomes GROUP BY n),
picks AS (
    SELECT row_id FROM tickets WHERE NOT emergency
    QUALIFY row_number() OVER (ORDER BY sha256(concat_ws(':', '7', change_id)), row_id)
        <= (SELECT min(n) FROM chances WHERE chance <= 0.05 + 1e-12))
SELECT targeted, normal_changes, picked AS random_picks, picked // 50 AS allowed_deviations,
    targeted + picked AS sample_size, coalesce(ids, []) AS random_row_ids, deviations,
    if(picked = 0, 'Not tested', if(deviations <= picked // 50, 'Effective', 'Exception noted'))
        AS conclusion
FROM population POSITIONAL JOIN (
    SELECT count(*) AS picked, list(row_id ORDER BY row_id) AS ids,
        count(*) FILTER (row_id IN (SELECT row_id FROM change_findings)) AS deviations
    FROM picks)"""
