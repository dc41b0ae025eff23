"""DuckDB reference queries for each monitor's expected output after all input is processed."""

from tickmark.functions.sql import fold, total, trim, whole_days_between
from tickmark.operators.access.sql import REVIEW_CTES
from tickmark.operators.changes.sql import CHANGE_FINDINGS_CTES
from tickmark.operators.intake.sql import VERDICT_CTES
from tickmark.operators.receivables.sql import (
    CHANGE_FEED_CTES,
    OVERDUE_BALANCE_SUM,
    POSITIVE_BALANCE_SUM,
    aged_open_items_sql,
    ledger_as_of_sql,
)
from tickmark.operators.risk.sql import SCORING
from tickmark.operators.sql import ROSTER

_SUCCESSFUL_SIGN_INS = "(SELECT DISTINCT * FROM login_events WHERE outcome = 'success')"

STREAM_EXPORT_INTAKE = f"""
WITH {VERDICT_CTES}
SELECT dataset, file_name, count(*) AS deliveries,
    count(*) FILTER (verdict <> 'accepted') AS refused,
    last(verdict ORDER BY received_at, file_id) AS last_verdict,
    last(file_id ORDER BY received_at, file_id) FILTER (verdict = 'accepted') AS current_file_id,
    last(record_count ORDER BY received_at, file_id) FILTER (verdict = 'accepted') AS record_count
FROM verdicts GROUP BY 1, 2"""

STREAM_CHANGE_EXCEPTIONS = f"""
WITH {CHANGE_FINDINGS_CTES} SELECT row_id, change_id, finding_type, severity FROM change_findings"""

STREAM_ACCESS_SUMMARY = f"""
WITH {REVIEW_CTES}
SELECT system, finding_type, severity, count(*) AS findings FROM access_findings GROUP BY ALL"""

STREAM_RISK_HEAT_MAP = f"""
WITH {SCORING},
latest AS (
    SELECT * FROM risks WHERE {trim("risk_id")} <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {trim("risk_id")}))
SELECT grid_likelihood AS likelihood, grid_impact AS impact, count(row_id) AS risks,
    count(*) FILTER (residual_rating IN ('High', 'Critical')) AS high_or_critical,
    coalesce(sum(residual_score::DECIMAL(9,1)), 0)::DECIMAL(20,1) AS residual_total
FROM cells LEFT JOIN latest USING (grid_likelihood, grid_impact)
GROUP BY grid_likelihood, grid_impact"""

STREAM_AR_CUSTOMER_EXPOSURE = f"""
WITH {CHANGE_FEED_CTES}
SELECT customer, count(*) AS invoice_count, {total("balance")} AS total_balance,
    {POSITIVE_BALANCE_SUM} AS positive_balance, {OVERDUE_BALANCE_SUM} AS overdue_balance
FROM {aged_open_items_sql(ledger_as_of_sql("infinity"), "2026-09-30")} GROUP BY customer"""

STREAM_ACCOUNT_DORMANCY = f"""
SELECT *, greatest({whole_days_between("last_login")}, 0) AS days_since_login,
    days_since_login > 90 AS is_dormant
FROM (
    SELECT {fold("user_id")} AS user_id, {fold("system")} AS system, count(*) AS sign_ins,
        max(event_time) AS last_login
    FROM {_SUCCESSFUL_SIGN_INS} GROUP BY 1, 2)
WHERE user_id <> '' AND system <> ''"""

STREAM_TERMINATED_LOGINS = f"""
WITH {ROSTER}
SELECT event_id, user_id, system, event_time, terminated_at,
    (epoch_us(event_time) - epoch_us(terminated_at)) // 3600000000 AS hours_after,
    event_time > terminated_at + INTERVAL 24 HOURS AS past_deadline
FROM {_SUCCESSFUL_SIGN_INS} JOIN employees ON employee = {fold("user_id")}
WHERE event_time > terminated_at"""

STREAM_DAILY_MFA_GAPS = f"""
SELECT event_time::DATE AS event_date, {fold("system")} AS system, count(*) AS sign_ins,
    count(*) FILTER (NOT mfa_used) AS without_mfa, count(*) - count(mfa_used) AS mfa_unknown,
    without_mfa / sign_ins AS gap_rate
FROM {_SUCCESSFUL_SIGN_INS} GROUP BY 1, 2"""
