"""DuckDB SQL equivalents of the risk queries, named to match. Free-text output is omitted."""

from tickmark.functions.sql import (
    AS_OF,
    fold,
    divide_half_even,
    number,
    severity_counts,
    format_date,
    time,
    trim,
    whole_days_between,
)
from tickmark.operators.sql import ROSTER

_LIKELIHOOD_LABELS_SQL = "['Rare', 'Unlikely', 'Possible', 'Likely', 'Almost Certain']"
_IMPACT_LABELS_SQL = "['Negligible', 'Minor', 'Moderate', 'Major', 'Critical']"


def _rating_sql(score: str) -> str:
    return f"""CASE WHEN {score} BETWEEN 1 AND 4 THEN 'Low'
        WHEN {score} BETWEEN 5 AND 9 THEN 'Medium' WHEN {score} BETWEEN 10 AND 19 THEN 'High'
        WHEN {score} BETWEEN 20 AND 25 THEN 'Critical' ELSE 'Unknown' END"""


def _scaled_integer_sql(score: str) -> str:
    """Return SQL that converts a score with one integer digit to an integer scaled by 10^16."""
    return f"try_cast(rpad(replace({score}::VARCHAR, '.', ''), 17, '0') AS HUGEINT)"


SCORING = f"""
valid_risks AS (
    SELECT * FROM (
        SELECT * REPLACE ({number("likelihood")} AS likelihood, {number("impact")} AS impact)
        FROM risk_register)
    WHERE likelihood BETWEEN 1 AND 5 AND impact BETWEEN 1 AND 5),
scores AS (
    SELECT *, {fold("control_effectiveness")} AS effectiveness,
        {_scaled_integer_sql("likelihood")} * {_scaled_integer_sql("impact")} AS inherent_units,
        (inherent_units || 'e-32')::DOUBLE AS inherent_score,
        25 * coalesce(list_position(['low', 'medium', 'high', 'full'], effectiveness), 0)
            AS reduction_pct,
        reduction_pct / 100 AS control_factor,
        {divide_half_even("inherent_units * (100 - reduction_pct)", str(10**33))} / 10 AS residual_score,
        coalesce({whole_days_between(time("mitigation_due_date"))}, 0) AS days_overdue,
        {fold("status")} NOT IN ('closed', 'resolved') AS live
    FROM valid_risks),
risks AS (
    SELECT *, {_rating_sql("inherent_score")} AS inherent_rating,
        {_rating_sql("residual_score")} AS residual_rating, live AND days_overdue > 0 AS is_overdue,
        floor(likelihood)::INTEGER AS grid_likelihood, floor(impact)::INTEGER AS grid_impact,
        if(likelihood = grid_likelihood, {_LIKELIHOOD_LABELS_SQL}[grid_likelihood], NULL) AS likelihood_label,
        if(impact = grid_impact, {_IMPACT_LABELS_SQL}[grid_impact], NULL) AS impact_label,
        row_number() OVER (ORDER BY residual_score DESC, risk_id NULLS LAST, row_id) AS risk_rank
    FROM scores),
risk_breaches(row_id, finding_type, severity) AS (
    SELECT row_id, 'No Owner Assigned', 'High' FROM risks WHERE {fold("owner")} = ''
    UNION ALL SELECT row_id, 'No Controls in Place', 'High'
    FROM risks WHERE {fold("control_description")} = '' OR effectiveness IN ('', 'none')
    UNION ALL SELECT row_id, 'Overdue Mitigation',
        if(days_overdue > 90, 'Critical', if(days_overdue > 30, 'High', 'Medium'))
    FROM risks WHERE is_overdue
    UNION ALL SELECT row_id, 'High Residual Risk — Weak Controls', 'Critical'
    FROM risks WHERE residual_score >= 10 AND effectiveness IN ('none', 'low')
    UNION ALL SELECT row_id, 'Stale Open Risk — 90+ Days Overdue', 'Critical'
    FROM risks WHERE days_overdue > 90 AND {fold("status")} = 'open'),
risk_findings AS (SELECT * FROM risks JOIN risk_breaches USING (row_id)),
cells AS (
    SELECT (n // 5 + 1)::INTEGER AS grid_likelihood, (n % 5 + 1)::INTEGER AS grid_impact,
        grid_likelihood * grid_impact AS cell_score, {_rating_sql("cell_score")} AS cell_rating
    FROM range(25) AS numbers(n))"""


def _select_risks_sql(columns: str) -> str:
    return f"WITH {SCORING} SELECT row_id, {columns} FROM risks"


RISK_VALID_ROWS = f"WITH {SCORING} SELECT * FROM valid_risks"
RISK_INHERENT = _select_risks_sql(
    "risk_id, likelihood, impact, inherent_score, inherent_rating"
)
RISK_RESIDUAL = _select_risks_sql(
    "risk_id, control_factor, reduction_pct, residual_score, residual_rating"
)
RISK_LABELS = _select_risks_sql(
    "risk_id, likelihood, likelihood_label, impact, impact_label"
)
RISK_RANKED = _select_risks_sql("risk_id, residual_score, risk_rank")
RISK_MITIGATION_AGE = _select_risks_sql("risk_id, status, days_overdue, is_overdue")
RISK_SCORED_REGISTER = _select_risks_sql(f"""
    risk_rank, risk_id, risk_description, category, likelihood, likelihood_label, impact,
    impact_label, inherent_score, inherent_rating, control_description, control_effectiveness,
    control_factor, reduction_pct, residual_score, residual_rating, owner,
    {format_date("mitigation_due_date")} AS mitigation_due_date, status""")


def _select_exceptions_sql(finding_type_prefix: str) -> str:
    return f"""WITH {SCORING}
        SELECT row_id, risk_id, risk_description, category, residual_score, residual_rating,
            days_overdue, finding_type, severity
        FROM risk_findings WHERE finding_type LIKE '{finding_type_prefix}%'"""


RISK_EXCEPTIONS = _select_exceptions_sql("")
RISK_NO_OWNER = _select_exceptions_sql("No Owner")
RISK_NO_CONTROLS = _select_exceptions_sql("No Controls")
RISK_OVERDUE = _select_exceptions_sql("Overdue")
RISK_WEAK_CONTROLS = _select_exceptions_sql("High Residual")
RISK_STALE = _select_exceptions_sql("Stale")

RISK_HEAT_MAP = f"""
WITH {SCORING}
SELECT grid_likelihood AS likelihood, grid_impact AS impact,
    count(row_id) OVER (cell ORDER BY risk_rank) AS cell_position,
    cell_score AS inherent_score, cell_rating AS inherent_rating,
    count(row_id) OVER cell AS cell_risks, row_id, risk_id
FROM cells LEFT JOIN risks USING (grid_likelihood, grid_impact)
WINDOW cell AS (PARTITION BY grid_likelihood, grid_impact)"""

RISK_HEAT_CELLS = f"""
SELECT likelihood, impact, greatest(cell_position - 1, 0) // 1000 + 1 AS page, inherent_score,
    inherent_rating, cell_risks,
    coalesce(list(risk_id ORDER BY cell_position) FILTER (cell_position > 0), []) AS risk_ids
FROM ({RISK_HEAT_MAP}) GROUP BY ALL"""

RISK_HEAT_GRID = f"""
WITH {SCORING},
counted AS (
    SELECT grid_likelihood, list(risks ORDER BY grid_impact) AS counts,
        list(cell_rating ORDER BY grid_impact) AS ratings
    FROM (
        SELECT grid_likelihood, grid_impact, cell_rating, count(row_id) AS risks
        FROM cells LEFT JOIN risks USING (grid_likelihood, grid_impact) GROUP BY ALL)
    GROUP BY 1)
SELECT grid_likelihood AS likelihood, 6 - likelihood AS grid_row,
    likelihood || '-' || {_LIKELIHOOD_LABELS_SQL}[likelihood] AS likelihood_label,
    counts[1] AS impact_1, counts[2] AS impact_2, counts[3] AS impact_3, counts[4] AS impact_4,
    counts[5] AS impact_5, ratings
FROM counted"""


def _mean_in_tenths_sql(score: str) -> str:
    return divide_half_even(
        f"sum(round({score} * 1e10)::BIGINT)", "count(*) * 1000000000"
    )


RISK_SUMMARY = f"""
WITH {SCORING}
SELECT DATE '2026-06-30' AS report_date, count(*) AS total_risks,
    (SELECT count(*) FROM risk_register) - count(*) AS skipped_rows,
    count(*) FILTER (residual_rating = 'Critical') AS residual_critical,
    count(*) FILTER (residual_rating = 'High') AS residual_high,
    count(*) FILTER (residual_rating = 'Medium') AS residual_medium,
    count(*) FILTER (residual_rating = 'Low') AS residual_low,
    count(*) FILTER (residual_rating = 'Unknown') AS residual_unknown,
    count(*) FILTER (effectiveness IN ('', 'none')) AS no_controls,
    count(*) FILTER ({fold("owner")} = '') AS no_owner,
    count(*) FILTER (is_overdue) AS overdue_risks,
    (SELECT count(*) FROM risk_breaches WHERE finding_type LIKE '%Overdue%') AS overdue_findings,
    (SELECT count(*) FROM risk_breaches) AS exceptions,
    {_mean_in_tenths_sql("inherent_score")} / 10 AS avg_inherent,
    {_mean_in_tenths_sql("residual_score")} / 10 AS avg_residual,
    {divide_half_even("sum(reduction_pct)", "count(*)")}::INTEGER AS avg_reduction_pct
FROM risks"""

RISK_SEVERITY_COUNTS = f"""
SELECT 'risks' AS counted, residual_rating AS level, count(row_id) AS total
FROM unnest(['Critical', 'High', 'Medium', 'Low', 'Unknown']) AS levels(residual_rating)
    LEFT JOIN ({RISK_RESIDUAL}) USING (residual_rating)
GROUP BY residual_rating
UNION ALL SELECT 'exceptions', * FROM ({severity_counts(RISK_EXCEPTIONS)})"""

RISK_CATEGORY_PROFILE = f"""
WITH {SCORING}
SELECT {fold("category")} AS category, count(*) AS risks, avg(inherent_score) AS avg_inherent,
    avg(residual_score) AS avg_residual,
    sum(inherent_score * control_factor) / sum(inherent_score) AS reduction_share,
    count(*) FILTER (residual_rating IN ('High', 'Critical')) AS high_or_critical,
    list(risk_id ORDER BY risk_rank)[:3] AS top_risk_ids
FROM risks GROUP BY 1"""

RISK_OWNER_ESCALATION = f"""
WITH {SCORING}, {ROSTER}
SELECT {fold("owner")} AS owner,
    CASE WHEN {fold("owner")} = '' THEN 'unassigned' WHEN login IS NULL THEN 'not on roster'
        WHEN terminated_at <= {AS_OF} THEN 'terminated' ELSE 'employed' END AS owner_state,
    count(*) AS live_risks, sum(residual_score::DECIMAL(9,1))::DECIMAL(20,1) AS residual_total,
    count(*) FILTER (severity = 'Medium') AS overdue_medium,
    count(*) FILTER (severity = 'High') AS overdue_high,
    count(*) FILTER (severity = 'Critical') AS overdue_critical,
    max(days_overdue) FILTER (is_overdue) AS max_days_overdue
FROM risks r LEFT JOIN logins ON login = {fold("owner")}
    LEFT JOIN risk_breaches b ON b.row_id = r.row_id AND finding_type = 'Overdue Mitigation'
WHERE live GROUP BY 1, 2"""

RISK_RATING_MIGRATION = f"""
WITH {SCORING},
moves AS (
    SELECT lag(residual_rating) OVER history AS from_rating, residual_rating AS to_rating,
        residual_score - lag(residual_score) OVER history AS change
    FROM risks WHERE {trim("risk_id")} <> ''
    WINDOW history AS (PARTITION BY {trim("risk_id")} ORDER BY row_id))
SELECT from_rating, to_rating, count(*) AS reassessments,
    count(*) FILTER (change < 0) AS improved, count(*) FILTER (change > 0) AS worsened,
    count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS share
FROM moves WHERE from_rating IS NOT NULL GROUP BY 1, 2"""
