"""DuckDB CTEs that deduplicate the HR roster, shared by several audit areas."""

from tickmark.functions.sql import fold

ROSTER = f"""
employees AS (
    SELECT {fold("user_id")} AS employee, {fold("manager_id")} AS manager,
        {fold("login_name")} AS login, record_id, full_name, terminated_at
    FROM hr_roster WHERE employee <> ''
    QUALIFY row_number() OVER (PARTITION BY employee ORDER BY record_id DESC) = 1),
logins AS (
    SELECT login, employee, terminated_at FROM employees WHERE login <> ''
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY record_id DESC) = 1)"""
