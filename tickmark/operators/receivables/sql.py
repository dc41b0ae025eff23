"""DuckDB SQL for the receivables queries, each named after its query. Free-text columns are omitted."""

from tickmark.functions.sql import (
    amount,
    round_to_cents,
    fold,
    ledger_date,
    severity_counts,
    total,
    trim,
)

LEDGER_COLUMNS = "customer, invoice_number, invoice_date, due_date, balance, status"
OVERDUE_BALANCE_SUM = total("balance", "is_overdue AND balance > 0")
POSITIVE_BALANCE_SUM = total("balance", "balance > 0")

_OPEN_STATUS_PREDICATE = "IN ('', 'open', 'outstanding', 'unpaid', 'pending', 'active')"
_BUCKET_LABELS = {
    "current": "Current",
    "1_30": "1-30",
    "31_60": "31-60",
    "61_90": "61-90",
    "91_120": "91-120",
    "over_120": "120+",
    "unknown": "Unknown",
}
_BUCKET_SUMS = {
    f"bucket_{name}": total("balance", f"aging_bucket = '{bucket}'")
    for name, bucket in _BUCKET_LABELS.items()
}
_TYPED_DATES = ", ".join(
    f"{ledger_date(name)} AS {name}" for name in ("invoice_date", "due_date")
)
_TYPED_BALANCE = f"coalesce({amount('balance')}, 0) AS balance"


def clean_ledger_sql(table: str) -> str:
    """Build a subquery that cleans the six ledger columns and adds the `invoice_key` join key."""
    return f"""(SELECT * REPLACE (
            coalesce({trim("customer")}, 'Unknown Customer') AS customer,
            coalesce({trim("invoice_number")}, 'Unknown Invoice') AS invoice_number,
            {_TYPED_DATES}, {_TYPED_BALANCE}, {fold("status")} AS status),
        nullif({trim("invoice_number")}, '') AS invoice_key FROM {table})"""


def _aging_bucket_sql(days: str) -> str:
    return f"""CASE WHEN {days} > 120 THEN '120+' WHEN {days} > 90 THEN '91-120'
        WHEN {days} > 60 THEN '61-90' WHEN {days} > 30 THEN '31-60' WHEN {days} > 0 THEN '1-30'
        WHEN {days} <= 0 THEN 'Current' ELSE 'Unknown' END"""


def aged_open_items_sql(ledger: str, day: str) -> str:
    """Build a subquery that filters a cleaned ledger to open items and ages them as of `day`."""
    return f"""(SELECT *, DATE '{day}' - due_date AS days_past_due,
        {_aging_bucket_sql("days_past_due")} AS aging_bucket, coalesce(days_past_due > 0, false) AS is_overdue
        FROM {ledger} WHERE status {_OPEN_STATUS_PREDICATE} AND balance <> 0)"""


AGING_CTES = f"""
ledger AS {clean_ledger_sql("receivables")},
items AS {aged_open_items_sql("ledger", "2026-06-30")},
buckets AS (
    SELECT unnest({list(_BUCKET_LABELS.values())}) AS aging_bucket,
        unnest(range(1, 8))::INTEGER AS bucket_order),
customers AS (
    SELECT customer,
        row_number() OVER (ORDER BY {OVERDUE_BALANCE_SUM} DESC, sum(balance) DESC, customer) AS customer_rank,
        count(*) AS invoice_count, {total("balance")} AS total_balance,
        {OVERDUE_BALANCE_SUM} AS overdue_balance, max(days_past_due) AS max_days_past_due,
        {", ".join(f"{sum_expr} AS {name}" for name, sum_expr in _BUCKET_SUMS.items())}
    FROM items GROUP BY customer),
concentrated AS (
    SELECT customer, overdue_balance, positive_exposure,
        100 * overdue_balance::DOUBLE / positive_exposure::DOUBLE AS exposure_pct,
        max_days_past_due,
        if(100 * overdue_balance >= 35 * positive_exposure, 'Critical', 'High') AS severity
    FROM (SELECT *, (SELECT {POSITIVE_BALANCE_SUM} FROM items) AS positive_exposure FROM customers)
    WHERE positive_exposure > 0 AND 5 * overdue_balance >= positive_exposure),
item_breaches(row_id, finding_type, severity) AS (
    SELECT row_id, 'Missing Due Date', 'High' FROM items WHERE due_date IS NULL
    UNION ALL SELECT row_id, 'Credit Balance / Negative AR', 'Medium' FROM items WHERE balance < 0
    UNION ALL SELECT row_id, 'Severely Aged Receivable', 'Critical'
    FROM items WHERE balance > 0 AND aging_bucket = '120+'
    UNION ALL SELECT row_id, 'Significantly Overdue Receivable', 'High'
    FROM items WHERE balance > 0 AND aging_bucket = '91-120'),
ledger_findings AS (
    SELECT row_id, customer, invoice_number, balance::DECIMAL(30,4) AS balance, days_past_due,
        aging_bucket, finding_type, severity
    FROM items JOIN item_breaches USING (row_id)
    UNION ALL
    SELECT NULL, customer, '— (Customer Level)', {round_to_cents("overdue_balance")}::DECIMAL(30,4),
        max_days_past_due, 'Multiple', 'Concentration Risk — High Overdue Exposure', severity
    FROM concentrated)"""

AR_CLEAN_DATES = f"SELECT * REPLACE ({_TYPED_DATES}) FROM receivables"
AR_CLEAN_AMOUNTS = f"SELECT * REPLACE ({_TYPED_BALANCE}) FROM receivables"
AR_NORMALIZE = f"WITH {AGING_CTES} SELECT row_id, {LEDGER_COLUMNS} FROM ledger"
AR_OPEN_ITEMS = f"WITH {AGING_CTES} SELECT row_id, {LEDGER_COLUMNS} FROM items"
AR_INVOICE_AGING = f"WITH {AGING_CTES} SELECT * EXCLUDE (invoice_key) FROM items"
AR_LISTING = f"""
SELECT * EXCLUDE (is_overdue) REPLACE (
    coalesce(invoice_date::VARCHAR, '') AS invoice_date,
    coalesce(due_date::VARCHAR, '') AS due_date)
FROM ({AR_INVOICE_AGING})"""

AR_CUSTOMER_SUMMARY = f"WITH {AGING_CTES} SELECT * FROM customers"
AR_CUSTOMER_TOTALS = f"""
WITH {AGING_CTES}
SELECT customer, invoice_count, total_balance, overdue_balance, max_days_past_due FROM customers"""
AR_BUCKET_PIVOT = (
    f"WITH {AGING_CTES} SELECT customer, {', '.join(_BUCKET_SUMS)} FROM customers"
)
AR_TOP_CUSTOMERS = f"""
WITH {AGING_CTES}
SELECT customer, customer_rank, invoice_count, overdue_balance, total_balance,
    overdue_balance::DOUBLE / nullif(sum(overdue_balance) OVER (), 0)::DOUBLE AS overdue_share
FROM customers QUALIFY customer_rank <= 10"""
AR_CONCENTRATION = f"WITH {AGING_CTES} SELECT * FROM concentrated"


def _exceptions_sql(type_prefix: str) -> str:
    return f"WITH {AGING_CTES} SELECT * FROM ledger_findings WHERE finding_type LIKE '{type_prefix}%'"


AR_EXCEPTIONS = _exceptions_sql("")
AR_NO_DUE_DATE = _exceptions_sql("Missing")
AR_CREDIT_BALANCE = _exceptions_sql("Credit")
AR_SEVERELY_AGED = _exceptions_sql("Severely")
AR_SIGNIFICANTLY_OVERDUE = _exceptions_sql("Significantly")
AR_SEVERITY_COUNTS = severity_counts(AR_EXCEPTIONS)

AR_BUCKET_TOTALS = f"""
WITH {AGING_CTES}
SELECT aging_bucket, bucket_order, count(row_id) AS invoice_count,
    {total("balance")} AS net_balance, {POSITIVE_BALANCE_SUM} AS positive_balance
FROM buckets LEFT JOIN items USING (aging_bucket) GROUP BY 1, 2"""

AR_SUMMARY = f"""
WITH {AGING_CTES}
SELECT DATE '2026-06-30' AS as_of, count(*) AS open_invoices, count(DISTINCT customer) AS customers,
    {round_to_cents(total("balance"))} AS net_balance, {round_to_cents(POSITIVE_BALANCE_SUM)} AS positive_exposure,
    {round_to_cents(OVERDUE_BALANCE_SUM)} AS overdue_balance,
    {", ".join(f"{round_to_cents(sum_expr)} AS {name}" for name, sum_expr in _BUCKET_SUMS.items())},
    (SELECT count(*) FROM ledger_findings WHERE severity <> 'Medium') AS high_critical_findings,
    coalesce((SELECT customer FROM customers WHERE customer_rank = 1), '') AS top_customer
FROM items"""

AR_CREDIT_APPLICATION = f"""
WITH {AGING_CTES},
credits AS (
    SELECT customer, -sum(balance) AS credit FROM items
    WHERE balance < 0 AND customer NOT IN ('', 'Unknown Customer') GROUP BY 1),
debts AS (
    SELECT *, coalesce(credit, 0) + balance
        - sum(balance) OVER (PARTITION BY customer ORDER BY due_date NULLS LAST, row_id) AS unused
    FROM items LEFT JOIN credits USING (customer) WHERE balance > 0)
SELECT row_id, customer, invoice_number, aging_bucket, balance,
    least(balance, greatest(unused, 0))::DECIMAL(20,4) AS applied_credit,
    (balance - applied_credit)::DECIMAL(20,4) AS remaining_balance
FROM debts"""

AR_DUPLICATE_BILLING = f"""
WITH {AGING_CTES},
invoices AS (
    SELECT *,
        if(invoice_key IS NULL, row_id, min(row_id) OVER (PARTITION BY invoice_key)) AS first_row
    FROM ledger WHERE balance > 0)
SELECT row_id, 'Repeated number' AS issue, first_row AS matched_row_id, customer, invoice_number,
    balance
FROM invoices WHERE first_row < row_id
UNION ALL
SELECT row_id, 'Possible rebilling', lag(row_id) OVER alike, customer, invoice_number, balance
FROM invoices
WHERE first_row = row_id AND invoice_date IS NOT NULL
    AND row_id IN (SELECT row_id FROM receivables WHERE {trim("customer")} <> '')
WINDOW alike AS (PARTITION BY customer, balance ORDER BY invoice_date, row_id)
QUALIFY invoice_date - lag(invoice_date) OVER alike <= 14"""

AR_MONETARY_UNIT_SAMPLE = f"""
WITH {AGING_CTES},
debts AS (
    SELECT *, (sum(balance) OVER (ORDER BY row_id))::DECIMAL(30,4) AS cumulative_balance
    FROM items WHERE balance > 0),
points AS (
    SELECT (2 * k + 1)::SMALLINT * (SELECT {POSITIVE_BALANCE_SUM} FROM items) AS eighty_times
    FROM range(40) AS numbers(k))
SELECT row_id, row_number() OVER (ORDER BY row_id) AS sample_number, customer, invoice_number,
    balance, cumulative_balance, count(*) AS hits
FROM debts JOIN points
    ON eighty_times > 80 * (cumulative_balance - balance)
    AND eighty_times <= 80 * cumulative_balance
GROUP BY row_id, customer, invoice_number, balance, cumulative_balance"""

AR_CUSTOMER_NAME_MATCHES = f"""
WITH names AS (
    SELECT {fold("customer")} AS name, count(*) AS n FROM receivables WHERE name <> '' GROUP BY 1),
shortened AS (
    SELECT name, n, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM names)),
pairs(one, other) AS (
    SELECT (a.name, a.n), (b.name, b.n) FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.name < b.name
    UNION SELECT (a.name, a.n), (b.name, b.n) FROM shortened a JOIN names b ON b.name = a.rest)
SELECT least(one, other)[1] AS name_a, greatest(one, other)[1] AS name_b,
    least(one, other)[2] AS rows_a, greatest(one, other)[2] AS rows_b
FROM pairs"""

CHANGE_FEED_CTES = f"""{AGING_CTES},
updates AS (SELECT DISTINCT * FROM {clean_ledger_sql("receivable_updates")} WHERE invoice_key IS NOT NULL)"""


def _latest(day: str) -> str:
    return f"""(SELECT * FROM updates WHERE changed_at::DATE <= DATE '{day}' QUALIFY
        row_number() OVER (
            PARTITION BY invoice_key ORDER BY changed_at DESC, update_id DESC) = 1)"""


def ledger_as_of_sql(day: str) -> str:
    """Build a subquery that merges updates posted on or before `day` into the ledger."""
    return f"""(SELECT 'ledger' AS origin, row_id AS origin_id, {LEDGER_COLUMNS}
        FROM ledger ANTI JOIN {_latest(day)} USING (invoice_key)
        UNION ALL SELECT 'update', update_id, {LEDGER_COLUMNS} FROM {_latest(day)} WHERE NOT is_deleted)"""


AR_LEDGER_UPSERT = (
    f"WITH {CHANGE_FEED_CTES} SELECT * FROM {ledger_as_of_sql('infinity')}"
)

AR_INVOICE_HISTORY = f"""
WITH {CHANGE_FEED_CTES},
versions AS (
    SELECT *, false AS is_deleted FROM ledger WHERE invoice_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY invoice_key)
    UNION ALL BY NAME SELECT * FROM updates WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT invoice_key, update_id, changed_at, is_deleted FROM updates WHERE is_deleted)
SELECT invoice_key AS invoice_number, row_number() OVER history AS version_number, update_id,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, is_deleted, customer,
    due_date, balance, status
FROM versions
WINDOW history AS (PARTITION BY invoice_key ORDER BY changed_at NULLS FIRST, update_id)"""

AR_CUTOFF_CHECK = f"""
WITH {CHANGE_FEED_CTES},
first_postings AS (
    SELECT * FROM updates ANTI JOIN ledger USING (invoice_key)
    QUALIFY row_number() OVER (PARTITION BY invoice_key ORDER BY changed_at, update_id) = 1)
SELECT 'Booked early' AS issue, invoice_number, customer, invoice_date, balance, row_id,
    NULL AS update_id, NULL AS changed_at
FROM items WHERE invoice_date > DATE '2026-06-30'
UNION ALL
SELECT 'Booked late', invoice_number, customer, invoice_date, balance, NULL, update_id, changed_at
FROM {aged_open_items_sql("first_postings", "2026-06-30")}
WHERE invoice_date <= DATE '2026-06-30' AND changed_at >= DATE '2026-07-01' AND NOT is_deleted"""

AR_SHIPMENT_CUTOFF = f"""
WITH {CHANGE_FEED_CTES},
first_seen AS (
    SELECT * FROM (SELECT * FROM ledger UNION ALL BY NAME FROM updates WHERE NOT is_deleted)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY invoice_key ORDER BY row_id NULLS LAST, changed_at, update_id))
SELECT invoice_key AS invoice_number, customer, invoice_date, balance,
    min(shipped_at)::DATE AS first_shipped, max(shipped_at)::DATE AS last_shipped,
    CASE WHEN invoice_date > DATE '2026-06-30' THEN 'Dispatched but not billed'
        WHEN first_shipped > DATE '2026-06-30' THEN 'Billed before dispatch'
        ELSE 'Billed before full dispatch' END AS issue
FROM first_seen JOIN shipments s ON invoice_key = {trim("s.invoice_number")}
WHERE balance > 0 GROUP BY 1, 2, 3, 4
HAVING (invoice_date > DATE '2026-06-30') <> (last_shipped > DATE '2026-06-30')"""


def _aging_schedule_sql(day: str) -> str:
    return f"""
SELECT DATE '{day}' AS as_of, aging_bucket, count(origin) AS invoice_count,
    count(DISTINCT customer) AS customers, {total("balance")} AS net_balance
FROM buckets LEFT JOIN {aged_open_items_sql(ledger_as_of_sql(day), day)} USING (aging_bucket) GROUP BY aging_bucket"""


_MONTH_ENDS = ("2026-06-30", "2026-07-31", "2026-08-31", "2026-09-30")
AR_MONTH_END_AGING = f"WITH {CHANGE_FEED_CTES} {' UNION ALL '.join(map(_aging_schedule_sql, _MONTH_ENDS))}"

FOLLOW_UP_CTES = f"""{CHANGE_FEED_CTES},
later AS (
    SELECT i.row_id, u.is_deleted, u.due_date, u.balance, u.status
    FROM items i JOIN {_latest("2026-09-30")} u USING (invoice_key)
    UNION ALL SELECT row_id, false, due_date, balance, status
    FROM items ANTI JOIN {_latest("2026-09-30")} USING (invoice_key)),
followed AS (
    SELECT row_id, invoice_key, customer, aging_bucket AS from_bucket, i.balance,
        l.balance AS later_balance,
        CASE WHEN is_deleted THEN 'Other'
            WHEN l.status IN ('paid', 'closed', 'settled') THEN 'Paid'
            WHEN l.status IN ('written off', 'write off') THEN 'Written Off'
            WHEN l.status {_OPEN_STATUS_PREDICATE} AND l.balance > 0
            THEN {_aging_bucket_sql("DATE '2026-09-30' - l.due_date")} ELSE 'Other' END AS to_state,
        to_state NOT IN ('Paid', 'Written Off', 'Other') AS still_open
    FROM items i JOIN later l USING (row_id) WHERE i.balance > 0),
rates AS (
    SELECT from_bucket, to_state, count(*) AS invoice_count, {total("balance")} AS opening_balance,
        sum(balance)::DOUBLE / (sum(sum(balance)) OVER (PARTITION BY from_bucket))::DOUBLE
            AS roll_rate
    FROM followed GROUP BY 1, 2)"""

AR_ROLL_RATES = f"WITH {FOLLOW_UP_CTES} SELECT * FROM rates"

AR_SUBSEQUENT_SETTLEMENT = f"""
WITH {FOLLOW_UP_CTES}
SELECT customer, count(*) AS invoice_count, {total("balance")} AS opening_balance,
    {total("balance", "to_state = 'Paid'")} AS paid_balance,
    {total("balance", "to_state = 'Written Off'")} AS written_off_balance,
    {total("balance", "to_state = 'Other'")} AS other_balance,
    {total("balance - later_balance", "still_open")} AS reduced_balance,
    {total("later_balance", "still_open")} AS remaining_balance,
    (paid_balance + reduced_balance)::DOUBLE / opening_balance::DOUBLE AS collected_share
FROM followed GROUP BY customer"""

_RECEIPTS_CTE = f"""
receipts AS (
    SELECT DISTINCT receipt_id, {fold("payer")} AS payer, banked_at,
        coalesce({amount("amount")}, 0) AS amount,
        nullif({trim("invoice_number")}, '') AS invoice_key
    FROM cash_receipts)"""

AR_RECEIPT_VOUCHING = f"""
WITH {FOLLOW_UP_CTES}, {_RECEIPTS_CTE},
tested AS (
    SELECT *, (CASE WHEN to_state = 'Paid' THEN balance
        WHEN still_open THEN balance - later_balance ELSE 0 END)::DECIMAL(30,4) AS booked_cash
    FROM followed WHERE invoice_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY invoice_key))
SELECT t.invoice_key AS invoice_number, customer, balance AS opening_balance, to_state, booked_cash,
    count(receipt_id) AS receipts, {total("amount")} AS banked_cash,
    (booked_cash - banked_cash)::DECIMAL(30,4) AS difference,
    CASE WHEN difference > 0 THEN 'Not backed by cash' WHEN difference < 0 THEN 'Cash not posted'
        WHEN banked_cash = 0 THEN 'No movement' ELSE 'Vouched' END AS verdict
FROM tested t LEFT JOIN receipts r ON r.invoice_key = t.invoice_key
    AND banked_at >= DATE '2026-07-01' AND banked_at < DATE '2026-10-01'
GROUP BY 1, 2, 3, 4, 5"""

AR_UNAPPLIED_CASH_MATCHING = f"""
WITH {CHANGE_FEED_CTES}, {_RECEIPTS_CTE},
unapplied AS (
    SELECT *, row_number() OVER (PARTITION BY payer, amount ORDER BY banked_at, receipt_id) AS turn
    FROM receipts ANTI JOIN ledger USING (invoice_key) ANTI JOIN updates USING (invoice_key)
    WHERE amount > 0),
last_debts AS (
    SELECT row_id, invoice_key, i.due_date, i.balance AS amount, {fold("r.customer")} AS payer
    FROM items i JOIN receivables r USING (row_id) WHERE i.balance > 0 AND invoice_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY invoice_key)),
candidates AS (
    SELECT *,
        row_number() OVER (PARTITION BY payer, amount ORDER BY due_date NULLS LAST, row_id) AS turn
    FROM last_debts ANTI JOIN receipts USING (invoice_key) WHERE payer <> '')
SELECT receipt_id, payer, banked_at, amount, row_id AS matched_row_id,
    c.invoice_key AS matched_invoice
FROM unapplied LEFT JOIN candidates c USING (payer, amount, turn)"""
