"""DuckDB SQL equivalents of the intake queries, each named after its query."""

from tickmark.functions.csv_text import NULL_MARKERS
from tickmark.functions.sql import amount, fold, ledger_date, number, time, trim
from tickmark.operators.receivables.sql import LEDGER_COLUMNS, clean_ledger_sql
from tickmark.sources.layouts import ACCESS, CHANGE, LEDGER, RISK

_LAYOUTS_BY_TABLE = {
    "access_records": ACCESS,
    "change_log": CHANGE,
    "risk_register": RISK,
    "receivables": LEDGER,
}

REQUIRE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        count({" || ".join(layout.required)}) AS complete_rows FROM {table}"""
    for table, layout in _LAYOUTS_BY_TABLE.items()
)


def _null_profile_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
    count(*) - count({column}) AS null_rows, count(*) FILTER ({trim(column)} = '') AS blank_rows
FROM {table}"""


INPUT_NULL_PROFILE = " UNION ALL ".join(
    [
        *(
            _null_profile_sql("access_records", name)
            for name in ("user_id", "name", "status", "system")
        ),
        *(
            _null_profile_sql("change_log", name)
            for name in (
                "change_id",
                "requested_by",
                "approved_by",
                "implemented_by",
                "status",
            )
        ),
    ]
)


def _date_profile_sql(table: str, column: str, parser=time) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    count(*) FILTER (text = '') AS missing_rows,
    count(*) FILTER (text <> '' AND day IS NULL) AS unparseable_rows,
    count(day) AS usable_rows, min(day) AS earliest, max(day) AS latest
FROM (SELECT {fold(column)} AS text, {parser(column)}::DATE AS day FROM {table})"""


INPUT_DATE_PROFILE = " UNION ALL ".join(
    [
        _date_profile_sql("access_records", "last_login"),
        _date_profile_sql("change_log", "request_date"),
        _date_profile_sql("change_log", "approval_date"),
        _date_profile_sql("change_log", "implementation_date"),
        _date_profile_sql("risk_register", "mitigation_due_date"),
        _date_profile_sql("receivables", "invoice_date", ledger_date),
        _date_profile_sql("receivables", "due_date", ledger_date),
    ]
)


def _domain_check_sql(
    table: str, column: str, parser, problem: str, predicate: str
) -> str:
    return f"""
SELECT '{column}' AS column_name, '{problem}' AS problem,
    count(*) FILTER ({parser(column)} {predicate}) AS failing_rows, count(*) AS total_rows
FROM {table}"""


_INVALID_EFFECTIVENESS_PREDICATE = "NOT IN ('none', 'low', 'medium', 'high', 'full')"
INPUT_DOMAIN_PROFILE = " UNION ALL ".join(
    [
        _domain_check_sql(
            "risk_register", "likelihood", number, "not a number", "IS NULL"
        ),
        _domain_check_sql(
            "risk_register", "likelihood", number, "out of range", "NOT BETWEEN 1 AND 5"
        ),
        _domain_check_sql("risk_register", "impact", number, "not a number", "IS NULL"),
        _domain_check_sql(
            "risk_register", "impact", number, "out of range", "NOT BETWEEN 1 AND 5"
        ),
        _domain_check_sql(
            "risk_register",
            "control_effectiveness",
            fold,
            "unlisted",
            _INVALID_EFFECTIVENESS_PREDICATE,
        ),
        _domain_check_sql("receivables", "balance", amount, "unusable", "IS NULL"),
        _domain_check_sql("receivables", "balance", amount, "zero", "= 0"),
    ]
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
_REQUIRED_COLUMNS_CASES = " ".join(
    f"WHEN '{layout.dataset}' THEN {list(layout.columns)}"
    for layout in (ACCESS, CHANGE, RISK)
)
_LEDGER_HEADERS = [list(aliases) for aliases in LEDGER.accepted_headers.values()]

VERDICT_CTES = rf"""
texts AS (SELECT *, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS text FROM export_files),
lines AS (
    SELECT *, list_filter(
        list_transform(
            regexp_extract_all(text, '(?:[^"\n]|"[^"]*")+\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM texts),
parsed AS (
    SELECT *, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS records
    FROM lines),
headers AS (
    SELECT *, records[1] AS header,
        list_reverse(list_transform(records[1], lambda name: {fold("name")})) AS backwards,
        CASE dataset {_REQUIRED_COLUMNS_CASES} WHEN 'receivables' THEN {list(LEDGER.columns)} END AS names
    FROM parsed),
located AS (
    SELECT *,
        if(dataset = 'receivables',
            list_transform({_LEDGER_HEADERS}, lambda accepted: len(header) + 1 - list_position(
                backwards, list_filter(accepted, lambda name: list_contains(backwards, name))[1])),
            list_transform(names, lambda name: list_position(header, name))) AS places,
        coalesce(names IS NOT NULL
            AND regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:(?:,|\r?\n){_CSV_FIELD_PATTERN})*')
            AND list_max(list_transform(records, lambda record: len(record))) = len(header),
            false) AS readable
    FROM headers),
checked AS (
    SELECT *, if(readable, len(records) - 1, NULL) AS record_count,
        if(readable,
            list_filter(names, lambda name, i: places[i] IS NULL AND name <> 'invoice_date'),
            NULL) AS missing_columns
    FROM located),
verdicts AS (
    SELECT *, CASE WHEN names IS NULL THEN 'unknown dataset' WHEN NOT readable THEN 'unreadable'
        WHEN len(missing_columns) > 0 THEN 'missing columns' ELSE 'accepted' END AS verdict
    FROM checked)"""

_LANDING_CTES = f"""{VERDICT_CTES},
current_files AS (
    SELECT * FROM verdicts WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY dataset, file_name ORDER BY received_at DESC, file_id DESC) = 1),
landed AS (
    SELECT dataset, file_id, record_number,
        list_transform(
            places, lambda place: if(record[place] IN {NULL_MARKERS}, NULL, record[place]))
            AS cells
    FROM (
        SELECT dataset, file_id, places, unnest(records[2:]) AS record,
            unnest(range(1, record_count + 1)) AS record_number
        FROM current_files))"""

EXPORT_FILE_VALIDATION = f"""
WITH {VERDICT_CTES}
SELECT file_id, file_name, dataset, verdict, missing_columns, record_count FROM verdicts"""

EXPORT_LANDING_LOAD = (
    f"WITH {_LANDING_CTES} SELECT * FROM landed WHERE dataset <> 'receivables'"
)

AR_EXPORT_INGEST = f"""
WITH {_LANDING_CTES},
named AS (
    SELECT file_id, record_number,
        {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(LEDGER.columns, 1))}
    FROM landed WHERE dataset = 'receivables')
SELECT file_id, record_number, {LEDGER_COLUMNS} FROM {clean_ledger_sql("named")}"""

_EXPORTED_RECORDS_SQL = " UNION ".join(
    f"""SELECT '{layout.dataset}' AS dataset, true AS is_held, to_json(list_transform(
        [{", ".join(layout.required)}], lambda cell: if(cell IN {NULL_MARKERS}, NULL, cell))) AS key
    FROM {table}""" for table, layout in _LAYOUTS_BY_TABLE.items()
)

EXPORT_EVIDENCE_RELIABILITY = f"""
WITH {_LANDING_CTES},
delivered AS (
    SELECT dataset, file_id, if(dataset = 'receivables', cells[:2] || cells[4:], cells) AS required,
        to_json(required) AS key
    FROM landed),
counted AS (
    SELECT file_id, count(*) AS n, count(is_held) AS held,
        count(*) FILTER (len([cell FOR cell IN required IF {fold("cell")} = '']) > 0) AS lacking
    FROM delivered LEFT JOIN ({_EXPORTED_RECORDS_SQL}) USING (dataset, key) GROUP BY file_id)
SELECT dataset, file_name, file_id, coalesce(n, 0) AS records, coalesce(held, 0) AS traced,
    coalesce(lacking, 0) AS incomplete,
    CASE WHEN traced = 0 THEN 'Insufficient' WHEN held = n AND lacking = 0 THEN 'Reliable'
        ELSE 'Partially Reliable' END AS rating
FROM (SELECT DISTINCT dataset, file_name FROM export_files)
    LEFT JOIN (SELECT dataset, file_name, file_id FROM current_files) USING (dataset, file_name)
    LEFT JOIN counted USING (file_id)"""
