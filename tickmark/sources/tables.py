"""Schemas and readers for an engagement's tables, stored as `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.sources.layouts import (
    ACCESS,
    CHANGE,
    LEDGER,
    RISK,
    ROW_ID,
    require_columns,
)
from tickmark.storage import escape_glob


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLES = {
    "access_records": {ROW_ID: "bigint", **_text(*ACCESS.columns)},
    "access_records_prior": {ROW_ID: "bigint", **_text(*ACCESS.columns)},
    "change_log": {ROW_ID: "bigint", **_text(*CHANGE.columns, "system")},
    "risk_register": {ROW_ID: "bigint", **_text(*RISK.columns)},
    "receivables": {ROW_ID: "bigint", **_text(*LEDGER.columns)},
    "receivable_updates": {
        "update_id": "bigint",
        "invoice_number": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_text("customer", "invoice_date", "due_date", "balance", "status"),
    },
    "cash_receipts": {
        "receipt_id": "bigint",
        "banked_at": "timestamp_ntz",
        **_text("payer", "invoice_number", "amount"),
    },
    "shipments": {
        "shipment_id": "bigint",
        "invoice_number": "string",
        "shipped_at": "timestamp_ntz",
    },
    "export_files": {
        "file_id": "bigint",
        **_text("file_name", "dataset"),
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "hr_roster": {
        "record_id": "bigint",
        **_text("user_id", "login_name", "full_name", "department", "manager_id"),
        "hired_at": "timestamp_ntz",
        "terminated_at": "timestamp_ntz",
    },
    "login_events": {
        "event_id": "bigint",
        **_text("user_id", "system"),
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "outcome": "string",
        "mfa_used": "boolean",
    },
    "local_login_events": {
        "event_id": "bigint",
        **_text("user_id", "system"),
        "event_time": "timestamp_ntz",
        "outcome": "string",
    },
    "lockout_policies": {
        "policy_id": "bigint",
        "system": "string",
        "effective_from": "timestamp_ntz",
        "max_failures": "bigint",
    },
    "role_links": _text("role_name", "included_role"),
    "sod_rules": {"rule_id": "bigint", **_text("role_a", "role_b", "severity")},
}

_OPTIONAL_COLUMNS = {"change_log": ("system",), "receivables": LEDGER.optional}


def table_schema(table_name: str) -> str:
    """Return a table's declared schema as DDL."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table_name].items()
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, raising MissingColumnsError if it lacks required columns.

    Reads with the stored schema because the declared one would fill a missing column with nulls,
    and a control would then fail, or pass, on every row.
    """
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    optional_columns = _OPTIONAL_COLUMNS.get(table_name, ())
    require_columns(
        df,
        [column for column in TABLES[table_name] if column not in optional_columns],
        table_name,
    )
    stored_types = dict(df.dtypes)
    casts = {}
    for column, data_type in TABLES[table_name].items():
        if column not in stored_types:
            casts[column] = F.lit(None).cast(data_type)
        elif data_type not in ("string", stored_types[column]):
            casts[column] = F.col(column).cast(data_type)
    return df.withColumns(casts) if casts else df


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a stream, from either a single file or a folder that receives new files."""
    # The file source accepts a single file only through a glob, hence the braces.
    return (
        spark.readStream.schema(table_schema(table_name))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{escape_glob(str(data_dir))}/{{{table_name}.parquet}}")
    )
