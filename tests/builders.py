"""Builders for small test tables. All people, companies and records are fictional.

Each row specifies only its overrides; the other columns default to values that pass every control.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickmark.sources.tables import TABLES, table_schema

AS_OF = date(2026, 6, 30)
AS_OF_MIDNIGHT = datetime(2026, 6, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def days_ago(days: int) -> str:
    """Return the ISO date `days` days before the as-of date."""
    return str(AS_OF - timedelta(days=days))


def _default_row(table: str, row_num: int) -> dict:
    entitlement = {
        "row_id": row_num,
        "user_id": f"u{row_num}",
        "name": f"Person {row_num}",
        "email": f"u{row_num}@corp.example",
        "department": "Billing",
        "role": "Clerk",
        "system": "Wiki",
        "access_level": "Read",
        "last_login": days_ago(1),
        "status": "Active",
        "mfa_enabled": "Yes",
    }
    invoice = {
        "customer": "Alder",
        "invoice_number": f"AR-{row_num}",
        "invoice_date": days_ago(40),
        "due_date": days_ago(10),
        "balance": "100",
        "status": "Open",
    }
    login_event = {
        "event_id": row_num,
        "user_id": "u1",
        "system": "Wiki",
        "event_time": datetime(2026, 6, 1, 9),
        "outcome": "success",
    }
    return {
        "access_records": entitlement,
        "access_records_prior": entitlement,
        "change_log": {
            "row_id": row_num,
            "change_id": f"CR-{row_num:04d}",
            "description": "Tune the queue",
            "category": "Planned",
            "requested_by": "ana",
            "approved_by": "bo",
            "implemented_by": "cy",
            "request_date": "2026-03-01",
            "approval_date": "2026-03-02",
            "implementation_date": "2026-03-03",
            "status": "Completed",
            "is_emergency": "No",
            "tested": "Yes",
            "system": "Wiki",
        },
        "risk_register": {
            "row_id": row_num,
            "risk_id": f"K{row_num:03d}",
            "risk_description": "Backups may fail",
            "category": "Resilience",
            "likelihood": "2",
            "impact": "3",
            "control_description": "Monthly restore",
            "control_effectiveness": "medium",
            "owner": "ana",
            "mitigation_due_date": days_ago(-30),
            "status": "Open",
        },
        "receivables": {"row_id": row_num, **invoice},
        "receivable_updates": {
            "update_id": row_num,
            "changed_at": datetime(2026, 7, 1) + timedelta(hours=row_num),
            "received_at": datetime(2026, 10, 1),
            "is_deleted": False,
            **invoice,
        },
        "cash_receipts": {
            "receipt_id": row_num,
            "banked_at": datetime(2026, 8, 1) + timedelta(hours=row_num),
            "payer": "Alder",
            "invoice_number": f"AR-{row_num}",
            "amount": "100",
        },
        "export_files": {
            "file_id": row_num,
            "file_name": f"unit{row_num}.csv",
            "dataset": "receivables",
            "received_at": AS_OF_MIDNIGHT + timedelta(hours=row_num),
        },
        "hr_roster": {
            "record_id": row_num,
            "user_id": f"u{row_num}",
            "login_name": f"login{row_num}",
            "full_name": f"Person {row_num}",
            "department": "Billing",
            "hired_at": datetime(2020, 1, 1),
        },
        "login_events": {
            **login_event,
            "received_at": AS_OF_MIDNIGHT,
            "mfa_used": True,
        },
        "local_login_events": login_event,
        "lockout_policies": {"policy_id": row_num, "system": "Wiki"},
        "shipments": {"shipment_id": row_num, "invoice_number": f"AR-{row_num}"},
        "role_links": {},
        "sod_rules": {"rule_id": row_num, "severity": "High"},
    }[table]


def build_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with defaults and numbering rows from 1."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    full_rows = [
        _default_row(table, row_num) | dict(row) for row_num, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= TABLES[table].keys() for row in full_rows)
    return pa.Table.from_pylist(full_rows, schema)


def build_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a test table as a DataFrame."""
    return spark.createDataFrame(build_arrow_table(table, rows), table_schema(table))


def write_parquet_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write a test table to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for table in TABLES:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def column(result: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect the values of one column, sorted by `order_by`."""
    return [
        row[name] for row in sorted(result.collect(), key=lambda row: row[order_by])
    ]


def tuples(result: DataFrame, *names: str) -> set[tuple]:
    """Collect the given columns (all by default) as a set of tuples, asserting no duplicates."""
    rows = [tuple(row) for row in result.select(*names or "*").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)
