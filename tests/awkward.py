"""Synthetic edge-case data, far dirtier than real data, with corrupted values and files.

Values are drawn from small pools to force key collisions. Each table is skewed, with one hot key
covering a third of its rows.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import AS_OF_MIDNIGHT, days_ago, write_parquet_file
from tickmark.sources.layouts import LAYOUTS
from tickmark.sources.tables import TABLES

_WHITESPACE_CHARS = [
    " ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
_DIRTY_VALUES = [None, None, "", " ", "N/A", "NULL", 'say "hi", \\ then\nleave', "é😀"]
_DAY_OFFSETS = [-20, -1, 0, 1, 2, 29, 30, 31, 60, 61, 89, 90, 91, 92, 120, 121, 400]
_EDGE_CASE_DATES = [
    "2026-02-30",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "2026",
    "2026-3",
    "13/1/2026",
    "3/1/26",
    "1/1/68",
    "1/1/69",
    "2026-03-08 02:30",
    "2026-03-01 24:00",
    "2026-03-01 9:00",
    "2026-03-01T09:00:00Z",
    "3/31/2026 00:00:01",
    "2026-3-1T10:15",
]
_AMOUNTS = [
    "100",
    "100",
    "100.00",
    "$1,250.50",
    "75.125",
    "(90)",
    "-$5",
    "0",
    "1e3",
    ".5",
    "7.",
]
_EDGE_CASE_AMOUNTS = [
    "(-5)",
    "abc",
    "Infinity",
    "1_000",
    "0.00005",
    "0.00004",
    "1e17",
    "$ 12",
    "+3",
]
_SCORES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "2.5",
    "4.5",
    "1.1",
    "3e0",
    "0",
    "6",
    "NaN",
    "3,5",
    "2d",
]
_STATUSES = ["Open"] * 5 + [
    "Pending",
    "Paid",
    "Settled",
    "Void",
    "Written Off",
    "Disputed",
]
_ROLE_COLUMNS = ("role_a", "role_b")


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def dirty(self, choices: list[str]) -> str | None:
        value = self.random.choice(choices)
        draw = self.random.random()
        if draw < 0.08:
            return self.random.choice(_DIRTY_VALUES)
        if draw < 0.14:
            return (
                self.random.choice(_WHITESPACE_CHARS)
                + value
                + self.random.choice(_WHITESPACE_CHARS)
            )
        return value.upper() if draw < 0.2 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        suffix = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)
        )
        return self.dirty([f"{prefix}{suffix}"])

    def day(self) -> str | None:
        if self.random.random() < 0.25:
            return self.dirty(_EDGE_CASE_DATES)
        return self.dirty([days_ago(days) for days in _DAY_OFFSETS])

    def moment(self, hour_offsets: list[float]) -> datetime:
        return AS_OF_MIDNIGHT + timedelta(hours=self.random.choice(hour_offsets))

    def access(self) -> dict:
        return {
            "user_id": self.key("e", 70),
            "name": self.dirty(["Ana", "Bo, Jr."]),
            "email": self.dirty([f"box{self.random.randrange(900)}@corp.example"]),
            "department": self.dirty(
                ["IT", "Security", "Contractor", "Billing", "Billing"]
            ),
            "role": self.dirty(
                ["Clerk", "Process Owner", "DBA", *(f"r{n}" for n in range(9))]
            ),
            "system": self.dirty(["ERP", "ERP", "Payroll", "Wiki", "Desk", "Vault"]),
            "access_level": self.dirty(
                ["Read", "Read/Write", "Write", "Admin", "Non-admin"]
            ),
            "last_login": self.day(),
            "status": self.dirty(["Active", "Active", "Active", "Terminated"]),
            "mfa_enabled": self.dirty(["Yes", "Yes", "No", "false", "0", "n"]),
        }

    def change(self) -> dict:
        shared_date = self.day() if self.random.random() < 0.2 else None
        return {
            "change_id": self.key(
                self.random.choice(["CR-", "CR-", "CR-00", "CR-99999"]), 150
            ),
            "description": self.dirty(["Tune the queue", "Hotfix for D:\\drop\\"]),
            "category": self.dirty(["Planned", "Urgent"]),
            "requested_by": self.dirty([f"login{n}" for n in range(90)]),
            "approved_by": self.random.choice(
                [self.key("login", 90)] * 9 + ["change.board"]
            ),
            "implemented_by": self.key("login", 70),
            "request_date": shared_date or self.day(),
            "approval_date": shared_date or self.day(),
            "implementation_date": shared_date or self.day(),
            "status": self.dirty(["Completed", "Completed", "Open"]),
            "is_emergency": self.dirty(["No"] * 30 + ["Yes", "true", "y"]),
            "tested": self.dirty(["Yes", "Yes", "No", "0", "n"]),
            "system": self.dirty(["ERP", "Wiki", "Gateway"]),
        }

    def risk(self) -> dict:
        return {
            "risk_id": self.key("k", 90),
            "risk_description": self.dirty(["Backups may fail", "Shared logins"]),
            "category": self.dirty(["Identity", "Resilience"]),
            "likelihood": self.dirty(_SCORES),
            "impact": self.dirty(_SCORES[1:8]),
            "control_description": self.dirty(["Monthly restore"]),
            "control_effectiveness": self.dirty(
                ["none", "low", "medium", "high", "full", "some"]
            ),
            "owner": self.key("login", 70),
            "mitigation_due_date": self.day(),
            "status": self.dirty(["Open", "Open", "In Progress", "Closed", "Resolved"]),
        }

    def receivables(self) -> dict:
        return {
            "customer": self.key(
                self.random.choice(["Alder ", "Alder ", "Ålder 😀"]), 25
            ),
            "invoice_number": self.random.choice(
                [self.key("AR-", 200)] * 30 + ["Unknown Invoice"]
            ),
            "invoice_date": self.day(),
            "due_date": self.day(),
            "balance": self.dirty(_AMOUNTS * 3 + _EDGE_CASE_AMOUNTS),
            "status": self.dirty(_STATUSES),
        }

    def update(self) -> dict:
        changed_at = self.moment(
            [-5, 23, 24, 767.99, 768, 1000, 1000, 2231, 2232, 3000]
        )
        cdc_fields = {
            "changed_at": changed_at,
            "is_deleted": self.random.random() < 0.15,
        }
        return cdc_fields | self.receivables()

    def receipt(self) -> dict:
        invoice = self.receivables()
        return {
            "banked_at": self.moment([23.99, 24, 500, 500, 2231.99, 2232]),
            "payer": invoice["customer"],
            "invoice_number": self.random.choice(
                [self.key("AR-", 90), self.key("??", 5), None]
            ),
            "amount": invoice["balance"],
        }

    def employee(self) -> dict:
        return {
            "user_id": self.key("e", 60) or "",
            "login_name": self.dirty([f"login{n}" for n in range(60)]),
            "department": self.dirty(["IT", "Billing"]),
            "manager_id": self.dirty([f"e{n}" for n in range(64)]),
            "terminated_at": self.random.choice(
                [None, self.moment([-900, -25, -24, -1, 0, 5])]
            ),
        }

    def sign_in(self) -> dict:
        return {
            "user_id": self.key("e", 70),
            "system": self.dirty(["ERP", "Wiki"]),
            "event_time": self.moment(
                [-2200, -2184, -2160, -899, -876, -875.999, -24, -1, 0, 30]
            ),
            "outcome": self.random.choice(
                ["success", "failure"] * 8 + ["locked", "SUCCESS"]
            ),
            "mfa_used": self.random.choice([True, False, None]),
        }

    def local_sign_in(self) -> dict:
        return {
            name: value for name, value in self.sign_in().items() if name != "mfa_used"
        }

    def lockout_policy(self) -> dict:
        return {
            "system": self.dirty(["ERP", "Wiki", "Desk"]),
            "effective_from": self.moment([-2184, -900, -876, -24, 500]),
            "max_failures": self.random.choice([None, 0, 1, 2, 5]),
        }

    def shipment(self) -> dict:
        shipped_at = self.random.choice(
            [self.moment([-50, 23.99]), self.moment([24, 900]), None]
        )
        return {"invoice_number": self.key("AR-", 200), "shipped_at": shipped_at}

    def role_link(self) -> dict:
        roles = [f"r{n}" for n in range(40)]
        included_role = self.dirty([*roles, "Root", "Sysadmin", "DBA"])
        return {
            "role_name": self.dirty([*roles, "DBA"]) or "",
            "included_role": included_role,
        }

    def delivery(self) -> dict:
        layout = self.random.choice(LAYOUTS)
        rand = self.random.random
        columns = [name for name in layout.columns if rand() > 0.02]
        columns += self.random.sample(columns, self.random.randrange(3))
        self.random.shuffle(columns)
        header = [
            (
                self.dirty(list(layout.accepted_headers[name]))
                if layout.accepted_headers
                else name
            )
            for name in columns
        ]
        buffer = io.StringIO()
        line_end = self.random.choice(["\n", "\r\n"])
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        buffer.write(self.random.choice(["", "", "\N{BYTE ORDER MARK}", line_end]))
        writer.writerow(header)
        for _ in range(self.random.randrange(6)):
            cells = [getattr(self, layout.dataset)()[name] for name in columns]
            writer.writerow(
                self.random.choice([cells] * 25 + [cells[:2], [], [""], [*cells, ""]])
            )
        content = buffer.getvalue()
        corrupt = [
            None,
            "",
            line_end,
            content + '"cut off',
            content + 'a"b',
            content + '"a"b',
        ]
        return {
            "file_name": f"unit{self.random.randrange(10)}.csv",
            "dataset": layout.dataset if rand() > 0.04 else "Access",
            "received_at": self.moment([1, 2, 3]),
            "csv_text": self.random.choice(
                [content, content.removesuffix(line_end)] * 15 + corrupt
            ),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all edge-case tables to `data_dir` as Parquet and return its path."""
    gen = _RowGenerator(seed)
    table_specs = {
        "access_records": (gen.access, 400),
        "access_records_prior": (gen.access, 300),
        "change_log": (gen.change, 300),
        "risk_register": (gen.risk, 300),
        "receivables": (gen.receivables, 600),
        "receivable_updates": (gen.update, 300),
        "export_files": (gen.delivery, 150),
        "hr_roster": (gen.employee, 250),
        "login_events": (gen.sign_in, 800),
        "role_links": (gen.role_link, 75),
        "sod_rules": (
            lambda: {col: f"R{gen.random.randrange(14)}" for col in _ROLE_COLUMNS},
            8,
        ),
        "cash_receipts": (gen.receipt, 500),
        "local_login_events": (gen.local_sign_in, 800),
        "lockout_policies": (gen.lockout_policy, 24),
        "shipments": (gen.shipment, 500),
    }
    for table, (make_row, row_count) in table_specs.items():
        id_column = next(iter(TABLES[table]))
        rows = [{id_column: i * 997 - 5_000} | make_row() for i in range(row_count)]
        if table in (
            "receivable_updates",
            "login_events",
            "local_login_events",
            "cash_receipts",
        ):
            rows += gen.random.choices(rows, k=40) + [rows[0]] * 100
        gen.random.shuffle(rows)
        for part in range(3):
            write_parquet_file(
                data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
    return str(data_dir)
