"""Test each streaming monitor on two batches, with a restart between, against hand-computed results.

The second batch contains late, duplicate or superseding records. All data is synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from typing import NamedTuple

import pytest

from tests.builders import AS_OF_MIDNIGHT, tuples, write_parquet_file
from tickmark.catalog import QUERIES

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


class StreamCase(NamedTuple):
    table: str
    first: list[dict]
    second: list[dict]
    expected: set[tuple]
    standing_tables: dict[str, list[dict]] = {}


def sign_in(event_id: int, offset: timedelta, **overrides) -> dict:
    return {"event_id": event_id, "event_time": AS_OF_MIDNIGHT + offset, **overrides}


def dormancy_threshold_case() -> StreamCase:
    boundary_login = sign_in(1, SECOND - 91 * DAY, user_id=" U1", system="WIKI")
    first_batch = [
        boundary_login,
        sign_in(2, -91 * DAY, user_id="u2"),
        sign_in(3, DAY, user_id="u3"),
        sign_in(4, -DAY, user_id="u2", outcome="Success"),
        sign_in(5, -DAY, user_id=" "),
    ]
    expected = {
        ("u1", "wiki", 2, AS_OF_MIDNIGHT + SECOND - 91 * DAY, 90, False),
        ("u2", "wiki", 1, AS_OF_MIDNIGHT - 91 * DAY, 91, True),
        ("u3", "wiki", 1, AS_OF_MIDNIGHT + DAY, 0, False),
    }
    return StreamCase(
        "login_events", first_batch, [boundary_login, sign_in(6, -200 * DAY)], expected
    )


def late_login_case() -> StreamCase:
    no_mfa_login = sign_in(1, -SECOND, mfa_used=False)
    first_batch = [
        no_mfa_login,
        sign_in(2, 0 * DAY, system=None, mfa_used=None),
        sign_in(3, -SECOND, mfa_used=False, outcome="failure"),
    ]
    expected = {
        (date(2026, 6, 29), "wiki", 2, 1, 0, 0.5),
        (date(2026, 6, 30), "", 1, 0, 1, 0.0),
    }
    return StreamCase(
        "login_events",
        first_batch,
        [no_mfa_login, sign_in(4, -DAY, system=" wiki ")],
        expected,
    )


def termination_grace_and_rehire_case() -> StreamCase:
    roster = [
        {"terminated_at": AS_OF_MIDNIGHT},
        {"terminated_at": AS_OF_MIDNIGHT},
        {"user_id": "U2"},
    ]
    grace_login = sign_in(2, SECOND, user_id=" U1")
    first_batch = [
        sign_in(1, 0 * DAY),
        grace_login,
        sign_in(3, DAY + SECOND),
        sign_in(4, 2 * DAY, user_id="u2"),
        sign_in(5, 2 * DAY, outcome="failure"),
    ]
    expected = {
        (2, " U1", "Wiki", AS_OF_MIDNIGHT + SECOND, AS_OF_MIDNIGHT, 0, False),
        (3, "u1", "Wiki", AS_OF_MIDNIGHT + DAY + SECOND, AS_OF_MIDNIGHT, 24, True),
        (6, "u1", "Wiki", AS_OF_MIDNIGHT + DAY, AS_OF_MIDNIGHT, 24, False),
    }
    return StreamCase(
        "login_events",
        first_batch,
        [grace_login, sign_in(6, DAY)],
        expected,
        {"hr_roster": roster},
    )


def risk_reassessment_case() -> StreamCase:
    uncontrolled_risk = {
        "likelihood": "4.9",
        "impact": "5",
        "control_effectiveness": "none",
    }
    first_batch = [
        {"row_id": 5, "risk_id": "K"},
        {"row_id": 6, "risk_id": "k", **uncontrolled_risk},
        {"row_id": 7, "risk_id": " "},
    ]
    second_batch = [
        {"row_id": 1, "risk_id": "k"},
        {"row_id": 8, "risk_id": " K", "likelihood": "5", "impact": "4"},
        {"row_id": 9, "risk_id": "K", "likelihood": "often"},
    ]
    populated = {(4, 5): (1, 1, 24.5), (5, 4): (1, 1, 10)}
    expected = {
        cell + populated.get(cell, (0, 0, 0)) for cell in product(range(1, 6), repeat=2)
    }
    return StreamCase("risk_register", first_batch, second_batch, expected)


def duplicate_ticket_case() -> StreamCase:
    unapproved = {"change_id": "CR-7", "approved_by": ""}
    missing_id = {
        "row_id": 4,
        "change_id": None,
        "tested": "No",
        "implemented_by": "ana",
    }
    expected = {
        (1, "CR-7", "Missing Approval", "Critical"),
        (3, "CR-7", "Missing Approval", "Critical"),
        (4, None, "Change Not Tested", "High"),
        (4, None, "SOD Violation — Requester = Implementer", "High"),
    }
    return StreamCase(
        "change_log",
        [unapproved, {}],
        [{"row_id": 3, **unapproved}, missing_id],
        expected,
    )


def duplicate_account_case() -> StreamCase:
    first_batch = [
        {"user_id": "u1"},
        {"user_id": "u2", "system": None, "status": "Terminated"},
    ]
    second_batch = [
        {"row_id": 3, "user_id": "u1"},
        {"row_id": 4, "user_id": "u1", "mfa_enabled": "No"},
        {"row_id": 5, "user_id": "u2", "system": None},
    ]
    expected = {
        ("Wiki", "Duplicate Access — Same User, Same System", "High", 1),
        ("Wiki", "MFA Not Enabled", "Medium", 1),
        (None, "Duplicate Access — Same User, Same System", "High", 1),
        (None, "Terminated User — Active Access", "Critical", 1),
    }
    return StreamCase("access_records", first_batch, second_batch, expected)


def invoice_upsert_and_delete_case() -> StreamCase:
    def make_update(day: int, invoice_number: str | None, **overrides) -> dict:
        metadata = {"update_id": day, "changed_at": AS_OF_MIDNIGHT + day * DAY}
        return {**metadata, "invoice_number": invoice_number, **overrides}

    ledger = [{}, {"customer": "Birch"}, {"balance": "-30"}, {"customer": "Cedar"}]
    customer_change = make_update(2, "AR-1", customer="Dogwood", balance="60")
    first_batch = [
        customer_change,
        make_update(3, "AR-2", customer="Birch", status="Paid"),
    ]
    second_batch = [
        make_update(1, "AR-1", balance="80"),
        customer_change,
        make_update(4, "AR-4", is_deleted=True),
        make_update(5, "AR-9", balance="50", due_date="2026-09-30"),
        make_update(6, None),
    ]
    expected = {("Alder", 2, 20, 50, 0), ("Dogwood", 1, 60, 60, 60)}
    return StreamCase(
        "receivable_updates",
        first_batch,
        second_batch,
        expected,
        {"receivables": ledger},
    )


def stale_or_rejected_export_case() -> StreamCase:
    def make_file(day: int, name: str, text: str) -> dict:
        metadata = {"file_id": day, "received_at": AS_OF_MIDNIGHT + day * DAY}
        return {**metadata, "file_name": name, "csv_text": text}

    header = "customer,invoice_number,due_date,balance,status\n"
    line = "Alder,AR-1,1/2/26,5,Open\n"
    first_batch = [
        make_file(2, "a.csv", header + 2 * line),
        make_file(3, "b.csv", "customer\nAlder\n"),
    ]
    second_batch = [
        make_file(1, "a.csv", header + line),
        make_file(4, "a.csv", f'{header}"{line}'),
    ]
    expected = {
        ("receivables", "a.csv", 3, 1, "unreadable", 2, 2),
        ("receivables", "b.csv", 1, 1, "missing columns", None, None),
    }
    return StreamCase("export_files", first_batch, second_batch, expected)


CASES = {
    "stream_access_summary": duplicate_account_case(),
    "stream_account_dormancy": dormancy_threshold_case(),
    "stream_ar_customer_exposure": invoice_upsert_and_delete_case(),
    "stream_change_exceptions": duplicate_ticket_case(),
    "stream_daily_mfa_gaps": late_login_case(),
    "stream_export_intake": stale_or_rejected_export_case(),
    "stream_risk_heat_map": risk_reassessment_case(),
    "stream_terminated_logins": termination_grace_and_rehire_case(),
}


def final_table(session, name: str, folder: Path) -> set[tuple]:
    case = CASES[name]
    for table, rows in case.standing_tables.items():
        write_parquet_file(folder / f"{table}.parquet", table, rows)
    for batch_id, rows in enumerate((case.first, case.second)):
        write_parquet_file(
            folder / f"{case.table}.parquet" / f"{batch_id}.parquet", case.table, rows
        )
        result_df = QUERIES[name](session, str(folder), output=str(folder / "output"))
    return tuples(result_df)


@pytest.fixture(scope="module")
def final_tables(spark, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(final_table, spark, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_monitor_final_table_matches_expected(final_tables, name):
    assert final_tables[name].result() == CASES[name].expected
