"""Tests for subsequent ledger activity and bank receipts, using hand-computed expected results."""

from datetime import date, datetime

from tests.builders import days_ago, tuples, write_data_dir
from tickmark.operators.receivables import queries

LAST_SECOND = datetime(2026, 9, 30, 23, 59, 59)
TOO_LATE = datetime(2026, 10, 1)


def on(number: int, **overrides) -> dict:
    return {"invoice_number": f"AR-{number}", **overrides}


def test_roll_rates_use_latest_update_in_quarter(spark, tmp_path):
    ledger = [{}] * 7 + [
        on(1),
        {"balance": "-5"},
        {"due_date": "2026-09-30", "balance": "40"},
    ]
    updates = [
        on(1, status=" Settled", changed_at=LAST_SECOND),
        on(2, status="Paid", changed_at=TOO_LATE),
        on(3, status="Paid", changed_at=LAST_SECOND),
        on(3, status="write off", changed_at=LAST_SECOND),
        on(4, status="Paid", is_deleted=True),
        on(5, balance="0"),
        on(6, balance="30", due_date="2026-09-29"),
        {"invoice_number": "ar-7", "status": "Paid"},
    ]
    data_dir = write_data_dir(tmp_path, receivables=ledger, receivable_updates=updates)
    assert tuples(queries.ar_roll_rates(spark, data_dir)) == {
        ("1-30", "Paid", 2, 200, 0.25),
        ("1-30", "91-120", 2, 200, 0.25),
        ("1-30", "Written Off", 1, 100, 0.125),
        ("1-30", "Other", 2, 200, 0.25),
        ("1-30", "1-30", 1, 100, 0.125),
        ("Current", "Current", 1, 40, 1.0),
    }
    expected_settlement = ("Alder", 9, 840, 200, 100, 200, 70, 270, 270 / 840)
    assert tuples(queries.ar_subsequent_settlement(spark, data_dir)) == {
        expected_settlement
    }


def test_month_end_aging_includes_full_day_and_keeps_duplicates_until_updated(
    spark, tmp_path
):
    ledger = [{}, on(1), {"customer": "Birch", "balance": "-30"}]
    updates = [
        on(1, balance="60", changed_at=datetime(2026, 7, 31, 23, 59, 59)),
        on(3, is_deleted=True, changed_at=datetime(2026, 8, 1)),
        on(9, due_date=None, changed_at=LAST_SECOND),
        on(1, status="Paid", changed_at=TOO_LATE),
    ]
    data_dir = write_data_dir(tmp_path, receivables=ledger, receivable_updates=updates)
    rows = tuples(queries.ar_month_end_aging(spark, data_dir))
    assert len(rows) == 28
    assert {row for row in rows if any(row[2:])} == {
        (date(2026, 6, 30), "1-30", 3, 2, 170),
        (date(2026, 7, 31), "31-60", 2, 2, 30),
        (date(2026, 8, 31), "61-90", 1, 1, 60),
        (date(2026, 9, 30), "91-120", 1, 1, 60),
        (date(2026, 9, 30), "Unknown", 1, 1, 100),
    }


def test_history_has_one_version_per_update_and_empty_intervals_for_ties(
    spark, tmp_path
):
    july = datetime(2026, 7, 9)
    august = datetime(2026, 8, 9)
    ledger = [{"balance": "1"}, {"invoice_number": " AR-1 "}, {"invoice_number": " "}]
    updates = [
        on(1, is_deleted=True, changed_at=august),
        *[on(1, update_id=2, balance="70", changed_at=july)] * 2,
        on(1, balance="50", changed_at=july),
        on(7, changed_at=july),
    ]
    data_dir = write_data_dir(tmp_path, receivables=ledger, receivable_updates=updates)
    assert tuples(
        queries.ar_invoice_history(spark, data_dir).drop("due_date", "status")
    ) == {
        ("AR-1", 1, None, None, july, False, "Alder", 100),
        ("AR-1", 2, 2, july, july, False, "Alder", 70),
        ("AR-1", 3, 4, july, august, False, "Alder", 50),
        ("AR-1", 4, 1, august, None, True, None, None),
        ("AR-7", 1, 5, july, None, False, "Alder", 100),
    }


def test_vouching_accounts_for_every_receipt_once(spark, tmp_path):
    ledger = [{}] * 4 + [on(1, balance="80"), {"invoice_number": ""}]
    updates = [on(1, status="Paid"), on(2, balance="75")]
    receipts = [
        *[on(1, receipt_id=1, amount="$50", banked_at=datetime(2026, 7, 1))] * 2,
        on(1, amount="30", banked_at=LAST_SECOND, payer="Birch"),
        on(2, amount="25", banked_at=TOO_LATE),
        on(2, amount="25", banked_at=datetime(2026, 6, 30, 23, 59)),
        on(3, amount="10"),
        on(4, amount="7"),
        on(4, amount="(7)"),
        {"invoice_number": " "},
        on(99, amount="junk"),
    ]
    data_dir = write_data_dir(
        tmp_path, receivables=ledger, receivable_updates=updates, cash_receipts=receipts
    )
    for _ in range(2):
        vouched_df = queries.ar_receipt_vouching(
            spark, data_dir, output=f"{data_dir}/out"
        )
    assert tuples(vouched_df.drop("customer")) == {
        ("AR-1", 80, "Paid", 80, 2, 80, 0, "Vouched"),
        ("AR-2", 100, "91-120", 25, 0, 0, 25, "Not backed by cash"),
        ("AR-3", 100, "91-120", 0, 1, 10, -10, "Cash not posted"),
        ("AR-4", 100, "91-120", 0, 2, 0, 0, "No movement"),
    }
    assert tuples(spark.read.parquet(f"{data_dir}/out/untested_items"), "row_id") == {
        (6,)
    }
    uncounted_df = spark.read.parquet(f"{data_dir}/out/uncounted_receipts")
    assert tuples(uncounted_df, "receipt_id") == {(4,), (5,), (9,), (10,)}
    assert tuples(spark.read.parquet(f"{data_dir}/out/receipt_reconciliation")) == {
        ("Counted", 5, 90),
        ("Banked outside the period", 2, 50),
        ("No invoice number", 1, 100),
        ("Invoice not under test", 1, 0),
        ("ALL", 9, 240),
    }


def test_unapplied_cash_matches_oldest_unmatched_invoices_first(spark, tmp_path):
    ledger = [
        {"due_date": None},
        {"due_date": days_ago(5)},
        {"due_date": days_ago(50), "customer": " ALDER"},
        {"due_date": days_ago(90)},
        {"due_date": days_ago(99)},
        on(5, balance="99"),
        {"customer": " "},
    ]
    unapplied = {"invoice_number": None}
    receipts = [
        unapplied | {"banked_at": TOO_LATE},
        *[unapplied | {"receipt_id": 2, "banked_at": datetime(2026, 7, 1)}] * 2,
        on(4, amount="-1"),
        {"invoice_number": "ar-2"},
        unapplied,
        unapplied | {"payer": None},
        unapplied | {"amount": "0"},
        on(50),
    ]
    data_dir = write_data_dir(
        tmp_path,
        receivables=ledger,
        receivable_updates=[on(50)],
        cash_receipts=receipts,
    )
    matches_df = queries.ar_unapplied_cash_matching(spark, data_dir).select(
        "receipt_id", "matched_row_id"
    )
    assert tuples(matches_df) == {(2, 3), (5, 2), (6, 1), (1, None), (7, None)}


def test_shipment_cutoff_includes_full_audit_date(spark, tmp_path):
    june = datetime(2026, 6, 30, 23, 59)
    july = datetime(2026, 7, 1)
    ledger = [{"invoice_date": "2026-06-30"}] * 4 + [{"balance": "-5"}]
    updates = [on(2, invoice_date="2026-07-02"), on(6, invoice_date="2026-07-01")]
    dispatches = [
        (1, june),
        (2, july),
        (3, june),
        (3, july),
        (4, None),
        (5, july),
        (6, june),
        (6, june),
    ]
    shipments = [on(number, shipped_at=shipped_at) for number, shipped_at in dispatches]
    data_dir = write_data_dir(
        tmp_path, receivables=ledger, receivable_updates=updates, shipments=shipments
    )
    assert tuples(
        queries.ar_shipment_cutoff(spark, data_dir), "invoice_number", "issue"
    ) == {
        ("AR-2", "Billed before dispatch"),
        ("AR-3", "Billed before full dispatch"),
        ("AR-6", "Dispatched but not billed"),
    }
