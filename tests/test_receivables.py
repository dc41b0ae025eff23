"""Tests for aging, customer exposure and ledger procedures, with hand-computed expected results."""

import random
from bisect import bisect
from datetime import datetime
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from tests.builders import AS_OF, column, days_ago, build_df, tuples
from tickmark.operators.receivables import customers, names, substantive, summaries
from tickmark.operators.receivables.exceptions import (
    CONCENTRATION,
    CREDIT_BALANCE,
    NO_DUE_DATE,
    SEVERELY_AGED,
    SIGNIFICANTLY_OVERDUE,
    find_all_exceptions,
    find_item_exceptions,
)
from tickmark.operators.receivables.feed import LedgerTable, find_cutoff_errors
from tickmark.operators.receivables.ledger import get_aged_open_items, normalize


def invoice(days_past_due: int | None, balance, customer="Alder", **overrides) -> dict:
    due_date = None if days_past_due is None else days_ago(days_past_due)
    return {
        "due_date": due_date,
        "balance": str(balance),
        "customer": customer,
    } | overrides


@pytest.fixture
def raw(spark):
    return lambda *rows: build_df(spark, "receivables", rows)


@pytest.fixture
def items(raw):
    return lambda *rows: get_aged_open_items(normalize(raw(*rows)), AS_OF)


def test_normalize_fills_null_names_but_not_blank_names(raw):
    raw_df = raw(
        {"customer": None, "invoice_number": " "},
        {"customer": " NULL", "invoice_number": None},
    )
    assert tuples(normalize(raw_df), "customer", "invoice_number") == {
        ("Unknown Customer", ""),
        ("NULL", "Unknown Invoice"),
    }


def test_aging_includes_only_open_statuses_with_nonzero_balance(items):
    rows = [{"status": status} for status in (None, " PENDING", "Disputed", "Paid")]
    rows += [{"balance": balance} for balance in ("0", "junk", "(5)")]
    assert column(items(*rows), "row_id") == [1, 2, 7]


def test_aging_bucket_upper_bounds_are_inclusive(items):
    expected = {
        -5: "Current",
        0: "Current",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        60: "31-60",
    }
    expected |= {61: "61-90", 90: "61-90", 91: "91-120", 120: "91-120"}
    expected |= {121: "120+", None: "Unknown"}
    aged_df = items(*(invoice(days, 1) for days in expected))
    assert tuples(aged_df, "days_past_due", "aging_bucket", "is_overdue") == {
        (days, bucket, bucket not in ("Current", "Unknown"))
        for days, bucket in expected.items()
    }


def test_each_control_flags_only_expected_rows(items):
    rows = [(90, 5), (91, 5), (120, 5), (121, 5), (121, -5), (None, -5)]
    findings_df = find_item_exceptions(items(*(invoice(*row) for row in rows)))
    assert tuples(findings_df, "row_id", "finding_type", "severity") == {
        (2, SIGNIFICANTLY_OVERDUE, "High"),
        (3, SIGNIFICANTLY_OVERDUE, "High"),
        (4, SEVERELY_AGED, "Critical"),
        (5, CREDIT_BALANCE, "Medium"),
        (6, CREDIT_BALANCE, "Medium"),
        (6, NO_DUE_DATE, "High"),
    }


def test_credits_do_not_offset_overdue_balance(items):
    aged_df = items(invoice(149, 100), invoice(149, -90))
    summary_df = customers.customer_summary(aged_df)
    assert tuples(
        summary_df, "overdue_balance", "total_balance", "bucket_over_120"
    ) == {(100, 10, 10)}
    [finding] = [
        row
        for row in find_all_exceptions(aged_df).collect()
        if row.finding_type == CONCENTRATION
    ]
    assert "100.0% of positive AR" in finding.detail
    assert (finding.row_id, finding.balance, finding.days_past_due) == (None, 100, 149)


def test_concentration_thresholds_are_inclusive(items):
    balances = {"under": "19.9999", "high": "20", "critical": "35"}
    rows = [invoice(5, balance, name) for name, balance in balances.items()]
    findings_df = customers.find_concentrated_customers(
        items(*rows, invoice(-5, "25.0001", "current"))
    )
    assert tuples(findings_df, "customer", "severity") == {
        ("high", "High"),
        ("critical", "Critical"),
    }


def test_concentration_flags_five_equal_customers_but_not_credit_only_ledger(items):
    assert (
        customers.find_concentrated_customers(
            items(*(invoice(5, 1, name) for name in "abcde"))
        ).count()
        == 5
    )
    assert customers.find_concentrated_customers(items(invoice(5, -1))).count() == 0


def test_top_customers_respects_limit_with_ties(items):
    aged_df = items(*(invoice(5, 1, name) for name in "dcba"))
    top_df = customers.get_top_customers(aged_df, 2)
    actual = tuples(top_df, "customer", "customer_rank", "overdue_share")
    assert actual == {("a", 1, 0.25), ("b", 2, 0.25)}
    with pytest.raises(ValueError, match="at least 1"):
        customers.get_top_customers(aged_df, 0)


def test_executive_summary_aggregates_small_ledger(items):
    aged_df = items(
        invoice(-3, "400.005", "Alder"),
        invoice(20, 150, "Alder"),
        invoice(45, -50, "Birch"),
        invoice(100, 100, "Birch"),
        invoice(130, 300, "Cedar"),
        invoice(None, 50, "Dogwood"),
        invoice(10, 999, "Elm", status="Paid"),
    )
    assert summaries.executive_summary(aged_df, AS_OF).collect() == [
        (AS_OF, 6, 4, 950, 1000, 550, 400, 150, -50, 0, 100, 300, 50, 4, "Cedar")
    ]


def test_credits_apply_to_oldest_invoices_of_known_customers(items):
    rows = [
        invoice(None, 40),
        invoice(5, 40),
        invoice(50, 40),
        invoice(1, -30),
        invoice(99, -20),
    ]
    applied_df = substantive.apply_credits(
        items(*rows, invoice(5, 9, None), invoice(5, -9, None))
    )
    assert tuples(applied_df, "row_id", "applied_credit", "remaining_balance") == {
        (3, 40, 0),
        (2, 10, 30),
        (1, 0, 40),
        (6, 0, 9),
    }


def test_duplicate_billing_compares_with_previous_matching_invoice(raw):
    rows = [{"invoice_date": days_ago(days)} for days in (60, 46, 31)]
    rows += [{"invoice_number": " AR-1"}, {"invoice_number": "ar-1", "balance": "7"}]
    rows += [{"invoice_number": None, "customer": None}] * 2
    duplicates_df = substantive.find_duplicate_billing(raw(*rows))
    assert tuples(duplicates_df, "row_id", "issue", "matched_row_id") == {
        (2, "Possible rebilling", 1),
        (4, "Repeated number", 1),
    }


@pytest.mark.parametrize(
    ("size", "start"),
    [(40, Fraction(1, 2)), (7, Fraction(1)), (200_000, Fraction(1, 1009))],
)
def test_monetary_unit_sample_matches_sequential_reference(items, size, start):
    balances = random.Random(1).choices([1, 5, 25, 2_000], [9, 9, 9, 1], k=200)
    rows = [invoice(1, balance, row_id=1_000 * i) for i, balance in enumerate(balances)]
    selection_points = [(k + start) * sum(balances) / size for k in range(size)]
    expected_hits = {
        1_000 * i: bisect(selection_points, end)
        - bisect(selection_points, end - balances[i])
        for i, end in enumerate(accumulate(balances))
    }
    sample_df = substantive.draw_monetary_unit_sample(items(*rows), size, start)
    assert tuples(sample_df, "row_id", "hits") == {
        hit for hit in expected_hits.items() if hit[1]
    }


@pytest.mark.parametrize(
    ("start", "hit"), [("1/1009", 1), (Fraction(1, 1009) + Fraction(1, 10**40), 2)]
)
def test_monetary_unit_sample_uses_exact_start_point(items, start, hit):
    sample_df = substantive.draw_monetary_unit_sample(
        items(invoice(1, 1), invoice(1, 1008)), 1, start
    )
    assert tuples(sample_df, "row_id") == {(hit,)}


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletion_indices = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_indices)


def test_name_matching_finds_exactly_the_pairs_one_edit_apart(raw):
    rng = random.Random(3)
    short_names = {
        "".join(rng.choices("aé😀", k=rng.randint(1, 6))) for _ in range(250)
    }
    long_name = "".join(rng.choices("abc", k=5_000))
    typos = {
        long_name[1:],
        long_name + "x",
        long_name[:2_500] + "x" + long_name[2_501:],
        "x" + long_name[2:],
    }
    all_names = {*short_names, long_name, *typos}
    pairs_df = names.find_near_duplicate_names(
        raw(*({"customer": name} for name in all_names))
    )
    expected = {
        pair for pair in combinations(sorted(all_names), 2) if is_one_edit_apart(*pair)
    }
    assert tuples(pairs_df, "name_a", "name_b") == expected


def test_cutoff_uses_first_posted_version_of_invoice(spark, raw):
    ledger_df = raw({"invoice_date": days_ago(0)}, {"invoice_date": days_ago(-1)})
    invoice_ages = [("AR-1", 0), ("AR-7", 0), ("AR-7", 5), ("AR-8", -1), ("AR-8", 5)]
    updates = [
        {"invoice_number": key, "invoice_date": days_ago(days)}
        for key, days in invoice_ages
    ]
    errors_df = find_cutoff_errors(
        ledger_df, build_df(spark, "receivable_updates", updates), AS_OF
    )
    assert tuples(errors_df, "issue", "invoice_number", "row_id", "update_id") == {
        ("Booked early", "AR-2", 2, None),
        ("Booked late", "AR-7", None, 2),
    }


def test_late_and_replayed_updates_do_not_overwrite_newer_records(
    stressed, raw, tmp_path
):
    def make_update(update_id, invoice_number, day, **overrides):
        version_fields = {"update_id": update_id, "changed_at": datetime(2026, 7, day)}
        return version_fields | {"invoice_number": invoice_number} | overrides

    newer = [
        make_update(5, "AR-1", 9, customer=None),
        make_update(6, "AR-2", 9, is_deleted=True),
    ]
    older = [
        make_update(7, "AR-1", 8),
        make_update(4, "AR-2", 9),
        make_update(8, "AR-9", 1),
        make_update(9, " ", 1),
    ]
    opening_df = raw({}, {}, {"invoice_number": " AR-1"}, {"invoice_number": None})
    for batch in (newer, older, older + newer):
        table = LedgerTable(stressed, str(tmp_path))
        table.open(opening_df)
        table.merge(build_df(stressed, "receivable_updates", batch))
    assert tuples(
        table.read(), "origin", "origin_id", "invoice_number", "customer"
    ) == {
        ("update", 5, "AR-1", "Unknown Customer"),
        ("update", 8, "AR-9", "Alder"),
        ("ledger", 4, "Unknown Invoice", "Alder"),
    }
    assert tuples(table.quarantine.read(), "update_id") == {(9,)}


def test_large_opening_ledger_is_written_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    opening_df = build_df(
        session, "receivables", [{"invoice_number": f"AR-{n}"} for n in range(500)]
    )
    LedgerTable(session, str(tmp_path)).open(opening_df)
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 500
    )
