"""Tests for the change controls and sampling, with hand-computed expected results."""

from hashlib import sha256

import pytest

from tests.builders import column, build_df, tuples
from tickmark.operators.changes import completeness, people, sample
from tickmark.operators.changes.exceptions import (
    APPROVER_IMPLEMENTED,
    IMPLEMENTED_BEFORE_APPROVAL,
    DATE_COLUMNS,
    MISSING_APPROVAL,
    NO_IMPLEMENTATION_DATE,
    NOT_TESTED,
    REQUESTER_IMPLEMENTED,
    SAME_DAY_CHANGE,
    find_exceptions,
)
from tickmark.operators.sampling import default_sample_size

SAME_DAY_DATES = dict(zip(DATE_COLUMNS, ["2026-03-01", "3/1/2026", "2026-03-01 00:00"]))

CASES = [
    ({}, {}),
    ({"approved_by": " ", "approval_date": None}, {MISSING_APPROVAL: "Critical"}),
    ({"approved_by": "N/A", "approval_date": None}, {}),
    ({"implemented_by": " ANA "}, {REQUESTER_IMPLEMENTED: "High"}),
    ({"implemented_by": "bo"}, {APPROVER_IMPLEMENTED: "High"}),
    (
        {"requested_by": "", "approved_by": None, "implemented_by": ""},
        {MISSING_APPROVAL: "Critical"},
    ),
    (
        {"approval_date": "2026-03-03 00:01", "is_emergency": "Yes"},
        {IMPLEMENTED_BEFORE_APPROVAL: "Critical"},
    ),
    (SAME_DAY_DATES, {SAME_DAY_CHANGE: "Medium"}),
    (SAME_DAY_DATES | {"is_emergency": "true"}, {SAME_DAY_CHANGE: "Medium"}),
    (SAME_DAY_DATES | {"is_emergency": " YES"}, {}),
    (SAME_DAY_DATES | {"implementation_date": "2026-03-01 15:00"}, {}),
    ({"tested": None, "status": "Open"}, {NOT_TESTED: "High"}),
    ({"implementation_date": "tbd"}, {NO_IMPLEMENTATION_DATE: "Medium"}),
    ({"implementation_date": None, "status": "Open"}, {}),
]


@pytest.fixture
def log(spark):
    return lambda *rows: build_df(spark, "change_log", rows)


def tickets(count: int, emergency_count: int) -> list[dict]:
    return [
        {"is_emergency": "Yes" if i < emergency_count else "No"} for i in range(count)
    ]


def test_each_control_flags_only_expected_changes(log):
    exceptions_df = find_exceptions(log(*(row for row, _ in CASES)))
    assert tuples(exceptions_df, "row_id", "finding_type", "severity") == {
        (row_id, *finding)
        for row_id, (_, expected) in enumerate(CASES, 1)
        for finding in expected.items()
    }


def test_default_sample_size_has_thresholds_at_25_and_100():
    assert [default_sample_size(n) for n in (0, 24, 25, 99, 100, 1000)] == [
        0,
        24,
        25,
        25,
        40,
        40,
    ]


@pytest.mark.parametrize(
    ("population", "emergencies", "size", "random_picks"),
    [(75, 5, None, 20), (75, 5, 0, 20), (75, 30, None, 0), (30, 2, 50, 28)],
)
def test_sample_includes_all_emergency_changes_first(
    log, population, emergencies, size, random_picks
):
    changes_df = log(*tickets(population, emergencies))
    sample_df = sample.draw_sample(changes_df, sample.plan_sample(changes_df, size))
    expected_methods = [sample.TARGETED_METHOD] * emergencies + [
        "Random Sample (seed=42)"
    ] * random_picks
    assert column(sample_df, "selection_method") == expected_methods
    assert column(sample_df, "sample_number") == list(
        range(1, len(expected_methods) + 1)
    )


def test_rejects_negative_sample_size(log):
    with pytest.raises(ValueError, match="negative"):
        sample.plan_sample(log({}), -1)


@pytest.mark.parametrize(("size", "seed"), [(10, 42), (130, 42), (10, 7)])
def test_random_sample_is_reproducible_with_sha256(stressed, size, seed):
    ids = [f"CR-{i}" for i in range(100)] + ["CR-5"] * 100 + [None] * 5
    changes_df = build_df(
        stressed, "change_log", [{"change_id": change_id} for change_id in ids]
    ).repartition(5)

    def sort_key(row_id: int) -> tuple:
        hash_input = ":".join(filter(None, [str(seed), ids[row_id - 1]]))
        return sha256(hash_input.encode()).digest(), row_id

    sample_df = sample.random_picks(
        changes_df, sample.plan_sample(changes_df, size, seed)
    )
    assert column(sample_df, "row_id") == sorted(
        sorted(range(1, len(ids) + 1), key=sort_key)[:size]
    )


def test_workpaper_marks_approval_undocumented_only_for_missing_approval(log):
    changes_df = log(
        {"tested": "No"},
        {"approved_by": ""},
        {},
        {"change_id": None},
        {"change_id": None, "approved_by": None, "tested": "No"},
    )
    sample_df = sample.draw_sample(changes_df, sample.plan_sample(changes_df)).filter(
        "row_id < 5"
    )
    workpaper_df = sample.build_workpaper(sample_df, find_exceptions(changes_df))
    warning_icon = "\N{WARNING SIGN}\N{VARIATION SELECTOR-16}"
    note = f"{warning_icon} See Exceptions Sheet"
    assert column(workpaper_df, "approval_documented") == [
        "Yes",
        f"No {warning_icon}",
        "Yes",
        f"No {warning_icon}",
    ]
    assert column(workpaper_df, "auditor_notes") == [note, note, "", note]


def test_detects_sequence_gaps_within_and_between_blocks(log):
    ids = ["CR-1", " CR-01 ", "CR-4", "CR-65535", "CR-65536", "CR-" + "9" * 18]
    malformed_ids = ["cr-2", "CR-", "CR-" + "1" * 19, None]
    issues_df = completeness.check_sequence(
        log(*({"change_id": change_id} for change_id in ids + malformed_ids))
    )
    assert tuples(issues_df) == {
        ("repeat", 1, 1, 2),
        ("gap", 2, 3, 2),
        ("gap", 5, 65534, 65530),
        ("gap", 65537, 10**18 - 2, 10**18 - 65538),
        ("malformed", None, None, 4),
    }


def test_approval_ring_requires_cycle(log):
    edges = ["ab", "ab", "bc", "ca", "ba", "cd", "dd", "ea"]
    rings_df = people.find_approval_rings(
        log(*({"approved_by": a, "requested_by": b} for a, b in edges))
    )
    assert tuples(rings_df) == {
        ("a", "a", 3, 2, 2, 1),
        ("b", "a", 3, 2, 2, 1),
        ("c", "a", 3, 1, 1, 0),
    }
