"""Tests for cross-cutting queries on small inputs, using hand-computed results rather than SQL."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import AS_OF_MIDNIGHT, days_ago, write_data_dir
from tickmark.catalog import QUERIES

SECOND = timedelta(seconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> set[tuple]:
        rows = QUERIES[name](spark, write_data_dir(tmp_path, **tables)).collect()
        unique_rows = {
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        }
        assert len(unique_rows) == len(rows)
        return unique_rows

    return run_query


def test_null_profile_distinguishes_nulls_blanks_and_null_markers(run):
    records = [{"name": name} for name in (None, "", "\xa0", "N/A")]
    rows = run("input_null_profile", access_records=records)
    assert len(rows) == 9
    assert {row for row in rows if any(row[3:])} == {
        ("access_records", "name", 4, 1, 2)
    }


def test_date_profile_applies_column_specific_parsing_rules(run):
    raw_dates = [None, " ", "N/A", "2026-02-30", "1/2/69", "2026-01-05 10:00"]
    rows = run(
        "input_date_profile",
        access_records=[{"last_login": text} for text in raw_dates],
        receivables=[{"due_date": text} for text in raw_dates],
    )
    assert ("access_records", "last_login", 2, 3, 1, *[date(2026, 1, 5)] * 2) in rows
    assert ("receivables", "due_date", 2, 3, 1, *[date(1969, 1, 2)] * 2) in rows


def test_domain_profile_counts_each_violation_type(run):
    risks = [
        {"likelihood": None, "impact": "5.01"},
        {"impact": "5", "control_effectiveness": ""},
    ]
    ledger = [{"balance": text} for text in ("$0.00", "0.00004", "0.00005", "3 apples")]
    rows = run("input_domain_profile", risk_register=risks, receivables=ledger)
    assert {row for row in rows if row[2]} == {
        ("likelihood", "not a number", 1, 2),
        ("impact", "out of range", 1, 2),
        ("control_effectiveness", "unlisted", 1, 2),
        ("balance", "zero", 2, 4),
        ("balance", "unusable", 1, 4),
    }


def test_drift_ignores_case_and_duplicates(run):
    current = [
        {"role": " CLERK"},
        {},
        {"user_id": "u2", "access_level": "Admin"},
        {"role": None},
    ]
    assert run(
        "access_quarter_drift", access_records_prior=[{}] * 3, access_records=current
    ) == {
        (
            "u2",
            "wiki",
            "changed",
            ("clerk",),
            ("clerk",),
            ("read",),
            ("admin", "read"),
            True,
        ),
        ("u3", "wiki", "revoked", ("clerk",), (), ("read",), (), False),
        ("u4", "wiki", "granted", (), ("",), (), ("read",), False),
    }


def test_last_login_check_uses_successful_logins_before_as_of(run):
    logins = ["2026-06-01 23:00", "2026-05-30", "2026-06-02", "never", "2026-06-01"]
    records = [*({"last_login": login} for login in logins), {"system": "Unlogged"}]
    events = [{"user_id": f"U{number}"} for number in range(1, 5)]
    events += [
        {"user_id": "u5", "event_time": AS_OF_MIDNIGHT},
        {"user_id": "u5", "outcome": "failure"},
    ]
    rows = run("access_last_login_check", access_records=records, login_events=events)
    assert {(row[0], *row[4:]) for row in rows} == {
        ("u1", "agrees", 0),
        ("u2", "log later", 2),
        ("u3", "export later", -1),
        ("u4", "no export date", None),
        ("u5", "no logged sign-in", None),
    }


def test_peer_outliers_require_peer_group_of_at_least_ten(run):
    billing = [{"system": "Vault"}, *[{"system": "Desk"}] * 2, *[{}] * 7]
    legal = [{"department": "Legal"} | row for row in billing[:9]]
    outliers = run("access_peer_outliers", access_records=billing + legal)
    assert outliers == {("billing", "u1", "vault", "read", 1, 10, 0.1)}


def test_role_mining_includes_subsets_of_frequent_itemsets(run):
    systems = {"ana": "abc", "bo": "aabc", "cy": "abd", "di": "d"}
    records = [
        {"user_id": user, "system": system}
        for user in systems
        for system in systems[user]
    ]
    assert run("access_role_mining", access_records=records) == {
        (("a", "b"), 2, 3, 0.75, False),
        (("a", "c"), 2, 2, 0.5, False),
        (("b", "c"), 2, 2, 0.5, False),
        (("a", "b", "c"), 3, 2, 0.5, True),
    }


def test_dormancy_thresholds_are_exclusive(run):
    records = [
        {"user_id": "ana", "last_login": days_ago(idle_days)}
        for idle_days in (30, 31, 61)
    ]
    records += [
        {"user_id": None, "last_login": None},
        {"last_login": None, "status": "Terminated"},
    ]
    rows = run("access_dormancy_thresholds", access_records=records)
    expected = [(30, 3, 1), (60, 2, 1), (90, 1, 0), (180, 1, 0), (365, 1, 0)]
    assert {row for row in rows if row[2]} == {
        (days, False, 4, *rest) for days, *rest in expected
    }


def test_actor_check_flags_terminated_actors_only_after_termination_time(run):
    terminated_at = datetime(2026, 3, 2)
    roster = [
        {"login_name": name, "terminated_at": terminated_at} for name in ("BO", "cy")
    ]
    log = [
        {},
        {
            "requested_by": "deploy.robot",
            "approved_by": " ",
            "implementation_date": "soon",
        },
    ]
    assert run("change_actor_check", change_log=log, hr_roster=roster) == {
        (1, "requester", "ana", datetime(2026, 3, 1), "Not on roster", None, None),
        (
            1,
            "implementer",
            "cy",
            datetime(2026, 3, 3),
            "Already terminated",
            "u2",
            terminated_at,
        ),
    }


def test_implementer_with_any_write_entitlement_is_not_flagged(run):
    grants = [
        ("Wiki", "Read"),
        ("Wiki", "Read/Write"),
        ("Desk", "Read"),
        ("desk", "View"),
    ]
    rows = run(
        "change_implementer_access",
        hr_roster=[{"login_name": "cy"}],
        access_records=[
            {"user_id": "u1", "system": system, "access_level": level}
            for system, level in grants
        ],
        change_log=[
            {},
            {"system": "Desk"},
            {"system": "ERP"},
            {"system": "ERP", "status": "Open"},
        ],
    )
    assert {(row[0], row[-1]) for row in rows} == {
        (2, "No write access"),
        (3, "No access"),
    }


def test_monthly_trend_compares_only_with_previous_calendar_month(run):
    violations = {"tested": "No", "approved_by": None}
    request_dates = [
        "2025-12-31 23:59",
        "2025-12-01",
        "2026-01-01",
        "2026-03-01",
        "soon",
    ]
    log = [{"request_date": day} for day in request_dates]
    log[0] |= violations
    assert run("change_monthly_trend", change_log=log) == {
        (date(2025, 12, 1), "planned", 2, 0, 1, 2, 0.5, None),
        (date(2026, 1, 1), "planned", 1, 0, 0, 0, 0.0, 0.5),
        (date(2026, 3, 1), "planned", 1, 0, 0, 0, 0.0, None),
        (None, "planned", 1, 0, 0, 0, 0.0, None),
    }


def test_sample_evaluation_excludes_emergency_changes(run):
    log = [{"is_emergency": "Yes", "approved_by": None}] + [{"tested": "No"}] * 49
    rows = {row[0]: row[1:] for row in run("change_sample_evaluation", change_log=log)}
    assert rows["Change Not Tested"] == pytest.approx((4, 4, 1, 1, 49, 1))
    assert rows["Missing Approval"] == pytest.approx(
        (4, 0, 0, 1.645**2 / (4 + 1.645**2), 49, 0)
    )


def test_category_profile_weights_reductions_by_inherent_score(run):
    high_risk = {
        "likelihood": "4",
        "impact": "3",
        "control_effectiveness": "none",
        "risk_id": None,
    }
    risks = [{}, {}, {}, high_risk, {"category": " "}, {"impact": "9"}]
    assert run("risk_category_profile", risk_register=risks) == {
        ("resilience", 4, 7.5, 5.25, 0.3, 1, (None, "K001", "K002")),
        ("", 1, 6.0, 3.0, 0.5, 0, ("K005",)),
    }


def test_owner_terminated_exactly_at_as_of_counts_as_terminated(run):
    terminations = {"ana": AS_OF_MIDNIGHT, "bo": AS_OF_MIDNIGHT + SECOND}
    roster = [
        {"login_name": name, "terminated_at": ts} for name, ts in terminations.items()
    ]
    risks = [
        {"mitigation_due_date": days_ago(days_overdue)}
        for days_overdue in (0, 30, 31, 91)
    ]
    risks += [
        {"owner": "BO "},
        {"owner": "cy"},
        {"owner": None},
        {"status": "Resolved"},
    ]
    assert run("risk_owner_escalation", risk_register=risks, hr_roster=roster) == {
        ("ana", "terminated", 4, 12, 1, 1, 1, 91),
        ("bo", "employed", 1, 3, 0, 0, 0, None),
        ("cy", "not on roster", 1, 3, 0, 0, 0, None),
        ("", "unassigned", 1, 3, 0, 0, 0, None),
    }


def test_rating_migration_skips_invalid_assessments(run):
    risks = [
        {"risk_id": "K ", "likelihood": score}
        for score in ("2", "2", "often", "4", "1")
    ]
    assert run("risk_rating_migration", risk_register=[*risks, {"risk_id": "k"}]) == {
        ("Low", "Low", 1, 0, 0, 0.5),
        ("Low", "Medium", 1, 0, 1, 0.5),
        ("Medium", "Low", 1, 1, 0, 1.0),
    }


FINDINGS = {
    "access_records": [
        {"status": "Terminated"},
        {"mfa_enabled": "No"},
        {"user_id": "u2"},
        {},
    ],
    "change_log": [{"tested": "No", "system": " WIKI"}, {"system": None}],
    "risk_register": [{"owner": "cy", "control_description": ""}],
    "hr_roster": [{}, {"login_name": "old"}, {"user_id": "U2", "login_name": "cy"}],
}


def test_one_critical_finding_outranks_multiple_lower_severity_findings(run):
    expected = {("u1", "Person 1", 1, 0, 0, 1, 1), ("u2", "Person 3", 2, 1, 1, 0, 2)}
    assert run("audit_person_exposure", **FINDINGS) == expected


def test_severity_rollup_includes_subtotal_for_every_area(run):
    assert {
        row for row in run("audit_severity_rollup", **FINDINGS) if row[1] == "ALL"
    } == {
        ("access", "ALL", 1, 1, 1, 0, 3),
        ("change", "ALL", 0, 1, 0, 0, 1),
        ("risk", "ALL", 0, 1, 0, 0, 1),
        ("receivables", "ALL", 0, 0, 0, 0, 0),
        ("ALL", "ALL", 1, 3, 1, 0, 5),
    }


def test_severity_rollup_uses_20_and_35_percent_concentration_thresholds(run):
    balances = {"Alder": "35", "Birch": "25.01", "Cedar": "20", "Dogwood": "19.99"}
    ledger = [
        {"customer": name, "balance": balance} for name, balance in balances.items()
    ]
    rows = run("audit_severity_rollup", receivables=ledger)
    assert {row for row in rows if row[1] != "ALL"} == {
        ("receivables", "Concentration Risk — High Overdue Exposure", 1, 2, 0, 0, 3)
    }


def test_scorecard_flags_only_first_record_of_duplicate_group(run):
    expected = {("wiki", 4, 2, 1, 1, 1, 0.5, 1.0), ("", 0, 0, 1, 0, 0, None, 0.0)}
    assert run("system_control_scorecard", **FINDINGS) == expected
