"""Boundary tests for the access controls, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF, AS_OF_MIDNIGHT, column, days_ago, build_df, tuples
from tickmark.operators.access import (
    employment,
    history,
    identities,
    roles,
    sample,
    sign_ins,
    summaries,
)
from tickmark.operators.access.findings import (
    CONTRACTOR,
    DORMANT,
    DUPLICATE,
    EXCESS_PRIVILEGE,
    MFA_SENSITIVE,
    MFA_STANDARD,
    TERMINATED,
    count_findings_by_account,
    all_findings,
    duplicate_findings,
    entitlement_findings,
    compare_policies,
    with_login_recency,
)
from tickmark.operators.access.policy import (
    PROPOSED_POLICY,
    STANDARD_POLICY,
    AccessPolicy,
)

CASES = [
    ({}, {}),
    ({"status": " TERMINATED ", "last_login": days_ago(200)}, {TERMINATED: "Critical"}),
    (
        {"status": "Terminated", "system": "Payroll", "mfa_enabled": "No"},
        {TERMINATED: "Critical", MFA_SENSITIVE: "High"},
    ),
    ({"last_login": f"{days_ago(91)} 01:00"}, {}),
    ({"last_login": days_ago(91), "status": None}, {DORMANT: "Medium"}),
    ({"last_login": days_ago(120), "system": "HR System"}, {DORMANT: "High"}),
    ({"mfa_enabled": "FALSE", "role": "Product Owner"}, {MFA_SENSITIVE: "Critical"}),
    ({"mfa_enabled": "0", "system": "ERP"}, {MFA_SENSITIVE: "High"}),
    ({"mfa_enabled": "", "system": "erp"}, {MFA_STANDARD: "Medium"}),
    ({"mfa_enabled": None, "system": None, "role": None}, {MFA_STANDARD: "Medium"}),
    ({"mfa_enabled": "n"}, {}),
    (
        {"access_level": "Non-admin", "department": None, "role": None},
        {EXCESS_PRIVILEGE: "High"},
    ),
    ({"access_level": "Admin", "department": " Security "}, {}),
    ({"access_level": "Admin", "role": "DBA"}, {}),
    ({"department": "Contractor", "access_level": "Write"}, {}),
    (
        {"department": "Contractor", "access_level": "Read/Write/Delete"},
        {CONTRACTOR: "High"},
    ),
    (
        {"department": "contractor", "access_level": "Local Admin"},
        {CONTRACTOR: "High", EXCESS_PRIVILEGE: "High"},
    ),
    ({"user_id": "twice"}, {DUPLICATE: "High"}),
    ({"user_id": "twice"}, {}),
    ({"user_id": "TWICE"}, {}),
]


@pytest.fixture
def records(spark):
    return lambda *rows: build_df(spark, "access_records", rows)


def test_each_control_flags_only_expected_records(records):
    findings_df = all_findings(records(*(row for row, _ in CASES)), AS_OF)
    assert tuples(findings_df, "row_id", "finding_type", "severity") == {
        (row_id, *finding)
        for row_id, (_, expected) in enumerate(CASES, 1)
        for finding in expected.items()
    }


def test_review_totals_match_findings(records):
    counts_df = count_findings_by_account(records(*(row for row, _ in CASES)), AS_OF)
    assert summaries.compute_review_totals(counts_df).collect() == [
        (20, 14, 3, 8, 3, 0, 12, 5)
    ]


def test_unparseable_last_login_is_dormant_with_blank_date(records):
    findings_df = all_findings(
        records({"last_login": "ask IT", "system": "ERP"}), AS_OF
    )
    actual = tuples(
        findings_df, "finding_type", "severity", "last_login", "days_since_login"
    )
    assert actual == {(DORMANT, "High", "", 9999)}


def test_future_login_clamps_days_since_login_to_zero(records):
    recency_df = with_login_recency(records({"last_login": days_ago(-3)}), AS_OF)
    assert column(recency_df, "days_since_login") == [0]


def test_accepts_timestamp_and_boolean_columns(records):
    login = F.lit("2026-01-01 10:00:00.5").cast("timestamp_ntz")
    typed_df = records({}).withColumns(
        {"last_login": login, "mfa_enabled": F.lit(False)}
    )
    actual = tuples(all_findings(typed_df, AS_OF), "finding_type", "days_since_login")
    assert actual == {(DORMANT, 179), (MFA_STANDARD, 179)}


def test_custom_policy_overrides_defaults(records):
    policy = AccessPolicy(10, (" Clerk ", ""), (" Wiki",), null_mfa_is_off=False)
    records_df = records(
        {"last_login": days_ago(11)},
        {"mfa_enabled": "No"},
        {"mfa_enabled": "No", "role": "Admin", "system": "ERP"},
        {"mfa_enabled": None},
    )
    assert tuples(all_findings(records_df, AS_OF, policy), "row_id", "severity") == {
        (1, "High"),
        (2, "Critical"),
        (3, "Medium"),
    }


def test_rejects_unknown_finding_type(records):
    with pytest.raises(ValueError, match="Dormant Account"):
        entitlement_findings(records({}), AS_OF, finding_types=["Dormant"])


def test_duplicate_finding_uses_record_with_lowest_row_id(records):
    names = {9: "C", 4: None, 7: "B"}
    rows = [
        {"row_id": row_id, "user_id": None, "name": name}
        for row_id, name in names.items()
    ]
    findings_df = duplicate_findings(
        records(*rows, {"row_id": 1, "user_id": ""}), AS_OF
    )
    assert tuples(findings_df, "row_id", "name", "access_level", "record_count") == {
        (4, None, "Multiple", 3)
    }


def test_stratified_sample_size_depends_on_system_population(records):
    sizes = {"a": 24, "b": 25, "c": 99, "d": 100}
    rows = [{"system": system} for system, size in sizes.items() for _ in range(size)]
    sample_df = sample.sample_per_system(records(*rows))
    assert tuples(sample_df.groupBy("stratum").count()) == {
        ("a", 24),
        ("b", 25),
        ("c", 25),
        ("d", 40),
    }


def test_hr_reconciliation_allows_24_hour_grace_period_and_ignores_rehires(
    spark, records
):
    roster = [
        {"terminated_at": AS_OF_MIDNIGHT - timedelta(hours=24)},
        {"terminated_at": AS_OF_MIDNIGHT - timedelta(hours=24, microseconds=1)},
        {"terminated_at": AS_OF_MIDNIGHT + timedelta(days=5)},
        {"terminated_at": datetime(2020, 1, 1)},
        {"user_id": " U4 "},
    ]
    records_df = records({}, {}, {"status": "Terminated"}, {}, {})
    issues_df = employment.reconcile_with_hr(
        records_df, build_df(spark, "hr_roster", roster), AS_OF
    )
    assert tuples(issues_df, "user_id", "issue", "days_since_termination") == {
        ("u2", "Not removed within 24 hours", 1),
        ("u3", "Terminated only in export", None),
        ("u5", "No HR record", None),
    }


def test_detects_inherited_privilege_and_sod_conflicts_in_nested_roles(spark, records):
    edges = [
        ("Bundle", "Inner"),
        ("inner ", "bundle"),
        ("Inner", "Root"),
        ("Inner", "Pay"),
    ]
    links_df = build_df(
        spark, "role_links", [{"role_name": a, "included_role": b} for a, b in edges]
    )
    rules_df = build_df(spark, "sod_rules", [{"role_a": "Order", "role_b": "Pay"}])
    records_df = records(
        {"role": "BUNDLE"}, {"user_id": "U1", "role": "Order"}, {"role": "Root"}
    )
    inherited_df = roles.find_inherited_privilege(records_df, links_df)
    assert tuples(inherited_df, "row_id", "nearest_role", "hops") == {(1, "root", 2)}
    assert tuples(roles.find_sod_conflicts(records_df, links_df, rules_df)) == {
        ("u1", 1, "High", 0, 2)
    }


def test_clusters_user_ids_transitively_by_non_blank_email(records):
    user_emails = [
        ("a", "x"),
        ("b", "X "),
        ("b", "y"),
        ("c", "y"),
        ("d", ""),
        ("e", ""),
        ("f", "z"),
    ]
    rows = [{"user_id": user, "email": email} for user, email in user_emails]
    terminated_row = {"user_id": "C", "email": None, "status": "Terminated"}
    assert tuples(identities.cluster_identities(records(*rows, terminated_row))) == {
        (user, "a", 3, user == "c", 1) for user in "abc"
    }


def test_mfa_claim_check_skips_accounts_already_flagged_for_mfa(spark, records):
    no_mfa = {"mfa_used": False}
    events = [
        no_mfa,
        no_mfa | {"event_id": 1},
        no_mfa | {"outcome": "failure"},
        {"mfa_used": None},
    ]
    events += [no_mfa | {"event_time": AS_OF_MIDNIGHT}, no_mfa | {"user_id": "u2"}]
    records_df = records({}, {"mfa_enabled": "No"})
    findings_df = sign_ins.check_mfa_claims(
        records_df, build_df(spark, "login_events", events), AS_OF
    )
    assert tuples(findings_df, "user_id", "sign_ins_without_mfa") == {("u1", 1)}


def test_non_failure_outcome_ends_failure_run(stressed):
    outcomes = {"f": "failure", "s": "success", "l": "locked"}
    events = [
        {"outcome": outcomes[code]} for code in "fffl" + "ffffss" + "ffs" + "fffff"
    ]
    runs_df = sign_ins.find_excessive_failure_runs(
        build_df(stressed, "login_events", events)
    )
    assert tuples(runs_df, "failures", "ended_by") == {(4, "success"), (5, None)}


def test_lockout_check_uses_policy_effective_at_first_failure(stressed):
    days = [datetime(2026, 6, day) for day in (1, 2, 3, 4)]
    outcomes = ["failure"] * 4 + ["locked"]
    events = [
        {"event_time": day, "outcome": outcome} for day in days for outcome in outcomes
    ]
    limits = [
        (days[1], 9),
        (days[1], 2),
        (days[1] + timedelta(seconds=1), 4),
        (days[3], None),
    ]
    policies = [
        {"effective_from": start, "max_failures": limit} for start, limit in limits
    ]
    breaches_df = sign_ins.find_lockout_breaches(
        build_df(stressed, "local_login_events", events),
        build_df(stressed, "lockout_policies", policies),
    )
    expected = {(days[0], None), (days[1], 2), (days[3], None)}
    assert tuples(breaches_df, "first_failure", "max_failures") == expected


def test_tracker_updates_finding_state_across_three_reviews(spark, records, tmp_path):
    first = date(2025, 12, 31)
    second = date(2026, 3, 31)
    third = AS_OF
    tracker = history.RemediationTracker(spark, str(tmp_path))

    def run_review(review_date, *users):
        rows = [{"user_id": user, "mfa_enabled": "No"} for user in users]
        tracker.merge_review(all_findings(records(*rows), review_date), review_date)

    run_review(first, "stays", "fixed", "returns")
    run_review(second, "STAYS")
    run_review(second, "STAYS")
    run_review(third, "stays", "returns", "fresh")
    run_review(first, "stays", "fixed", "returns")
    columns = ("user_id", "tracker_state", "first_seen", "last_seen", "resolved_on")
    assert tuples(tracker.read(), *columns) == {
        ("stays", "repeat", first, third, None),
        ("fixed", "resolved", first, first, second),
        ("returns", "repeat", first, third, None),
        ("fresh", "new", third, third, None),
    }


def test_policy_comparison_reports_new_cleared_and_regraded_findings(spark):
    rows = [
        {"last_login": days_ago(60)},
        {"last_login": days_ago(61)},
        {"last_login": days_ago(91), "system": "HR System"},
        {"role": "Process Owner", "mfa_enabled": "No"},
        {"role": "Redeployer", "access_level": "Admin"},
    ]
    records_df = build_df(spark, "access_records", rows)
    impact_df = compare_policies(records_df, AS_OF, STANDARD_POLICY, PROPOSED_POLICY)
    assert tuples(impact_df.drop("user_id", "role", "system")) == {
        (2, DORMANT, "new", None, "Medium"),
        (3, DORMANT, "regraded", "High", "Medium"),
        (4, MFA_SENSITIVE, "cleared", "Critical", None),
        (4, MFA_STANDARD, "new", None, "Medium"),
        (5, EXCESS_PRIVILEGE, "cleared", "High", None),
    }
    assert compare_policies(
        records_df, AS_OF, PROPOSED_POLICY, PROPOSED_POLICY
    ).isEmpty()
