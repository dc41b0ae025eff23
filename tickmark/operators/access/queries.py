"""Access review queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access import (
    anomalies,
    employment,
    findings,
    history,
    identities,
    peers,
    roles,
    sample,
    sign_ins,
    summaries,
)
from tickmark.operators.access.policy import (
    PROPOSED_POLICY,
    STANDARD_POLICY,
    AccessPolicy,
)
from tickmark.period import AS_OF, PRIOR_REVIEW, DateLike
from tickmark.sources.sinks import write_dated
from tickmark.sources.tables import read_table
from tickmark.storage import new_shared_subfolder


def _read_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def _run_entitlement_controls(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike,
    policy: AccessPolicy,
    *finding_types: str
) -> DataFrame:
    return findings.entitlement_findings(
        _read_access_records(spark, data_dir), as_of, policy, finding_types
    )


def access_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all entitlements for the audit file, with login dates in ISO format."""
    return summaries.list_entitlements(_read_access_records(spark, data_dir))


def access_login_recency(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the parsed last login and days since login for each entitlement."""
    return findings.with_login_recency(
        _read_access_records(spark, data_dir), as_of
    ).select("row_id", "user_id", "system", "last_login", "days_since_login")


def access_terminated(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return leaver control findings: entitlements of users marked as terminated."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, STANDARD_POLICY, findings.TERMINATED
    )


def access_dormant(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return dormancy control findings: accounts inactive for longer than the policy allows."""
    return _run_entitlement_controls(spark, data_dir, as_of, policy, findings.DORMANT)


def access_mfa_sensitive(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return MFA control findings for privileged roles and high-risk systems."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, policy, findings.MFA_SENSITIVE
    )


def access_mfa_standard(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return MFA control findings for non-privileged roles on systems that are not high-risk."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, policy, findings.MFA_STANDARD
    )


def access_excess_privilege(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return least-privilege findings: admin access in non-privileged roles outside IT."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, policy, findings.EXCESS_PRIVILEGE
    )


def access_contractor(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return contractor control findings: contractors with write or admin access."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, STANDARD_POLICY, findings.CONTRACTOR
    )


def access_terminated_dormant(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """List entitlements to revoke because the user is terminated or the account is dormant."""
    return _run_entitlement_controls(
        spark, data_dir, as_of, policy, findings.TERMINATED, findings.DORMANT
    ).select(
        "row_id", "user_id", "system", "days_since_login", "finding_type", "severity"
    )


def access_mfa_gaps(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """List entitlements without MFA, with severity based on role and system."""
    findings_df = _run_entitlement_controls(
        spark, data_dir, AS_OF, policy, findings.MFA_SENSITIVE, findings.MFA_STANDARD
    )
    return findings_df.select(
        "row_id", "user_id", "role", "system", "finding_type", "severity"
    )


def access_privilege_findings(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """List entitlements with excessive privilege or elevated contractor access."""
    entitlement_columns = (
        "row_id",
        "user_id",
        "department",
        "role",
        "system",
        "access_level",
    )
    findings_df = _run_entitlement_controls(
        spark, data_dir, AS_OF, policy, findings.EXCESS_PRIVILEGE, findings.CONTRACTOR
    )
    return findings_df.select(*entitlement_columns, "finding_type", "severity")


def access_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with duplicate access records on the same system."""
    first_record_columns = (
        "row_id",
        "user_id",
        "system",
        "name",
        "department",
        "role",
        "access_level",
    )
    findings_df = findings.duplicate_findings(
        _read_access_records(spark, data_dir), AS_OF
    )
    return findings_df.select(
        *first_record_columns, "record_count", "finding_type", "severity"
    )


def access_findings(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """List findings from all seven access controls, with explanations and recommendations."""
    return findings.all_findings(_read_access_records(spark, data_dir), as_of, policy)


def access_policy_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
    proposed: AccessPolicy = PROPOSED_POLICY,
) -> DataFrame:
    """List the findings that a proposed policy would add, clear or change in severity."""
    return findings.compare_policies(
        _read_access_records(spark, data_dir), as_of, policy, proposed
    )


def access_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count access findings by type and severity."""
    return summaries.summarize_findings(access_findings(spark, data_dir, as_of, policy))


def access_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row of review totals: records, findings, affected users and flagged systems."""
    account_counts = findings.count_findings_by_account(
        _read_access_records(spark, data_dir), as_of, policy
    )
    return summaries.compute_review_totals(account_counts)


def access_dormancy_thresholds(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count dormant entitlements and users at each of five candidate thresholds."""
    return summaries.compute_dormancy_by_threshold(
        _read_access_records(spark, data_dir), as_of
    )


def approx_affected_users(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate distinct users with access findings by system and finding type, with subtotals."""
    return summaries.estimate_affected_users(
        access_findings(spark, data_dir, as_of, policy)
    )


def access_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of entitlements from each system for manual testing."""
    return sample.sample_per_system(_read_access_records(spark, data_dir), seed)


def access_hr_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Reconcile entitlements with the HR roster and write mismatches as evidence for `as_of`."""
    roster = read_table(spark, data_dir, "hr_roster")
    issues = employment.reconcile_with_hr(
        _read_access_records(spark, data_dir), roster, as_of
    )
    return write_dated(
        issues, output or new_shared_subfolder(spark, "hr-reconciliation"), as_of
    )


def access_reviewer_assignment(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Assign a manager to recertify each employee's access."""
    roster = read_table(spark, data_dir, "hr_roster")
    return employment.assign_reviewers(
        _read_access_records(spark, data_dir), roster, as_of
    )


def access_findings_by_manager(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Roll up access findings to each manager across direct and indirect reports."""
    account_counts = findings.count_findings_by_account(
        _read_access_records(spark, data_dir), as_of, policy
    )
    return employment.findings_by_manager(
        account_counts, read_table(spark, data_dir, "hr_roster")
    )


def access_last_login_check(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Verify the exported last-login dates against the sign-in log."""
    events = read_table(spark, data_dir, "login_events")
    return sign_ins.check_last_logins(
        _read_access_records(spark, data_dir), events, as_of
    )


def access_mfa_claim_check(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Verify the exported MFA flags against the sign-in log."""
    events = read_table(spark, data_dir, "login_events")
    return sign_ins.check_mfa_claims(
        _read_access_records(spark, data_dir), events, as_of
    )


def access_lockout_check(
    spark: SparkSession, data_dir: str, allowed_failures: int = 3
) -> DataFrame:
    """Check the lockout rule: list runs of failed sign-ins longer than `allowed_failures`."""
    events = read_table(spark, data_dir, "login_events")
    return sign_ins.find_excessive_failure_runs(events, allowed_failures)


def access_lockout_policy_check(
    spark: SparkSession, data_dir: str, default_limit: int = 3
) -> DataFrame:
    """Check each system's local sign-in log against the lockout limit in effect at the time."""
    events = read_table(spark, data_dir, "local_login_events")
    policies = read_table(spark, data_dir, "lockout_policies")
    return sign_ins.find_lockout_breaches(events, policies, default_limit)


def approx_active_users(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate each system's active users per day and over the trailing dormancy window."""
    return sign_ins.estimate_active_users(
        read_table(spark, data_dir, "login_events"), policy
    )


def access_quarter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts granted, revoked or changed since the previous quarter's export."""
    prior_records = read_table(spark, data_dir, "access_records_prior")
    return history.drift(prior_records, _read_access_records(spark, data_dir))


def access_remediation_tracker(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    prior_review: DateLike = PRIOR_REVIEW,
    output: str | None = None,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Track which access findings are new, repeated or resolved this quarter."""
    tracker = history.RemediationTracker(
        spark, output or new_shared_subfolder(spark, "tracker")
    )
    for table, review_date in (
        ("access_records_prior", prior_review),
        ("access_records", as_of),
    ):
        findings_df = findings.all_findings(
            read_table(spark, data_dir, table), review_date, policy
        )
        tracker.merge_review(findings_df, review_date)
    return tracker.read()


def access_inherited_privilege(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """List entitlements whose non-privileged role inherits a privileged role."""
    role_links = read_table(spark, data_dir, "role_links")
    return roles.find_inherited_privilege(
        _read_access_records(spark, data_dir), role_links, policy
    )


def access_sod_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose direct or inherited roles violate a segregation-of-duties rule."""
    role_links = read_table(spark, data_dir, "role_links")
    rules = read_table(spark, data_dir, "sod_rules")
    return roles.find_sod_conflicts(
        _read_access_records(spark, data_dir), role_links, rules
    )


def access_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs linked by shared email addresses to detect secondary accounts."""
    return identities.cluster_identities(_read_access_records(spark, data_dir))


def access_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List access that is rare among users in the same department."""
    return peers.find_peer_outliers(_read_access_records(spark, data_dir))


def access_role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate roles from combinations of systems held by at least 1% of users."""
    return peers.find_common_system_sets(_read_access_records(spark, data_dir))


def access_anomaly_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rank users by how far their access and sign-ins deviate from their department's baseline."""
    events = read_table(spark, data_dir, "login_events")
    roster = read_table(spark, data_dir, "hr_roster")
    return anomalies.rank_anomalies(
        _read_access_records(spark, data_dir), events, roster, as_of, policy
    )
