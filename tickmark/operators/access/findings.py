"""The seven access controls, evaluated against every entitlement."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import (
    format_iso_date,
    time_column,
    timestamp_ntz_literal,
    whole_days_between,
)
from tickmark.functions.text import (
    ColumnOrName,
    contains_any,
    folded,
    says_no,
    format_message,
)
from tickmark.operators.access.policy import (
    STANDARD_POLICY,
    AccessPolicy,
    is_marked_terminated,
)
from tickmark.operators.controls import (
    CRITICAL,
    FINDING_COLUMNS,
    HIGH,
    MEDIUM,
    SEVERITIES,
    Control,
    apply_controls,
    count_violations,
    select_controls,
)
from tickmark.period import DateLike
from tickmark.plans.frames import to_struct_array
from tickmark.sources.layouts import ACCESS

# The `finding_type` labels used in access reports.
TERMINATED = "Terminated User — Active Access"
DORMANT = "Dormant Account"
MFA_SENSITIVE = "MFA Not Enabled — Privileged/Sensitive System"
MFA_STANDARD = "MFA Not Enabled"
EXCESS_PRIVILEGE = "Excessive Privilege — Non-IT Admin Access"
CONTRACTOR = "Contractor — Elevated Access"
DUPLICATE = "Duplicate Access — Same User, Same System"

# Sentinel for accounts with no valid login time. It exceeds every dormancy threshold in use.
NEVER_LOGGED_IN_DAYS = 9999

ACCOUNT_KEY = ("user_id", "system")

_REPORT_COLUMNS = (
    "row_id",
    "user_id",
    "name",
    "email",
    "department",
    "role",
    "system",
    "access_level",
    "last_login",
    "days_since_login",
    "status",
    "mfa_enabled",
    *FINDING_COLUMNS,
)


def days_since(last_login: ColumnOrName, as_of: DateLike) -> Column:
    """Return the whole days since the last login, or 0 if the login is after `as_of`."""
    idle_days = F.coalesce(
        whole_days_between(last_login, timestamp_ntz_literal(as_of)),
        F.lit(NEVER_LOGGED_IN_DAYS),
    )
    return F.greatest(idle_days, F.lit(0))


def with_login_recency(records: DataFrame, as_of: DateLike) -> DataFrame:
    """Parse `last_login` as a timestamp and add `days_since_login`."""
    parsed = records.withColumn("last_login", time_column(records, "last_login"))
    return parsed.withColumn("days_since_login", days_since("last_login", as_of))


def entitlement_controls(policy: AccessPolicy) -> list[Control]:
    """Return the six row-level entitlement controls, which require `days_since_login`."""
    is_terminated = is_marked_terminated()
    is_privileged = policy.is_privileged("role")
    is_high_risk = policy.is_high_risk("system")
    is_sensitive = is_privileged | is_high_risk
    mfa_disabled = says_no("mfa_enabled", policy.null_mfa_is_off)
    access_level = F.lower("access_level")
    return [
        Control(
            TERMINATED,
            broken=is_terminated,
            severity=CRITICAL,
            detail=format_message(
                "%s has left but can still use %s.", "name", "system"
            ),
            recommendation="Remove the access now and find out why the leaver process missed it.",
        ),
        Control(
            DORMANT,
            broken=(F.col("days_since_login") > policy.dormancy_days) & ~is_terminated,
            severity=F.when(is_high_risk, HIGH).otherwise(MEDIUM),
            detail=format_message(
                f"The account of %s on %s shows %s idle days; {policy.dormancy_days} are allowed.",
                "name",
                "system",
                "days_since_login",
            ),
            recommendation="Suspend the account unless the holder's manager confirms a need.",
        ),
        Control(
            MFA_SENSITIVE,
            broken=mfa_disabled & is_sensitive,
            severity=F.when(is_privileged, CRITICAL).otherwise(HIGH),
            detail=format_message(
                "A password alone lets %s act as %s on %s.", "name", "role", "system"
            ),
            recommendation="Block sign-in until a second factor has been enrolled.",
        ),
        Control(
            MFA_STANDARD,
            broken=mfa_disabled & ~is_sensitive,
            severity=MEDIUM,
            detail=format_message(
                "A password alone lets %s into %s.", "name", "system"
            ),
            recommendation="Have the holder enrol a second factor at the next sign-in.",
        ),
        Control(
            EXCESS_PRIVILEGE,
            broken=access_level.contains("admin")
            & ~policy.is_it_department("department")
            & ~is_privileged,
            severity=HIGH,
            detail=format_message(
                "%s works in %s, in an ordinary role, yet administers %s.",
                "name",
                "department",
                "system",
            ),
            recommendation="Cut the access back to what the job needs, or file a signed exception.",
        ),
        Control(
            CONTRACTOR,
            broken=(folded("department") == "contractor")
            & contains_any(access_level, ["read/write", "admin"]),
            severity=HIGH,
            detail=format_message(
                "%s is external staff and holds %s rights on %s.",
                "name",
                "access_level",
                "system",
            ),
            recommendation="Ask the sponsor why the rights are needed and give them an end date.",
        ),
    ]


def duplicate_control() -> Control:
    """Return the account-level duplicate access control, which requires `record_count`."""
    return Control(
        DUPLICATE,
        broken=F.col("record_count") > 1,
        severity=HIGH,
        detail=format_message(
            "User %s is entered %s times on %s.", "user_id", "record_count", "system"
        ),
        recommendation="Keep the one record that fits the job and withdraw the others.",
    )


def entitlement_findings(
    records: DataFrame,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
    finding_types: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate all six row-level controls, or only those in `finding_types`, on each entitlement."""
    controls = select_controls(entitlement_controls(policy), finding_types)
    return _format_findings(
        apply_controls(with_login_recency(records, as_of), controls)
    )


def duplicate_findings(records: DataFrame, as_of: DateLike) -> DataFrame:
    """Return one finding, with its `record_count`, per user and system with multiple records.

    Descriptive columns come from the first record. Each column is aggregated separately so that
    Spark can prune the unused ones before the shuffle.
    """
    detail_columns = [
        name for name in ACCESS.columns if name not in (*ACCOUNT_KEY, "access_level")
    ]
    accounts = records.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("record_count"),
        F.min("row_id").alias("row_id"),
        F.lit("Multiple").alias("access_level"),
        *(F.min_by(name, "row_id").alias(name) for name in detail_columns),
    )
    findings = with_login_recency(
        apply_controls(accounts, [duplicate_control()]), as_of
    )
    return _format_findings(findings, "record_count")


def all_findings(
    records: DataFrame, as_of: DateLike, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """Evaluate all seven controls. Terminated users are exempt only from the dormancy control."""
    duplicates = duplicate_findings(records, as_of).drop("record_count")
    return entitlement_findings(records, as_of, policy).unionByName(duplicates)


def count_findings(
    records: DataFrame, as_of: DateLike, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count `findings` per system, type and severity, in one scan and a single aggregation.

    The same aggregation counts the records per account. An account with multiple records gets its
    own row, counted as one duplicate finding. Only these rows have a non-null `user_id`.
    """
    match_all_control = replace(
        duplicate_control(), broken=F.lit(True), detail=F.lit("")
    )
    controls = [*entitlement_controls(policy), match_all_control]
    is_account_row = F.col("finding_type") == DUPLICATE
    account_user_id = F.when(is_account_row, F.col("user_id")).alias("user_id")
    return (
        apply_controls(with_login_recency(records, as_of), controls)
        .groupBy(account_user_id, "system", "finding_type", "severity")
        .count()
        .filter(~is_account_row | (F.col("count") > 1))
        .withColumn("findings", F.when(is_account_row, 1).otherwise(F.col("count")))
        .drop("count")
    )


def compare_policies(
    records: DataFrame, as_of: DateLike, policy: AccessPolicy, proposed: AccessPolicy
) -> DataFrame:
    """Return the findings that the proposed policy would add, clear or change in severity.

    Both policies are evaluated in one scan, without a join. Duplicate findings are omitted because
    they do not depend on the policy.
    """
    outcomes = to_struct_array(
        {
            "finding_type": before.finding_type,
            "severity_before": F.when(before.broken, before.severity),
            "severity_after": F.when(after.broken, after.severity),
        }
        for before, after in zip(
            entitlement_controls(policy), entitlement_controls(proposed)
        )
    )
    before = F.col("severity_before")
    after = F.col("severity_after")
    effect = (
        F.when(before.isNull(), "new")
        .when(after.isNull(), "cleared")
        .otherwise("regraded")
    )
    entitlement_columns = ("user_id", "role", "system")
    return (
        with_login_recency(records, as_of)
        .select("row_id", *entitlement_columns, F.inline(outcomes))
        .filter(~F.equal_null(before, after))
        .select(
            "row_id",
            "finding_type",
            *entitlement_columns,
            effect.alias("effect"),
            before,
            after,
        )
    )


def _format_findings(findings: DataFrame, *extra_columns: str) -> DataFrame:
    return findings.withColumn("last_login", format_iso_date("last_login")).select(
        *_REPORT_COLUMNS, *extra_columns
    )


def count_findings_by_account(
    records: DataFrame, as_of: DateLike, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count the findings of all seven controls per `user_id` and `system`, in one scan.

    Returns `record_count`, `flagged_records`, `findings` and one count per severity. A duplicate
    finding flags only the account's first record.
    """
    row_controls = entitlement_controls(policy)
    account_controls = [duplicate_control()]
    is_flagged = F.col("findings") > 0
    severity_by_column = {"findings": None} | {
        level.lower(): level for level in SEVERITIES
    }
    accounts = (
        with_login_recency(records, as_of)
        .withColumns(
            {
                name: count_violations(row_controls, level)
                for name, level in severity_by_column.items()
            }
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_flagged).alias("flagged_records"),
            F.min_by(is_flagged, "row_id").alias("first_is_flagged"),
            *(F.sum(name).alias(name) for name in severity_by_column),
        )
    )
    newly_flagged = F.when(F.col("first_is_flagged"), 0).otherwise(
        count_violations(account_controls)
    )
    return accounts.select(
        *ACCOUNT_KEY,
        "record_count",
        (F.col("flagged_records") + newly_flagged).alias("flagged_records"),
        *(
            (F.col(name) + count_violations(account_controls, level)).alias(name)
            for name, level in severity_by_column.items()
        ),
    )
