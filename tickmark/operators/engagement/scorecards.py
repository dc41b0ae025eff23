"""Per-person and per-system scorecards that combine findings from several audit areas.

Each area is aggregated to one row per person or system before any join, so skewed logins or
systems need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide, sum_or_zero
from tickmark.functions.text import folded, normalise_columns
from tickmark.operators.access.findings import count_findings_by_account
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.access.summaries import count_findings_per_user
from tickmark.operators.changes.exceptions import with_exception_counts
from tickmark.operators.controls import CRITICAL, count_violations
from tickmark.operators.risk.exceptions import (
    build_governance_controls,
    with_mitigation_age,
)
from tickmark.operators.risk.scoring import score_risks
from tickmark.operators.roster import employees, resolve_login_owners
from tickmark.period import DateLike
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_global_row_number


def _union_and_sum(dfs: list[DataFrame], key_col: str) -> DataFrame:
    unioned_df = union_all(dfs)
    return unioned_df.groupBy(key_col).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in unioned_df.columns
            if name != key_col
        )
    )


def compute_person_exposure(
    access_df: DataFrame,
    change_log_df: DataFrame,
    risk_register_df: DataFrame,
    roster_df: DataFrame,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rank employees by findings on their access, changes they implemented and risks they own."""
    change_counts_df = with_exception_counts(change_log_df).select(
        folded("implemented_by").alias("login"),
        F.col("exceptions").alias("change_findings"),
        F.col("critical").alias("critical_findings"),
    )
    controls = build_governance_controls()
    risk_counts_df = with_mitigation_age(score_risks(risk_register_df), as_of).select(
        folded("owner").alias("login"),
        count_violations(controls).alias("risk_findings"),
        count_violations(controls, CRITICAL).alias("critical_findings"),
    )
    login_counts_df = (
        _union_and_sum([change_counts_df, risk_counts_df], "login")
        .join(resolve_login_owners(roster_df), "login")
        .drop("login", "terminated_at")
    )
    user_counts_df = count_findings_per_user(
        count_findings_by_account(access_df, as_of, policy)
    )
    access_counts_df = user_counts_df.withColumnRenamed("findings", "access_findings")
    user_totals_df = _union_and_sum([access_counts_df, login_counts_df], "user_id")
    total_findings = (
        F.col("access_findings") + F.col("change_findings") + F.col("risk_findings")
    )
    flagged_employees_df = user_totals_df.filter(total_findings > 0).join(
        employees(roster_df, "full_name"), "user_id"
    )
    count_cols = (
        "access_findings",
        "change_findings",
        "risk_findings",
        "critical_findings",
    )
    return add_global_row_number(
        flagged_employees_df.select("user_id", "full_name", *count_cols),
        [F.desc("critical_findings"), total_findings.desc(), "user_id"],
        "exposure_rank",
    )


def build_system_scorecard(
    access_df: DataFrame,
    change_log_df: DataFrame,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the fractions of entitlements and of changes that have findings, per system."""
    access_counts_df = count_findings_by_account(access_df, as_of, policy).select(
        *normalise_columns("system"),
        F.col("record_count").alias("entitlements"),
        F.col("flagged_records").alias("flagged_entitlements"),
        F.col("critical").alias("critical_findings"),
    )
    change_counts_df = with_exception_counts(change_log_df).select(
        *normalise_columns("system"),
        F.lit(1).alias("changes"),
        (F.col("exceptions") > 0).cast("int").alias("flagged_changes"),
        F.col("critical").alias("critical_findings"),
    )
    return _union_and_sum([access_counts_df, change_counts_df], "system").select(
        "system",
        "entitlements",
        "flagged_entitlements",
        "changes",
        "flagged_changes",
        "critical_findings",
        safe_divide("flagged_entitlements", "entitlements").alias("access_rate"),
        safe_divide("flagged_changes", "changes").alias("change_rate"),
    )
