"""Entitlement listing and summary metrics for an access review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import format_iso_date, time_column
from tickmark.functions.numbers import sum_or_zero
from tickmark.functions.text import normalise_columns
from tickmark.operators.access.findings import with_login_recency
from tickmark.operators.access.policy import (
    STANDARD_POLICY,
    AccessPolicy,
    is_marked_terminated,
)
from tickmark.operators.controls import ALL, SEVERITIES, severity_count_columns
from tickmark.period import DateLike
from tickmark.plans.frames import aggregate_rows, constant_rows, union_all

CANDIDATE_THRESHOLDS = (30, 60, 90, 180, 365)

# 2**14 registers give a standard error of 0.8%, and small counts are nearly exact.
_HLL_LG_CONFIG_K = 14


def list_entitlements(records: DataFrame) -> DataFrame:
    """Return all entitlements with `last_login` formatted as an ISO date or null."""
    return records.withColumn(
        "last_login", format_iso_date(time_column(records, "last_login"), None)
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Cross-tabulate findings by type and severity."""
    return findings.groupBy("finding_type").agg(
        *severity_count_columns(), F.count("*").alias("total")
    )


def compute_review_totals(account_counts: DataFrame) -> DataFrame:
    """Aggregate per-account counts into one row, with exact counts of affected users and systems."""
    has_findings = F.col("findings") > 0
    return account_counts.agg(
        sum_or_zero("record_count").alias("records_tested"),
        *(
            sum_or_zero(col_name).alias(col_name)
            for col_name in ("findings", *map(str.lower, SEVERITIES))
        ),
        F.count_distinct(F.when(has_findings, F.col("user_id"))).alias(
            "affected_users"
        ),
        F.count_distinct(F.when(has_findings, F.col("system"))).alias(
            "flagged_systems"
        ),
    )


def count_findings_per_user(account_counts: DataFrame) -> DataFrame:
    """Return `findings` and `critical_findings` for each normalised `user_id` with findings."""
    return (
        account_counts.filter(F.col("findings") > 0)
        .groupBy(*normalise_columns("user_id"))
        .agg(
            F.sum("findings").alias("findings"),
            F.sum("critical").alias("critical_findings"),
        )
    )


def compute_dormancy_by_threshold(
    records: DataFrame,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count dormant entitlements and users per threshold, split by high-risk and other systems.

    A user counts as dormant if any of their accounts is, so pre-aggregating to one row per user
    and risk group covers every threshold without a distinct count.
    """
    days_since_login = F.col("days_since_login")
    user_counts = (
        with_login_recency(records.filter(~is_marked_terminated()), as_of)
        .groupBy("user_id", policy.is_high_risk("system").alias("high_risk"))
        .agg(
            F.count("*").alias("entitlements"),
            *(
                F.count_if(days_since_login > days).alias(f"over_{days}")
                for days in thresholds
            ),
        )
    )

    def build_threshold_row(days: int, high_risk: bool) -> dict:
        in_risk_group = F.col("high_risk") == high_risk
        dormant_count = F.col(f"over_{days}")
        return {
            "threshold_days": days,
            "high_risk": high_risk,
            "entitlements": sum_or_zero(F.when(in_risk_group, F.col("entitlements"))),
            "dormant": sum_or_zero(F.when(in_risk_group, dormant_count)),
            "dormant_users": F.count(
                F.when(in_risk_group & (dormant_count > 0), F.col("user_id"))
            ),
        }

    return aggregate_rows(
        user_counts,
        (
            build_threshold_row(days, high_risk)
            for days in thresholds
            for high_risk in (True, False)
        ),
    )


def user_sketch_agg() -> Column:
    """Aggregate non-null `user_id` values into a mergeable HyperLogLog sketch."""
    # Hash the IDs first because the sketch ignores empty strings, which count as user IDs here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull("user_id"), F.xxhash64("user_id")), _HLL_LG_CONFIG_K
    )


def estimate_affected_users(findings: DataFrame) -> DataFrame:
    """Estimate the distinct users with findings by system and type, with all subtotals.

    Sketches are built once at the finest grain, then merged to compute the subtotals.
    """
    sketches = findings.groupBy(*normalise_columns("system"), "finding_type").agg(
        F.count("*").alias("findings"), user_sketch_agg().alias("users")
    )
    for dimension in ("system", "finding_type"):
        sketches = sketches.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL)))
        )
    grand_total = constant_rows(
        findings.sparkSession,
        [(ALL, ALL, 0)],
        "system string, finding_type string, findings long",
    )
    return (
        union_all([sketches, grand_total])
        .groupBy("system", "finding_type")
        .agg(
            F.sum("findings").alias("findings"),
            F.hll_sketch_estimate(F.hll_union_agg("users", True)).alias("approx_users"),
        )
    )
