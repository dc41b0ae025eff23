"""Reconciliation of access with HR: terminated users, orphaned accounts and their managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import timestamp_ntz_literal, whole_days_between
from tickmark.functions.text import folded, normalise_columns
from tickmark.operators.access.policy import is_marked_terminated
from tickmark.operators.access.summaries import count_findings_per_user
from tickmark.operators.roster import (
    ACCESS_REMOVAL_HOURS,
    employees,
    is_employed,
    is_past_removal_deadline,
)
from tickmark.period import DateLike
from tickmark.plans.hierarchy import (
    find_nearest_eligible_ancestor,
    sum_descendant_weights,
)
from tickmark.plans.skew import skew_aware_join


def reconcile_with_hr(
    records: DataFrame, roster: DataFrame, as_of: DateLike
) -> DataFrame:
    """Return entitlements that are orphaned, overdue for removal or terminated only in the export."""
    hr_records = employees(roster, "terminated_at").withColumnRenamed(
        "user_id", "employee"
    )
    entitlements = records.select("row_id", "user_id", "system", "status")
    as_of_ts = timestamp_ntz_literal(as_of)
    is_overdue = is_past_removal_deadline(as_of_ts)
    issue = (
        F.when(F.isnull("record_id"), "No HR record")
        .when(is_overdue, f"Not removed within {ACCESS_REMOVAL_HOURS} hours")
        .when(is_marked_terminated() & is_employed(as_of), "Terminated only in export")
    )
    return (
        skew_aware_join(
            entitlements.withColumn("employee", folded("user_id")),
            hr_records,
            ["employee"],
        )
        .select(
            *entitlements.columns,
            issue.alias("issue"),
            "terminated_at",
            F.when(is_overdue, whole_days_between("terminated_at", as_of_ts)).alias(
                "days_since_termination"
            ),
        )
        .filter(F.isnotnull("issue"))
    )


def _build_manager_edges(roster: DataFrame, *columns: str) -> DataFrame:
    return employees(roster, "manager_id", *columns).select(
        F.col("user_id").alias("node"), folded("manager_id").alias("parent"), *columns
    )


def assign_reviewers(
    records: DataFrame, roster: DataFrame, as_of: DateLike
) -> DataFrame:
    """Assign each employee's recertification to the nearest manager who is still employed.

    Users never certify their own access. The reviewer is null if the management chain ends or
    cycles before reaching an eligible manager.
    """
    edges = _build_manager_edges(roster, "terminated_at").select(
        "node", "parent", is_employed(as_of).alias("eligible")
    )
    reviewers = find_nearest_eligible_ancestor(edges).toDF(
        "user_id", "reviewer_id", "levels_up"
    )
    entitlement_counts = records.groupBy(*normalise_columns("user_id")).agg(
        F.count("*").alias("entitlements")
    )
    return entitlement_counts.join(employees(roster), "user_id", "semi").join(
        reviewers, "user_id", "left"
    )


def findings_by_manager(finding_counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll up findings over each manager's direct and indirect reports, excluding their own."""
    edges = _build_manager_edges(roster)
    weighted_nodes = (
        edges.join(
            count_findings_per_user(finding_counts).withColumnRenamed(
                "user_id", "node"
            ),
            "node",
            "left",
        )
        .withColumn("staff", F.lit(1).cast("long"))
        .withColumn("staff_with_findings", F.isnotnull("findings").cast("long"))
        .fillna(0)
    )
    count_columns = ["staff", "staff_with_findings", "findings", "critical_findings"]
    descendant_totals = sum_descendant_weights(weighted_nodes, count_columns)
    direct_reports = (
        edges.filter(F.col("parent") != F.col("node"))
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("direct_reports"))
    )
    return direct_reports.join(descendant_totals, "node").withColumnRenamed(
        "node", "manager_id"
    )
