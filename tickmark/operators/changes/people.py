"""Employment, access and independence checks for the people named on change tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import time_column
from tickmark.functions.text import (
    contains_any,
    folded,
    normalise_columns,
    all_non_empty,
)
from tickmark.operators.roster import resolve_login_owners
from tickmark.plans.frames import to_struct_array
from tickmark.plans.graphs import strongly_connected_components, join_edge_endpoints
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

# Committee and service accounts, which do not appear in the HR roster.
SHARED_ACCOUNTS = ("change.board", "deploy.robot")

_DUTY_COLUMNS = {
    "requester": ("requested_by", "request_date"),
    "approver": ("approved_by", "approval_date"),
    "implementer": ("implemented_by", "implementation_date"),
}


def check_actors(
    log: DataFrame, roster: DataFrame, shared_accounts: Sequence[str] = SHARED_ACCOUNTS
) -> DataFrame:
    """Return ticket actions performed by a login not on the roster or after termination."""
    duties = to_struct_array(
        {
            "duty": duty,
            "login": folded(actor_col),
            "acted_at": time_column(log, date_col),
        }
        for duty, (actor_col, date_col) in _DUTY_COLUMNS.items()
    )
    actions = log.select("row_id", F.inline(duties)).filter(
        ~F.col("login").isin("", *shared_accounts)
    )
    issue = F.when(F.isnull("user_id"), "Not on roster").when(
        F.col("acted_at") > F.col("terminated_at"), "Already terminated"
    )
    return (
        skew_aware_join(actions, resolve_login_owners(roster), ["login"])
        .withColumns({"actor": F.col("login"), "issue": issue})
        .filter(F.isnotnull("issue"))
        .select(
            "row_id", "duty", "actor", "acted_at", "issue", "user_id", "terminated_at"
        )
    )


def check_implementer_access(
    log: DataFrame, access_records: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return completed changes whose implementer has no write access in the access export.

    A finding means either the export is incomplete or the change was made under another account.
    """
    completed_changes = (
        log.filter(folded("status") == "completed")
        .withColumns({"login": folded("implemented_by"), "system": folded("system")})
        .select("row_id", "change_id", "login", "system")
        .filter(all_non_empty("system"))
    )
    employee_changes = skew_aware_join(
        completed_changes, resolve_login_owners(roster), ["login"], "inner"
    )
    permissions = access_records.groupBy(*normalise_columns("user_id", "system")).agg(
        F.bool_or(contains_any(folded("access_level"), ["write", "admin"])).alias(
            "can_write"
        )
    )
    issue = F.when(F.isnull("can_write"), "No access").when(
        ~F.col("can_write"), "No write access"
    )
    return (
        skew_aware_join(employee_changes, permissions, ["user_id", "system"])
        .withColumns({"implementer": F.col("login"), "issue": issue})
        .filter(F.isnotnull("issue"))
        .select("row_id", "change_id", "implementer", "user_id", "system", "issue")
    )


def find_approval_rings(log: DataFrame) -> DataFrame:
    """Find groups of people who approve each other's requests, with approval counts per member.

    A ring is a strongly connected component of the approver-to-requester graph.
    """
    edges = materialize(
        log.groupBy(
            folded("approved_by").alias("src"), folded("requested_by").alias("dst")
        )
        .agg(F.count("*").alias("approvals"))
        .filter(all_non_empty("src", "dst") & (F.col("src") != F.col("dst")))
    )
    ring_edges = join_edge_endpoints(
        edges, strongly_connected_components(edges), "component"
    ).filter(F.col("src_component") == F.col("dst_component"))
    approver = F.col("src")
    requester = F.col("dst")
    approval_count = F.col("approvals")
    both_directions = to_struct_array(
        [
            {
                "person": approver,
                "partner": requester,
                "given": approval_count,
                "received": 0,
            },
            {
                "person": requester,
                "partner": approver,
                "given": 0,
                "received": approval_count,
            },
        ]
    )
    members = materialize(
        ring_edges.select(
            F.col("src_component").alias("ring"), F.inline(both_directions)
        )
        .groupBy("ring", "person", "partner")
        .agg(F.sum("given").alias("given"), F.sum("received").alias("received"))
        .groupBy("ring", "person")
        .agg(
            F.sum("given").alias("approvals_given"),
            F.sum("received").alias("approvals_received"),
            F.count_if(F.least("given", "received") > 0).alias("mutual_partners"),
        )
    )
    rings = members.groupBy("ring").agg(
        F.min("person").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return skew_aware_join(
        members, rings, ["ring"], "inner", spread_by="person"
    ).select(
        "person",
        "ring_id",
        "ring_size",
        "approvals_given",
        "approvals_received",
        "mutual_partners",
    )
