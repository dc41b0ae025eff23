"""Inherited privilege and segregation-of-duties checks over nested roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import folded, normalise_columns, all_non_empty
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.plans.graphs import distances_between, distances_to
from tickmark.plans.skew import skew_aware_join


def _build_role_edges(role_links: DataFrame) -> DataFrame:
    edges = role_links.select(folded("role_name"), folded("included_role")).toDF(
        "src", "dst"
    )
    return edges.filter(all_non_empty("src", "dst"))


def find_inherited_privilege(
    records: DataFrame, role_links: DataFrame, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """List entitlements whose non-privileged role inherits a privileged role at any depth."""
    edges = _build_role_edges(role_links)
    privileged_roles = edges.filter(policy.is_privileged("dst")).select(
        F.col("dst").alias("target")
    )
    non_privileged_roles = (
        records.select(folded("role").alias("node"))
        .distinct()
        .filter(~policy.is_privileged("node"))
        .join(edges.select(F.col("src").alias("node")).distinct(), "node", "semi")
    )
    inherited_privileges = (
        distances_between(edges, non_privileged_roles, privileged_roles)
        .groupBy("node")
        .agg(
            F.count("*").alias("privileged_roles"),
            F.min(F.struct("hops", "target")).alias("best"),
        )
    )
    entitlements = records.select("row_id", "user_id", "system", "role")
    return skew_aware_join(
        entitlements.withColumn("node", folded("role")),
        inherited_privileges,
        ["node"],
        "inner",
    ).select(
        *entitlements.columns,
        "privileged_roles",
        F.col("best.target").alias("nearest_role"),
        "best.hops"
    )


def find_sod_conflicts(
    records: DataFrame, role_links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find users who hold both roles of a segregation-of-duties rule, across all systems.

    Each role is first mapped to the rule sides it matches, directly or by inheritance. Conflicts
    are then found by aggregating per user and rule, which avoids a self-join on each user's roles.
    """
    rule_sides = rules.select(
        "rule_id",
        "severity",
        F.posexplode(F.array(folded("role_a"), folded("role_b"))).alias(
            "side", "target"
        ),
    ).filter(all_non_empty("target"))
    distances = distances_to(_build_role_edges(role_links), rule_sides.select("target"))
    role_rule_matches = skew_aware_join(
        distances, rule_sides, ["target"], "inner", spread_by="node"
    ).select(F.col("node").alias("role"), "rule_id", "severity", "side", "hops")
    user_roles = records.select("row_id", *normalise_columns("user_id", "role")).filter(
        all_non_empty("user_id")
    )
    return (
        skew_aware_join(user_roles, role_rule_matches, ["role"], "inner")
        .groupBy("user_id", "rule_id", "severity")
        .agg(
            F.min(F.when(F.col("side") == 0, F.col("hops"))).alias("hops_a"),
            F.min(F.when(F.col("side") == 1, F.col("hops"))).alias("hops_b"),
        )
        .dropna(subset=["hops_a", "hops_b"])
    )
