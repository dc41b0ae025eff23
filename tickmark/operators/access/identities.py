"""Identity resolution: find dissimilar user IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import normalise_columns, all_non_empty
from tickmark.operators.access.policy import is_marked_terminated
from tickmark.plans.graphs import connected_components
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize


def cluster_identities(records: DataFrame) -> DataFrame:
    """Cluster user IDs transitively by shared email, and count the terminated IDs per cluster.

    Each ID is linked only to the minimum ID for its email rather than to every other ID, so an
    email shared by n IDs produces n edges.
    """
    user_emails = materialize(
        records.groupBy(*normalise_columns("user_id", "email"))
        .agg(F.bool_or(is_marked_terminated()).alias("is_terminated"))
        .filter(all_non_empty("user_id"))
    )
    users_with_email = user_emails.filter(all_non_empty("email")).select(
        F.col("user_id").alias("src"), "email"
    )
    shared_emails = (
        users_with_email.groupBy("email")
        .agg(F.min("src").alias("dst"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = skew_aware_join(
        users_with_email, shared_emails, ["email"], "inner", spread_by="src"
    )
    components = connected_components(edges)
    statuses = user_emails.groupBy("user_id").agg(
        F.bool_or("is_terminated").alias("is_terminated")
    )
    members = materialize(
        components.withColumnRenamed("node", "user_id").join(statuses, "user_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if("is_terminated").alias("terminated_ids"),
    )
    return skew_aware_join(
        members, clusters, ["component"], "inner", spread_by="user_id"
    ).select("user_id", "cluster_id", "cluster_size", "is_terminated", "terminated_ids")
