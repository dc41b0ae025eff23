"""Peer-group analysis: rare entitlements and frequently co-occurring systems."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide
from tickmark.functions.text import normalise_columns, all_non_empty
from tickmark.operators.access.findings import ACCOUNT_KEY
from tickmark.plans.frames import constant_rows
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_count

_GRANT_KEY = ("department", "system", "access_level")


def with_peer_counts(grants: DataFrame) -> DataFrame:
    """Add `holders` (users in the department with the same grant) and `department_users`.

    Expects distinct rows of `department`, `user_id`, `system` and `access_level`.
    """
    department_sizes = grants.groupBy("department").agg(
        F.count_distinct("user_id").alias("department_users")
    )
    holder_counts = grants.groupBy(*_GRANT_KEY).agg(F.count("*").alias("holders"))
    peer_counts = skew_aware_join(
        holder_counts, department_sizes, ["department"], "inner", spread_by="system"
    )
    return skew_aware_join(
        grants, peer_counts, _GRANT_KEY, "inner", spread_by="user_id"
    )


def find_peer_outliers(
    records: DataFrame, min_department_size: int = 10, rarity_ratio: int = 1_000
) -> DataFrame:
    """Return grants held by only one user in a department, or at most 1 in `rarity_ratio` users."""
    columns = ("department", "user_id", "system", "access_level")
    grants = materialize(
        records.select(*normalise_columns(*columns))
        .filter(all_non_empty(*columns))
        .distinct()
    )
    holders = F.col("holders")
    department_size = F.col("department_users")
    return (
        with_peer_counts(grants)
        .filter(
            (department_size >= min_department_size)
            & ((holders == 1) | (holders * rarity_ratio <= department_size))
        )
        .select(
            *columns,
            holders,
            department_size,
            safe_divide(holders, department_size).alias("peer_share"),
        )
    )


def find_common_system_sets(
    records: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent itemsets of two or more systems that meet `min_support` and have 2+ users.

    These are candidates for standard roles; `is_maximal` marks those with no frequent superset.
    """
    accounts = materialize(
        records.select(*normalise_columns(*ACCOUNT_KEY))
        .filter(all_non_empty(*ACCOUNT_KEY))
        .distinct()
    )
    user_count = accounts.select("user_id").distinct().count()
    itemsets = _mine_frequent_itemsets(
        accounts, min_users=max(2, math.ceil(user_count * min_support))
    )
    # An itemset has a frequent superset if and only if it has one with exactly one more system.
    non_maximal = itemsets.select(
        "systems", F.explode("systems").alias("left_out")
    ).select(
        F.array_remove("systems", F.col("left_out")).alias("systems"),
        F.lit(False).alias("is_maximal"),
    )
    return (
        itemsets.select(
            "systems",
            F.size("systems").alias("set_size"),
            "users",
            safe_divide("users", F.lit(user_count)).alias("support"),
        )
        .join(non_maximal.distinct(), "systems", "left")
        .fillna({"is_maximal": True})
    )


def _mine_frequent_itemsets(accounts: DataFrame, min_users: int) -> DataFrame:
    """Run FP-growth over each user's systems.

    Infrequent systems are pruned first. This does not affect any count, and it keeps baskets small
    even for a service account with access to every system.
    """
    frequent_systems = (
        accounts.groupBy("system").count().filter(F.col("count") >= min_users)
    )
    baskets, basket_count = materialize_with_count(
        skew_aware_join(
            accounts, frequent_systems, ["system"], "semi", spread_by="user_id"
        )
        .groupBy("user_id")
        .agg(F.collect_list("system").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    spark = accounts.sparkSession
    if basket_count < min_users:
        return constant_rows(spark, [], "systems array<string>, users long")
    # FP-growth uses ceil(minSupport * basket_count); subtracting 0.5 absorbs floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_users - 0.5) / basket_count,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    return materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.size("items") > 1)
        .select(F.sort_array("items").alias("systems"), F.col("freq").alias("users"))
    )
