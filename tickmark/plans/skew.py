"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here
the lookup side is usually an aggregate on the join key, which prevents that, so hot keys are
salted explicitly.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.tickmark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the threshold; enough to estimate its size within 10%.
_HOT_KEY_SAMPLE_HITS = 100
# Salts hash to arbitrary partitions, so each must hold a fraction of one to balance the load.
_SALTS_PER_PARTITION = 16
_SALT_COLUMN = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is distributed across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class HotKeys(NamedTuple):
    """A predicate that matches hot keys, and the fraction of rows with the most frequent key."""

    test: Column
    largest_share: float


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find the keys that exceed the row threshold and would fill half a shuffle partition.

    There can be at most two such keys per partition, which bounds what the driver collects. Counts
    are estimated from a small sample, which affects only data distribution, never results.
    """
    if is_broadcastable(df):
        return None
    threshold = get_hot_key_threshold(df.sparkSession)
    max_hot_keys = 2 * _get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    sample_df = df.sample(fraction, seed=0).select(key_hash.alias("key"))
    frequent_keys = (
        sample_df.rollup("key").count().filter(F.col("count") > threshold * fraction)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(max_hot_keys + 1))
    sample_size = counts.pop(None, 0)
    hot_hashes = [
        key for key, count in counts.items() if count > sample_size / max_hot_keys
    ]
    return (
        HotKeys(key_hash.isin(hot_hashes), max(counts.values()) / sample_size)
        if hot_hashes
        else None
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str = "row_id",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key.

    A small `lookup_df` is left for Spark to broadcast. Otherwise this is a shuffle join in which
    only the hot keys are salted. The salt is derived from `spread_by`, a column of `df` that
    varies within a key.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the copies that salting makes")
    num_salts = None if is_broadcastable(lookup_df) else _salts_per_key(df, keys)
    if num_salts is None:
        return _join_on_keys(df, lookup_df, keys, how, match_nulls)
    # Use a hash rather than a random salt, so a retried task sends each row to the same partition.
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_on_keys(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, match_nulls
    ).drop(_SALT_COLUMN)


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return None
    partitions_filled = hot_keys.largest_share * _get_shuffle_partitions(
        df.sparkSession
    )
    return F.when(
        hot_keys.test, math.ceil(partitions_filled * _SALTS_PER_PARTITION)
    ).otherwise(1)


def _join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    if not match_nulls:
        return df.join(lookup_df, list(keys), how)
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.equal_null(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
