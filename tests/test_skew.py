"""Tests that joins and window calculations stay correct and balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.conftest import STRESS_SETTINGS
from tickmark.plans.ordering import (
    add_window_measures,
    next_row,
    get_nth_row,
    add_global_row_number,
    previous_row,
    running_total,
)
from tickmark.plans.skew import find_hot_keys, skew_aware_join

NUM_ROWS = 2_000


def build_skewed_df(session):
    """Build a DataFrame in which 60% of rows have the key 'hot' and 20% have a null key."""
    return session.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 5 < 3 THEN 'hot' WHEN id % 5 = 3 THEN string(id div 12) END AS key",
        "nullif(pmod(hash(id), 7), 0) AS day",
        "pmod(hash(id, 1), 100) - 30 AS amount",
    )


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_aware_join_matches_plain_join(stressed, how, match_nulls):
    df = build_skewed_df(stressed)
    lookup_df = stressed.sql(
        "VALUES ('hot', 1), ('hot', 2), ('5', 3), (NULL, 4) AS t(other, found)"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.other) if match_nulls else df.key == lookup_df.other
    )
    expected_df = df.join(lookup_df, join_condition, how).drop("other")
    joined_df = skew_aware_join(
        df, lookup_df.toDF("key", "found"), ["key"], how, match_nulls=match_nulls
    )
    assert_same_rows(
        joined_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(stressed):
    df = build_skewed_df(stressed)
    lookup_df = df.groupBy("key").count()
    assert max_partition_rows(df.join(lookup_df, "key")) >= 0.6 * NUM_ROWS
    assert (
        max_partition_rows(skew_aware_join(df, lookup_df, ["key"], "inner"))
        < 0.4 * NUM_ROWS
    )


def test_skew_aware_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")


def test_find_hot_keys_detects_only_frequent_keys_by_default(spark):
    df = spark.range(3_000_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 1000) AS key"
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.largest_share == pytest.approx(1 / 3, abs=0.03)
    assert df.filter(hot_keys.test).select("key").distinct().collect() == [(-1,)]
    assert find_hot_keys(df, ["id"]) is None


def test_global_row_number_matches_unpartitioned_window(stressed):
    df = build_skewed_df(stressed)
    order_by = [F.desc("key"), F.asc_nulls_last("day"), "row_id"]
    expected_df = df.withColumn("n", F.row_number().over(Window.orderBy(*order_by)))
    numbered_df = add_global_row_number(df, order_by, "n")
    assert_same_rows(numbered_df.collect(), expected_df.collect())
    assert max_partition_rows(numbered_df) < 0.4 * NUM_ROWS


@pytest.mark.parametrize("session", ["spark", "stressed"])
@pytest.mark.parametrize("n", [1, 3, 4, NUM_ROWS])
def test_get_nth_row_below_and_above_single_task_limit(request, session, n):
    df = build_skewed_df(request.getfixturevalue(session)).select("amount", "row_id")
    assert (
        get_nth_row(df, df.columns, n, out_of=NUM_ROWS) == sorted(df.collect())[n - 1]
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_window_measures_match_native_window_across_partitions(stressed, keys):
    df = build_skewed_df(stressed)
    order_by = [F.asc_nulls_last("day"), F.desc("row_id")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.sum("amount").over(window),
        F.lag(F.struct("day")).over(window),
        F.lead(F.struct("day", "row_id")).over(window),
    )
    result_df = add_window_measures(
        df,
        keys,
        order_by,
        total=running_total("amount"),
        before=previous_row("day"),
        after=next_row("day", "row_id"),
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_window_measures_split_hot_key_into_balanced_partitions(stressed):
    session = stressed.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    result_df = add_window_measures(
        build_skewed_df(session), ["key"], ["row_id"], total=running_total("amount")
    )
    assert max_partition_rows(result_df.filter("total IS NOT NULL")) < 0.15 * NUM_ROWS
