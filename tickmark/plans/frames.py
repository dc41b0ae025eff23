"""Shared helpers for building and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    struct_array = F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(struct_type)
    )
    df = spark.range(1, numPartitions=1).select(F.inline(struct_array))
    # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins with it.
    return df if records else df.limit(0)


def zero_fill_totals(grid: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join totals onto a fixed grid, filling missing values with zero.

    `totals` must be grouped by grid columns and hold no other keys, which bounds the broadcast size.
    """
    join_keys = [name for name in grid.columns if name in totals.columns]
    return grid.join(F.broadcast(totals), join_keys, "left").fillna(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with disjoint columns and at most one row each into exactly one row."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def to_struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs for `inline` from mappings of field name to column or literal."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute rows of global aggregates in one pass. All rows are returned even if `df` is empty."""
    return df.agg(to_struct_array(rows).alias("rows")).select(F.inline("rows"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row according to `order_by`.

    Partial aggregation reduces a hot key to one row per partition before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_latest")).select(*keys, "_latest.*")
