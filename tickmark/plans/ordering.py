"""Row numbers, running totals and lag/lead over windows too large for a single task.

Spark processes each window partition in one task. These functions instead range-partition the data
evenly, compute within each partition, and carry one value per partition across the boundaries.
Every `order` must be a total ordering, so it normally ends with a unique column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tickmark.functions.text import ColumnOrName, as_column
from tickmark.plans.skew import find_hot_keys, get_hot_key_threshold
from tickmark.plans.staging import materialize

_PARTITION_ID_COLUMN = "_slice"
_SEQUENCE_COLUMN = "_serial"


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding a partition ID and a consecutive per-partition sequence.

    Spark resamples the range boundaries on every evaluation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _PARTITION_ID_COLUMN: F.spark_partition_id(),
                _SEQUENCE_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using one range shuffle."""
    partitioned_df = _range_partition_and_sort(df, order)
    partition_stats = partitioned_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.min(_SEQUENCE_COLUMN), F.count("*")
    )
    offsets, preceding_rows = {}, 0
    # This collects only one row per shuffle partition.
    for partition_id, min_sequence, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = preceding_rows + 1 - min_sequence
        preceding_rows += row_count
    offsets_sql = ",".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(
        f"{_SEQUENCE_COLUMN} + array({offsets_sql})[{_PARTITION_ID_COLUMN}]"
    )
    return partitioned_df.withColumn(output_col, row_number).drop(
        _PARTITION_ID_COLUMN, _SEQUENCE_COLUMN
    )


def get_nth_row(df: DataFrame, order: Sequence[str], n: int, out_of: int) -> Row:
    """Return the `order` columns of the n-th row in ascending order; `out_of` is the row count."""
    keys_df = df.select(*order)
    if out_of <= get_hot_key_threshold(df.sparkSession):
        return keys_df.orderBy(*order).limit(n).agg(F.max(F.struct(*order))).first()[0]
    return (
        add_global_row_number(keys_df, order, "_number")
        .filter(F.col("_number") == n)
        .select(*order)
        .first()
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed for a group spanning several range partitions."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's local value from the rows in its own partition."""
    summary: Column
    """The per-partition aggregate that the other partitions need."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a partition's carry-in value from the summaries of its group's partitions."""
    combine: Callable[[Column, Column], Column]
    """Combines the local and carry-in values into the final result."""


def running_total(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row. The value must not be null."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return the previous row's columns as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=F.lag(row).over,
        summary=F.max_by(row, _SEQUENCE_COLUMN),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return the next row's columns as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=F.lead(row).over,
        summary=F.min_by(row, _SEQUENCE_COLUMN),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Forward-fill: return the last non-null value up to and including the current row."""
    start, value = Window.unboundedPreceding, as_column(value)
    return WindowMeasure(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_SEQUENCE_COLUMN))),
        across=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(start, -1)
        ),
        combine=F.coalesce,
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order`.

    Rows with hot keys are range-partitioned, and the rest use a regular window. If there are no
    keys, the whole DataFrame is range-partitioned.
    """
    if not keys:
        return _add_measures_across_partitions(df, keys, order, measures)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {name: measure.within(window) for name, measure in measures.items()}
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumns(window_cols)
    hot_df = _add_measures_across_partitions(
        df.filter(hot_keys.test), keys, order, measures
    )
    return df.filter(~hot_keys.test).withColumns(window_cols).unionByName(hot_df)


def _add_measures_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    partitioned_df = _range_partition_and_sort(df, [*keys, *order]).withColumn(
        "_piece", F.struct(_PARTITION_ID_COLUMN, *keys)
    )
    summary_window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        f"_piece.{_PARTITION_ID_COLUMN}"
    )
    carry_df = (
        partitioned_df.groupBy("_piece")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            "_piece",
            F.struct(
                *(
                    measure.across(F.col(name), summary_window).alias(name)
                    for name, measure in measures.items()
                )
            ).alias("_received"),
        )
    )
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *keys).orderBy(
        _SEQUENCE_COLUMN
    )
    # Safe to broadcast: each `_piece` starts at a partition boundary or a hot key, so there are at
    # most three per shuffle partition.
    return partitioned_df.join(F.broadcast(carry_df), "_piece").select(
        *df.columns,
        *(
            measure.combine(
                measure.within(local_window), as_column(f"_received.{name}")
            ).alias(name)
            for name, measure in measures.items()
        ),
    )
