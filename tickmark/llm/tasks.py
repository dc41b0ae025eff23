"""Helpers for running Python functions in Spark tasks over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickmark.llm.arrays import iter_batch_slices
from tickmark.plans.workers import BATCH_BYTES, prepare_workers

_ROWS_PER_BATCH = 4096


def apply_batch_udf(
    func: Callable[..., pa.Array | list], return_type: str, *columns: Column
) -> Column:
    """Apply a vectorized UDF to Arrow arrays, slicing batches by the first column's byte size."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(arrays[0], BATCH_BYTES):
                yield pa.array(
                    func(*(array[batch_slice] for array in arrays)), arrow_type
                )

    return F.arrow_udf(apply, spark_type)(*columns)


def apply_scalar_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply a row-at-a-time UDF to the Python values of the given columns."""

    def apply_to_rows(*arrays: pa.Array) -> list:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return apply_batch_udf(apply_to_rows, return_type, *columns)


def map_batches(df: DataFrame, func: Callable[..., Iterable], schema: str) -> DataFrame:
    """Map each batch of input columns to output columns of any length.

    Batches are sliced by the first column's byte size.
    """
    return flat_map_batches(df, lambda *columns: [func(*columns)], schema)


def flat_map_batches(
    df: DataFrame, func: Callable[..., Iterable[Iterable]], schema: str
) -> DataFrame:
    """Like `map_batches`, but `func` returns any number of output batches per input batch."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.column(0), BATCH_BYTES):
                for columns in func(*batch[batch_slice].columns):
                    yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each partition's iterator of row tuples to output row tuples."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*results)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Repartition by an integer key and map tables of complete groups to columns of any length.

    Small groups are batched into one table, in key order. The caller must bound the group size.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_key(batches, key):
            yield pa.record_batch(list(func(groups)), arrow_schema)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        elif buffered and buffered[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(buffered)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
