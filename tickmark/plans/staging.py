"""Materialization of intermediate results to shared storage, so they survive executor loss.

Parquet is preferred to `DataFrame.checkpoint` because it allows column pruning and gives Spark
accurate size statistics for planning downstream joins.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickmark.storage import ScratchFolder, escape_glob, get_shared_folder

_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)
_persistent_scratch: dict[str, ScratchFolder] = {}
_staged_locations: WeakKeyDictionary[DataFrame, tuple[ScratchFolder, str]] = (
    WeakKeyDictionary()
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    if scoped := _scoped_scratch.get():
        return scoped
    parent = get_shared_folder(spark)
    if parent not in _persistent_scratch:
        _persistent_scratch[parent] = ScratchFolder(spark)
    return _persistent_scratch[parent]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within the block when it exits.

    Outside a scope, intermediate tables are kept until Spark exits, since a returned DataFrame may
    read them at any time.
    """
    scratch = ScratchFolder(spark)
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    return f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_to_scratch(frame, _get_scratch_folder(frame.sparkSession))


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so a join on it shuffles only the other side.

    There is one bucket per shuffle partition. Spark uses bucketing only for catalog tables, so a
    table is registered and then dropped as soon as the DataFrame has been created.
    """
    spark = frame.sparkSession
    name = f"tickmark_{uuid.uuid4().hex}"
    scratch = _get_scratch_folder(spark)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    # Without concurrent writers, Spark sorts a task's rows even if it writes only one bucket.
    with _temporary_conf(spark, _MAX_WRITERS_SETTING, "2"):
        writer.saveAsTable(
            name, "parquet", path=scratch.full_path(name), __globPaths__=False
        )
    try:
        staged_df = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    _staged_locations[staged_df] = scratch, name
    return staged_df


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate tables it staged."""
    outer_scratch = _get_scratch_folder(spark)
    with staging_scope(spark):
        return _write_to_scratch(build(), outer_scratch)


def _write_to_scratch(frame: DataFrame, scratch: ScratchFolder) -> DataFrame:
    spark, name = frame.sparkSession, uuid.uuid4().hex
    frame.write.parquet(f"{scratch.path}/{name}")
    staged_df = spark.read.schema(frame.schema).parquet(
        escape_glob(f"{scratch.path}/{name}")
    )
    _staged_locations[staged_df] = scratch, name
    return staged_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards.

    DataFrames that were not materialized, or were already released, are ignored.
    """
    for frame in frames:
        if frame in _staged_locations:
            scratch, name = _staged_locations.pop(frame)
            scratch.discard(name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they accumulate on executor disks until the next garbage collection.
    """
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    staged_df = materialize(frame.observe(observation, *metric_cols))
    return staged_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    staged_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return staged_df, metrics["rows"]


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently, so stragglers do not leave executors idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
