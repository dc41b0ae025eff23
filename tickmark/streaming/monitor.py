"""Base classes and helpers for monitors: query startup, recovery and incremental aggregation."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickmark.plans.staging import staging_scope
from tickmark.storage import is_local

# State grows with the data, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against chained aggregations dropping late rows behind a watermark. No
    # monitor sets a watermark, so it is safe to disable.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_query_start_lock = Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults only during query startup, when Spark copies the session config."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each partition has its own state store, and Spark never coalesces stateful partitions as
        # it does ordinary shuffle partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class Monitor(ABC):
    """A streaming job that stores its tables and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the monitor's table as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that populates the monitor's table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        with _apply_state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()


class UpsertingMonitor(Monitor):
    """A monitor that upserts each micro-batch into keyed tables, versioned by batch ID.

    Per-key state is held in Spark's state store, so a batch reads and writes only its own keys.
    Replaying a batch after a failure is idempotent.
    """

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply any stateful transformations, so each batch contains only the updated rows."""
        return stream_df

    @abstractmethod
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the monitor's tables."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope(self.spark):
                self._commit(batch_df, batch_id)

        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
        )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, emitting one row per key in the batch where the key first appears.

    `dropDuplicates` would shuffle all duplicates of a key to one task, whereas an aggregation
    combines them map-side first. In a streaming query, `current_timestamp` is the batch timestamp,
    which stays the same on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.first(F.struct(*stream_df.drop(key).columns)).alias("_row"),
            is_new.alias("_is_new"),
        )
        .filter("_is_new")
        .select(key, "_row.*")
    )


def to_signed_changelog(updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the updates of a streaming aggregation into a changelog with retractions.

    Each new row has a `sign` of 1 and the row it replaces has a `sign` of -1, so downstream totals
    can be maintained incrementally without reading stored output. For each key, the non-key
    columns, compared in order, must never decrease. An aggregation emits only its new value, so the
    state keeps the last two values in alternating slots.
    """
    value_struct = F.struct(*updates_df.drop(*keys).columns)
    versioned_df = updates_df.groupBy(*keys).agg(
        F.count("*").alias("turn"), F.max(value_struct).alias("row")
    )
    slots = (F.max(F.when(F.col("turn") % 2 == slot, F.col("row"))) for slot in (0, 1))
    newest_first = F.sort_array(F.array_compact(F.array(*slots)), asc=False)
    return (
        versioned_df.groupBy(*keys)
        .agg(newest_first.alias("rows"))
        .select(*keys, F.posexplode("rows").alias("age", "row"))
        .select(*keys, "row.*", (1 - 2 * F.col("age")).alias("sign"))
    )


def signed_sum(value: Column) -> Column:
    """Sum a value over the output of `to_signed_changelog`, subtracting retracted rows."""
    return F.sum(F.when(F.col("sign") > 0, value).otherwise(-value))
