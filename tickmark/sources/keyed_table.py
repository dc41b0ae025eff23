"""Upserts into plain Parquet, for ledgers and trackers that change between runs.

A commit writes only the changed keys, to `commits/<version>`, and replaces all earlier rows for
those keys. It becomes visible only once its write completes, so an interrupted run is harmless.

Every eight commits are compacted into a snapshot, eight snapshots into a larger one, and so on.
Each row is therefore rewritten a logarithmic number of times, and a read merges only a few layers.
Snapshots are partitioned by key hash into buckets (the `slot` column) of about one file each, and a
large commit is snapshotted immediately, so a key lookup scans only the matching buckets. Concurrent
writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmark import storage
from tickmark.plans.frames import constant_rows, union_all
from tickmark.plans.sieve import split_by_bloom_filter
from tickmark.plans.skew import estimated_bytes, skew_aware_join

_VERSION_COLUMN = "_version"
_SLOTS, _SLOT = "slots", "slot"


class KeyedTable:
    """A versioned Parquet table that supports upserts by key. Key comparisons are null-safe.

    If a key can have multiple rows, `spread_by` names a column that distinguishes them, which is
    used to spread skewed keys in joins.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        *,
        spread_by: str | None = None,
        snapshot_every: int = 8,
    ):
        if snapshot_every < 2:
            raise ValueError(f"snapshot_every must be 2 or more, got {snapshot_every}")
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._spread_by = spread_by or self.keys[0]
        self._snapshot_every = snapshot_every

    def next_version(self) -> int:
        """Return the version of the next commit, or 0 if the table has no commits."""
        last_version = int(
            storage.find_last_glob_match(
                self.spark, f"{self.location}/commits", "[0-9]*"
            )
            or 0
        )
        return (
            last_version + 1
            if storage.is_complete(self.spark, self._commit_folder(last_version))
            else last_version
        )

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before` if given."""
        return self._combined(self._layers(before, None))

    def unseen(
        self, df: DataFrame, order_by: Sequence[str] = (), *, before: int | None = None
    ) -> DataFrame:
        """Return the rows that have a new key or sort after the stored row by `order_by`.

        `df` must have one row per key. A stored row whose first `order_by` column is null is
        treated as older than any other row.
        """
        stored_df = union_all(self._layers(before, df))
        if order_by:
            stored_df = stored_df.filter(F.isnotnull(order_by[0]))
        existing_df = (
            stored_df.select(*self.keys, *order_by)
            .distinct()
            .select(F.struct("*").alias("_held"))
        )
        stale_conditions = [
            F.equal_null(F.col(key), F.col(f"_held.{key}")) for key in self.keys
        ]
        if order_by:
            stale_conditions.append(
                F.struct(*order_by) <= F.struct(*(f"_held.{name}" for name in order_by))
            )
        return df.join(existing_df, stale_conditions, "anti")

    def commit(
        self, df: DataFrame, version: int | None = None, *, split: bool = True
    ) -> DataFrame:
        """Replace all rows for the keys in `df`, and return the committed rows as stored.

        Streaming callers pass the batch ID as `version`, so a replayed batch overwrites its own
        commit instead of adding one. `split` buckets a large commit by key hash. This costs a
        shuffle and a second copy, so it is only worthwhile for rows that `unseen` will read.
        """
        version = self.next_version() if version is None else version
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        self._write(typed_df, self._commit_folder(version))
        committed_df = self._layer(self._commit_folder(version))
        version_range = self._span_before(version + 1)
        if len(version_range) > 1 or (split and self._slots_for([committed_df]) > 1):
            earlier_folders = self._folders(range(version_range.start, version))
            self._write_snapshot(
                [*map(self._layer, earlier_folders), committed_df], version_range
            )
        return committed_df

    def merge(
        self, df: DataFrame, order_by: Sequence[str] = (), version: int | None = None
    ) -> DataFrame:
        """Upsert the `unseen` rows of `df` (one row per key), and return them as stored."""
        version = self.next_version() if version is None else version
        return self.commit(
            self.unseen(df, order_by, before=version) if version else df, version
        )

    def expired_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders that can be archived or deleted, retaining `keep_versions` past versions.

        The table never deletes data itself, because old versions are audit evidence. A stream needs
        one past version to replay its last batch.
        """
        end_version = self.next_version()
        retained_versions = range(max(end_version - keep_versions, 0), end_version + 1)
        required_folders = {
            folder
            for before in retained_versions
            for folder in self._folders(range(before))
        }
        candidate_folders = {
            self._commit_folder(version) for version in range(end_version - 1)
        }
        candidate_folders |= {
            self._snapshot_folder(self._span_before(n)) for n in range(1, end_version)
        }
        return [
            path
            for path in sorted(candidate_folders - required_folders)
            if storage.is_complete(self.spark, path)
        ]

    def _span_before(self, stop: int) -> range:
        """Return the version range covered by a snapshot that ends at version `stop - 1`."""
        size = 1
        while stop % (size * self._snapshot_every) == 0:
            size *= self._snapshot_every
        return range(stop - size, stop)

    def _folders(self, versions: range) -> list[str]:
        """List the folders covering `versions`, oldest first, preferring snapshots to commits."""
        folders, stop = [], versions.stop
        while stop > versions.start:
            version_range = self._span_before(stop)
            if storage.is_complete(self.spark, self._snapshot_folder(version_range)):
                folders.append(self._snapshot_folder(version_range))
                stop = version_range.start
            else:
                stop -= 1
                folders.append(self._commit_folder(stop))
        return folders[::-1]

    def _layers(self, before: int | None, keys_df: DataFrame | None) -> list[DataFrame]:
        folders = self._folders(
            range(self.next_version() if before is None else before)
        )
        layers = [self._layer(folder, keys_df) for folder in folders]
        return layers or [constant_rows(self.spark, [], self.schema)]

    def _layer(self, folder: str, keys_df: DataFrame | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(storage.escape_glob(folder))
        if keys_df is not None:
            partition_dir = (
                storage.find_last_glob_match(self.spark, folder, f"{_SLOTS}=*")
                or f"{_SLOTS}=1"
            )
            if (num_buckets := int(partition_dir.partition("=")[2])) > 1:
                # Safe to collect: bounded by the number of files Spark lists to plan the scan.
                matching_buckets = (
                    keys_df.select(self._slot(num_buckets)).distinct().collect()
                )
                df = df.filter(
                    F.col(_SLOT).isin([bucket for (bucket,) in matching_buckets])
                )
            df = self._lookup(df, keys_df.select(*self.keys), "semi")
        return df.select(*self.schema.names)

    def _combined(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, keeping each key's rows from the latest layer that contains it."""
        *older_layers, latest_layer = [
            df.withColumn(_VERSION_COLUMN, F.lit(i)) for i, df in enumerate(layers)
        ]
        if not older_layers:
            return layers[0]
        # Usually few keys change after the base layer, so rows for the other keys skip the shuffle.
        updates_df = union_all([*older_layers[1:], latest_layer])
        maybe_updated_df, unchanged_df = split_by_bloom_filter(
            older_layers[0], updates_df, self.keys
        )
        latest_versions_df = updates_df.groupBy(*self.keys).agg(
            F.max(_VERSION_COLUMN).alias("_last")
        )
        current_df = self._lookup(
            union_all([maybe_updated_df, *older_layers[1:]]), latest_versions_df, "left"
        ).filter(F.isnull("_last") | (F.col(_VERSION_COLUMN) == F.col("_last")))
        return union_all(
            df.select(*self.schema.names)
            for df in (unchanged_df, current_df, latest_layer)
        )

    def _lookup(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(
            df, lookup_df, self.keys, how, spread_by=self._spread_by, match_nulls=True
        )

    def _slots_for(self, layers: Sequence[DataFrame]) -> int:
        return (
            sum(map(estimated_bytes, layers))
            // self.spark._jconf.filesMaxPartitionBytes()
            + 1
        )

    def _slot(self, num_buckets: int) -> Column:
        key_columns = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets)).cast("int")

    def _write_snapshot(
        self, layers: Sequence[DataFrame], version_range: range
    ) -> None:
        num_buckets = self._slots_for(layers)
        snapshot_df = self._combined(layers).withColumns(
            {_SLOTS: F.lit(num_buckets), _SLOT: self._slot(num_buckets)}
        )
        self._write(
            snapshot_df.hint("rebalance", _SLOT),
            self._snapshot_folder(version_range),
            _SLOTS,
            _SLOT,
        )

    def _write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(folder)
        if not storage.is_complete(self.spark, folder):
            raise OSError(
                f"{folder} got no _SUCCESS file, without which no commit counts"
            )

    def _commit_folder(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}"

    def _snapshot_folder(self, version_range: range) -> str:
        return f"{self.location}/snapshots/{version_range[0]:010d}-{version_range[-1]:010d}"
