"""Distributed, block-by-block parsing of CSV files of any size and number.

Files are read as plain text lines, which Spark can split freely, using the two-pass approach from
Ge et al., "Speculative distributed CSV data parsing for big data analytics" (2019). The first pass
produces one summary per block, which determines each block's initial quote state and record
number. In the second pass, each task assembles, numbers and splits its own records. No intermediate
copy is written, and only records that span block boundaries are shuffled.

The parsing rules are the same at every file size. LF and CRLF both end a record and may be mixed
in one file. A quote opens a quoted value only at the start of a cell and is a literal character
anywhere else in an unquoted one. Inside a quoted value, quotes are escaped by doubling and
everything else, including line endings, is preserved.
"""

import codecs
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import attrgetter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.plans.workers import prepare_workers
from tickmark.sources import csv_blocks
from tickmark.sources.csv_blocks import Dialect, Start, UndecodableLineError

_HEADER_LINE_LIMITS = (1, 100, 10_000)

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_active_readers: Counter[SparkSession] = Counter()
_active_readers_lock = Lock()


class CorruptFileError(ValueError):
    """A file cannot be read without losing or altering data."""


class Records(NamedTuple):
    """The parsed CSV records under one path."""

    rows: DataFrame
    """Columns `file`, `block`, `number`, `is_header` and `cells` (null if quoting is malformed).
    A record that spans blocks instead has one fragment per block in `piece`, to be combined by
    `merge_record_fragments`. A header shares the number of the preceding record."""
    count: int
    """The number of records, excluding headers."""
    any_split: bool
    """Whether any record spans a block boundary."""


class CsvFiles:
    """Reader for a CSV file, directory or glob, in any encoding that Python supports."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoding: str,
        line_end: str,
        multi_line: bool,
    ):
        self.spark = spark
        self.encoding = encoding
        self.dialect = Dialect(
            _resolve_codec(spark, path, encoding), line_end, multi_line
        )
        self._lines = _lines(spark, path, line_end.encode(self.dialect.codec))

    def header(self) -> list[str]:
        """Return the cells of one file's first record, or `[]` if it is missing or malformed."""
        for limit in _HEADER_LINE_LIMITS:
            rows = self._lines.filter(F.col("block") == 0).take(limit)
            try:
                record = csv_blocks.parse_first_record(
                    self.dialect, [row.line for row in rows]
                )
            except UndecodableLineError:
                raise self._undecodable(rows[0].file, "its header") from None
            if record is not None or len(rows) < limit:
                return record or []
        raise CorruptFileError(
            f"{rows[0].file} has no whole header in its first {limit} lines"
        )

    def records(self) -> Records:
        """Return the records, numbered from 1 by file name and position, skipping empty lines.

        This scans the files once and raises `CorruptFileError` if any cannot be decoded or ends
        inside a quoted value. One row per block is collected and broadcast, which is less than
        Spark itself holds to schedule the scan. Call this and consume the rows within the same
        `steady_blocks` context.
        """
        prepare_workers(self.spark)
        dialect, start_states, count = self.dialect, {}, 0
        summaries_df = self._lines.mapInArrow(
            lambda batches: csv_blocks.summarize_blocks(dialect, batches),
            csv_blocks.BLOCK_SUMMARY_SCHEMA,
        )
        for file, file_summaries in groupby(
            sorted(summaries_df.collect()), attrgetter("file")
        ):
            state, n_lines = Start(False, count, count - 1), 0
            for summary in file_summaries:
                n_lines += summary.n_lines
                if not summary.is_decodable:
                    raise self._undecodable(file, f"line {n_lines + 1}")
                start_states[file, summary.block], starts_inside = (
                    state,
                    state.is_inside,
                )
                latest_number = state.latest + summary.n_records[starts_inside]
                state = Start(
                    summary.ends_inside[starts_inside], state.header, latest_number
                )
            if state.is_inside:
                raise CorruptFileError(f"{file} ends inside a quoted value")
            count = max(count, state.latest)
        broadcast_states = self.spark.sparkContext.broadcast(start_states)
        records_df = self._lines.mapInArrow(
            lambda batches: csv_blocks.records(
                dialect, broadcast_states.value, batches
            ),
            csv_blocks.RECORDS_SCHEMA,
        )
        return Records(
            records_df, count, any(state.is_inside for state in start_states.values())
        )

    def _undecodable(self, file: str, location: str) -> CorruptFileError:
        return CorruptFileError(
            f"{file} is not {self.encoding} text in {location}; "
            "set the encoding that it was written in, for example windows-1252"
        )


@contextmanager
def steady_blocks(spark: SparkSession) -> Iterator[None]:
    """Pin the minimum partition count so file splits stay stable if the executor count changes."""
    with _active_readers_lock:
        if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
            spark.conf.set(
                _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
            )
            _active_readers[spark] = 0
        if owns_setting := spark in _active_readers:
            _active_readers[spark] += 1
    try:
        yield
    finally:
        with _active_readers_lock:
            if owns_setting:
                _active_readers[spark] -= 1
                if not _active_readers[spark]:
                    del _active_readers[spark]
                    spark.conf.unset(_MIN_PARTITIONS_SETTING)


def merge_record_fragments(fragments_df: DataFrame, line_end: str) -> DataFrame:
    """Concatenate each record's fragments in block order and parse the result into cells."""
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"]
    return (
        fragments_df.groupBy("file", "number", "is_header")
        .agg(
            F.min("block").alias("block"),
            F.array_join(sorted_fragments, line_end).alias("piece"),
        )
        .select("file", "block", "number", "is_header", "piece")
        .mapInArrow(csv_blocks.with_cells, csv_blocks.RECORDS_SCHEMA)
        .withColumn("piece", F.lit(None))
    )


def _lines(spark: SparkSession, path: str, line_end: bytes) -> DataFrame:
    # Latin-1 maps each byte to one character, so any line separator passes through unchanged.
    reader = spark.read.option("encoding", "ISO-8859-1")
    return reader.text(path, lineSep=line_end.decode("latin-1")).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "binary(value) AS line",
    )


def _resolve_codec(spark: SparkSession, path: str, encoding: str) -> str:
    """Return a codec that decodes lines independently, which requires an explicit byte order."""
    try:
        codec = codecs.lookup(encoding).name.removesuffix("-sig")
    except LookupError as error:
        raise ValueError(*error.args) from None
    if codec not in ("utf-16", "utf-32"):
        return codec
    first_row = _lines(spark, path, b"\n").filter(F.col("block") == 0).first()
    return f"{codec}-{'le' if first_row and first_row.line.startswith(codecs.BOM_LE) else 'be'}"
