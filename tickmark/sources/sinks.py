"""Overwrite-mode sinks for report tables and date-partitioned audit evidence."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.staging import run_concurrently
from tickmark.sources.csv_export import CSV_DIALECT
from tickmark.storage import escape_glob

FORMATS = ("csv", "parquet", "json", "orc")

# Maps table names to builders, so each DataFrame is built only just before it is written.
TableBuilders = Mapping[str, Callable[[], DataFrame]]

_WRITE_OPTIONS = {"csv": {**CSV_DIALECT, "header": True}}
# Nulls are written as empty fields and empty strings as "". Setting nullValue to a sentinel that
# never occurs stops the reader from converting empty strings to null.
_READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": True, "multiLine": True, "nullValue": chr(0xFFFF)}
}


def require_format(file_format: str) -> None:
    """Raise ValueError if the format is not supported for report tables."""
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )


@dataclass(frozen=True)
class WrittenTable:
    """The location, format and schema needed to read a written table back with its types."""

    spark: SparkSession
    location: str
    file_format: str
    schema: StructType
    row_count: int | None = None

    def read(self) -> DataFrame:
        """Read the table back from storage."""
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        options = _READ_OPTIONS.get(self.file_format, {})
        return reader.options(**options).load(escape_glob(self.location))


def write_table(
    frame: DataFrame, location: str, file_format: str = "parquet"
) -> WrittenTable:
    """Write a DataFrame as a folder of part files, overwriting any existing output.

    In CSV, an empty table keeps its header and array columns are serialized as JSON.
    """
    require_format(file_format)
    if file_format == "csv":
        array_columns = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, ArrayType)
        ]
        frame = frame.withColumns({name: F.to_json(name) for name in array_columns})
    writer = frame.write.format(file_format).mode("overwrite")
    writer.options(**_WRITE_OPTIONS.get(file_format, {})).save(location)
    return WrittenTable(frame.sparkSession, location, file_format, frame.schema)


def write_table_with_count(
    frame: DataFrame, location: str, file_format: str = "parquet"
) -> WrittenTable:
    """Write a table and compute its `row_count` in the same pass."""
    observation = Observation()
    table = write_table(
        frame.observe(observation, F.count("*").alias("rows")), location, file_format
    )
    return replace(table, row_count=observation.get["rows"])


def write_tables(
    spark: SparkSession,
    builders: TableBuilders,
    output_dir: str,
    file_format: str = "parquet",
) -> dict[str, WrittenTable]:
    """Build and write the named tables concurrently, overwriting any existing output."""

    def build_and_write(name: str) -> WrittenTable:
        return write_table_with_count(
            builders[name](), f"{output_dir}/{name}", file_format
        )

    written_tables = run_concurrently(
        spark, [partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, written_tables, strict=True))


def write_dated(
    frame: DataFrame, table: str, as_of: DateLike, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite one `as_of=` partition of a Parquet table and return its rows as stored.

    Writes directly to the partition path, because dynamic partition overwrite would leave stale
    rows behind when a rerun produces no rows.
    """
    location = f"{table}/as_of={to_calendar_date(as_of)}"
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(location)
    written_table = WrittenTable(frame.sparkSession, location, "parquet", frame.schema)
    return written_table.read().select(*frame.columns)
