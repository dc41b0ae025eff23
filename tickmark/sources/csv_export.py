"""Read CSV exports with headers as strings, so that identifiers keep their leading zeros.

Spark's built-in reader silently repairs malformed files. A population with dropped or shifted
records, or with names corrupted during decoding, cannot be audited, so such files fail the job.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions import csv_text
from tickmark.plans.frames import union_all
from tickmark.plans.staging import materialize, run_concurrently
from tickmark.sources.csv_records import (
    CsvFiles,
    Records,
    merge_record_fragments,
    steady_blocks,
)
from tickmark.sources.layouts import ROW_ID, Layout
from tickmark.storage import fingerprint

# RFC 4180: the only escape is a doubled quote, and surrounding whitespace is part of the value.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Paths = str | PathLike | Sequence[str | PathLike]

_FRAGMENT_COLUMN = "_piece_of_a_record"


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV exports.

    If `multi_line` is false, quoted line breaks are rejected. The default `line_end` handles both
    LF and CRLF; set it to a carriage return for CR-only files. `encoding` can be any encoding that
    Python supports, and files with bytes that are invalid in it are rejected.
    """

    multi_line: bool = True
    null_markers: tuple[str, ...] = csv_text.NULL_MARKERS
    encoding: str = "UTF-8"
    line_end: str = "\n"


@dataclass(frozen=True)
class _Header:
    names: list[str]
    positions: dict[str, int]


class CsvExport:
    """A CSV export whose headers are validated against a layout before any data rows are loaded.

    Each path is a file, or a directory or glob of files with the same header. Different paths may
    have different headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Paths,
        layout: Layout,
        options: CsvOptions = CsvOptions(),
    ):
        self.spark = spark
        self.paths = list(
            map(str, [paths] if isinstance(paths, str | PathLike) else paths)
        )
        self.layout = layout
        self.options = options
        read_options = options.encoding, options.line_end, options.multi_line
        self._files = [CsvFiles(spark, path, *read_options) for path in self.paths]
        self._headers = list(map(self._read_header, self._files, self.paths))
        self._has_own_ids = all(ROW_ID in header.positions for header in self._headers)

    def rows(self) -> DataFrame:
        """Return the records with standard column names, a `row_id`, and null markers set to null.

        The source `row_id` column is used if every path has one, and duplicate values raise an
        error. Otherwise records are numbered from 1 by path, file name and position in the file.
        """
        return self.load()[0]

    def load(self, *callbacks: Callable[[DataFrame], object]) -> list:
        """Parse the files once into staged Parquet, and return the rows and each callback's result.

        The callbacks run concurrently on the staged rows, alongside the `row_id` uniqueness check.
        """
        with steady_blocks(self.spark):
            df = self._stored()
        checks = [self._require_unique_ids] if self._has_own_ids else []
        results = run_concurrently(
            self.spark, [partial(func, df) for func in (*callbacks, *checks)]
        )
        return [df, *results[: len(callbacks)]]

    def fingerprint(self) -> str:
        """Return a fingerprint of the files and read options for change detection."""
        return f"{fingerprint(self.spark, self.paths)} {self.options}"

    def _read_header(self, files: CsvFiles, path: str) -> _Header:
        names = [name.replace("\r", "") for name in files.header()]
        return _Header(names, self.layout.locate(names, path))

    def _stored(self) -> DataFrame:
        path_records = run_concurrently(
            self.spark, [files.records for files in self._files]
        )
        row_offsets = accumulate((records.count for records in path_records), initial=0)
        jobs = [
            partial(self._stored_path, *args)
            for args in zip(self._headers, path_records, row_offsets)
        ]
        return union_all(run_concurrently(self.spark, jobs))

    def _stored_path(
        self, header: _Header, records: Records, row_offset: int
    ) -> DataFrame:
        """Materialize one path's rows. Fragments are staged with them, then merged and parsed."""
        if not records.any_split:
            return materialize(self._parsed(records.rows, header, row_offset))
        fragment_expr = f"nvl2(piece, struct(file, block, number, is_header, piece), NULL) AS {_FRAGMENT_COLUMN}"
        staged_df = materialize(
            self._parsed(records.rows, header, row_offset, fragment_expr)
        )
        fragments_df = staged_df.filter(f"{_FRAGMENT_COLUMN}.number >= 0").select(
            f"{_FRAGMENT_COLUMN}.*"
        )
        merged_df = materialize(
            self._parsed(
                merge_record_fragments(fragments_df, self.options.line_end),
                header,
                row_offset,
            )
        )
        return (
            staged_df.filter(f"{_FRAGMENT_COLUMN}.number IS NULL")
            .drop(_FRAGMENT_COLUMN)
            .union(merged_df)
        )

    def _parsed(
        self, records: DataFrame, header: _Header, row_offset: int, *extra_exprs: str
    ) -> DataFrame:
        """Validate records, drop header rows and map cells to columns (null for fragments)."""
        expected_header = f"array({', '.join(map(_sql_string_literal, header.names))})"
        is_data_row = f"""CASE WHEN piece IS NOT NULL THEN true
            WHEN NOT is_header AND array_size(cells) <= {len(header.names)} THEN true
            WHEN NOT is_header
                THEN {_raise_error_sql("has a record with broken quoting or more fields than headers")}
            WHEN transform(cells, name -> replace(name, chr(13))) = {expected_header} THEN false
            ELSE {_raise_error_sql("has another header than the files beside it")} END"""
        null_markers = (
            ", ".join(map(_sql_string_literal, self.options.null_markers)) or "NULL"
        )
        column_exprs = {
            name: f"if(get(cells, {index}) IN ({null_markers}), NULL, get(cells, {index}))"
            for name, index in header.positions.items()
        }
        if self._has_own_ids:
            invalid_id_error = _raise_error_sql(
                f"has a record whose {ROW_ID} is not a whole number"
            )
            parsed_id = f"try_cast({column_exprs[ROW_ID]} AS bigint)"
            column_exprs[ROW_ID] = (
                f"coalesce({parsed_id}, if(piece IS NULL, {invalid_id_error}, NULL))"
            )
        else:
            column_exprs.pop(ROW_ID, None)
            column_exprs = {ROW_ID: f"number + {row_offset}", **column_exprs}
        aliased_exprs = (
            f"{expr} AS `{name.replace('`', '``')}`"
            for name, expr in column_exprs.items()
        )
        return self.layout.with_optional(
            records.filter(is_data_row).selectExpr(*aliased_exprs, *extra_exprs)
        )

    def _require_unique_ids(self, df: DataFrame) -> None:
        duplicates_df = df.groupBy(ROW_ID).count().filter(F.col("count") > 1)
        if (duplicate_id := duplicates_df.agg(F.min(ROW_ID)).first()[0]) is not None:
            raise ValueError(
                f"{ROW_ID} {duplicate_id} is repeated in {', '.join(self.paths)}"
            )


def _sql_string_literal(text: str) -> str:
    return f"string(x'{text.encode().hex()}')"


def _raise_error_sql(message: str) -> str:
    return f"raise_error(file || ' {message}')"
