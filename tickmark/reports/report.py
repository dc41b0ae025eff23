"""Shared report steps: load the export once, run data quality checks and write the tables."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.intake.profiles import QualityChecks
from tickmark.plans.staging import materialize, run_concurrently
from tickmark.sources.csv_export import CsvExport, Paths
from tickmark.sources.layouts import Layout
from tickmark.sources.sinks import WrittenTable, write_table_with_count

logger = logging.getLogger(__name__)

# CSV paths, or an already opened export (for example, one with custom read options).
Source = Paths | CsvExport

SIGNATORIES = ("Prepared By", "Reviewed By")


@dataclass(frozen=True)
class Report:
    """A report's output tables and the number of input rows with each (column, problem)."""

    tables: Mapping[str, WrittenTable]
    input_problems: Mapping[tuple[str, str], int] = field(default_factory=dict)

    def read(self, table_name: str) -> DataFrame:
        """Read an output table by name."""
        return self.tables[table_name].read()

    def with_sign_off(self, *summary_names: str) -> "Report":
        """Write a `<table>_sign_off` sheet per single-row summary and return the extended report."""

        def write_sheet(summary: WrittenTable) -> WrittenTable:
            sheet = build_sign_off_sheet(summary.read())
            return write_table_with_count(
                sheet, f"{summary.location}_sign_off", summary.file_format
            )

        summaries = [self.tables[name] for name in summary_names]
        written = run_concurrently(
            summaries[0].spark, [partial(write_sheet, table) for table in summaries]
        )
        sheets = {
            f"{name}_sign_off": sheet
            for name, sheet in zip(summary_names, written, strict=True)
        }
        return Report({**self.tables, **sheets}, self.input_problems)


def open_export(spark: SparkSession, source: Source, layout: Layout) -> CsvExport:
    """Open a source and validate its headers, raising `MissingColumnsError` before any write."""
    return source if isinstance(source, CsvExport) else CsvExport(spark, source, layout)


def load_and_validate(
    export: CsvExport,
    checks: QualityChecks,
    transform: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, dict[tuple[str, str], int]]:
    """Return an export's raw rows, its transformed rows and the failure count for each check.

    The transformed DataFrame is materialized for reuse in the same pass that counts the failures.
    A warning is logged for each check that has failures.
    """
    metrics = {
        f"_{index}": F.count_if(condition)
        for index, condition in enumerate(checks.values())
    }

    def transform_and_count(df: DataFrame) -> tuple[DataFrame, Iterable[int]]:
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        return materialize(transform(observed_df)), map(observation.get.get, metrics)

    raw_df, (transformed_df, totals) = export.load(transform_and_count)
    problem_counts = dict(zip(checks, totals, strict=True))
    for (column, problem), count in problem_counts.items():
        if count:
            logger.warning("%s is %s in %d rows", column, problem, count)
    return raw_df, transformed_df, problem_counts


def heading(column: str) -> str:
    """Convert a column name to a display heading, e.g. `last_login` to `Last Login`."""
    return column.replace("_", " ").title()


def build_sign_off_sheet(summary: DataFrame) -> DataFrame:
    """Unpivot a single-row summary into `item` and `value` rows, then blank signature rows."""
    columns = [
        *(F.col(name).cast("string").alias(heading(name)) for name in summary.columns),
        *(F.lit("").alias(role) for role in SIGNATORIES),
    ]
    return summary.select(*columns).unpivot([], None, "item", "value")
