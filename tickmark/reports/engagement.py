"""Run all four reports as a single resumable job."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.changes.sample import validate_sample_size
from tickmark.period import DateLike, to_naive_datetime
from tickmark.plans.frames import constant_rows, union_all
from tickmark.plans.staging import run_concurrently
from tickmark.reports.access import run_access_review
from tickmark.reports.changes import run_change_audit
from tickmark.reports.receivables import run_aging_report
from tickmark.reports.report import Report, Source, open_export
from tickmark.reports.risk import run_risk_assessment
from tickmark.sources.csv_export import CsvExport
from tickmark.sources.layouts import ACCESS, CHANGE, LEDGER, RISK
from tickmark.sources.sinks import WrittenTable, require_format, write_table
from tickmark.storage import fingerprint, escape_glob, is_complete, require_writable

logger = logging.getLogger(__name__)

_MANIFEST = "report string, table_name string, row_count bigint, location string"
_RECEIPT = f"{_MANIFEST}, made_from string, files string"


def run_engagement(
    spark: SparkSession,
    *,
    access: Source,
    changes: Source,
    risks: Source,
    receivables: Source,
    output: str,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
    seed: int = 42,
    sample_size: int | None = None,
    null_is_untested: bool = True,
    file_format: str = "csv",
    sign_off: bool = False,
) -> DataFrame:
    """Write the four reports under `output`, then write and return a manifest of their tables.

    Each completed report writes a receipt that serves as a checkpoint. A rerun skips the report if
    its input files, date, settings and output tables still match the receipt, and otherwise
    rewrites all of its tables.
    """
    as_of = to_naive_datetime(as_of)
    validate_sample_size(sample_size)
    require_format(file_format)
    sign_off_options = {"sign_off": sign_off}
    test_options = {
        "seed": seed,
        "sample_size": sample_size,
        "null_is_untested": null_is_untested,
    }
    reports = [
        (run_access_review, open_export(spark, access, ACCESS), {"policy": policy}),
        (
            run_change_audit,
            open_export(spark, changes, CHANGE),
            test_options | sign_off_options,
        ),
        (run_risk_assessment, open_export(spark, risks, RISK), sign_off_options),
        (run_aging_report, open_export(spark, receivables, LEDGER), sign_off_options),
    ]
    require_writable(spark, output)
    _clear_manifest(spark, f"{output}/manifest", _MANIFEST)
    receipts = run_concurrently(
        spark,
        [
            partial(_run_report_if_needed, *report, output, as_of, file_format)
            for report in reports
        ],
    )
    return write_table(
        union_all(receipts).drop("made_from", "files"), f"{output}/manifest"
    ).read()


def _run_report_if_needed(
    run: Callable[..., Report],
    export: CsvExport,
    settings: dict,
    output: str,
    as_of: datetime,
    file_format: str,
) -> DataFrame:
    """Run a report unless its output is up to date, and return its receipt."""
    spark, name = export.spark, export.layout.dataset
    location = f"{output}/receipts/{name}"
    input_key = f"{as_of.isoformat()} {file_format} {settings} {export.fingerprint()}"
    if is_complete(spark, location):
        receipt = spark.read.schema(_RECEIPT).parquet(escape_glob(location))
        # Safe to collect: a receipt has only one row per table.
        entries = receipt.select("table_name", "made_from", "files").collect()
        if entries and all(
            saved_key == input_key
            and saved_fingerprint
            == _fingerprint_table(spark, f"{output}/{name}/{table}")
            for table, saved_key, saved_fingerprint in entries
        ):
            logger.info("keeping the finished %s report", name)
            return receipt

    def build_receipt_entry(table_name: str, table: WrittenTable) -> tuple:
        table_fingerprint = _fingerprint_table(spark, table.location)
        return (
            name,
            table_name,
            table.row_count,
            table.location,
            input_key,
            table_fingerprint,
        )

    _clear_manifest(spark, location, _RECEIPT)
    report = run(
        spark, export, f"{output}/{name}", as_of, file_format=file_format, **settings
    )
    entries = run_concurrently(
        spark, [partial(build_receipt_entry, *table) for table in report.tables.items()]
    )
    return write_table(constant_rows(spark, entries, _RECEIPT), location).read()


def _fingerprint_table(spark: SparkSession, table: str) -> str | None:
    return (
        fingerprint(spark, [escape_glob(table)]) if is_complete(spark, table) else None
    )


def _clear_manifest(spark: SparkSession, location: str, schema: str) -> None:
    """Truncate an existing manifest or receipt so tables being rewritten don't appear complete."""
    if is_complete(spark, location):
        write_table(constant_rows(spark, [], schema), location)
