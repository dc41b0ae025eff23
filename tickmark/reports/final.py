"""Write an engagement's management report and its supporting workpapers."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from tickmark.operators.changes.sample import (
    SampleSize,
    plan_sample,
    validate_sample_size,
)
from tickmark.operators.engagement.exports import AuditExports
from tickmark.operators.engagement.management import appendix, build_numbered_findings
from tickmark.operators.engagement.register import (
    build_area_conclusions,
    compute_deviation_rates,
    build_findings_register,
)
from tickmark.period import to_naive_datetime
from tickmark.plans.frames import constant_rows
from tickmark.plans.staging import materialize, run_concurrently, staging_scope
from tickmark.reports.access import build_access_tables
from tickmark.reports.changes import build_change_tables
from tickmark.reports.receivables import build_aging_tables
from tickmark.reports.report import SIGNATORIES, Report
from tickmark.reports.risk import build_risk_tables
from tickmark.sources.sinks import (
    TableBuilders,
    require_format,
    write_table_with_count,
    write_tables,
)
from tickmark.storage import require_writable

_SIGN_OFF_SCHEMA = "item string, value string"

# Output paths for the `AuditExports` DataFrames that are written unchanged as workpapers.
_WORKPAPER_PATHS = {
    "access_findings": "access/findings",
    "change_exceptions": "change/exceptions",
    "risk_exceptions": "risk/exceptions",
    "open_items": "receivables/invoice_aging",
    "ledger_exceptions": "receivables/exceptions",
}


def run_final_report(
    exports: AuditExports,
    output: str,
    *,
    seed: int = 42,
    sample_size: SampleSize = None,
    file_format: str = "csv",
) -> Report:
    """Write the report and all its workpapers from the same exports, date and access policy.

    The report consists of `findings`, `appendix`, `conclusions`, `settings` and `sign_off`. Each
    audit area also gets a directory with its own report tables and a sign-off sheet for its
    summary. A rerun overwrites every table.
    """
    spark = exports.access_records.sparkSession
    as_of = to_naive_datetime(exports.as_of)
    validate_sample_size(sample_size)
    require_format(file_format)
    require_writable(spark, output)
    written = {}

    def materialize_shared(name: str, df: DataFrame) -> DataFrame:
        """Materialize a shared DataFrame. Parquet workpapers go straight to the output path."""
        if file_format != "parquet" or name not in _WORKPAPER_PATHS:
            return materialize(df)
        table = _WORKPAPER_PATHS[name]
        written[table] = write_table_with_count(df, f"{output}/{table}")
        return written[table].read()

    staged = replace(exports, keep=materialize_shared)
    with staging_scope(spark):
        plan, access_findings, change_exceptions, risk_exceptions, ledger_exceptions = (
            run_concurrently(
                spark,
                [
                    partial(plan_sample, staged.change_log, sample_size, seed),
                    lambda: staged.access_findings,
                    lambda: staged.change_exceptions,
                    lambda: staged.risk_exceptions,
                    lambda: staged.ledger_exceptions,
                ],
            )
        )
        areas = {
            "access": build_access_tables(staged.access_records, access_findings),
            "change": build_change_tables(
                staged.change_log, plan, change_exceptions, as_of
            ),
            "risk": build_risk_tables(
                staged.risk_register, staged.scored_risks, risk_exceptions, as_of
            ),
            "receivables": build_aging_tables(
                staged.open_items, ledger_exceptions, as_of
            ),
        }
        settings = {"as_of": as_of, **asdict(exports.policy)}
        settings |= {"seed": seed, "sample_size": plan.planned_size}
        tables = {
            **{
                f"{area}/{name}": builders[name]
                for area, builders in areas.items()
                for name in builders
            },
            **_build_management_tables(staged),
            "settings": partial(
                constant_rows, spark, settings.items(), _SIGN_OFF_SCHEMA
            ),
            "sign_off": partial(
                constant_rows,
                spark,
                [(role, "") for role in SIGNATORIES],
                _SIGN_OFF_SCHEMA,
            ),
        }
        remaining = {
            name: build for name, build in tables.items() if name not in written
        }
        written.update(write_tables(spark, remaining, output, file_format))
    report = Report({name: written[name] for name in tables})
    return report.with_sign_off(
        "change/summary", "risk/summary", "receivables/executive_summary"
    )


def _build_management_tables(exports: AuditExports) -> TableBuilders:
    register = build_findings_register(exports, "detail", "recommendation")
    findings = materialize(build_numbered_findings(register))
    return {
        "findings": lambda: findings,
        "appendix": lambda: appendix(register, findings),
        "conclusions": lambda: build_area_conclusions(compute_deviation_rates(exports)),
    }
