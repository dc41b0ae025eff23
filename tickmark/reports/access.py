"""Access review job: reads an entitlement export and writes the workpaper."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access.findings import all_findings
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.access.summaries import summarize_findings, list_entitlements
from tickmark.operators.intake.profiles import ACCESS_KEY_COLUMNS, build_null_checks
from tickmark.period import DateLike, to_naive_datetime
from tickmark.plans.staging import staging_scope
from tickmark.reports.report import (
    Report,
    Source,
    heading,
    load_and_validate,
    open_export,
)
from tickmark.sources.layouts import ACCESS
from tickmark.sources.sinks import TableBuilders, require_format, write_tables
from tickmark.storage import require_writable


def build_access_tables(entitlements: DataFrame, findings: DataFrame) -> TableBuilders:
    """Return builders for the `all_users`, `findings` and `summary` tables."""
    return {
        "all_users": lambda: list_entitlements(entitlements).toDF(
            *map(heading, entitlements.columns)
        ),
        "findings": lambda: findings,
        "summary": lambda: summarize_findings(findings),
    }


def run_access_review(
    spark: SparkSession,
    source: Source,
    output: str,
    as_of: DateLike,
    *,
    policy: AccessPolicy = STANDARD_POLICY,
    file_format: str = "csv",
) -> Report:
    """Test every entitlement and write the tables defined by `build_access_tables`.

    The policy sets the dormancy threshold in days, privileged keywords and high-risk systems.
    """
    as_of = to_naive_datetime(as_of)
    require_format(file_format)
    export = open_export(spark, source, ACCESS)
    require_writable(spark, output)
    with staging_scope(spark):
        checks = build_null_checks(ACCESS_KEY_COLUMNS)
        entitlements, findings, quality_issues = load_and_validate(
            export, checks, lambda df: all_findings(df, as_of, policy)
        )
        tables = build_access_tables(entitlements, findings)
        return Report(write_tables(spark, tables, output, file_format), quality_issues)
