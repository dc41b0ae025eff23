"""Engagement-wide queries over the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.engagement import populations, register, scorecards
from tickmark.operators.engagement.exports import read_exports
from tickmark.period import AS_OF, DateLike, to_calendar_date
from tickmark.plans.staging import run_concurrently
from tickmark.sources.sinks import write_dated
from tickmark.sources.tables import read_table
from tickmark.storage import new_shared_subfolder


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def audit_findings_register(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    output: str | None = None,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write findings from all four areas to the as-of date partition, preserving other dates."""
    findings_df = register.build_findings_register(
        read_exports(spark, data_dir, as_of, policy)
    )
    table_path = output or new_shared_subfolder(spark, "findings")
    written_df = write_dated(
        findings_df, table_path, as_of, partition_by=["audit_area"]
    )
    return written_df.select(F.lit(to_calendar_date(as_of)).alias("as_of"), "*")


def audit_severity_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count all findings by severity, with subtotals per area and a grand total."""
    counts_df = register.finding_counts(read_exports(spark, data_dir, as_of, policy))
    return register.build_severity_rollup(counts_df)


def control_deviation_rates(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the deviation rate and audit conclusion for each of the 24 controls."""
    return register.compute_deviation_rates(
        read_exports(spark, data_dir, as_of, policy)
    )


def control_area_conclusions(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the workpaper's summary table of tested and effective control counts per area."""
    return register.build_area_conclusions(
        control_deviation_rates(spark, data_dir, as_of, policy)
    )


def audit_population_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Reconcile the exports with the tested populations and write out the excluded rows."""
    risk_df = populations.with_risk_disposition(
        read_table(spark, data_dir, "risk_register")
    )
    ledger_df = populations.with_ledger_disposition(
        read_table(spark, data_dir, "receivables")
    )
    output_dir = output or new_shared_subfolder(spark, "exclusions")
    write_tasks = [
        partial(
            write_dated, populations.excluded(df), f"{output_dir}/{table_name}", as_of
        )
        for table_name, df in (
            ("excluded_risks", risk_df),
            ("excluded_receivables", ledger_df),
        )
    ]
    run_concurrently(spark, write_tasks)
    return populations.reconcile_populations(risk_df, ledger_df)


def audit_person_exposure(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rank employees by the access, change and risk findings attributed to them."""
    table_names = ("access_records", "change_log", "risk_register", "hr_roster")
    return scorecards.compute_person_exposure(
        *_read_tables(spark, data_dir, *table_names), as_of, policy
    )


def system_control_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the access and change control failure rates for each system."""
    access_df, change_log_df = _read_tables(
        spark, data_dir, "access_records", "change_log"
    )
    return scorecards.build_system_scorecard(access_df, change_log_df, as_of, policy)
