"""Entry points that run each monitor over the data currently available in a data folder.

When called again with the same `output`, each resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.period import AS_OF, FOLLOW_UP, DateLike
from tickmark.sources.tables import read_table, stream_table
from tickmark.storage import new_shared_subfolder
from tickmark.streaming.access import AccessSummaryMonitor
from tickmark.streaming.changes import ChangeExceptionMonitor
from tickmark.streaming.intake import IntakeMonitor
from tickmark.streaming.receivables import ExposureMonitor
from tickmark.streaming.risk import HeatMapMonitor
from tickmark.streaming.sign_ins import (
    DormancyMonitor,
    LeaverSignInMonitor,
    MfaGapMonitor,
)


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_shared_subfolder(spark, "monitor")


def stream_export_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming export files and track the latest accepted delivery of each."""
    monitor = IntakeMonitor(spark, _folder(spark, output))
    return monitor.catch_up(stream_table(spark, data_dir, "export_files"))


def stream_change_exceptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run control tests on incoming change tickets and append their exceptions to a table."""
    monitor = ChangeExceptionMonitor(spark, _folder(spark, output))
    return monitor.catch_up(stream_table(spark, data_dir, "change_log"))


def stream_access_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    output: str | None = None,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count access findings per system as entitlements arrive, including cross-batch duplicates."""
    monitor = AccessSummaryMonitor(spark, _folder(spark, output), as_of, policy)
    return monitor.catch_up(stream_table(spark, data_dir, "access_records"))


def stream_risk_heat_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the heat map using the latest assessment of each risk."""
    monitor = HeatMapMonitor(spark, _folder(spark, output))
    return monitor.catch_up(stream_table(spark, data_dir, "risk_register"))


def stream_ar_customer_exposure(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = FOLLOW_UP,
    output: str | None = None,
) -> DataFrame:
    """Maintain customer balances by applying the change feed to the opening ledger."""
    opening_df = read_table(spark, data_dir, "receivables")
    monitor = ExposureMonitor(spark, _folder(spark, output), opening_df, as_of)
    return monitor.catch_up(stream_table(spark, data_dir, "receivable_updates"))


def stream_account_dormancy(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    output: str | None = None,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Track each account's latest sign-in to detect dormancy without an access export."""
    monitor = DormancyMonitor(spark, _folder(spark, output), as_of, policy)
    return monitor.catch_up(stream_table(spark, data_dir, "login_events"))


def stream_terminated_logins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on each sign-in that occurred after the employee's termination."""
    roster_df = read_table(spark, data_dir, "hr_roster")
    monitor = LeaverSignInMonitor(spark, _folder(spark, output), roster_df)
    return monitor.catch_up(stream_table(spark, data_dir, "login_events"))


def stream_daily_mfa_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a daily count of sign-ins without MFA for each system."""
    monitor = MfaGapMonitor(spark, _folder(spark, output))
    return monitor.catch_up(stream_table(spark, data_dir, "login_events"))
