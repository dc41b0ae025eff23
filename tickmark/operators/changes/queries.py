"""Change management queries over the tables in a data directory.

All sampling queries use the same sample when given the same `size` and `seed`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.changes import (
    completeness,
    exceptions,
    forecast,
    people,
    sample,
    summaries,
)
from tickmark.operators.controls import count_by_severity
from tickmark.period import AS_OF, DateLike
from tickmark.sources.tables import read_table

# Start of the audited quarter. Requests from this date on form the exception model's test set.
QUARTER_START = date(2026, 4, 1)


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def _find_exceptions_by_type(
    spark: SparkSession, data_dir: str, finding_type: str
) -> DataFrame:
    return exceptions.find_exceptions(_read_change_log(spark, data_dir), [finding_type])


def _build_sample_plan(
    log: DataFrame, size: int | None, seed: int
) -> sample.SamplePlan:
    """Build a sample plan of the given size, defaulting to 10% of the log, rounded up."""
    return sample.plan_sample(log, size or sample.a_tenth, seed)


def change_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets for the audit file, with ISO-formatted dates."""
    return exceptions.list_tickets(_read_change_log(spark, data_dir))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three date columns to timestamps, preserving the time of day."""
    return exceptions.with_typed_dates(_read_change_log(spark, data_dir))


def change_no_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for tickets with no approver."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.MISSING_APPROVAL)


def change_sod_requester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segregation of duties exceptions where the requester is also the implementer."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.REQUESTER_IMPLEMENTED)


def change_sod_approver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segregation of duties exceptions where the approver is also the implementer."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.APPROVER_IMPLEMENTED)


def change_before_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for changes implemented before they were approved."""
    return _find_exceptions_by_type(
        spark, data_dir, exceptions.IMPLEMENTED_BEFORE_APPROVAL
    )


def change_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for non-emergency tickets whose three dates are identical."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.SAME_DAY_CHANGE)


def change_untested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for tickets not marked as tested."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.NOT_TESTED)


def change_no_impl_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for completed tickets with no valid implementation date."""
    return _find_exceptions_by_type(spark, data_dir, exceptions.NO_IMPLEMENTATION_DATE)


def change_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for all seven change controls, with details and recommendations."""
    return exceptions.find_exceptions(_read_change_log(spark, data_dir))


def change_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change exceptions by severity."""
    return count_by_severity(change_exceptions(spark, data_dir))


def change_sample_plan(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Return the targeted and random counts for a sample (default: standard size)."""
    return summaries.summarize_sample_plan(_read_change_log(spark, data_dir), size)


def change_targeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emergency changes, which are always included in the sample."""
    return sample.select_targeted_changes(_read_change_log(spark, data_dir))


def change_random_sample(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Return the non-emergency changes selected by seeded random sampling."""
    log = _read_change_log(spark, data_dir)
    return sample.random_picks(log, _build_sample_plan(log, size, seed))


def change_sample(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Return a numbered, reproducible sample with evidence columns (default: 10% of the log)."""
    log = _read_change_log(spark, data_dir).drop("description")
    return sample.sample_evidence(
        sample.draw_sample(log, _build_sample_plan(log, size, seed))
    )


def change_evidence(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Return the people and dates to verify for a sample (default: standard size)."""
    log = _read_change_log(spark, data_dir).drop("description")
    return sample.sample_evidence(
        sample.draw_sample(log, sample.plan_sample(log, size, seed))
    )


def change_workpaper(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Build the testing workpaper for the sample, with known exceptions flagged."""
    log = _read_change_log(spark, data_dir)
    sampled_changes = sample.draw_sample(log, _build_sample_plan(log, size, seed))
    return sample.build_workpaper(sampled_changes, exceptions.find_exceptions(log))


def change_sample_evaluation(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Compare each control's deviation rate in the random sample with its population rate."""
    log = _read_change_log(spark, data_dir)
    return sample.evaluate_sample(log, _build_sample_plan(log, size, seed))


def change_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return a one-row audit summary with population, sample and exception counts."""
    log = _read_change_log(spark, data_dir)
    plan = sample.plan_sample(log, size, seed)
    return summaries.build_audit_summary(plan, exceptions.find_exceptions(log), as_of)


def change_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticket counts, emergency counts and exception rates by category."""
    return summaries.compute_monthly_trend(_read_change_log(spark, data_dir))


def approx_change_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 approval and implementation lead times for each system."""
    return summaries.estimate_lead_times(_read_change_log(spark, data_dir))


def change_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and duplicate ticket numbers as a completeness check of the log."""
    return completeness.check_sequence(_read_change_log(spark, data_dir))


def change_actor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket actions performed by users who are not on the roster or already terminated."""
    return people.check_actors(
        _read_change_log(spark, data_dir), read_table(spark, data_dir, "hr_roster")
    )


def change_implementer_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed changes whose implementer has no recorded write access to the system."""
    access_records = read_table(spark, data_dir, "access_records")
    roster = read_table(spark, data_dir, "hr_roster")
    return people.check_implementer_access(
        _read_change_log(spark, data_dir), access_records, roster
    )


def change_approval_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people whose approvals of each other's requests form a cycle."""
    return people.find_approval_rings(_read_change_log(spark, data_dir))


def change_exception_model(
    spark: SparkSession, data_dir: str, learn_before: DateLike = QUARTER_START
) -> DataFrame:
    """Predict the probability that each change request violates a control."""
    return forecast.forecast_exceptions(_read_change_log(spark, data_dir), learn_before)
