"""Change audit jobs: read a change ticket log and write the workpaper."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.changes import sample
from tickmark.operators.changes.attributes import AttributeTest, evaluate_attribute_test
from tickmark.operators.changes.exceptions import (
    DATE_COLUMNS,
    find_exceptions,
    list_tickets,
)
from tickmark.operators.changes.summaries import build_audit_summary
from tickmark.operators.intake.profiles import (
    CHANGE_KEY_COLUMNS,
    build_date_checks,
    build_null_checks,
)
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.staging import staging_scope
from tickmark.reports.report import Report, Source, load_and_validate, open_export
from tickmark.sources.layouts import CHANGE
from tickmark.sources.sinks import TableBuilders, require_format, write_tables
from tickmark.storage import require_writable

RATE_COLUMNS = ("tolerable_rate", "expected_rate", "sampling_risk")


def build_change_tables(
    change_log: DataFrame,
    plan: sample.SamplePlan,
    exceptions: DataFrame,
    run_date: DateLike,
) -> TableBuilders:
    """Return builders for the change audit tables.

    These are `full_change_log`, `exceptions`, `selected_sample`, `sample_evidence` and `summary`.
    """
    return {
        "full_change_log": lambda: list_tickets(change_log),
        "exceptions": lambda: exceptions,
        **_build_sample_tables(
            sample.draw_sample(change_log, plan), plan, exceptions, run_date
        ),
    }


def _build_sample_tables(
    sample_df: DataFrame,
    plan: sample.SamplePlan,
    exceptions: DataFrame,
    run_date: DateLike,
) -> TableBuilders:
    return {
        "selected_sample": lambda: sample.build_workpaper(sample_df, exceptions),
        "sample_evidence": lambda: sample.sample_evidence(sample_df),
        "summary": lambda: build_audit_summary(plan, exceptions, run_date),
    }


def run_change_audit(
    spark: SparkSession,
    source: Source,
    output: str,
    run_date: DateLike,
    *,
    seed: int = 42,
    sample_size: int | None = None,
    null_is_untested: bool = True,
    file_format: str = "csv",
    sign_off: bool = False,
) -> Report:
    """Draw the sample, test the full log and write the tables defined by `build_change_tables`.

    `sample_size` defaults to the standard size for the population. If `sign_off` is set, the
    summary is also written as a sign-off sheet.
    """
    run_date = to_calendar_date(run_date)
    sample.validate_sample_size(sample_size)
    require_format(file_format)
    export = open_export(spark, source, CHANGE)
    require_writable(spark, output)
    with staging_scope(spark):
        checks = build_null_checks(CHANGE_KEY_COLUMNS) | build_date_checks(DATE_COLUMNS)
        change_log, exceptions, quality_issues = load_and_validate(
            export,
            checks,
            lambda df: find_exceptions(df, null_is_untested=null_is_untested),
        )
        plan = sample.plan_sample(change_log, sample_size, seed)
        tables = build_change_tables(change_log, plan, exceptions, run_date)
        report = Report(
            write_tables(spark, tables, output, file_format), quality_issues
        )
    return report.with_sign_off("summary") if sign_off else report


def run_attribute_test(
    change_log: DataFrame,
    output: str,
    run_date: DateLike,
    *,
    test: AttributeTest = AttributeTest(),
    seed: int = 42,
    sample_size: int | None = None,
    file_format: str = "csv",
) -> Report:
    """Size, draw and evaluate a statistical sample, and write a workpaper documenting the method.

    The tables are `plan`, `selected_sample`, `sample_evidence`, `summary` and `summary_sign_off`.
    `sample_size` includes emergency changes and overrides the size derived from the test's rates.
    """
    spark = change_log.sparkSession
    run_date = to_calendar_date(run_date)
    sample.validate_sample_size(sample_size)
    require_format(file_format)
    require_writable(spark, output)

    def compute_sample_size(population_size: int, targeted_count: int) -> int:
        return targeted_count + test.picks_needed(population_size - targeted_count)

    rate_cols = {
        name: F.lit(float(rate))
        for name, rate in zip(RATE_COLUMNS, test.rates, strict=True)
    }
    with staging_scope(spark):
        plan = sample.plan_sample(change_log, sample_size or compute_sample_size, seed)
        sample_df = sample.draw_sample(change_log, plan)
        tables = {
            "plan": lambda: evaluate_attribute_test(sample_df, plan, test).withColumns(
                rate_cols
            ),
            **_build_sample_tables(
                sample_df, plan, find_exceptions(change_log), run_date
            ),
        }
        return Report(write_tables(spark, tables, output, file_format)).with_sign_off(
            "summary"
        )
