"""Build the risk assessment report from a risk register export."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.intake.profiles import build_date_checks, build_score_checks
from tickmark.operators.risk.exceptions import find_exceptions
from tickmark.operators.risk.heat_map import assign_risks_to_cells
from tickmark.operators.risk.scoring import rank_risks, format_register, score_risks
from tickmark.operators.risk.summaries import summarize_assessment
from tickmark.period import DateLike, to_naive_datetime
from tickmark.plans.staging import staging_scope
from tickmark.reports.report import Report, Source, load_and_validate, open_export
from tickmark.sources.layouts import RISK
from tickmark.sources.sinks import TableBuilders, require_format, write_tables
from tickmark.storage import require_writable


def build_risk_tables(
    register: DataFrame, scored_risks: DataFrame, exceptions: DataFrame, as_of: DateLike
) -> TableBuilders:
    """Return builders for `scored_register`, `heat_map`, `exceptions` and `summary`."""
    return {
        "scored_register": lambda: format_register(rank_risks(scored_risks)),
        "heat_map": lambda: assign_risks_to_cells(scored_risks),
        "exceptions": lambda: exceptions,
        "summary": lambda: summarize_assessment(register, scored_risks, as_of),
    }


def run_risk_assessment(
    spark: SparkSession,
    source: Source,
    output: str,
    as_of: DateLike,
    *,
    file_format: str = "csv",
    sign_off: bool = False,
) -> Report:
    """Score the register and write the risk tables, plus a sign-off sheet if `sign_off` is set."""
    as_of = to_naive_datetime(as_of)
    require_format(file_format)
    export = open_export(spark, source, RISK)
    require_writable(spark, output)
    with staging_scope(spark):
        checks = build_score_checks() | build_date_checks(["mitigation_due_date"])
        register, scored_risks, problem_counts = load_and_validate(
            export, checks, score_risks
        )
        tables = build_risk_tables(
            register, scored_risks, find_exceptions(scored_risks, as_of), as_of
        )
        report = Report(
            write_tables(spark, tables, output, file_format), problem_counts
        )
    return report.with_sign_off("summary") if sign_off else report
