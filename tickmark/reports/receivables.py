"""Build the receivables aging report from a ledger export."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.functions.dates import parse_ledger_date
from tickmark.operators.intake.profiles import build_balance_checks, build_date_checks
from tickmark.operators.receivables.customers import CONCENTRATION_PCT, customer_summary
from tickmark.operators.receivables.exceptions import find_all_exceptions
from tickmark.operators.receivables.ledger import get_aged_open_items, clean_ledger
from tickmark.operators.receivables.summaries import executive_summary
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.staging import staging_scope
from tickmark.reports.report import Report, Source, load_and_validate, open_export
from tickmark.sources.layouts import LEDGER
from tickmark.sources.sinks import TableBuilders, require_format, write_tables
from tickmark.storage import require_writable


def build_aging_tables(
    open_items: DataFrame,
    exceptions: DataFrame,
    as_of: DateLike,
    concentration_pct: float = CONCENTRATION_PCT,
) -> TableBuilders:
    """Return builders for `invoice_aging`, `customer_summary`, `exceptions` and `executive_summary`."""
    return {
        "invoice_aging": lambda: open_items,
        "customer_summary": lambda: customer_summary(open_items),
        "exceptions": lambda: exceptions,
        "executive_summary": lambda: executive_summary(
            open_items, as_of, concentration_pct
        ),
    }


def run_aging_report(
    spark: SparkSession,
    source: Source,
    output: str,
    as_of: DateLike,
    *,
    concentration_pct: float = CONCENTRATION_PCT,
    file_format: str = "csv",
    sign_off: bool = False,
) -> Report:
    """Age a ledger with any supported header, and write the tables from `build_aging_tables`.

    If `sign_off` is set, also write the summary as a sign-off sheet.
    """
    as_of = to_calendar_date(as_of)
    require_format(file_format)
    require_writable(spark, output)
    export = open_export(spark, source, LEDGER)
    with staging_scope(spark):
        checks = (
            build_date_checks(["due_date"], parse_ledger_date) | build_balance_checks()
        )
        _, open_items, problem_counts = load_and_validate(
            export, checks, lambda df: get_aged_open_items(clean_ledger(df), as_of)
        )
        exceptions = find_all_exceptions(open_items, concentration_pct)
        tables = build_aging_tables(open_items, exceptions, as_of, concentration_pct)
        report = Report(
            write_tables(spark, tables, output, file_format), problem_counts
        )
    return report.with_sign_off("executive_summary") if sign_off else report
