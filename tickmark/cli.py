"""Command-line interface for running a report, a full engagement or a named query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from tickmark import reports
from tickmark.catalog import QUERIES
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.engagement.exports import AuditExports
from tickmark.operators.receivables.customers import CONCENTRATION_PCT, validate_top_n
from tickmark.reports.report import build_sign_off_sheet
from tickmark.session import build_session
from tickmark.sources.csv_export import CsvExport, CsvOptions
from tickmark.sources.layouts import ACCESS, CHANGE, LEDGER, RISK, Layout
from tickmark.sources.sinks import FORMATS, write_table

Command = Callable[[SparkSession, argparse.Namespace], None]


def _load_export(
    spark: SparkSession, paths: list[str], layout: Layout, options: argparse.Namespace
) -> CsvExport:
    csv_options = CsvOptions(
        multi_line=not options.single_line, encoding=options.encoding
    )
    return CsvExport(spark, paths, layout, csv_options)


def _apply_policy_overrides(
    options: argparse.Namespace,
    default: AccessPolicy = STANDARD_POLICY,
    prefix: str = "",
) -> AccessPolicy:
    """Return a copy of the default policy with the command-line overrides applied."""
    overrides = {
        "dormancy_days": getattr(options, f"{prefix}dormancy_days"),
        "privileged_keywords": getattr(options, f"{prefix}privileged"),
        "high_risk_systems": getattr(options, f"{prefix}high_risk_systems"),
        "null_mfa_is_off": not getattr(options, "excuse_nulls", False),
    }
    return replace(
        default,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_access(spark: SparkSession, options: argparse.Namespace) -> None:
    """Review an entitlement export."""
    report = reports.run_access_review(
        spark,
        _load_export(spark, options.input, ACCESS, options),
        options.output,
        options.as_of,
        policy=_apply_policy_overrides(options),
        file_format=options.format,
    )
    report.read("summary").orderBy("finding_type").show(truncate=False)


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sample and test a change log."""
    report = reports.run_change_audit(
        spark,
        _load_export(spark, options.input, CHANGE, options),
        options.output,
        options.as_of,
        seed=options.seed,
        sample_size=options.sample_size,
        null_is_untested=not options.excuse_nulls,
        file_format=options.format,
        sign_off=options.sign_off,
    )
    build_sign_off_sheet(report.read("summary")).show(truncate=False)


def _run_risks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score and test a risk register."""
    report = reports.run_risk_assessment(
        spark,
        _load_export(spark, options.input, RISK, options),
        options.output,
        options.as_of,
        file_format=options.format,
        sign_off=options.sign_off,
    )
    build_sign_off_sheet(report.read("summary")).show(truncate=False)


def _run_receivables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Age a receivables ledger."""
    validate_top_n(options.top)
    report = reports.run_aging_report(
        spark,
        _load_export(spark, options.input, LEDGER, options),
        options.output,
        options.as_of,
        concentration_pct=options.concentration_pct,
        file_format=options.format,
        sign_off=options.sign_off,
    )
    build_sign_off_sheet(report.read("executive_summary")).show(truncate=False)
    ranked_df = report.read("customer_summary").select(
        "customer_rank", "customer", "overdue_balance"
    )
    ranked_df.orderBy("customer_rank").show(options.top, truncate=False)


def _load_all_exports(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, CsvExport]:
    layouts = {
        "access": ACCESS,
        "changes": CHANGE,
        "risks": RISK,
        "receivables": LEDGER,
    }
    paths = vars(options)
    return {
        name: _load_export(spark, paths[name], layout, options)
        for name, layout in layouts.items()
    }


def _run_engagement(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all four reports, resuming an earlier run into the same folder."""
    manifest_df = reports.run_engagement(
        spark,
        **_load_all_exports(spark, options),
        output=options.output,
        as_of=options.as_of,
        policy=_apply_policy_overrides(options),
        seed=options.seed,
        sample_size=options.sample_size,
        null_is_untested=not options.excuse_nulls,
        file_format=options.format,
        sign_off=options.sign_off,
    )
    manifest_df.orderBy("report", "table_name").show(truncate=False)


def _run_final_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the management report with all its workpapers."""
    tables = [export.rows() for export in _load_all_exports(spark, options).values()]
    report = reports.run_final_report(
        AuditExports(*tables, options.as_of, _apply_policy_overrides(options)),
        options.output,
        seed=options.seed,
        sample_size=options.sample_size,
        file_format=options.format,
    )
    findings_df = report.read("findings").select(
        "finding_id", "severity", "exceptions", "finding_type"
    )
    findings_df.orderBy("finding_id").show(findings_df.count(), truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables and write its result."""
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = dict(options.set)
    if unknown_params := kwargs.keys() - query_params.keys():
        raise ValueError(
            f"{options.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    for name, prefix in (("policy", ""), ("proposed", "proposed_")):
        if name in query_params:
            kwargs[name] = _apply_policy_overrides(
                options, query_params[name].default, prefix
            )
        elif _apply_policy_overrides(options, prefix=prefix) != STANDARD_POLICY:
            raise ValueError(f"{options.name} has no parameter {name}")
    if "output" in query_params:
        kwargs.setdefault("output", f"{options.output}/tables")
    write_table(
        query(spark, options.data, **kwargs), f"{options.output}/result", options.format
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_setting(text: str) -> tuple[str, str | int]:
    name, value = text.split("=", 1)
    return name, int(value) if value.removeprefix("-").isdigit() else value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="tickmark", description="Audit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", "-o", required=True, help="folder to write to"
        )
        subparser.add_argument("--format", "-f", choices=FORMATS, default="csv")
        return subparser

    def add_report(
        name: str, handler: Command, *input_flags: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        for flag in input_flags or ["--input"]:
            subparser.add_argument(
                flag, nargs="+", required=True, help="CSV files, folders or globs"
            )
        subparser.add_argument(
            "--as-of", default=date.today(), help="ISO date or time; default today"
        )
        subparser.add_argument("--encoding", default=CsvOptions.encoding)
        subparser.add_argument(
            "--single-line", action="store_true", help="refuse quoted line breaks"
        )
        return subparser

    def add_policy_options(
        subparser: argparse.ArgumentParser, prefix: str = ""
    ) -> None:
        subparser.add_argument(f"--{prefix}dormancy-days", type=int, metavar="DAYS")
        subparser.add_argument(
            f"--{prefix}privileged", type=_names, metavar="WORD,WORD"
        )
        subparser.add_argument(
            f"--{prefix}high-risk-systems", type=_names, metavar="NAME,NAME"
        )

    all_input_flags = ("--access", "--changes", "--risks", "--receivables")
    access = add_report("access", _run_access)
    changes = add_report("changes", _changes)
    risks = add_report("risks", _run_risks)
    receivables = add_report("receivables", _run_receivables)
    engagement = add_report("engagement", _run_engagement, *all_input_flags)
    final_report = add_report("final-report", _run_final_report, *all_input_flags)
    for subparser in (access, engagement, final_report):
        add_policy_options(subparser)
    for subparser in (changes, engagement, final_report):
        subparser.add_argument(
            "--sample-size", type=int, help="default: by the size of the log"
        )
        subparser.add_argument("--seed", type=int, default=42)
    for subparser in (access, changes, engagement):
        subparser.add_argument(
            "--excuse-nulls",
            action="store_true",
            help="pass a missing MFA or tested flag",
        )
    for subparser in (changes, risks, receivables, engagement):
        subparser.add_argument(
            "--sign-off", action="store_true", help="also write sheets to sign"
        )
    receivables.add_argument("--top", type=int, default=10, help="customers to print")
    receivables.add_argument(
        "--concentration-pct", type=float, default=CONCENTRATION_PCT
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder holding <table>.parquet")
    query.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    add_policy_options(query)
    add_policy_options(query, "proposed-")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid input or options."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:33}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickmark").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (AnalysisException, OSError, SparkRuntimeException, ValueError) as error:
        print(f"tickmark: {error}", file=sys.stderr)
        return 2
    return 0
