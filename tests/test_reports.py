"""End-to-end tests for the reports and the CLI, from CSV input to output tables."""

import csv
import re
from pathlib import Path

import pytest

from tests.builders import (
    AS_OF,
    build_arrow_table,
    days_ago,
    tuples,
    write_parquet_file,
)
from tests.recording import recorded_plans
from tickmark import cli, reports
from tickmark.reports import engagement
from tickmark.sources.csv_export import CsvExport, CsvOptions
from tickmark.sources.layouts import CHANGE, MissingColumnsError

LEDGER_HEADER = [
    "Client",
    "Invoice #",
    "Document Date",
    "Due",
    "Open Amount",
    "Payment Status",
]


def write_export(
    path: Path, table_name: str, rows: list[dict], header: list[str] | None = None
) -> str:
    arrow_table = build_arrow_table(table_name, rows).drop_columns("row_id")
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(header or arrow_table.column_names)
        writer.writerows(row.values() for row in arrow_table.to_pylist())
    return str(path)


def read_csv_table(table_dir: Path) -> list[dict]:
    rows = []
    for part_file in sorted(table_dir.glob("*.csv")):
        with part_file.open(newline="") as file:
            rows.extend(csv.DictReader(file))
    return rows


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    access = [
        {"name": 'Ana "A",\nJr.', "last_login": days_ago(40)},
        {"name": "N/A", "mfa_enabled": ""},
    ]
    changes = [
        {"approved_by": "N/A"},
        {"is_emergency": "Yes", "request_date": "soon"},
        {},
    ]
    risks = [{"control_effectiveness": "None"}, {"likelihood": "7"}]
    ledger = [
        {"balance": "$1,200"},
        {"customer": "Birch", "due_date": "tbc"},
        {"balance": "n/a"},
    ]
    return {
        "access": write_export(tmp_path / "access.csv", "access_records", access),
        "changes": write_export(tmp_path / "changes.csv", "change_log", changes),
        "risks": write_export(tmp_path / "risks.csv", "risk_register", risks),
        "receivables": write_export(
            tmp_path / "ledger.csv", "receivables", ledger, LEDGER_HEADER
        ),
    }


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out"


def test_access_review_writes_plain_csv_and_overwrites_on_rerun(
    spark, sources, output, caplog
):
    report = reports.run_access_review(spark, sources["access"], str(output), AS_OF)
    assert tuples(report.read("findings"), "row_id", "finding_type") == {
        (2, "MFA Not Enabled")
    }
    assert report.input_problems["name", "null"] == 1
    assert "name is null in 1 rows" in caplog.text
    first_row = min(read_csv_table(output / "all_users"), key=lambda row: row["Row Id"])
    assert (first_row["Name"], first_row["Last Login"]) == (
        'Ana "A",\nJr.',
        days_ago(40),
    )

    write_export(Path(sources["access"]), "access_records", [{}])
    reports.run_access_review(spark, sources["access"], str(output), AS_OF)
    [part_file] = output.glob("findings/*.csv")
    assert part_file.read_text().startswith("row_id,user_id,")
    assert read_csv_table(output / "findings") == []


def test_change_audit_reads_null_markers_as_missing(spark, sources, output):
    report = reports.run_change_audit(
        spark,
        sources["changes"],
        str(output),
        AS_OF,
        seed=5,
        sample_size=2,
        file_format="parquet",
    )
    [summary] = report.read("summary").collect()
    assert summary[:-1] == (AS_OF, 3, 1, 2, 2, 1, 1, 2, 1, 1, 0, 0)
    assert "seed 5" in summary.sampling_method
    assert report.input_problems["request_date", "unparseable"] == 1


def test_non_utf8_input_requires_explicit_encoding_and_keeps_names_distinct(
    spark, tmp_path, output
):
    log_path = tmp_path / "latin.csv"
    write_export(
        log_path, "change_log", [{"requested_by": "jürg", "implemented_by": "jörg"}]
    )
    log_path.write_bytes(log_path.read_bytes().decode().encode("latin-1"))
    with pytest.raises(ValueError, match="latin.csv is not UTF-8 text in line 2"):
        reports.run_change_audit(spark, str(log_path), str(output), AS_OF)
    assert not list(output.glob("*/*"))
    export = CsvExport(spark, log_path, CHANGE, CsvOptions(encoding="windows-1252"))
    report = reports.run_change_audit(spark, export, str(output), AS_OF)
    assert tuples(report.read("exceptions")) == set()
    assert tuples(report.read("full_change_log"), "requested_by") == {("jürg",)}


def test_risk_and_aging_reports_count_input_problems(spark, sources, output):
    risk_report = reports.run_risk_assessment(
        spark, sources["risks"], str(output / "risk"), AS_OF
    )
    aging_report = reports.run_aging_report(
        spark, sources["receivables"], str(output / "aging"), AS_OF
    )
    problems = {**risk_report.input_problems, **aging_report.input_problems}
    assert {problem: count for problem, count in problems.items() if count} == {
        ("likelihood", "out of range"): 1,
        ("control_effectiveness", "unlisted"): 1,
        ("due_date", "unparseable"): 1,
        ("balance", "unusable"): 1,
    }
    assert tuples(
        risk_report.read("summary"), "total_risks", "skipped_rows", "no_controls"
    ) == {(1, 1, 1)}
    [summary] = aging_report.read("executive_summary").collect()
    assert (summary.net_balance, summary.top_customer) == (1300, "Alder")


def test_invalid_options_are_rejected_before_reading_input(spark, sources, output):
    with pytest.raises(ValueError, match="ISO"):
        reports.run_aging_report(spark, "absent.csv", str(output), "30.6.2026")
    with pytest.raises(OSError, match="cannot write"):
        reports.run_aging_report(
            spark, "absent.csv", f"{sources['risks']}/below a file", AS_OF
        )
    with pytest.raises(ValueError, match="negative"):
        reports.run_change_audit(
            spark, "absent.csv", str(output), AS_OF, sample_size=-1
        )
    with pytest.raises(ValueError, match="format"):
        reports.run_risk_assessment(
            spark, "absent.csv", str(output), AS_OF, file_format="pdf"
        )
    assert not output.exists()


def test_engagement_writes_nothing_if_any_input_lacks_required_columns(
    spark, sources, output
):
    with pytest.raises(
        MissingColumnsError, match="customer, invoice_number, due_date, balance"
    ):
        invalid_sources = sources | {"receivables": sources["risks"]}
        reports.run_engagement(
            spark, **invalid_sources, output=str(output), as_of=AS_OF
        )
    assert not output.exists()


def test_resumed_engagement_reruns_only_incomplete_or_changed_reports(
    spark, sources, output, monkeypatch
):
    def run_and_get_counts() -> dict:
        manifest_df = reports.run_engagement(
            spark, **sources, output=str(output), as_of=AS_OF
        )
        return {
            row[:2]: row[2]
            for row in tuples(manifest_df, "report", "table_name", "row_count")
        }

    def list_part_files(report: str) -> set[Path]:
        return set(output.glob(f"{report}/*/*.csv"))

    def interrupt_after_write(*args, **kwargs):
        reports.run_risk_assessment(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(engagement, "run_risk_assessment", interrupt_after_write)
        run_and_get_counts()
    assert not (output / "manifest").exists()

    files_before = {
        report: list_part_files(report)
        for report in ("access", "change", "risk", "receivables")
    }
    write_export(Path(sources["access"]), "access_records", [{}, {}, {}])
    counts = run_and_get_counts()
    unchanged_reports = {
        report
        for report in files_before
        if list_part_files(report) == files_before[report]
    }
    assert unchanged_reports == {"change", "receivables"}
    assert len(counts) == 16 and counts["access", "all_users"] == 3
    assert counts == {key: len(read_csv_table(output.joinpath(*key))) for key in counts}


def test_engagement_reruns_report_when_tables_or_settings_change(
    spark, sources, output
):
    def run_and_get_counts(**settings) -> dict:
        settings |= {"output": str(output), "as_of": AS_OF}
        manifest_df = reports.run_engagement(spark, **sources, **settings)
        return {
            row[:2]: row[2]
            for row in tuples(manifest_df, "report", "table_name", "row_count")
        }

    counts = run_and_get_counts()
    aging_files = set(output.glob("receivables/*/*.csv"))
    other_export = write_export(output / "other.csv", "access_records", [{}] * 5)
    reports.run_access_review(spark, other_export, str(output / "access"), AS_OF)
    (output / "risk" / "heat_map" / "_SUCCESS").unlink()
    sample_counts = {("change", "selected_sample"): 2, ("change", "sample_evidence"): 2}
    assert run_and_get_counts(sample_size=2) == counts | sample_counts
    assert len(read_csv_table(output / "access" / "all_users")) == 2
    assert (output / "risk" / "heat_map" / "_SUCCESS").exists()
    assert set(output.glob("receivables/*/*.csv")) == aging_files


def test_engagement_evaluates_each_export_once_without_rereading_output(
    spark, sources, output
):
    # Synthetic duplicate records with a null user ID and a multiline name.
    duplicate_rows = [{"user_id": None, "name": 'a\r\n"b"\n', "mfa_enabled": None}] * 2
    write_export(Path(sources["access"]), "access_records", duplicate_rows)
    with recorded_plans() as plans:
        manifest_df = reports.run_engagement(
            spark, **sources, output=str(output), as_of=AS_OF
        )
    assert "Scan csv" not in "".join(plans)
    assert sum("explode(array(CASE" in plan for plan in plans) == len(sources)
    assert sum(bool(re.search(r"\) AS residual_score#", plan)) for plan in plans) == 1
    counts = {
        row[:2]: row[2]
        for row in tuples(manifest_df, "report", "table_name", "row_count")
    }
    assert (counts["access", "all_users"], counts["access", "findings"]) == (2, 3)
    assert counts == {key: len(read_csv_table(output.joinpath(*key))) for key in counts}


def test_duplicate_row_id_is_rejected_before_any_table_is_written(
    spark, tmp_path, output
):
    ledger_path = tmp_path / "ledger.csv"
    ledger_path.write_text(
        "row_id,client,invoice,due,amount,status\n1,a,b,,5,Open\n1,a,c,,5,Paid\n"
    )
    with pytest.raises(ValueError, match="row_id 1 is repeated"):
        reports.run_aging_report(spark, ledger_path, str(output), AS_OF)
    assert not list(output.glob("*/*.csv"))


@pytest.mark.parametrize("command", [["engagement", "--sign-off"], ["final-report"]])
def test_cli_forwards_all_settings_to_full_run(spark, sources, output, command):
    input_args = [arg for name, path in sources.items() for arg in (f"--{name}", path)]
    options = [
        "--as-of",
        str(AS_OF),
        "--dormancy-days",
        "30",
        "--sample-size",
        "2",
        "--seed",
        "5",
    ]
    assert cli.main([*command, *input_args, "-o", str(output), *options]) == 0
    finding_types = {
        row["finding_type"] for row in read_csv_table(output / "access" / "findings")
    }
    assert "Dormant Account" in finding_types
    sign_off = dict(
        map(dict.values, read_csv_table(output / "change" / "summary_sign_off"))
    )
    assert (sign_off["Selected"], sign_off["Reviewed By"]) == ("2", "")
    assert "seed 5" in sign_off["Sampling Method"]


def test_engagement_with_header_only_inputs_writes_empty_detail_tables(
    spark, sources, output
):
    for path in map(Path, sources.values()):
        path.write_text(path.read_text().splitlines()[0])
    manifest_df = reports.run_engagement(
        spark, **sources, output=str(output), as_of=AS_OF
    )
    assert tuples(
        manifest_df.filter("row_count > 0"), "report", "table_name", "row_count"
    ) == {
        ("change", "summary", 1),
        ("risk", "summary", 1),
        ("risk", "heat_map", 25),
        ("receivables", "executive_summary", 1),
    }


def test_cli_forwards_access_policy_options(spark, sources, output, capsys):
    options = [
        "--as-of",
        str(AS_OF),
        "--dormancy-days",
        "30",
        "--high-risk-systems",
        "Desk, Wiki",
    ]
    assert (
        cli.main(["access", "--input", sources["access"], "-o", str(output), *options])
        == 0
    )
    assert "Dormant Account" in capsys.readouterr().out
    assert {row["severity"] for row in read_csv_table(output / "findings")} == {"High"}


def test_cli_prints_sign_off_sheet(spark, sources, output, capsys):
    options = [
        "--input",
        sources["receivables"],
        "-o",
        str(output),
        "--as-of",
        str(AS_OF),
    ]
    assert cli.main(["receivables", *options, "--top", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "Prepared By" in stdout and "Alder" in stdout and "Birch" not in stdout


def test_cli_reports_missing_columns(spark, sources, output, capsys):
    assert cli.main(["risks", "--input", sources["access"], "-o", str(output)]) == 2
    assert "lacks required columns: risk_id" in capsys.readouterr().err


def test_cli_reports_malformed_file_and_writes_no_tables(
    spark, sources, output, capsys
):
    # Synthetic record with an unquoted comma that shifts all subsequent fields.
    with open(sources["receivables"], "a", newline="") as ledger_file:
        ledger_file.write("Alder, Inc.,AR-9,2026-01-01,2026-02-01,5,Open\r\n")
    assert (
        cli.main(["receivables", "--input", sources["receivables"], "-o", str(output)])
        == 2
    )
    assert "ledger.csv" in capsys.readouterr().err
    assert not list(output.glob("*/*.csv"))


def test_cli_runs_named_query(spark, tmp_path, output, capsys):
    assert cli.main(["list"]) == 0
    assert "ar_top_customers" in capsys.readouterr().out
    write_parquet_file(
        tmp_path / "receivables.parquet", "receivables", [{}, {"customer": "Birch"}]
    )
    options = ["--data", str(tmp_path), "-o", str(output), "--set", "n=1"]
    assert cli.main(["query", "ar_top_customers", *options]) == 0
    assert [row["customer"] for row in read_csv_table(output / "result")] == ["Alder"]


def test_array_columns_are_written_to_csv_as_json(spark, tmp_path, output):
    write_parquet_file(tmp_path / "risk_register.parquet", "risk_register", [{}])
    assert (
        cli.main(
            ["query", "risk_heat_cells", "--data", str(tmp_path), "-o", str(output)]
        )
        == 0
    )
    assert {row["risk_ids"] for row in read_csv_table(output / "result")} == {
        "[]",
        '["K001"]',
    }
