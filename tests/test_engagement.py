"""Tests for the audit evidence produced by the engagement-wide jobs."""

from datetime import date

from tests.builders import AS_OF, tuples, write_parquet_file
from tickmark.operators.engagement import queries


def write_exports(directory) -> str:
    write_parquet_file(
        directory / "access_records.parquet",
        "access_records",
        [{"mfa_enabled": "No"}, {}],
    )
    write_parquet_file(directory / "change_log.parquet", "change_log", [])
    write_parquet_file(
        directory / "risk_register.parquet", "risk_register", [{}, {"impact": "huge"}]
    )
    ledger_rows = [
        {},
        {"status": "Void", "balance": "0"},
        {"status": "Disputed"},
        {"balance": "tbc"},
    ]
    write_parquet_file(directory / "receivables.parquet", "receivables", ledger_rows)
    return str(directory)


def test_findings_register_write_is_idempotent_per_as_of_date(spark, tmp_path):
    data_dir = write_exports(tmp_path)
    output_dir = str(tmp_path / "register")
    earlier_date = date(2026, 3, 31)
    for as_of in (AS_OF, earlier_date, AS_OF):
        queries.audit_findings_register(spark, data_dir, as_of, output_dir)
    assert tuples(
        spark.read.parquet(output_dir), "as_of", "audit_area", "row_id", "subject"
    ) == {
        (earlier_date, "access", 1, "u1"),
        (AS_OF, "access", 1, "u1"),
        (AS_OF, "receivables", None, "Alder"),
    }


def test_effective_conclusion_requires_non_empty_population(spark, tmp_path):
    rates_df = queries.control_deviation_rates(spark, write_exports(tmp_path))
    assert tuples(rates_df.groupBy("conclusion", "deviation_rate").count()) == {
        ("Not tested", None, 7),
        ("Effective", 0.0, 15),
        ("Exception noted", 0.5, 1),
        ("Exception noted", 1.0, 1),
    }


def test_writes_excluded_rows_with_raw_values_and_disposition(spark, tmp_path):
    output_dir = tmp_path / "excluded"
    queries.audit_population_reconciliation(
        spark, write_exports(tmp_path), output=str(output_dir)
    )
    risks_df = spark.read.parquet(str(output_dir / "excluded_risks"))
    ledger_df = spark.read.parquet(str(output_dir / "excluded_receivables"))
    assert tuples(risks_df, "impact", "disposition") == {("huge", "invalid score")}
    assert tuples(ledger_df, "balance", "disposition") == {
        ("0", "closed"),
        ("100", "unlisted status"),
        ("tbc", "zero balance"),
    }
