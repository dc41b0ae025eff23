"""Tests for statistical attribute sampling of changes and for the management report."""

from fractions import Fraction
from math import ceil, comb

import pytest

from tests.builders import days_ago, tuples, write_data_dir
from tests.recording import recorded_plans
from tickmark.catalog import QUERIES
from tickmark.operators.changes.attributes import AttributeTest
from tickmark.reports.queries import audit_final_report, change_attribute_test

BLANK_SIGN_OFF_ROWS = {("Prepared By", ""), ("Reviewed By", "")}


@pytest.mark.parametrize(
    "rates", [("0.05", "0.02", "0.05"), (0.1, 0, 0.1), ("1/5", "3/20", 0.01)]
)
def test_sample_size_is_minimum_that_meets_risk_limit(rates):
    tolerable_rate, expected_rate, risk = (Fraction(str(rate)) for rate in rates)

    def meets_risk_limit(population: int, n: int) -> bool:
        deviations = ceil(population * tolerable_rate)
        passing_samples = sum(
            comb(deviations, k) * comb(population - deviations, n - k)
            for k in range(int(n * expected_rate) + 1)
        )
        return Fraction(passing_samples, comb(population, n)) <= risk

    for population in [*range(130), 1_000, 10**12]:
        min_sample_size = next(
            (n for n in range(1, population + 1) if meets_risk_limit(population, n)), 0
        )
        assert AttributeTest(*rates).picks_needed(population) == min_sample_size


def test_risk_limit_is_inclusive():
    assert AttributeTest().picks_needed(20) == 19


def test_rejects_invalid_sampling_parameters(spark, empty_dir):
    with pytest.raises(ValueError, match="expected below the tolerable"):
        AttributeTest(expected_rate="0.05")
    with pytest.raises(ValueError, match="negative"):
        change_attribute_test(spark, empty_dir, size=-1)


def test_sample_tables_are_consistent_for_same_size_and_seed(spark, tmp_path):
    tickets = [{"is_emergency": "Yes"}] * 3 + [{"tested": "No"}] * 90
    data_dir = write_data_dir(tmp_path, change_log=tickets)
    [plan] = change_attribute_test(
        spark, data_dir, size=53, output=f"{data_dir}/out"
    ).collect()
    assert plan[:5] == (3, 90, 50, 1, 53) and plan[6:8] == (50, "Exception noted")
    assert all(
        substring in plan.sampling_method
        for substring in ("5%", "2%", "93", "53", "seed 7")
    )

    def read_output(name: str):
        return spark.read.parquet(f"{data_dir}/out/{name}")

    def run_query(name: str):
        return QUERIES[name](spark, data_dir, size=53, seed=7)

    sample_dfs = [*map(read_output, ("selected_sample", "sample_evidence"))]
    sample_dfs += map(
        run_query, ("change_sample", "change_evidence", "change_workpaper")
    )
    for sample_df in sample_dfs:
        assert tuples(sample_df, "row_id") == set(zip([1, 2, 3, *plan.random_row_ids]))
    sample_plan_df = QUERIES["change_sample_plan"](spark, data_dir, size=53)
    for summary_df in (
        read_output("summary"),
        run_query("change_summary"),
        sample_plan_df,
    ):
        assert tuples(summary_df, "planned_size", "random_picks", "selected") == {
            (53, 50, 53)
        }
    assert BLANK_SIGN_OFF_ROWS < tuples(read_output("summary_sign_off"))


def test_management_report_and_workpapers_use_same_policy(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        access_records=[
            {"last_login": days_ago(61)},
            {"last_login": days_ago(61), "system": "ERP"},
            {"mfa_enabled": "No", "role": "Deploy Lead"},
        ],
        change_log=[{}] * 30,
        risk_register=[{"mitigation_due_date": "6/1/2026"}],
        receivables=[{}],
    )
    for _ in range(2):
        findings_df = audit_final_report(spark, data_dir, output=f"{data_dir}/out")
    concentration, mfa, dormant, overdue = findings_df.orderBy("finding_id").collect()
    assert (
        concentration.finding_id == "F-001"
        and "Threshold: 20%" in concentration.example_detail
    )
    assert (mfa.severity, mfa.criteria[0]) == ("Critical", "NIST IA-2")
    assert dormant[:8] == ("F-003", "access", "Dormant Account", "High", 2, [], 2, "u2")
    assert (
        "2026-06-01" in overdue.example_detail and overdue.criteria[-1] == "COBIT APO12"
    )

    def read_output(name: str):
        return spark.read.parquet(f"{data_dir}/out/{name}")

    expected_appendix = {
        ("F-001", None),
        ("F-002", 3),
        ("F-003", 1),
        ("F-003", 2),
        ("F-004", 1),
    }
    assert tuples(read_output("appendix"), "finding_id", "row_id") == expected_appendix
    assert (
        read_output("access/findings").count()
        == read_output("change/selected_sample").count()
        == 3
    )
    settings = tuples(read_output("settings"))
    assert {("dormancy_days", "60"), ("seed", "7"), ("sample_size", "3")} < settings
    assert ("access", 7, 7, 5, 2, "Exception noted") in tuples(
        read_output("conclusions")
    )
    sign_off_paths = [
        path.relative_to(tmp_path / "out") for path in tmp_path.glob("out/**/*sign_off")
    ]
    assert len(sign_off_paths) == 4 and all(
        BLANK_SIGN_OFF_ROWS <= tuples(read_output(path)) for path in sign_off_paths
    )
    assert len(list(tmp_path.glob("out/*/*/_SUCCESS"))) == 16 + 3


def test_report_computes_ledger_aging_and_exceptions_per_area_only_once(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        access_records=[{"row_id": 1, "user_id": None, "mfa_enabled": None}] * 2,
        change_log=[{"row_id": 1, "change_id": None, "approved_by": None}] * 2,
        receivables=[{"row_id": 1, "customer": None, "due_date": None}] * 2,
    )
    with recorded_plans() as plans:
        findings_df = audit_final_report(spark, data_dir, output=f"{data_dir}/out")
    assert "".join(plans).count("balance:string") == 1
    assert sum("explode(array(CASE" in plan for plan in plans) == 4
    assert tuples(findings_df, "finding_type", "exceptions", "example_subject") == {
        ("MFA Not Enabled", 2, None),
        ("Duplicate Access — Same User, Same System", 1, None),
        ("Missing Approval", 2, None),
        ("Missing Due Date", 2, "Unknown Customer"),
    }
    expected_counts = {
        "appendix": 7,
        "risk/exceptions": 0,
        "receivables/invoice_aging": 2,
    }
    assert {
        name: spark.read.parquet(f"{data_dir}/out/{name}").count()
        for name in expected_counts
    } == expected_counts
