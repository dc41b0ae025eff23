"""Tests for physical plan properties that determine query performance on large tables."""

import re

import pytest

from tickmark.catalog import QUERIES

# The JVM never JIT-compiles a method larger than this, so it always runs interpreted.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture(scope="module")
def explain(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain_query(name: str, mode: str = "simple") -> str:
        execution = QUERIES[name](session, sample_dir)._jdf.queryExecution()
        return session._jvm.PythonSQLUtils.explainString(execution, mode)

    return explain_query


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("access_mfa_gaps", 0),
        ("change_exceptions", 0),
        ("risk_exceptions", 0),
        ("ar_invoice_aging", 0),
        ("access_duplicates", 1),
        ("ar_top_customers", 1),
        ("ar_concentration", 1),
    ],
)
def test_plan_has_single_scan_and_no_extra_shuffles(explain, name, shuffles):
    plan = explain(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("access_mfa_gaps", {"row_id", "user_id", "role", "system", "mfa_enabled"}),
        ("ar_bucket_totals", {"due_date", "balance", "status"}),
        ("risk_heat_grid", {"likelihood", "impact"}),
    ],
)
def test_unused_columns_are_pruned(explain, name, columns):
    [schema] = re.findall(r"ReadSchema: (.*)", explain(name, "formatted"))
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_simple_predicates_are_pushed_down_to_parquet(explain):
    assert "EqualTo(outcome,success)" in explain("approx_active_users", "formatted")


@pytest.mark.parametrize("name", ["access_review_sample", "risk_category_profile"])
def test_window_group_limit_is_applied_before_shuffle(explain, name):
    assert re.search(r"WindowGroupLimit .* Partial", explain(name))


@pytest.mark.parametrize(
    "name",
    [
        "access_findings",
        "change_exceptions",
        "risk_exceptions",
        "ar_listing",
        "ar_roll_rates",
    ],
)
def test_largest_codegen_stages_stay_within_jit_limit(explain, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= JIT_LIMIT_BYTES
