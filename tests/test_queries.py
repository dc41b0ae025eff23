"""Test each catalog query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql, get_reference_sql
from tickmark.catalog import QUERIES
from tickmark.plans.staging import materialize

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_no_forbidden_operators(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []


def check(name, session, data_dir):
    result_df = QUERIES[name](session, data_dir)
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()
    assert_no_forbidden_operators(result_df)
    assert "ExistingRDD" not in result_df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def guarded_writes():
    """Check the plan of every written DataFrame, since the final plan omits materialized steps."""
    original_init = DataFrameWriter.__init__

    def guarded_init(writer, df):
        assert_no_forbidden_operators(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", guarded_init)
        yield


def test_write_guard_detects_cross_join_in_materialized_step(spark, guarded_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module")
def outcomes(
    request, spark, stressed, sample_dir, awkward_dir, empty_dir, guarded_writes
):
    """Run the selected checks concurrently, since a query on small tables uses only one core."""
    scenarios = {
        "sample": (spark, sample_dir),
        "awkward": (stressed, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(check, name, *scenarios[tables])
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_without_forbidden_operators(
    outcomes, name, tables
):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", ["ar_summary", "control_deviation_rates"])
def test_ledger_is_scanned_once(spark, sample_dir, name):
    plan = QUERIES[name](spark, sample_dir)._jdf.queryExecution().sparkPlan().toString()
    assert (
        sum("FileScan" in line and "balance#" in line for line in plan.splitlines())
        == 1
    )


def test_severity_rollup_scans_each_export_once(spark, sample_dir):
    rollup_df = QUERIES["audit_severity_rollup"](spark, sample_dir)
    assert rollup_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 4


def test_only_estimates_and_models_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "access_anomaly_ranking",
        "approx_active_users",
        "approx_affected_users",
        "approx_ar_percentiles",
        "approx_change_lead_times",
        "ar_allowance_estimate",
        "ar_collection_model",
        "ar_customer_segments",
        "change_exception_model",
        "risk_category_model",
    }
