"""Tests that compare estimates with exact values computed by brute force."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF, build_df
from tests.comparison import run_sql
from tickmark.catalog import QUERIES
from tickmark.functions.sql import fold
from tickmark.operators.access.sql import ACCESS_FINDINGS
from tickmark.operators.access.summaries import estimate_affected_users
from tickmark.operators.changes.sql import CHANGE_FINDINGS_CTES
from tickmark.operators.receivables.collection import allowance, compute_roll_rates
from tickmark.operators.receivables.ledger import get_aged_open_items, normalize
from tickmark.operators.receivables.sql import AR_INVOICE_AGING, AR_ROLL_RATES
from tickmark.operators.receivables.summaries import estimate_balance_percentiles
from tickmark.plans.frames import constant_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate: int, distinct_values: set) -> None:
    assert abs(estimate - len(distinct_values)) <= max(2, 0.05 * len(distinct_values))


def assert_approx_percentile(
    estimate, values: list, quantile: float, tolerance: float
) -> None:
    min_rank = max(math.floor((quantile - tolerance) * len(values)), 1)
    assert (
        estimate
        in sorted(values)[
            min_rank - 1 : math.ceil((quantile + tolerance) * len(values))
        ]
    )


def collect_by_key(df, num_key_columns: int) -> dict:
    rows = df.collect()
    assert len({row[:num_key_columns] for row in rows}) == len(rows)
    return {row[:num_key_columns]: row for row in rows}


def test_approx_affected_users_within_tolerance(spark, data_dir):
    users = defaultdict(list, {("ALL", "ALL"): []})
    sql = f"SELECT {fold('system')}, finding_type, user_id FROM ({ACCESS_FINDINGS})"
    for system, finding_type, user in run_sql(sql, data_dir)[1]:
        for key in product([system, "ALL"], [finding_type, "ALL"]):
            users[key].append(user)
    estimates = collect_by_key(QUERIES["approx_affected_users"](spark, data_dir), 2)
    assert estimates.keys() == users.keys()
    for key, row in estimates.items():
        assert row.findings == len(users[key])
        assert_approx_count(row.approx_users, set(users[key]) - {None})


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    findings_df = spark.range(900_000).selectExpr(
        "string(id % 300000) AS user_id",
        "string(id % 7) AS system",
        "'any' AS finding_type",
    )
    grand_total = collect_by_key(estimate_affected_users(findings_df), 2)["ALL", "ALL"]
    assert grand_total.approx_users == pytest.approx(300_000, rel=0.03)


def test_approx_active_users_within_tolerance(spark, data_dir):
    users = defaultdict(list)
    sql = f"""SELECT DISTINCT event_id, {fold("system")}, event_time::DATE, {fold("user_id")}
        FROM login_events WHERE outcome = 'success'"""
    for _, system, day, user in run_sql(sql, data_dir)[1]:
        if system and user:
            users[system, day].append(user)
    estimates = collect_by_key(QUERIES["approx_active_users"](spark, data_dir), 2)
    assert estimates.keys() == users.keys()
    for (system, day), row in estimates.items():
        window = (
            users.get((system, day - timedelta(offset)), []) for offset in range(91)
        )
        assert row.sign_ins == len(users[system, day])
        assert_approx_count(row.approx_day_users, set(users[system, day]))
        assert_approx_count(row.approx_active_users, set().union(*window))


def test_approx_balance_percentiles_within_tolerance(spark, data_dir):
    balances = defaultdict(list)
    sql = f"SELECT aging_bucket, balance FROM ({AR_INVOICE_AGING}) WHERE balance > 0"
    for bucket, balance in run_sql(sql, data_dir)[1]:
        balances[bucket,].append(balance)
        balances["ALL",].append(balance)
    estimates = collect_by_key(QUERIES["approx_ar_percentiles"](spark, data_dir), 1)
    assert estimates.keys() == balances.keys()
    for key, row in estimates.items():
        assert row[1:4] == (len(balances[key]), min(balances[key]), max(balances[key]))
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            assert_approx_percentile(estimate, balances[key], quantile, 0.005)


@pytest.mark.parametrize("amount", ["99999999999.9999", "9999999999999999.9999"])
def test_percentile_preserves_decimal_precision_for_large_balances(spark, amount):
    items_df = get_aged_open_items(
        normalize(build_df(spark, "receivables", [{"balance": amount}])), AS_OF
    )
    assert {row.p50 for row in estimate_balance_percentiles(items_df).collect()} == {
        Decimal(amount)
    }


def test_approx_lead_times_within_tolerance(spark, data_dir):
    lead_times = defaultdict(list)
    columns = f"{fold('system')}, emergency, requested, approved, implemented"
    _, tickets = run_sql(
        f"WITH {CHANGE_FINDINGS_CTES} SELECT {columns} FROM tickets", data_dir
    )
    for system, emergency, *timestamps in tickets:
        for stage, start, end in zip(
            ("approval", "implementation"), timestamps, timestamps[1:]
        ):
            if start and end and end >= start:
                lead_times[system, emergency, stage].append(
                    (end - start).total_seconds()
                )
    estimates = collect_by_key(QUERIES["approx_change_lead_times"](spark, data_dir), 3)
    assert estimates.keys() == lead_times.keys()
    for key, row in estimates.items():
        assert row.changes == len(lead_times[key])
        assert row.p10_seconds <= row.p50_seconds <= row.p90_seconds
        for estimate, quantile in zip(row[4:], (0.1, 0.5, 0.9)):
            assert_approx_percentile(estimate, lead_times[key], quantile, 0.01)


def test_allowance_matches_fixed_point_of_quarterly_roll_rates(spark, data_dir):
    _, rates = run_sql(AR_ROLL_RATES, data_dir)
    loss_rates = defaultdict(float)
    for _ in range(5_000):
        prev_loss_rates = loss_rates
        loss_rates = defaultdict(float, {"Written Off": 1.0})
        for bucket, state, _, _, rate in rates:
            loss_rates[bucket] += rate * prev_loss_rates[state]
    estimates = QUERIES["ar_allowance_estimate"](spark, data_dir).collect()
    assert sorted(row.aging_bucket for row in estimates) == sorted(
        {rate[0] for rate in rates}
    )
    for row in estimates:
        assert row.exposure == sum(
            rate[3] for rate in rates if rate[0] == row.aging_bucket
        )
        assert row.first_quarter_loss_rate <= row.loss_rate <= 1
        assert row.loss_rate == pytest.approx(loss_rates[row.aging_bucket])
        assert row.allowance == pytest.approx(float(row.exposure) * row.loss_rate)


def test_loss_rate_is_zero_for_absorbing_bucket_and_one_for_eventual_write_off(spark):
    transitions = [
        ("Unknown", "Unknown", "5"),
        ("120+", "120+", "9999999999999999"),
        ("120+", "Written Off", "0.0001"),
        ("Current", "120+", "1"),
        ("Current", "Unknown", "2"),
        ("Current", "61-90", "1"),
    ]
    transitions_df = constant_rows(
        spark, transitions, "from_bucket string, to_state string, balance string"
    )
    rates_df = compute_roll_rates(
        transitions_df.withColumn("balance", F.col("balance").cast("decimal(20,4)"))
    )
    loss_rates = dict(allowance(rates_df).select("aging_bucket", "loss_rate").collect())
    assert loss_rates == pytest.approx({"Unknown": 0, "120+": 1, "Current": 0.25})
