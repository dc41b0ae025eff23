"""Ledger-level aggregations of aged open items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import AMOUNT_TYPE, to_cents, total
from tickmark.operators.controls import ALL, CRITICAL, HIGH, count_violations
from tickmark.operators.receivables.customers import (
    CONCENTRATION_PCT,
    sum_balance_by_bucket,
    compute_ledger_metrics,
    sum_overdue_balance,
    sum_positive_balance,
)
from tickmark.operators.receivables.exceptions import build_item_controls
from tickmark.operators.receivables.ledger import BUCKETS
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import constant_rows, zero_fill_totals
from tickmark.plans.staging import materialize_with_metrics

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Below this limit, a four-decimal amount has at most 15 digits and round-trips through a double.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11


def compute_bucket_totals(items: DataFrame) -> DataFrame:
    """Return invoice counts and balances for all seven aging buckets, including empty ones."""
    buckets = constant_rows(
        items.sparkSession,
        [(bucket, bucket_order) for bucket_order, bucket in enumerate(BUCKETS, 1)],
        "aging_bucket string, bucket_order int",
    )
    totals = items.groupBy("aging_bucket").agg(
        F.count("*").alias("invoice_count"),
        total("balance").alias("net_balance"),
        sum_positive_balance().alias("positive_balance"),
    )
    return zero_fill_totals(buckets, totals)


def executive_summary(
    items: DataFrame, as_of: DateLike, threshold_pct: float = CONCENTRATION_PCT
) -> DataFrame:
    """Return a single-row aging summary, rounding amounts to cents only after aggregation."""
    amount_aggs = {
        "net_balance": total("balance"),
        "positive_exposure": sum_positive_balance(),
        "overdue_balance": sum_overdue_balance(),
        **sum_balance_by_bucket(),
    }
    controls = build_item_controls()
    high_critical_count = F.sum(
        count_violations(controls, HIGH) + count_violations(controls, CRITICAL)
    )
    return compute_ledger_metrics(
        items, amount_aggs | {"grave_items": high_critical_count}, threshold_pct
    ).select(
        F.lit(to_calendar_date(as_of)).alias("as_of"),
        F.col("invoice_count").alias("open_invoices"),
        "customers",
        *(to_cents(name).alias(name) for name in amount_aggs),
        (F.col("grave_items") + F.col("concentrated")).alias("high_critical_findings"),
        F.coalesce("top_customer", F.lit("")).alias("top_customer"),
    )


def estimate_balance_percentiles(items: DataFrame) -> DataFrame:
    """Estimate percentiles of the positive balances, per bucket and overall.

    Each estimate is an actual balance from the input. The sketch stores doubles, so if any amount
    could lose precision, the ledger is scanned a second time to recover the exact decimal values.
    """
    balances = items.filter(F.col("balance") > 0).select(
        F.explode(F.array("aging_bucket", F.lit(ALL))).alias("aging_bucket"),
        "balance",
        F.col("balance").cast("double").alias("size"),
    )
    exact_aggs = [
        F.count("*").alias("invoice_count"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    ]
    approx_percentiles = F.percentile_approx(
        "size", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    estimates, metrics = materialize_with_metrics(
        balances.groupBy("aging_bucket").agg(
            *exact_aggs,
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        ),
        long_amounts=F.count_if(F.col("max_balance") >= _MAX_EXACT_DOUBLE_AMOUNT),
    )
    if not metrics["long_amounts"]:
        return estimates.withColumns(
            {name: F.col(name).cast(AMOUNT_TYPE) for name in PERCENTILES}
        )
    decimal_percentiles = [
        F.min(F.when(F.col("size") == F.col(name), F.col("balance"))).alias(name)
        for name in PERCENTILES
    ]
    bucket_estimates = F.broadcast(estimates.select("aging_bucket", *PERCENTILES))
    return (
        balances.join(bucket_estimates, "aging_bucket")
        .groupBy("aging_bucket")
        .agg(*exact_aggs, *decimal_percentiles)
    )
