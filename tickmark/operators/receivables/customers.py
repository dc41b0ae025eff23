"""Customer-level aggregations of aged open items: ranking and concentration."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import TOTAL_TYPE, safe_divide, sum_or_zero, total
from tickmark.operators.controls import CRITICAL, HIGH
from tickmark.operators.receivables.ledger import BUCKETS, bucket_column_name
from tickmark.plans.ordering import add_global_row_number

# Inclusive thresholds for concentration and critical concentration, applied to a customer's
# overdue balance as a percentage of all positive balances.
CONCENTRATION_PCT = 20
CRITICAL_CONCENTRATION_PCT = 35


def sum_positive_balance() -> Column:
    """Sum the positive balances, excluding credits."""
    return total("balance", F.col("balance") > 0)


def sum_overdue_balance() -> Column:
    """Sum the positive overdue balances. Credits do not offset overdue debt."""
    return total("balance", F.col("is_overdue") & (F.col("balance") > 0))


def sum_balance_by_bucket(prefix: str = "bucket") -> dict[str, Column]:
    """Return a net balance aggregate for each aging bucket, keyed by output column name."""
    return {
        bucket_column_name(prefix, bucket): total(
            "balance", F.col("aging_bucket") == bucket
        )
        for bucket in BUCKETS
    }


def _total_aggs() -> list[Column]:
    return [
        F.count("*").alias("invoice_count"),
        total("balance").alias("total_balance"),
        sum_overdue_balance().alias("overdue_balance"),
        F.max("days_past_due").alias("max_days_past_due"),
    ]


def _bucket_aggs() -> list[Column]:
    return [amount.alias(name) for name, amount in sum_balance_by_bucket().items()]


def _exposure_sort_keys() -> list[Column]:
    return [F.desc("overdue_balance"), F.desc("total_balance"), F.asc("customer")]


def compute_customer_totals(items_df: DataFrame) -> DataFrame:
    """Compute each customer's item count, net and overdue balances and maximum days past due."""
    return items_df.groupBy("customer").agg(*_total_aggs())


def pivot_customer_buckets(items_df: DataFrame) -> DataFrame:
    """Pivot each customer's net balance into the seven aging buckets."""
    return items_df.groupBy("customer").agg(*_bucket_aggs())


def customer_summary(items_df: DataFrame) -> DataFrame:
    """Compute totals and buckets in one aggregation, with `customer_rank` by overdue balance."""
    totals_df = items_df.groupBy("customer").agg(*_total_aggs(), *_bucket_aggs())
    ranked_df = add_global_row_number(totals_df, _exposure_sort_keys(), "customer_rank")
    return ranked_df.select("customer", "customer_rank", *totals_df.columns[1:])


def _get_top_n_with_grand_total(
    df: DataFrame, n: int, aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return totals for the top n customers, plus a grand total row flagged `is_ledger`.

    The rollup computes both in one scan, and the unpartitioned window only processes the n + 1 rows
    left after the limit. `df` must hold item-level rows unless custom `aggs` are given.
    """
    aggs = aggs or [sum_positive_balance().alias("owed"), *_total_aggs()]
    sort_keys = [F.desc("is_ledger"), *_exposure_sort_keys()]
    window = Window.orderBy(*sort_keys)
    return (
        df.rollup("customer")
        .agg((F.grouping("customer") == 1).alias("is_ledger"), *aggs)
        .orderBy(*sort_keys)
        .limit(n + 1)
        .withColumns(
            {
                "customer_rank": (F.row_number().over(window) - 1).cast("long"),
                "ledger_overdue": F.first("overdue_balance").over(window),
                "positive_exposure": F.first("owed").over(window),
            }
        )
    )


def validate_top_n(n: int) -> None:
    """Raise ValueError if the number of top customers is less than 1."""
    if n < 1:
        raise ValueError(f"the number of top customers must be at least 1, got {n}")


def get_top_customers(items_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n customers by overdue balance, with their share of all overdue debt."""
    validate_top_n(n)
    top_customers_df = _get_top_n_with_grand_total(items_df, n).filter(
        ~F.col("is_ledger")
    )
    return top_customers_df.select(
        "customer",
        "customer_rank",
        "invoice_count",
        "overdue_balance",
        "total_balance",
        safe_divide("overdue_balance", "ledger_overdue").alias("overdue_share"),
    )


def _max_concentrated_customers(threshold_pct: float) -> int:
    """Return the maximum number of customers that can meet the threshold. They rank highest."""
    if not 0 < threshold_pct <= 100:
        raise ValueError(
            f"threshold_pct must be above 0 and at most 100, got {threshold_pct}"
        )
    return int(100 / Decimal(str(threshold_pct)))


def _meets_concentration_threshold(threshold_pct: float) -> Column:
    overdue = F.col("overdue_balance")
    return (overdue > 0) & (
        overdue * 100 >= F.col("positive_exposure") * Decimal(str(threshold_pct))
    )


def find_concentrated_customers(
    items_df: DataFrame,
    threshold_pct: float = CONCENTRATION_PCT,
    critical_pct: float = CRITICAL_CONCENTRATION_PCT,
) -> DataFrame:
    """Return customers whose overdue balance reaches `threshold_pct` of all positive balances."""
    overdue = F.col("overdue_balance")
    exposure = F.col("positive_exposure")
    return (
        _get_top_n_with_grand_total(
            items_df, _max_concentrated_customers(threshold_pct)
        )
        .filter(~F.col("is_ledger") & _meets_concentration_threshold(threshold_pct))
        .select(
            "customer",
            overdue,
            exposure,
            safe_divide(overdue * 100, exposure).alias("exposure_pct"),
            "max_days_past_due",
            F.when(_meets_concentration_threshold(critical_pct), CRITICAL)
            .otherwise(HIGH)
            .alias("severity"),
        )
    )


def compute_ledger_metrics(
    items_df: DataFrame,
    metrics: Mapping[str, Column],
    threshold_pct: float = CONCENTRATION_PCT,
) -> DataFrame:
    """Compute a single row of ledger metrics in one scan.

    The row holds the given `metrics`, which must be sums or counts over items, plus `invoice_count`,
    `top_customer` and the customer counts `customers`, `concentrated` and `critically_concentrated`.
    """
    is_ledger = F.col("is_ledger")
    is_concentrated = ~is_ledger & _meets_concentration_threshold(threshold_pct)
    is_critical = is_concentrated & _meets_concentration_threshold(
        CRITICAL_CONCENTRATION_PCT
    )
    metric_aliases = {name: f"_{name}" for name in metrics}
    customers_df = items_df.groupBy("customer").agg(
        *_total_aggs(),
        sum_positive_balance().alias("owed"),
        F.lit(1).alias("customers"),
        *(metric.alias(metric_aliases[name]) for name, metric in metrics.items()),
    )
    rollup_aggs = [
        (total(name) if dtype == TOTAL_TYPE else F.sum(name)).alias(name)
        for name, dtype in customers_df.drop("customer", "max_days_past_due").dtypes
    ]
    source_columns = metric_aliases | {
        "invoice_count": "invoice_count",
        "customers": "customers",
    }
    return _get_top_n_with_grand_total(
        customers_df, _max_concentrated_customers(threshold_pct), rollup_aggs
    ).agg(
        *(
            sum_or_zero(F.when(is_ledger, F.col(source))).alias(name)
            for name, source in source_columns.items()
        ),
        F.count_if(is_concentrated).alias("concentrated"),
        F.count_if(is_critical).alias("critically_concentrated"),
        F.max(F.when(F.col("customer_rank") == 1, F.col("customer"))).alias(
            "top_customer"
        ),
    )
