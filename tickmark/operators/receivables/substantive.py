"""Substantive tests of balances: credit application, duplicate billing and confirmation sampling."""

from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, total
from tickmark.functions.text import is_blank
from tickmark.operators.receivables.ledger import (
    UNKNOWN_CUSTOMER,
    clean_ledger_with_key,
)
from tickmark.plans.ordering import (
    add_window_measures,
    add_global_row_number,
    previous_row,
    running_total,
)
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_metrics, release

DUPLICATE_BILLING_WINDOW_DAYS = 14

# A block spans 16,384 consecutive row ids.
_BLOCK_BITS = 14


def apply_credits(items: DataFrame) -> DataFrame:
    """Apply each customer's credits to their invoices, oldest first, and return remaining balances.

    Credits sort first, so the running total at each invoice is the cumulative unpaid amount and no
    join is needed. Credits with a blank or unknown customer are not applied.
    """
    balance = F.col("balance")
    output_cols = ("row_id", "customer", "invoice_number", "aging_bucket", "balance")
    entries = materialize(
        items.filter(
            (balance > 0) | ~F.col("customer").isin("", UNKNOWN_CUSTOMER)
        ).select(*output_cols, "due_date", (balance > 0).alias("is_debt"))
    )
    order_by = ["is_debt", F.asc_nulls_last("due_date"), "row_id"]
    remaining = F.least(balance, F.greatest("running", F.lit(0))).cast(AMOUNT_TYPE)
    return (
        add_window_measures(
            entries, ["customer"], order_by, running=running_total(balance)
        )
        .filter("is_debt")
        .select(
            *output_cols,
            (balance - remaining).cast(AMOUNT_TYPE).alias("applied_credit"),
            remaining.alias("remaining_balance"),
        )
    )


def find_duplicate_billing(
    raw_df: DataFrame, within_days: int = DUPLICATE_BILLING_WINDOW_DAYS
) -> DataFrame:
    """Find duplicate invoice numbers and equal amounts rebilled to a customer within `within_days`.

    Each row is compared with only one earlier row, so 1,000 identical invoices produce 999 findings
    rather than half a million pairs.
    """
    output_cols = ("customer", "invoice_number", "balance")
    invoices = materialize(
        clean_ledger_with_key(raw_df.withColumn("is_anonymous", is_blank("customer")))
        .filter(F.col("balance") > 0)
        .select("row_id", "invoice_key", "invoice_date", "is_anonymous", *output_cols)
    )
    duplicate_keys = materialize(
        invoices.groupBy("invoice_key")
        .agg(
            F.min("row_id").alias("first_row"), F.count("invoice_key").alias("postings")
        )
        .filter(F.col("postings") > 1)
    )
    joined = materialize(skew_aware_join(invoices, duplicate_keys, ["invoice_key"]))
    release(invoices, duplicate_keys)
    is_duplicate = F.col("first_row") < F.col("row_id")
    candidates = joined.filter(
        ~is_duplicate.eqNullSafe(True)
        & ~F.col("is_anonymous")
        & F.isnotnull("invoice_date")
    ).select("row_id", "invoice_date", *output_cols)
    order_by = ("invoice_date", "row_id")
    lagged = add_window_measures(
        candidates, ["customer", "balance"], order_by, before=previous_row(*order_by)
    )
    rebilled = lagged.filter(
        F.datediff("invoice_date", "before.invoice_date") <= within_days
    )

    def to_findings(df: DataFrame, issue: str, matched_id_col: str) -> DataFrame:
        issue_columns = F.lit(issue).alias("issue"), F.col(matched_id_col).alias(
            "matched_row_id"
        )
        return df.select("row_id", *issue_columns, *output_cols)

    return to_findings(
        joined.filter(is_duplicate), "Repeated number", "first_row"
    ).unionByName(to_findings(rebilled, "Possible rebilling", "before.row_id"))


def draw_monetary_unit_sample(
    items: DataFrame, size: int = 40, start: Fraction | float | str = Fraction(1, 2)
) -> DataFrame:
    """Sample items in proportion to balance, at `size` evenly spaced points on the running total.

    Only positive balances are sampled. `start` is the position of each point within its sampling
    interval, as an exact fraction. The running total is computed over blocks of row ids first, so
    only blocks that contain a sampling point are sorted at row level.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    start = Fraction(str(start))
    if not 0 < start <= 1:
        raise ValueError(f"start must be above 0 and at most 1, got {start}")
    block_id = F.shiftright("row_id", _BLOCK_BITS)
    positive_items = items.filter(F.col("balance") > 0).withColumn("block", block_id)
    block_totals, metrics = materialize_with_metrics(
        positive_items.groupBy("block").agg(total("balance").alias("amount")),
        owed=total("amount"),
    )
    total_balance = metrics["owed"] or 1
    # Amounts have four decimal places, so truncating the offset to four does not change the sample.
    offset = Decimal(f"{floor(Fraction(total_balance) * (1 - start) * 10_000)}e-4")

    def count_points_up_to(amount: Column) -> Column:
        """Count the sampling points at or below `amount`, using exact arithmetic."""
        return F.call_function(
            "div", amount * size + F.lit(offset), F.lit(total_balance)
        )

    block_end = F.col("end").cast(TOTAL_TYPE)
    block_start = (block_end - F.col("amount")).cast(TOTAL_TYPE)
    sampled_blocks = materialize(
        add_window_measures(block_totals, [], ["block"], end=running_total("amount"))
        .filter(count_points_up_to(block_end) > count_points_up_to(block_start))
        .select("block", block_start.alias("opening"))
    )
    block_running_total = F.sum("balance").over(
        Window.partitionBy("block").orderBy("row_id")
    )
    cumulative = F.col("cumulative_balance")
    output_cols = (
        "customer",
        "invoice_number",
        "balance",
        "cumulative_balance",
        "hits",
    )
    sampled_items = materialize(
        positive_items.join(sampled_blocks, "block")
        .withColumn(
            "cumulative_balance",
            (F.col("opening") + block_running_total).cast(TOTAL_TYPE),
        )
        .withColumn(
            "hits",
            count_points_up_to(cumulative)
            - count_points_up_to(cumulative - F.col("balance")),
        )
        .filter(F.col("hits") > 0)
        .select("row_id", *output_cols)
    )
    numbered = add_global_row_number(sampled_items, ["row_id"], "sample_number")
    return numbered.select("row_id", "sample_number", *output_cols)
