"""Receivables controls: four at the open-item level and one at the customer level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import TOTAL_TYPE, format_money, to_cents
from tickmark.functions.text import format_message
from tickmark.operators.controls import (
    CRITICAL,
    FINDING_COLUMNS,
    HIGH,
    MEDIUM,
    Control,
    apply_controls,
    select_controls,
)
from tickmark.operators.receivables.customers import (
    CONCENTRATION_PCT,
    find_concentrated_customers,
)
from tickmark.plans.frames import union_all

# Labels used to report receivables exceptions.
NO_DUE_DATE = "Missing Due Date"
CREDIT_BALANCE = "Credit Balance / Negative AR"
SEVERELY_AGED = "Severely Aged Receivable"
SIGNIFICANTLY_OVERDUE = "Significantly Overdue Receivable"
CONCENTRATION = "Concentration Risk — High Overdue Exposure"
CUSTOMER_LEVEL_LABEL = "— (Customer Level)"


def build_item_controls() -> list[Control]:
    """Build the controls for aged open items."""
    days_past_due = F.col("days_past_due")
    has_positive_balance = F.col("balance") > 0
    overdue_detail = format_message(
        "%s is still owed on %s, %s days after it fell due.",
        format_money("balance"),
        "invoice_number",
        days_past_due,
    )
    return [
        Control(
            NO_DUE_DATE,
            broken=F.isnull("due_date"),
            severity=HIGH,
            detail=format_message(
                "The age of %s is unknown for want of a due date.", "invoice_number"
            ),
            recommendation="Take the payment terms from the invoice and enter them in the ledger.",
        ),
        Control(
            CREDIT_BALANCE,
            broken=F.col("balance") < 0,
            severity=MEDIUM,
            detail=format_message(
                "%s is in credit, at %s.", "invoice_number", format_money("balance")
            ),
            recommendation="Match the credit to an invoice, refund it or show it as a liability.",
        ),
        Control(
            SEVERELY_AGED,
            broken=has_positive_balance & (days_past_due > 120),
            severity=CRITICAL,
            detail=overdue_detail,
            recommendation="Provide for the amount unless later receipts show it will be paid.",
        ),
        Control(
            SIGNIFICANTLY_OVERDUE,
            broken=has_positive_balance & days_past_due.between(91, 120),
            severity=HIGH,
            detail=overdue_detail,
            recommendation="Check that reminders went out and hand the debt to credit control.",
        ),
    ]


def find_item_exceptions(
    items_df: DataFrame, finding_types: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per aged open item and violated control."""
    return apply_controls(
        items_df, select_controls(build_item_controls(), finding_types)
    ).select(
        "row_id",
        "customer",
        "invoice_number",
        F.col("balance").cast(TOTAL_TYPE),
        "days_past_due",
        "aging_bucket",
        *FINDING_COLUMNS,
    )


def find_all_exceptions(
    items_df: DataFrame, threshold_pct: float = CONCENTRATION_PCT
) -> DataFrame:
    """Return all item exceptions, plus one row with a null `row_id` per concentrated customer."""
    detail = format_message(
        "The overdue debt of %s, %s, makes up %s% of positive AR of %s. Threshold: %s%.",
        "customer",
        format_money("overdue_balance"),
        F.format_number("exposure_pct", 1),
        format_money("positive_exposure"),
        F.lit(f"{threshold_pct:g}"),
    )
    recommendation = (
        "Confirm the balance with the customer and reconsider how much credit they get."
    )
    customer_exceptions_df = find_concentrated_customers(
        items_df, threshold_pct
    ).select(
        "customer",
        F.lit(CUSTOMER_LEVEL_LABEL).alias("invoice_number"),
        to_cents("overdue_balance").cast(TOTAL_TYPE).alias("balance"),
        F.col("max_days_past_due").alias("days_past_due"),
        F.lit("Multiple").alias("aging_bucket"),
        F.lit(CONCENTRATION).alias("finding_type"),
        "severity",
        detail.alias("detail"),
        F.lit(recommendation).alias("recommendation"),
    )
    return union_all([find_item_exceptions(items_df), customer_exceptions_df])
