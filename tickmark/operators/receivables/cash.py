"""Reconciliation of bank receipts against the ledger. Redelivered receipts are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import TOTAL_TYPE, parse_amount, total
from tickmark.functions.text import case_when, folded, trim_to_null
from tickmark.operators.controls import ALL
from tickmark.operators.receivables.collection import PAID
from tickmark.operators.receivables.ledger import clean_ledger_with_key, is_outstanding
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import aggregate_rows, latest_per_key, union_all
from tickmark.plans.ordering import add_window_measures, running_total
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

COUNTED = "Counted"
OUTSIDE_PERIOD = "Banked outside the period"
NO_INVOICE_NUMBER = "No invoice number"
INVOICE_NOT_TESTED = "Invoice not under test"


def clean_receipts(receipts_df: DataFrame) -> DataFrame:
    """Normalize the payer, derive `invoice_key`, default invalid amounts to 0 and deduplicate."""
    return receipts_df.select(
        "receipt_id",
        folded("payer").alias("payer"),
        "banked_at",
        F.zeroifnull(parse_amount("amount")).alias("amount"),
        trim_to_null("invoice_number").alias("invoice_key"),
    ).distinct()


def classify_receipts(
    receipts_df: DataFrame, transitions_df: DataFrame, as_of: DateLike, until: DateLike
) -> DataFrame:
    """Add each receipt's `disposition`: counted towards a tracked debt, or its exclusion reason."""
    tested_keys_df = materialize(
        transitions_df.groupBy("invoice_key").agg(F.lit(True).alias("is_tested"))
    )
    banked_date = F.col("banked_at").cast("date")
    exclusion_rules = [
        (
            (banked_date <= F.lit(to_calendar_date(as_of)))
            | (banked_date > F.lit(to_calendar_date(until))),
            OUTSIDE_PERIOD,
        ),
        (F.isnull("invoice_key"), NO_INVOICE_NUMBER),
        (F.isnull("is_tested"), INVOICE_NOT_TESTED),
    ]
    cleaned_df = materialize(clean_receipts(receipts_df))
    return skew_aware_join(
        cleaned_df, tested_keys_df, ["invoice_key"], spread_by="receipt_id"
    ).select(
        *cleaned_df.columns, case_when(exclusion_rules, COUNTED).alias("disposition")
    )


def vouch_payments(transitions_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Compare the cash implied by the ledger with the cash banked, per invoice number.

    Ledger rows are deduplicated to the last one per invoice number, so the join cannot fan out
    and double-count cash.
    """
    invoices_df = latest_per_key(
        transitions_df.dropna(subset="invoice_key"), ["invoice_key"], ["row_id"]
    )
    receipt_totals_df = (
        classified_df.filter(F.col("disposition") == COUNTED)
        .groupBy("invoice_key")
        .agg(F.count("*").alias("receipts"), total("amount").alias("banked"))
    )
    balance_reduction = F.zeroifnull(F.col("balance") - F.col("later_balance"))
    booked_cash = F.when(F.col("to_state") == PAID, F.col("balance")).otherwise(
        balance_reduction
    )
    banked_cash = F.zeroifnull("banked")
    verdict_rules = [
        (booked_cash > banked_cash, "Not backed by cash"),
        (booked_cash < banked_cash, "Cash not posted"),
        (booked_cash == 0, "No movement"),
    ]
    return invoices_df.join(receipt_totals_df, "invoice_key", "left").select(
        F.col("invoice_key").alias("invoice_number"),
        "customer",
        F.col("balance").alias("opening_balance"),
        "to_state",
        booked_cash.cast(TOTAL_TYPE).alias("booked_cash"),
        F.zeroifnull("receipts").alias("receipts"),
        banked_cash.cast(TOTAL_TYPE).alias("banked_cash"),
        (booked_cash - banked_cash).cast(TOTAL_TYPE).alias("difference"),
        case_when(verdict_rules, "Vouched").alias("verdict"),
    )


def reconcile_receipts(classified_df: DataFrame) -> DataFrame:
    """Return the receipt count and amount per disposition, plus a grand total row."""
    dispositions = (COUNTED, OUTSIDE_PERIOD, NO_INVOICE_NUMBER, INVOICE_NOT_TESTED)
    predicates = {label: F.col("disposition") == label for label in dispositions} | {
        ALL: F.lit(True)
    }
    return aggregate_rows(
        classified_df,
        (
            {
                "disposition": label,
                "receipts": F.count_if(predicate),
                "amount": total("amount", predicate),
            }
            for label, predicate in predicates.items()
        ),
    )


def match_unapplied(
    receipts_df: DataFrame, raw_ledger_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Suggest an open invoice for each payment with no known invoice, using each at most once.

    Payments and debts are numbered oldest first within each payer and amount. The row number is
    part of the join key, so equal payments and debts match one-to-one rather than many-to-many.
    """

    def get_distinct_invoice_keys(*dfs: DataFrame) -> DataFrame:
        invoice_key = trim_to_null("invoice_number").alias("invoice_key")
        return union_all(df.select(invoice_key) for df in dfs).distinct()

    def add_row_number(df: DataFrame, *order_by) -> DataFrame:
        return add_window_measures(
            materialize(df), ["payer", "amount"], order_by, turn=running_total(F.lit(1))
        )

    payments_df = materialize(clean_receipts(receipts_df).filter(F.col("amount") > 0))
    known_keys_df = get_distinct_invoice_keys(raw_ledger_df, updates_df)
    unapplied_df = skew_aware_join(
        payments_df, known_keys_df, ["invoice_key"], "anti", spread_by="receipt_id"
    )
    debts_df = (
        clean_ledger_with_key(raw_ledger_df.withColumn("payer", folded("customer")))
        .filter(is_outstanding() & F.isnotnull("invoice_key"))
        .select(
            "invoice_key",
            "row_id",
            "payer",
            "due_date",
            F.col("balance").alias("amount"),
        )
    )
    candidates_df = (
        latest_per_key(debts_df, ["invoice_key"], ["row_id"])
        .filter(F.col("payer") != "")
        .join(get_distinct_invoice_keys(receipts_df), "invoice_key", "anti")
    )
    ranked_candidates_df = add_row_number(
        candidates_df, F.asc_nulls_last("due_date"), "row_id"
    )
    return (
        add_row_number(unapplied_df.drop("invoice_key"), "banked_at", "receipt_id")
        .join(ranked_candidates_df, ["payer", "amount", "turn"], "left")
        .select(
            *("receipt_id", "payer", "banked_at", "amount"),
            F.col("row_id").alias("matched_row_id"),
            F.col("invoice_key").alias("matched_invoice"),
        )
    )
