"""Accounts receivable queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.controls import count_by_severity
from tickmark.operators.receivables import (
    cash,
    collection,
    customers,
    exceptions,
    feed,
    ledger,
    names,
    segments,
    shipping,
    substantive,
    summaries,
)
from tickmark.period import AS_OF, FOLLOW_UP, DateLike, month_ends
from tickmark.plans.staging import materialize, staging_scope
from tickmark.sources.sinks import write_table, write_tables
from tickmark.sources.tables import read_table
from tickmark.storage import new_shared_subfolder


def _read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receivables")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receivable_updates")


def _load_debt_transitions(
    spark: SparkSession, data_dir: str, as_of: DateLike, until: DateLike
) -> DataFrame:
    return collection.track_debt_transitions(
        _read_raw_ledger(spark, data_dir), _read_updates(spark, data_dir), as_of, until
    )


def _find_exceptions_by_type(
    spark: SparkSession, data_dir: str, as_of: DateLike, finding_type: str
) -> DataFrame:
    return exceptions.find_item_exceptions(
        ar_invoice_aging(spark, data_dir, as_of), [finding_type]
    )


def ar_clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger's invoice and due dates, leaving other columns unchanged."""
    return ledger.with_typed_dates(_read_raw_ledger(spark, data_dir))


def ar_clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger's balances, leaving other columns unchanged."""
    return ledger.with_typed_balance(_read_raw_ledger(spark, data_dir))


def ar_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the names, dates, amounts and statuses of every ledger row."""
    return ledger.normalize(_read_raw_ledger(spark, data_dir))


def ar_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aging population: rows with an open status and a non-zero balance."""
    return ar_normalize(spark, data_dir).filter(ledger.is_open())


def ar_invoice_aging(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compute the days past due and aging bucket of every open item."""
    return ledger.get_aged_open_items(ar_normalize(spark, data_dir), as_of)


def ar_listing(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """List the aged items for the audit file, with dates in ISO format."""
    return ledger.list_aged_items(ar_invoice_aging(spark, data_dir, as_of))


def ar_customer_totals(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Sum the open and overdue balances per customer."""
    return customers.compute_customer_totals(ar_invoice_aging(spark, data_dir, as_of))


def ar_bucket_pivot(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Pivot open balances by customer and aging bucket."""
    return customers.pivot_customer_buckets(ar_invoice_aging(spark, data_dir, as_of))


def ar_customer_summary(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Build the aged trial balance: totals, bucket balances and rank per customer."""
    return customers.customer_summary(ar_invoice_aging(spark, data_dir, as_of))


def ar_top_customers(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF, n: int = 10
) -> DataFrame:
    """Return the top `n` customers by overdue balance."""
    return customers.get_top_customers(ar_invoice_aging(spark, data_dir, as_of), n)


def ar_concentration(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find customers whose overdue balance is at least 20% of the total outstanding."""
    return customers.find_concentrated_customers(
        ar_invoice_aging(spark, data_dir, as_of)
    )


def ar_no_due_date(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return due-date control exceptions: open items with no valid due date."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.NO_DUE_DATE)


def ar_credit_balance(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return credit control exceptions: open items with a negative balance."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.CREDIT_BALANCE)


def ar_severely_aged(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return impairment control exceptions: debts over 120 days past due."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.SEVERELY_AGED)


def ar_significantly_overdue(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return collection control exceptions: debts 91 to 120 days past due."""
    return _find_exceptions_by_type(
        spark, data_dir, as_of, exceptions.SIGNIFICANTLY_OVERDUE
    )


def ar_exceptions(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return exceptions for all five receivables controls, with explanations and recommendations."""
    return exceptions.find_all_exceptions(ar_invoice_aging(spark, data_dir, as_of))


def ar_severity_counts(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count the receivables exceptions by severity."""
    return count_by_severity(ar_exceptions(spark, data_dir, as_of))


def ar_bucket_totals(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Build the aging schedule, with one row for each of the seven buckets."""
    return summaries.compute_bucket_totals(ar_invoice_aging(spark, data_dir, as_of))


def ar_summary(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Summarize the aging in one row: balances, buckets, severe findings and the top customer."""
    return summaries.executive_summary(ar_invoice_aging(spark, data_dir, as_of), as_of)


def approx_ar_percentiles(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compute approximate balance percentiles per bucket, for setting audit testing thresholds."""
    return summaries.estimate_balance_percentiles(
        ar_invoice_aging(spark, data_dir, as_of)
    )


def ar_credit_application(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Apply each customer's credits to their debts, oldest first, and return remaining balances."""
    return substantive.apply_credits(ar_invoice_aging(spark, data_dir, as_of))


def ar_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that are likely duplicates of an earlier invoice."""
    return substantive.find_duplicate_billing(_read_raw_ledger(spark, data_dir))


def ar_monetary_unit_sample(
    spark: SparkSession, data_dir: str, size: int = 40
) -> DataFrame:
    """Sample debts for customer confirmation, with probability proportional to balance."""
    return substantive.draw_monetary_unit_sample(ar_open_items(spark, data_dir), size)


def ar_customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names with an edit distance of 1."""
    return names.find_near_duplicate_names(_read_raw_ledger(spark, data_dir))


def ar_customer_segments(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by aging profile."""
    return segments.segment_customers(ar_invoice_aging(spark, data_dir, as_of))


def ar_ledger_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored ledger; reruns are idempotent."""
    table = feed.LedgerTable(spark, output or new_shared_subfolder(spark, "ledger"))
    table.open(_read_raw_ledger(spark, data_dir))
    table.merge(_read_updates(spark, data_dir))
    return table.read()


def ar_invoice_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history table: every invoice version and its validity period."""
    history = feed.invoice_history(
        _read_raw_ledger(spark, data_dir), _read_updates(spark, data_dir)
    )
    output_dir = output or new_shared_subfolder(spark, "history")
    return write_table(history, f"{output_dir}/invoice_history").read()


def ar_cutoff_check(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find invoices that were booked in a different period from their invoice date."""
    return feed.find_cutoff_errors(
        _read_raw_ledger(spark, data_dir), _read_updates(spark, data_dir), as_of
    )


def ar_shipment_cutoff(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find sales that were shipped and invoiced in different periods."""
    raw_ledger = _read_raw_ledger(spark, data_dir)
    updates = _read_updates(spark, data_dir)
    return shipping.find_shipment_cutoff_errors(
        raw_ledger, updates, read_table(spark, data_dir, "shipments"), as_of
    )


def ar_month_end_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
) -> DataFrame:
    """Compute the aging schedule at each month end of the follow-up period."""
    snapshot_dates = month_ends(as_of, until)
    return feed.compute_aging_snapshots(
        _read_raw_ledger(spark, data_dir),
        _read_updates(spark, data_dir),
        snapshot_dates,
    )


def ar_roll_rates(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
) -> DataFrame:
    """Compute roll rates from each aging bucket to its outcomes at the end of the follow-up period."""
    return collection.compute_roll_rates(
        _load_debt_transitions(spark, data_dir, as_of, until)
    )


def ar_subsequent_settlement(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
) -> DataFrame:
    """Summarize how much of each customer's audit-date balance was subsequently collected."""
    return collection.summarize_settlements(
        _load_debt_transitions(spark, data_dir, as_of, until)
    )


def ar_receipt_vouching(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
    output: str | None = None,
) -> DataFrame:
    """Vouch subsequent payments to bank receipts; also write untested items and uncounted receipts."""
    receipts = read_table(spark, data_dir, "cash_receipts")
    with staging_scope(spark):
        transitions = materialize(_load_debt_transitions(spark, data_dir, as_of, until))
        classified_receipts = materialize(
            cash.classify_receipts(receipts, transitions, as_of, until)
        )
        table_builders = {
            "vouching": lambda: cash.vouch_payments(transitions, classified_receipts),
            "untested_items": lambda: transitions.filter(F.isnull("invoice_key")).drop(
                "invoice_key"
            ),
            "uncounted_receipts": lambda: classified_receipts.filter(
                F.col("disposition") != cash.COUNTED
            ),
            "receipt_reconciliation": lambda: cash.reconcile_receipts(
                classified_receipts
            ),
        }
        written_tables = write_tables(
            spark, table_builders, output or new_shared_subfolder(spark, "vouching")
        )
    return written_tables["vouching"].read()


def ar_unapplied_cash_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching open invoice for each payment without a known invoice number."""
    receipts = read_table(spark, data_dir, "cash_receipts")
    return cash.match_unapplied(
        receipts, _read_raw_ledger(spark, data_dir), _read_updates(spark, data_dir)
    )


def ar_allowance_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
) -> DataFrame:
    """Estimate the allowance for doubtful accounts from the observed roll rates."""
    return collection.allowance(ar_roll_rates(spark, data_dir, as_of, until))


def ar_collection_model(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    until: DateLike = FOLLOW_UP,
) -> DataFrame:
    """Predict the probability that each debt is paid within the follow-up period."""
    raw_ledger = _read_raw_ledger(spark, data_dir)
    transitions = collection.track_debt_transitions(
        raw_ledger, _read_updates(spark, data_dir), as_of, until
    )
    return collection.forecast_payment(transitions, raw_ledger, as_of)
