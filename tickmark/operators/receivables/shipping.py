"""Sales cut-off test: check that goods were invoiced in the period in which they shipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import trim_to_null
from tickmark.operators.receivables.feed import POSTING_ORDER, clean_keyed_updates
from tickmark.operators.receivables.ledger import clean_ledger_with_key
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import union_all


def find_shipment_cutoff_errors(
    raw_ledger: DataFrame, updates: DataFrame, shipments: DataFrame, as_of: DateLike
) -> DataFrame:
    """Find sales whose invoice and shipment dates fall on opposite sides of the audit date.

    Uses the first version of each invoice: its earliest ledger row, or else its first non-delete
    update. Credits, undated invoices and shipments without a timestamp are excluded. Both sides are
    aggregated to one row per invoice before the join, so duplicate shipments have no effect.
    """
    audit_date = F.lit(to_calendar_date(as_of))
    invoice_columns = ("customer", "invoice_date", "balance")
    versions = union_all(
        [
            clean_ledger_with_key(raw_ledger),
            clean_keyed_updates(updates).filter(~F.col("is_deleted")),
        ]
    )
    # A ledger row has no posting time, and nulls sort first.
    first_version = F.min_by(
        F.struct(*invoice_columns), F.struct(*POSTING_ORDER, "row_id")
    )
    invoices = versions.groupBy("invoice_key").agg(first_version.alias("invoice"))
    shipment_dates = shipments.groupBy(
        trim_to_null("invoice_number").alias("invoice_key")
    ).agg(
        F.min("shipped_at").cast("date").alias("first_shipped"),
        F.max("shipped_at").cast("date").alias("last_shipped"),
    )
    billed_in_period = F.col("invoice.invoice_date") <= audit_date
    issue = (
        F.when(
            billed_in_period & (F.col("first_shipped") > audit_date),
            "Billed before dispatch",
        )
        .when(
            billed_in_period & (F.col("last_shipped") > audit_date),
            "Billed before full dispatch",
        )
        .when(
            ~billed_in_period & (F.col("last_shipped") <= audit_date),
            "Dispatched but not billed",
        )
    )
    return (
        invoices.join(shipment_dates, "invoice_key")
        .filter(issue.isNotNull() & (F.col("invoice.balance") > 0))
        .select(
            F.col("invoice_key").alias("invoice_number"),
            *("invoice.*", "first_shipped", "last_shipped"),
            issue.alias("issue"),
        )
    )
