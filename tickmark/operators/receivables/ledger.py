"""Clean the raw receivables ledger and age its open items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import format_iso_date, ledger_date_column
from tickmark.functions.numbers import parse_amount
from tickmark.functions.text import (
    ColumnOrName,
    as_column,
    case_when,
    folded,
    trimmed,
    trim_to_null,
)
from tickmark.period import DateLike, to_calendar_date
from tickmark.sources.layouts import LEDGER

# Statuses of open and closed items. An unlisted status counts as neither open nor closed.
OPEN_STATUSES = ("", "open", "outstanding", "unpaid", "pending", "active")
PAID_STATUSES = ("paid", "closed", "settled")
VOID_STATUSES = ("void", "cancelled", "canceled")
WRITTEN_OFF_STATUSES = ("written off", "write off")
CLOSED_STATUSES = (*PAID_STATUSES, *VOID_STATUSES, *WRITTEN_OFF_STATUSES)

# Placeholders for a null customer or invoice number.
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_INVOICE = "Unknown Invoice"

# Aging buckets with their inclusive upper bounds in days past due, then the two without a bound.
BUCKET_LIMITS = {"Current": 0, "1-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET = "120+"
UNDATED_BUCKET = "Unknown"
BUCKETS = (*BUCKET_LIMITS, OLDEST_BUCKET, UNDATED_BUCKET)

LEDGER_DATE_COLUMNS = ("invoice_date", "due_date")


def bucket_column_name(prefix: str, bucket: str) -> str:
    """Return the column name for a bucket, such as `bucket_1_30` or `share_over_120`."""
    suffix = (
        f"over_{bucket[:-1]}"
        if bucket == OLDEST_BUCKET
        else bucket.lower().replace("-", "_")
    )
    return f"{prefix}_{suffix}"


def with_typed_dates(df: DataFrame) -> DataFrame:
    """Parse the invoice and due dates; invalid values become null."""
    return df.withColumns(
        {name: ledger_date_column(df, name) for name in LEDGER_DATE_COLUMNS}
    )


def with_typed_balance(df: DataFrame) -> DataFrame:
    """Parse the balance; an invalid value becomes 0, which excludes the row from aging."""
    return df.withColumn("balance", F.zeroifnull(parse_amount("balance")))


def clean_ledger(df: DataFrame) -> DataFrame:
    """Clean the six ledger columns, preserving all rows and any other columns."""
    return with_typed_balance(with_typed_dates(df)).withColumns(
        {
            "customer": F.coalesce(trimmed("customer"), F.lit(UNKNOWN_CUSTOMER)),
            "invoice_number": F.coalesce(
                trimmed("invoice_number"), F.lit(UNKNOWN_INVOICE)
            ),
            "status": folded("status"),
        }
    )


def clean_ledger_with_key(df: DataFrame) -> DataFrame:
    """Clean the ledger and add the `invoice_key` join key, null if the invoice number is blank."""
    return clean_ledger(df.withColumn("invoice_key", trim_to_null("invoice_number")))


def normalize(raw_ledger: DataFrame) -> DataFrame:
    """Map a raw ledger's accepted headers to the standard column names and clean its values."""
    return clean_ledger(LEDGER.conform(raw_ledger, "the ledger"))


def is_open() -> Column:
    """Check whether a cleaned row has an open status and a non-zero balance, including credits."""
    return F.col("status").isin(*OPEN_STATUSES) & (F.col("balance") != 0)


def is_outstanding() -> Column:
    """Check whether a cleaned row has an open status and a positive balance."""
    return F.col("status").isin(*OPEN_STATUSES) & (F.col("balance") > 0)


def aging_bucket(days_past_due: ColumnOrName) -> Column:
    """Map days past due to an aging bucket label."""
    days = as_column(days_past_due)
    bounded_cases = ((days <= limit, bucket) for bucket, limit in BUCKET_LIMITS.items())
    return case_when([(days.isNull(), UNDATED_BUCKET), *bounded_cases], OLDEST_BUCKET)


def with_aging(items: DataFrame, as_of: DateLike | Column) -> DataFrame:
    """Add `days_past_due`, `aging_bucket` and `is_overdue` as of a fixed or per-row date."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(to_calendar_date(as_of))
    return items.withColumn(
        "days_past_due", F.datediff(as_of_col, "due_date").cast("long")
    ).withColumns(
        {
            "aging_bucket": aging_bucket("days_past_due"),
            "is_overdue": F.coalesce(F.col("days_past_due") > 0, F.lit(False)),
        }
    )


def get_aged_open_items(ledger: DataFrame, as_of: DateLike | Column) -> DataFrame:
    """Filter a cleaned ledger to its open items and add the aging columns."""
    return with_aging(ledger.filter(is_open()), as_of)


def list_aged_items(items: DataFrame) -> DataFrame:
    """Format aged items for the audit file, with dates as ISO strings ('' if null)."""
    return items.withColumns(
        {name: format_iso_date(name) for name in LEDGER_DATE_COLUMNS}
    ).drop("is_overdue")
