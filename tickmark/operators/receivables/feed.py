"""Rebuild the ledger after the audit date from its change data capture (CDC) feed.

Each update contains the full new state of an invoice. Updates are applied in posting order, so
out-of-order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.numbers import total
from tickmark.functions.text import is_blank
from tickmark.operators.receivables.ledger import (
    BUCKETS,
    get_aged_open_items,
    clean_ledger_with_key,
    is_open,
)
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import (
    constant_rows,
    latest_per_key,
    union_all,
    zero_fill_totals,
)
from tickmark.plans.ordering import add_window_measures, next_row, running_total
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, run_concurrently
from tickmark.sources.keyed_table import KeyedTable
from tickmark.sources.layouts import LEDGER
from tickmark.sources.tables import table_schema

POSTING_ORDER = ("changed_at", "update_id")
INVOICE_STATE_COLUMNS = ("customer", "due_date", "balance", "status")


def clean_keyed_updates(updates: DataFrame) -> DataFrame:
    """Clean the updates, add `invoice_key` and drop rows without an invoice number."""
    return clean_ledger_with_key(updates).filter(F.isnotnull("invoice_key"))


def is_posted_by(cutoff_date: date) -> Column:
    """Check whether an update was posted on or before `cutoff_date`."""
    return F.col("changed_at").cast("date") <= F.lit(cutoff_date)


class LedgerTable:
    """A persisted, cleaned ledger table that supports upserts from the change feed.

    Deleted invoices are kept as tombstones, so that a late-arriving older update cannot
    reinsert them.
    """

    _SCHEMA = """invoice_key string, changed_at timestamp_ntz, is_deleted boolean, origin string,
        origin_id bigint, customer string, invoice_number string, invoice_date date, due_date date,
        balance decimal(20,4), status string"""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._rows = KeyedTable(
            spark,
            f"{location}/ledger",
            self._SCHEMA,
            ["invoice_key"],
            spread_by="origin_id",
        )
        self.quarantine = KeyedTable(
            spark,
            f"{location}/quarantine",
            table_schema("receivable_updates"),
            ["update_id"],
        )

    def open(self, raw_ledger: DataFrame) -> None:
        """Load the opening ledger, unless the table is already initialized."""
        if self._rows.next_version():
            return
        opening_rows = clean_ledger_with_key(raw_ledger).withColumns(
            {
                "changed_at": F.lit(None),
                "is_deleted": F.lit(False),
                "origin": F.lit("ledger"),
                "origin_id": F.col("row_id"),
            }
        )
        # Every update is newer than these rows, so merges never need to look them up by key.
        self._rows.commit(opening_rows, split=False)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert or delete each invoice whose latest update is newer than its stored row.

        Updates without an invoice number are quarantined. Returns the applied changes,
        including deletions.
        """
        latest_updates = latest_per_key(
            clean_keyed_updates(updates), ["invoice_key"], POSTING_ORDER
        )
        origin_columns = {"origin": F.lit("update"), "origin_id": F.col("update_id")}
        changes = materialize(latest_updates.withColumns(origin_columns))
        unkeyed_updates = updates.filter(is_blank("invoice_number")).distinct()
        applied_changes, _ = run_concurrently(
            self.spark,
            [
                lambda: self._rows.merge(changes, ["changed_at", "origin_id"]),
                lambda: self.quarantine.merge(unkeyed_updates),
            ],
        )
        return applied_changes

    def read(self) -> DataFrame:
        """Read the current ledger, excluding tombstones."""
        rows = self._rows.read()
        return rows.filter(~F.col("is_deleted")).select(
            "origin", "origin_id", *LEDGER.columns
        )


def invoice_history(raw_ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of numbered invoices: each version and its validity period."""
    keyed_ledger = clean_ledger_with_key(raw_ledger).filter(F.isnotnull("invoice_key"))
    opening_states = latest_per_key(
        keyed_ledger.select("invoice_key", "row_id", *INVOICE_STATE_COLUMNS),
        ["invoice_key"],
        ["row_id"],
    ).select("invoice_key", *INVOICE_STATE_COLUMNS, F.lit(False).alias("is_deleted"))
    updated_states = clean_keyed_updates(updates).select(
        "invoice_key",
        *POSTING_ORDER,
        "is_deleted",
        *(
            F.when(~F.col("is_deleted"), F.col(name)).alias(name)
            for name in INVOICE_STATE_COLUMNS
        ),
    )
    # The opening state has no posting time, and nulls sort first.
    versions = add_window_measures(
        materialize(union_all([opening_states, updated_states.distinct()])),
        ["invoice_key"],
        POSTING_ORDER,
        version_number=running_total(F.lit(1)),
        successor=next_row("changed_at"),
    )
    return versions.select(
        F.col("invoice_key").alias("invoice_number"),
        "version_number",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        "is_deleted",
        *INVOICE_STATE_COLUMNS,
    )


def find_cutoff_errors(
    raw_ledger: DataFrame, updates: DataFrame, as_of: DateLike
) -> DataFrame:
    """Find open items that were booked in the wrong period relative to the audit date.

    A ledger row dated after the audit date overstates the balance. An invoice dated on or before
    it, but missing from the ledger and first posted later, understates the balance.
    """
    audit_date = to_calendar_date(as_of)
    is_dated_later = F.col("invoice_date") > F.lit(audit_date)
    output_columns = ("invoice_number", "customer", "invoice_date", "balance")
    ledger = clean_ledger_with_key(raw_ledger)
    booked_early = ledger.filter(is_open() & is_dated_later).select(
        F.lit("Booked early").alias("issue"), *output_columns, "row_id"
    )
    first_state = F.min_by(
        F.struct(*output_columns, "status", "is_deleted", *POSTING_ORDER),
        F.struct(*POSTING_ORDER),
    )
    booked_late = (
        clean_keyed_updates(updates)
        .groupBy("invoice_key")
        .agg(first_state.alias("first"))
        .select("invoice_key", "first.*")
        .filter(
            is_open()
            & ~is_dated_later
            & ~is_posted_by(audit_date)
            & ~F.col("is_deleted")
        )
        .join(ledger.select("invoice_key").distinct(), "invoice_key", "anti")
        .select(
            F.lit("Booked late").alias("issue"),
            *output_columns,
            "update_id",
            "changed_at",
        )
    )
    return union_all([booked_early, booked_late])


def compute_aging_snapshots(
    raw_ledger: DataFrame, updates: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute end-of-day aging bucket totals for all snapshot dates in a single pass."""
    keyed_updates = clean_keyed_updates(updates)
    state = F.struct("is_deleted", *INVOICE_STATE_COLUMNS)
    sort_key = F.struct(*POSTING_ORDER)
    snapshot_states = F.array(
        *(
            F.struct(
                F.lit(day).alias("as_of"),
                F.max_by(state, F.when(is_posted_by(day), sort_key)).alias("state"),
            )
            for day in snapshot_dates
        )
    )
    updated_items = (
        keyed_updates.groupBy("invoice_key")
        .agg(snapshot_states.alias("states"))
        .select(F.inline("states"))
        .select("as_of", "state.*")
        .filter(~F.col("is_deleted"))
    )
    first_change_dates = keyed_updates.groupBy("invoice_key").agg(
        F.min("changed_at").cast("date").alias("first_change")
    )
    opening_items = (
        clean_ledger_with_key(raw_ledger)
        .filter(is_open())
        .select("row_id", "invoice_key", *INVOICE_STATE_COLUMNS)
    )
    unchanged_items = (
        skew_aware_join(opening_items, first_change_dates, ["invoice_key"])
        .withColumn("as_of", F.explode(F.lit(list(snapshot_dates))))
        .filter(F.isnull("first_change") | (F.col("as_of") < F.col("first_change")))
    )
    totals = (
        get_aged_open_items(union_all([updated_items, unchanged_items]), F.col("as_of"))
        .groupBy("as_of", "aging_bucket")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("customer").alias("customers"),
            total("balance").alias("net_balance"),
        )
    )
    date_bucket_pairs = [(day, bucket) for day in snapshot_dates for bucket in BUCKETS]
    grid = constant_rows(
        raw_ledger.sparkSession, date_bucket_pairs, "as_of date, aging_bucket string"
    )
    return zero_fill_totals(grid, totals)
