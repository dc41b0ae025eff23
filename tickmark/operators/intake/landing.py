"""Landing tables that store the records from the latest accepted delivery of each file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.numbers import AMOUNT_TYPE
from tickmark.operators.intake.deliveries import (
    DELIVERY_ORDER,
    QuarantineTable,
    is_accepted,
    materialize_verdicts,
    parse_records,
)
from tickmark.operators.receivables.ledger import clean_ledger
from tickmark.plans.frames import latest_per_key
from tickmark.plans.staging import run_concurrently, staging_scope
from tickmark.sources.keyed_table import KeyedTable
from tickmark.sources.layouts import LAYOUTS, LEDGER, Layout

_LEDGER_COLUMN_TYPES = {
    "invoice_date": "date",
    "due_date": "date",
    "balance": AMOUNT_TYPE,
}


class LandingZone:
    """A directory with one landing table per dataset and a quarantine table.

    Ledger records are cleaned and typed; the other datasets are stored as strings.
    """

    def __init__(
        self, spark: SparkSession, location: str, layouts: Sequence[Layout] = LAYOUTS
    ):
        self.spark = spark
        self.location = location
        self.layouts = layouts
        self.quarantine = QuarantineTable(spark, f"{location}/quarantine")

    def load(self, deliveries_df: DataFrame) -> None:
        """Load deliveries for this zone's datasets. Loads are idempotent and order-independent.

        An accepted delivery replaces all records from an older one with the same file name, and
        only new or updated files are parsed and written. Rejected files, including those with an
        unknown dataset, are quarantined.
        """
        excluded_datasets = [
            layout.dataset for layout in LAYOUTS if layout not in self.layouts
        ]
        in_scope_df = deliveries_df.filter(~F.col("dataset").isin(excluded_datasets))
        with staging_scope(self.spark):
            validated_df = materialize_verdicts(in_scope_df)
            load_tasks = [
                partial(self._land, layout, in_scope_df, validated_df)
                for layout in self.layouts
            ]
            run_concurrently(
                self.spark, [partial(self.quarantine.add, validated_df), *load_tasks]
            )

    def read(self, layout: Layout) -> DataFrame:
        """Return a dataset's landed records, excluding placeholder rows for empty files."""
        return self._table(layout).read().filter(F.isnotnull("record_number"))

    def _land(
        self, layout: Layout, deliveries_df: DataFrame, validated_df: DataFrame
    ) -> None:
        table = self._table(layout)
        in_dataset = F.col("dataset") == layout.dataset
        accepted_df = validated_df.filter(in_dataset & is_accepted()).select(
            "file_name", *DELIVERY_ORDER
        )
        latest_df = latest_per_key(accepted_df, ["file_name"], DELIVERY_ORDER)
        new_files_df = table.unseen(latest_df, DELIVERY_ORDER)
        records_df = parse_records(
            deliveries_df.filter(in_dataset).join(new_files_df, "file_id", "semi"),
            layout,
        )
        table.commit(clean_ledger(records_df) if layout is LEDGER else records_df)

    def _table(self, layout: Layout) -> KeyedTable:
        column_types = _LEDGER_COLUMN_TYPES if layout is LEDGER else {}
        data_schema = ", ".join(
            f"{name} {column_types.get(name, 'string')}" for name in layout.columns
        )
        metadata_schema = "file_name string, received_at timestamp_ntz, file_id bigint, record_number bigint"
        return KeyedTable(
            self.spark,
            f"{self.location}/{layout.dataset}",
            f"{metadata_schema}, {data_schema}",
            ["file_name"],
            spread_by="record_number",
        )
