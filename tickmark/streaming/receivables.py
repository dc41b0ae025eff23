"""Streaming customer balances computed from the ledger's change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.numbers import TOTAL_TYPE
from tickmark.functions.text import is_blank
from tickmark.operators.receivables.feed import (
    POSTING_ORDER,
    LedgerTable,
    clean_keyed_updates,
)
from tickmark.operators.receivables.ledger import (
    clean_ledger_with_key,
    is_open,
    with_aging,
)
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, running_total
from tickmark.plans.staging import materialize, staging_scope
from tickmark.sources.keyed_table import KeyedTable
from tickmark.sources.sinks import write_table
from tickmark.storage import escape_glob, is_complete
from tickmark.streaming.monitor import UpsertingMonitor, to_signed_changelog, signed_sum

CUSTOMERS_PER_PAGE = 1_000

_PAGE_KEY_COLUMNS = ("invoice_key", "page")
_MEASURE_COLUMNS = (
    "invoice_count",
    "total_balance",
    "positive_balance",
    "overdue_balance",
)


class ExposureMonitor(UpsertingMonitor):
    """Maintains each customer's open and overdue balance, starting from an opening ledger.

    An update retracts the invoice's previous state from its previous customer and adds the new
    state to its new customer. The opening ledger provides the initial state of its invoices. In
    that ledger, one invoice number can appear under any number of customers, so its state is split
    into pages of bounded size. Overdue status depends on the as-of date, so each date has its own
    folder.
    """

    def __init__(
        self, spark: SparkSession, location: str, opening_df: DataFrame, as_of: DateLike
    ):
        self.as_of = to_calendar_date(as_of)
        super().__init__(spark, f"{location}/{self.as_of}")
        self.opening = opening_df
        self.quarantine = LedgerTable(spark, self.location).quarantine
        schema = f"""customer string, invoice_count bigint, total_balance {TOTAL_TYPE},
            positive_balance {TOTAL_TYPE}, overdue_balance {TOTAL_TYPE}"""
        self._exposure = KeyedTable(
            spark, f"{self.location}/exposure", schema, ["customer"]
        )

    def read(self) -> DataFrame:
        """Return the balances of all customers with at least one open item."""
        return self._exposure.read().filter(F.col("invoice_count") > 0)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return updated balances, plus an `unnumbered` row per update with no invoice number."""
        opening_stream_df, last_pages_df = self._opening_pages()
        open_items = F.when(
            is_open() & F.expr("NOT is_deleted AND page = 0"), F.array(self._item())
        )
        updates_df = (
            self._measured(clean_keyed_updates(stream_df))
            .join(last_pages_df, "invoice_key", "left")
            .withColumn(
                "page", F.explode(F.sequence(F.lit(0), F.zeroifnull("last_page")))
            )
            .select(
                *_PAGE_KEY_COLUMNS,
                F.struct(*POSTING_ORDER).alias("posted"),
                open_items.alias("items"),
            )
        )
        states_by_page = union_all([opening_stream_df, updates_df]).groupBy(
            *_PAGE_KEY_COLUMNS
        )
        balances_df = (
            to_signed_changelog(
                states_by_page.agg(F.max(F.struct("posted", "items")).alias("latest")),
                _PAGE_KEY_COLUMNS,
            )
            .select("sign", F.inline("latest.items"))
            .groupBy("customer")
            .agg(*(signed_sum(F.col(name)).alias(name) for name in _MEASURE_COLUMNS))
        )
        unnumbered_df = stream_df.filter(is_blank("invoice_number"))
        return union_all(
            [balances_df, unnumbered_df.select(F.struct("*").alias("unnumbered"))]
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        unnumbered_df = changes_df.filter("unnumbered IS NOT NULL").select(
            "unnumbered.*"
        )
        self.quarantine.commit(unnumbered_df.distinct(), batch_id)
        self._exposure.commit(changes_df.filter("unnumbered IS NULL"), batch_id)

    def _opening_pages(self) -> tuple[DataFrame, DataFrame]:
        """Return a stream of opening ledger pages and the last page of each multi-page invoice.

        Both tables are written on the first run and reused afterwards.
        """
        pages_path = f"{self.location}/opening"
        last_pages_path = f"{self.location}/last_pages"
        if not is_complete(self.spark, last_pages_path):
            with staging_scope(self.spark):
                overflow_pages_df = (
                    write_table(self._paged(), pages_path)
                    .read()
                    .filter(F.col("page") > 0)
                )
            last_pages_df = overflow_pages_df.groupBy("invoice_key").agg(
                F.max("page").alias("last_page")
            )
            write_table(last_pages_df, last_pages_path)
        schema = self.spark.read.parquet(escape_glob(pages_path)).schema
        stream_df = self.spark.readStream.schema(schema).parquet(
            escape_glob(pages_path)
        )
        return stream_df, self.spark.read.parquet(escape_glob(last_pages_path))

    def _paged(self) -> DataFrame:
        subtotals_df = materialize(
            self._measured(clean_ledger_with_key(self.opening).filter(is_open()))
            .groupBy("invoice_key", "customer")
            .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
        )
        return (
            add_window_measures(
                subtotals_df,
                ["invoice_key"],
                ["customer"],
                place=running_total(F.lit(1)),
            )
            .groupBy(
                "invoice_key", F.expr(f"(place - 1) div {CUSTOMERS_PER_PAGE} AS page")
            )
            .agg(F.collect_list(self._item()).alias("items"))
        )

    def _measured(self, invoices_df: DataFrame) -> DataFrame:
        positive_balance = F.greatest("balance", F.lit(0))
        overdue_balance = F.when(F.col("is_overdue"), positive_balance).otherwise(0)
        measures = F.lit(1), F.col("balance"), positive_balance, overdue_balance
        return with_aging(invoices_df, self.as_of).withColumns(
            dict(zip(_MEASURE_COLUMNS, measures))
        )

    def _item(self) -> Column:
        return F.struct("customer", *_MEASURE_COLUMNS).cast(self._exposure.schema)
