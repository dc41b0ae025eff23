"""Streaming counts of access findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.access.findings import count_findings
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.period import DateLike, to_calendar_date
from tickmark.sources.keyed_table import KeyedTable
from tickmark.streaming.monitor import UpsertingMonitor, to_signed_changelog, signed_sum

_GROUP_COLUMNS = ("system", "finding_type", "severity")
_SUMMARY_SCHEMA = "system string, finding_type string, severity string, findings bigint"


class AccessSummaryMonitor(UpsertingMonitor):
    """Counts findings by system, type and severity over a stream of entitlements.

    A single aggregation tracks both row-level finding counts and the record count per account. An
    account produces one duplicate finding once its second record arrives. Dormancy depends on the
    as-of date, so each date has its own folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        as_of: DateLike,
        policy: AccessPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, f"{location}/{to_calendar_date(as_of)}")
        self.as_of = as_of
        self.policy = policy
        self._summary = KeyedTable(
            spark, f"{self.location}/summary", _SUMMARY_SCHEMA, _GROUP_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the number of findings per system, type and severity."""
        return self._summary.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        counts_df = count_findings(stream_df, self.as_of, self.policy)
        total_findings = signed_sum(F.col("findings")).alias("findings")
        return (
            to_signed_changelog(counts_df, ("user_id", *_GROUP_COLUMNS))
            .groupBy(*_GROUP_COLUMNS)
            .agg(total_findings)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.commit(batch_df, batch_id)
