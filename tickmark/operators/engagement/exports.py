"""The four source exports tested in an audit engagement."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access.findings import all_findings
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.changes import exceptions as changes
from tickmark.operators.receivables.exceptions import find_all_exceptions
from tickmark.operators.receivables.ledger import get_aged_open_items, normalize
from tickmark.operators.risk import exceptions as risks
from tickmark.operators.risk.scoring import score_risks
from tickmark.period import DateLike
from tickmark.sources.tables import read_table

AUDIT_AREAS = ("access", "change", "risk", "receivables")


@dataclass(frozen=True)
class AuditExports:
    """Raw exports and access policy for one as-of date, with derived populations and exceptions.

    The `keep` hook is called once per derived DataFrame, with its name and the DataFrame. Jobs
    that reuse these DataFrames can use the hook to persist them.
    """

    access_records: DataFrame
    change_log: DataFrame
    risk_register: DataFrame
    receivables: DataFrame
    as_of: DateLike
    policy: AccessPolicy = STANDARD_POLICY
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df

    @cached_property
    def scored_risks(self) -> DataFrame:
        """Valid risk register rows with their scores."""
        return self.keep("scored_risks", score_risks(self.risk_register))

    @cached_property
    def open_items(self) -> DataFrame:
        """Open ledger items with their aging columns."""
        return self.keep(
            "open_items", get_aged_open_items(normalize(self.receivables), self.as_of)
        )

    @cached_property
    def access_findings(self) -> DataFrame:
        """Findings from the access controls."""
        findings_df = all_findings(self.access_records, self.as_of, self.policy)
        return self.keep("access_findings", findings_df)

    @cached_property
    def change_exceptions(self) -> DataFrame:
        """Exceptions from the change controls."""
        return self.keep("change_exceptions", changes.find_exceptions(self.change_log))

    @cached_property
    def risk_exceptions(self) -> DataFrame:
        """Exceptions from the risk governance controls."""
        return self.keep(
            "risk_exceptions", risks.find_exceptions(self.scored_risks, self.as_of)
        )

    @cached_property
    def ledger_exceptions(self) -> DataFrame:
        """Exceptions from the receivables controls."""
        return self.keep("ledger_exceptions", find_all_exceptions(self.open_items))


def read_exports(
    spark: SparkSession, data_dir: str, as_of: DateLike, policy: AccessPolicy
) -> AuditExports:
    """Read the four export tables from `data_dir`."""
    table_names = ("access_records", "change_log", "risk_register", "receivables")
    return AuditExports(
        *(read_table(spark, data_dir, name) for name in table_names), as_of, policy
    )
