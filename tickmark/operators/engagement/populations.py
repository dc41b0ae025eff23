"""Reconcile tested populations with the source exports to account for every excluded row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import parse_amount, total
from tickmark.functions.text import folded
from tickmark.operators.receivables.ledger import CLOSED_STATUSES, OPEN_STATUSES
from tickmark.operators.risk.scoring import is_scorable
from tickmark.plans.frames import aggregate_rows, union_all

TESTED = "tested"
INVALID_SCORE = "invalid score"
CLOSED = "closed"
UNLISTED_STATUS = "unlisted status"
ZERO_BALANCE = "zero balance"


def with_risk_disposition(register_df: DataFrame) -> DataFrame:
    """Add a `disposition` column to the raw risk register: tested, or the exclusion reason."""
    disposition = F.when(is_scorable(), TESTED).otherwise(INVALID_SCORE)
    return register_df.withColumn("disposition", disposition)


def with_ledger_disposition(raw_df: DataFrame) -> DataFrame:
    """Add the parsed `amount` and a `disposition` column to the raw ledger."""
    status = folded("status")
    disposition = (
        F.when(status.isin(*CLOSED_STATUSES), CLOSED)
        .when(~status.isin(*OPEN_STATUSES), UNLISTED_STATUS)
        .when(F.col("amount") == 0, ZERO_BALANCE)
        .otherwise(TESTED)
    )
    parsed_df = raw_df.withColumn("amount", F.zeroifnull(parse_amount("balance")))
    return parsed_df.withColumn("disposition", disposition)


def excluded(df: DataFrame) -> DataFrame:
    """Return the rows that were excluded from testing."""
    return df.filter(F.col("disposition") != TESTED)


def reconcile_populations(risk_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Count rows per audit area and disposition, including the net balance for the ledger."""

    def build_row_spec(area: str, disposition: str, with_balance: bool) -> dict:
        has_disposition = F.col("disposition") == disposition
        spec = {
            "audit_area": area,
            "disposition": disposition,
            "row_count": F.count_if(has_disposition),
        }
        return (
            spec | {"net_balance": total("amount", has_disposition)}
            if with_balance
            else spec
        )

    risk_specs = (
        build_row_spec("risk", disposition, False)
        for disposition in (TESTED, INVALID_SCORE)
    )
    ledger_specs = (
        build_row_spec("receivables", disposition, True)
        for disposition in (TESTED, CLOSED, UNLISTED_STATUS, ZERO_BALANCE)
    )
    return union_all(
        [aggregate_rows(risk_df, risk_specs), aggregate_rows(ledger_df, ledger_specs)]
    )
