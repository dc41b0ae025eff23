"""Data quality profiling. Each profile scans a table once and does not filter out any rows."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import parse_time, time_column
from tickmark.functions.numbers import parse_amount, parse_number
from tickmark.functions.text import folded, is_blank, trimmed
from tickmark.operators.risk.scoring import AXES, CONTROL_FACTORS, is_on_scale
from tickmark.plans.frames import aggregate_rows
from tickmark.sources.layouts import require_columns

# Key columns, where a missing value makes a finding hard to follow up.
ACCESS_KEY_COLUMNS = ("user_id", "name", "status", "system")
CHANGE_KEY_COLUMNS = (
    "change_id",
    "requested_by",
    "approved_by",
    "implemented_by",
    "status",
)

# Maps (column name, problem label) to a predicate that is true for failing rows.
QualityChecks = Mapping[tuple[str, str], Column]
DateParser = Callable[[DataFrame, str], Column]


def build_null_checks(columns: Sequence[str]) -> QualityChecks:
    """Build a null check for each column."""
    return {(name, "null"): F.isnull(name) for name in columns}


def build_date_checks(
    columns: Sequence[str], parser: Callable[[str], Column] = parse_time
) -> QualityChecks:
    """Build checks for missing and unparseable dates in string columns."""
    checks = {}
    for name in columns:
        checks[name, "missing"] = is_blank(name)
        checks[name, "unparseable"] = parser(name).isNull() & ~is_blank(name)
    return checks


def build_score_checks() -> QualityChecks:
    """Build checks for risk register scores and control ratings outside the scoring model."""
    checks = {}
    for axis in AXES:
        checks[axis, "not a number"] = parse_number(axis).isNull()
        checks[axis, "out of range"] = ~is_on_scale(parse_number(axis))
    is_valid_rating = folded("control_effectiveness").isin(*CONTROL_FACTORS)
    return checks | {("control_effectiveness", "unlisted"): ~is_valid_rating}


def build_balance_checks() -> QualityChecks:
    """Build checks for invalid and zero balances, which exclude a raw ledger row from aging."""
    amount = parse_amount("balance")
    return {("balance", "unusable"): amount.isNull(), ("balance", "zero"): amount == 0}


def profile_check_failures(df: DataFrame, checks: QualityChecks) -> DataFrame:
    """Count the rows that fail each check."""
    return aggregate_rows(
        df,
        (
            {
                "column_name": column,
                "problem": problem,
                "failing_rows": F.count_if(predicate),
                "total_rows": F.count("*"),
            }
            for (column, problem), predicate in checks.items()
        ),
    )


def profile_completeness(
    df: DataFrame, table_name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Count total rows and rows with no nulls in the required columns."""
    is_complete = reduce(operator.and_, map(F.isnotnull, required_columns))
    return require_columns(df, required_columns, table_name).agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        F.count_if(is_complete).alias("complete_rows"),
    )


def profile_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Count null and blank (empty or whitespace-only) values separately for each column."""
    return aggregate_rows(
        df,
        (
            {
                "table_name": table_name,
                "column_name": name,
                "total_rows": F.count("*"),
                "null_rows": F.count_if(F.isnull(name)),
                "blank_rows": F.count_if(trimmed(name) == ""),
            }
            for name in columns
        ),
    )


def profile_dates(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    parser: DateParser = time_column,
) -> DataFrame:
    """Return the missing, unparseable and valid counts and the date range of each date column."""

    def build_column_metrics(name: str) -> dict:
        missing_count = F.count_if(is_blank(name))
        valid_count = F.count(f"_{name}")
        return {
            "table_name": table_name,
            "column_name": name,
            "missing_rows": missing_count,
            "unparseable_rows": F.count("*") - missing_count - valid_count,
            "usable_rows": valid_count,
            "earliest": F.min(f"_{name}").cast("date"),
            "latest": F.max(f"_{name}").cast("date"),
        }

    parsed_df = df.withColumns({f"_{name}": parser(df, name) for name in columns})
    return aggregate_rows(parsed_df, map(build_column_metrics, columns))
