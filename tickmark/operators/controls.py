"""Audit control definitions and helpers that evaluate them to produce findings."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import map_literal_values
from tickmark.plans.frames import aggregate_rows

CRITICAL, HIGH, MEDIUM, LOW = SEVERITIES = ("Critical", "High", "Medium", "Low")

FINDING_COLUMNS = ("finding_type", "severity", "detail", "recommendation")

# Placeholder for the grouping columns of a subtotal row.
ALL = "ALL"


@dataclass(frozen=True)
class Control:
    """An automated audit check with its violation condition, severity and finding text."""

    finding_type: str
    broken: Column
    severity: Column | str
    detail: Column
    recommendation: str


def apply_controls(df: DataFrame, controls: Sequence[Control]) -> DataFrame:
    """Return one row per input row and violated control, with the finding columns added.

    All controls are evaluated in one scan without a shuffle. Only the control indices are exploded.
    The finding columns are added afterwards, so they are never computed if the caller drops them.
    """
    violated_indices = F.array(
        *(F.when(control.broken, index) for index, control in enumerate(controls))
    )
    finding_exprs = {
        name: map_literal_values(
            "_control", dict(enumerate(getattr(control, name) for control in controls))
        )
        for name in FINDING_COLUMNS
    }
    return (
        df.withColumn("_control", F.explode(violated_indices))
        .filter(F.isnotnull("_control"))
        .withColumns(finding_exprs)
        .drop("_control")
    )


def select_controls(
    controls: Sequence[Control], finding_types: Sequence[str] | None
) -> list[Control]:
    """Select controls by finding type, or all controls if `finding_types` is None."""
    controls_by_type = {control.finding_type: control for control in controls}
    if unknown_types := [
        name for name in finding_types or () if name not in controls_by_type
    ]:
        raise ValueError(
            f"unknown finding types {unknown_types}; choose from {list(controls_by_type)}"
        )
    return (
        list(controls)
        if finding_types is None
        else [controls_by_type[name] for name in finding_types]
    )


def count_violations(
    controls: Sequence[Control], severity: str | None = None
) -> Column:
    """Count the controls that each row violates, optionally filtered by severity."""
    conditions = (
        (
            control.broken
            if severity is None
            else control.broken & (control.severity == severity)
        )
        for control in controls
    )
    return reduce(
        operator.add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )


def severity_count_columns() -> list[Column]:
    """Return aggregate expressions that count `critical`, `high`, `medium` and `low` findings."""
    return [
        F.count_if(F.col("severity") == level).alias(level.lower())
        for level in SEVERITIES
    ]


def count_by_severity(findings_df: DataFrame) -> DataFrame:
    """Return one row per severity with its finding count, including zero counts."""
    return aggregate_rows(
        findings_df,
        (
            {"severity": level, "findings": F.count_if(F.col("severity") == level)}
            for level in SEVERITIES
        ),
    )


def compute_control_results(df: DataFrame, controls: Sequence[Control]) -> DataFrame:
    """Compute the `population` and `exceptions` counts for each control in a single pass."""
    return aggregate_rows(
        df,
        (
            {
                "finding_type": control.finding_type,
                "population": F.count("*"),
                "exceptions": F.count_if(control.broken),
            }
            for control in controls
        ),
    )
