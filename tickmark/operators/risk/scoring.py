"""Inherent and residual risk scoring, rating and ranking for the risk register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import format_iso_date, time_column
from tickmark.functions.numbers import parse_number, sum_or_zero
from tickmark.functions.text import (
    ColumnOrName,
    as_column,
    case_when,
    folded,
    map_literal_values,
)
from tickmark.operators.controls import CRITICAL, HIGH, LOW, MEDIUM
from tickmark.plans.ordering import add_global_row_number

# Scoring model: labels for each five-point scale, the fraction of risk mitigated at each control
# effectiveness level, and the inclusive score range for each rating.
LIKELIHOOD_LABELS = {
    1: "Rare",
    2: "Unlikely",
    3: "Possible",
    4: "Likely",
    5: "Almost Certain",
}
IMPACT_LABELS = {1: "Negligible", 2: "Minor", 3: "Moderate", 4: "Major", 5: "Critical"}
CONTROL_FACTORS = {"none": 0.0, "low": 0.25, "medium": 0.5, "high": 0.75, "full": 1.0}
RATING_BANDS = {LOW: (1, 4), MEDIUM: (5, 9), HIGH: (10, 19), CRITICAL: (20, 25)}

# Fallback rating for scores outside every band, such as 0 or 4.5.
UNRATED = "Unknown"
RATINGS = (*reversed(RATING_BANDS), UNRATED)

SCALE = range(1, 6)
AXES = ("likelihood", "impact")


def is_on_scale(value: ColumnOrName) -> Column:
    """Check whether a value is between 1 and 5 inclusive. Fractional values are allowed."""
    return as_column(value).between(SCALE[0], SCALE[-1])


def is_scorable() -> Column:
    """Check whether a raw row's likelihood and impact both parse as numbers from 1 to 5."""
    likelihood_valid, impact_valid = (is_on_scale(parse_number(axis)) for axis in AXES)
    return F.coalesce(likelihood_valid & impact_valid, F.lit(False))


def rating(score: ColumnOrName) -> Column:
    """Map a score to its rating band, or `UNRATED` if no band matches."""
    branches = (
        (as_column(score).between(*bounds), label)
        for label, bounds in RATING_BANDS.items()
    )
    return case_when(branches, UNRATED)


def is_high_or_critical() -> Column:
    """Check whether the residual rating is High or Critical, which needs management attention."""
    return F.col("residual_rating").isin(HIGH, CRITICAL)


def residual_total() -> Column:
    """Sum residual scores as decimals. The sum is exact because scores have one decimal place."""
    return sum_or_zero(F.col("residual_score").cast("decimal(10,1)")).cast(
        "decimal(20,1)"
    )


def valid_risks(register: DataFrame) -> DataFrame:
    """Filter to scorable rows and parse likelihood and impact as numbers."""
    return register.filter(is_scorable()).withColumns(
        {axis: parse_number(axis) for axis in AXES}
    )


def score_risks(register: DataFrame) -> DataFrame:
    """Score and rate the valid rows. The residual score is rounded half-even before it is rated.

    Multiplication uses decimals because in floating point 1.5 * 3.3 is slightly less than 4.95.
    """
    control_factor = F.col("control_factor")
    likelihood, impact = (F.col(axis).try_cast("decimal(17,16)") for axis in AXES)
    inherent_score = (likelihood * impact).cast("decimal(34,32)")
    residual_score = F.bround(
        inherent_score * (1 - control_factor).cast("decimal(3,2)"), 1
    )
    return (
        valid_risks(register)
        .withColumn("effectiveness", folded("control_effectiveness"))
        .withColumns(
            {
                "likelihood_label": map_literal_values("likelihood", LIKELIHOOD_LABELS),
                "impact_label": map_literal_values("impact", IMPACT_LABELS),
                "inherent_score": inherent_score.cast("double"),
                "control_factor": map_literal_values(
                    "effectiveness", CONTROL_FACTORS, default=0.0
                ),
            }
        )
        .withColumn("residual_score", residual_score.cast("double"))
        .withColumns(
            {
                "reduction_pct": (control_factor * 100).cast("int"),
                "inherent_rating": rating("inherent_score"),
                "residual_rating": rating("residual_score"),
            }
        )
    )


def priority_order() -> list[Column]:
    """Return the sort order: residual score descending, then `risk_id` and `row_id` to break ties."""
    return [F.desc("residual_score"), F.asc_nulls_last("risk_id"), F.asc("row_id")]


def rank_risks(scored_df: DataFrame) -> DataFrame:
    """Add `risk_rank`, a 1-based global row number in priority order with no gaps or ties."""
    return add_global_row_number(scored_df, priority_order(), "risk_rank")


def format_register(ranked_df: DataFrame) -> DataFrame:
    """Select the audit report columns, formatting the due date as an ISO date or ''."""
    return ranked_df.select(
        "row_id",
        "risk_rank",
        "risk_id",
        "risk_description",
        "category",
        "likelihood",
        "likelihood_label",
        "impact",
        "impact_label",
        "inherent_score",
        "inherent_rating",
        "control_description",
        "control_effectiveness",
        "control_factor",
        "reduction_pct",
        "residual_score",
        "residual_rating",
        "owner",
        format_iso_date(time_column(ranked_df, "mitigation_due_date")).alias(
            "mitigation_due_date"
        ),
        "status",
    )
