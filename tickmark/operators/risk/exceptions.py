"""The five governance controls evaluated against every scored risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import (
    format_iso_date,
    time_column,
    timestamp_ntz_literal,
    whole_days_between,
)
from tickmark.functions.text import case_when, folded, is_blank, format_message
from tickmark.operators.controls import (
    CRITICAL,
    FINDING_COLUMNS,
    HIGH,
    MEDIUM,
    Control,
    apply_controls,
    select_controls,
)
from tickmark.operators.risk.scoring import RATING_BANDS
from tickmark.period import DateLike

# Finding types for risk exceptions.
NO_OWNER = "No Owner Assigned"
NO_CONTROLS = "No Controls in Place"
OVERDUE_MITIGATION = "Overdue Mitigation"
WEAK_CONTROLS = "High Residual Risk — Weak Controls"
STALE_RISK = "Stale Open Risk — 90+ Days Overdue"

# Terminal statuses, for which a mitigation is never flagged as overdue.
FINISHED_STATUSES = ("closed", "resolved")
# Checked in order: an overdue mitigation gets the first severity whose threshold it exceeds.
OVERDUE_DAYS_BY_SEVERITY = {CRITICAL: 90, HIGH: 30, MEDIUM: 0}


def is_active() -> Column:
    """Check whether a risk is neither closed nor resolved."""
    return ~folded("status").isin(*FINISHED_STATUSES)


def has_no_effective_control() -> Column:
    """Check whether a scored risk's control effectiveness is blank or 'none'."""
    return F.col("effectiveness").isin("", "none")


def overdue_severity() -> Column:
    """Map `days_overdue` to a severity, or null if the mitigation is not overdue."""
    days = F.col("days_overdue")
    return case_when(
        (days > threshold, severity)
        for severity, threshold in OVERDUE_DAYS_BY_SEVERITY.items()
    )


def with_mitigation_age(risks: DataFrame, as_of: DateLike) -> DataFrame:
    """Add `due_at`, `days_overdue` (negative if not yet due, 0 if no due date) and `is_overdue`."""
    with_due_at = risks.withColumn("due_at", time_column(risks, "mitigation_due_date"))
    aged = with_due_at.withColumn(
        "days_overdue",
        F.zeroifnull(whole_days_between("due_at", timestamp_ntz_literal(as_of))),
    )
    return aged.withColumn("is_overdue", (F.col("days_overdue") > 0) & is_active())


def build_governance_controls() -> list[Control]:
    """Build the controls for scored risks with mitigation age columns. Each applies independently."""
    is_high_risk = F.col("residual_score") >= RATING_BANDS[HIGH][0]
    return [
        Control(
            NO_OWNER,
            broken=is_blank("owner"),
            severity=HIGH,
            detail=format_message("Nobody answers for %s.", "risk_id"),
            recommendation="Name one accountable person before the next risk committee.",
        ),
        Control(
            NO_CONTROLS,
            broken=has_no_effective_control() | is_blank("control_description"),
            severity=HIGH,
            detail=format_message(
                "%s scores %s before controls, and no working control is on record.",
                "risk_id",
                "inherent_score",
            ),
            recommendation="Document and rate a control, starting with the highest scores.",
        ),
        Control(
            OVERDUE_MITIGATION,
            broken=F.col("is_overdue"),
            severity=overdue_severity(),
            detail=format_message(
                "The action on %s was due on %s, is %s days late and stands at %s.",
                "risk_id",
                format_iso_date("due_at"),
                "days_overdue",
                "status",
            ),
            recommendation="Agree a new deadline with the owner and record why this one slipped.",
        ),
        Control(
            WEAK_CONTROLS,
            broken=is_high_risk & F.col("effectiveness").isin("none", "low"),
            severity=CRITICAL,
            detail=format_message(
                "Controls rated %s leave %s at a score of %s.",
                "effectiveness",
                "risk_id",
                "residual_score",
            ),
            recommendation="Add controls, or have an executive sign for the remaining exposure.",
        ),
        Control(
            STALE_RISK,
            broken=(F.col("days_overdue") > OVERDUE_DAYS_BY_SEVERITY[CRITICAL])
            & (folded("status") == "open"),
            severity=CRITICAL,
            detail=format_message(
                "%s is untouched %s days past its date.", "risk_id", "days_overdue"
            ),
            recommendation="Put the risk before the executive team for a decision.",
        ),
    ]


def find_exceptions(
    scored_risks: DataFrame, as_of: DateLike, finding_types: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per scored risk and violated control."""
    controls = select_controls(build_governance_controls(), finding_types)
    return apply_controls(with_mitigation_age(scored_risks, as_of), controls).select(
        "row_id",
        "risk_id",
        "risk_description",
        "category",
        "residual_score",
        "residual_rating",
        "days_overdue",
        *FINDING_COLUMNS,
    )
