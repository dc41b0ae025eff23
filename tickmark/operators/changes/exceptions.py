"""The seven change controls, applied to the full change log rather than just the sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import format_iso_date, time_column
from tickmark.functions.text import folded, is_blank, says_no, format_message
from tickmark.operators.controls import (
    CRITICAL,
    FINDING_COLUMNS,
    HIGH,
    MEDIUM,
    Control,
    apply_controls,
    count_violations,
    select_controls,
)

# Finding types reported for change exceptions.
MISSING_APPROVAL = "Missing Approval"
REQUESTER_IMPLEMENTED = "SOD Violation — Requester = Implementer"
APPROVER_IMPLEMENTED = "SOD Violation — Approver = Implementer"
IMPLEMENTED_BEFORE_APPROVAL = "Implemented Before Approval"
SAME_DAY_CHANGE = "Same-Day Change — Not Emergency"
NOT_TESTED = "Change Not Tested"
NO_IMPLEMENTATION_DATE = "Completed Change — No Implementation Date"

DATE_COLUMNS = ("request_date", "approval_date", "implementation_date")


def is_emergency() -> Column:
    """Return a predicate for emergency changes. Only 'yes' matches: exemptions must be explicit."""
    return folded("is_emergency") == "yes"


def with_typed_dates(log: DataFrame) -> DataFrame:
    """Convert the three date columns to TIMESTAMP_NTZ, with null for invalid values."""
    return log.withColumns({name: time_column(log, name) for name in DATE_COLUMNS})


def list_tickets(log: DataFrame) -> DataFrame:
    """Return tickets with their dates formatted as ISO strings, or '' if missing or invalid."""
    return log.withColumns(
        {name: format_iso_date(time_column(log, name)) for name in DATE_COLUMNS}
    )


def build_change_controls(null_is_untested: bool = True) -> list[Control]:
    """Build the change controls. They expect typed dates and are evaluated independently."""
    requested_at, approved_at, implemented_at = map(F.col, DATE_COLUMNS)
    implementer = folded("implemented_by")

    def matches_implementer(actor_col: str) -> Column:
        return (folded(actor_col) == implementer) & (implementer != "")

    return [
        Control(
            MISSING_APPROVAL,
            broken=is_blank("approved_by"),
            severity=CRITICAL,
            detail=format_message(
                "Ticket %s names nobody who approved it.", "change_id"
            ),
            recommendation="Treat the change as unauthorised until a sign-off is produced.",
        ),
        Control(
            REQUESTER_IMPLEMENTED,
            broken=matches_implementer("requested_by"),
            severity=HIGH,
            detail=format_message(
                "%s carried out their own request %s.", "requested_by", "change_id"
            ),
            recommendation="Have a colleague check the work, and stop self-assignment of tickets.",
        ),
        Control(
            APPROVER_IMPLEMENTED,
            broken=matches_implementer("approved_by"),
            severity=HIGH,
            detail=format_message(
                "%s signed off their own work on %s.", "approved_by", "change_id"
            ),
            recommendation="Get a second sign-off from someone who had no hand in the work.",
        ),
        Control(
            IMPLEMENTED_BEFORE_APPROVAL,
            broken=implemented_at < approved_at,
            severity=CRITICAL,
            detail=format_message(
                "%s went live at %s; sign-off came at %s.",
                "change_id",
                implemented_at,
                approved_at,
            ),
            recommendation="Establish how the release got through, and make it wait for sign-off.",
        ),
        Control(
            SAME_DAY_CHANGE,
            broken=(requested_at == approved_at)
            & (approved_at == implemented_at)
            & ~is_emergency(),
            severity=MEDIUM,
            detail=format_message(
                "Ticket %s is no emergency, yet all its steps are dated %s.",
                "change_id",
                requested_at,
            ),
            recommendation="Ask the approver what was examined in so short a time.",
        ),
        Control(
            NOT_TESTED,
            broken=says_no("tested", null_is_untested),
            severity=HIGH,
            detail=format_message("Ticket %s is not marked as tested.", "change_id"),
            recommendation="Collect the test record, or test now and be ready to back out.",
        ),
        Control(
            NO_IMPLEMENTATION_DATE,
            broken=implemented_at.isNull() & (folded("status") == "completed"),
            severity=MEDIUM,
            detail=format_message(
                "Ticket %s was closed without a usable go-live date.", "change_id"
            ),
            recommendation="Take the date from the deployment log and require it at closure.",
        ),
    ]


def find_exceptions(
    log: DataFrame,
    finding_types: Sequence[str] | None = None,
    null_is_untested: bool = True,
) -> DataFrame:
    """Return one row per ticket and violated control. Stateless, so it also supports streaming."""
    controls = select_controls(build_change_controls(null_is_untested), finding_types)
    return apply_controls(with_typed_dates(log), controls).select(
        "row_id", "change_id", "description", "category", *FINDING_COLUMNS
    )


def with_exception_counts(log: DataFrame) -> DataFrame:
    """Parse the date columns and add per-ticket `exceptions` and `critical` violation counts."""
    controls = build_change_controls()
    return with_typed_dates(log).withColumns(
        {
            "exceptions": count_violations(controls),
            "critical": count_violations(controls, CRITICAL),
        }
    )
