"""The columns that each kind of export must have, and the headers they may come under."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import WHITESPACE

ROW_ID = "row_id"


class MissingColumnsError(ValueError):
    """An input lacks required columns; `missing` names all of them."""

    def __init__(self, source: str, missing: Sequence[str], advice: str = ""):
        self.missing = list(missing)
        super().__init__(
            f"{source} lacks required columns: {', '.join(missing)}{advice}"
        )


def require_columns(
    frame: DataFrame, required: Sequence[str], source: str = "input"
) -> DataFrame:
    """Pass a frame through if it has all the columns, spelled exactly. No job is run."""
    missing = [name for name in required if name not in frame.columns]
    if missing:
        raise MissingColumnsError(source, missing)
    return frame


@dataclass(frozen=True)
class Layout:
    """The columns of one kind of export.

    Without `accepted_headers`, a header must equal its column's name and other columns are carried
    along. With them, headers match whatever their case and padding, and other columns are dropped.
    """

    dataset: str
    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    accepted_headers: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns without which an export is refused."""
        return tuple(name for name in self.columns if name not in self.optional)

    def header_advice(self, column: str) -> str:
        """Tell the sender of an export how to head a column."""
        return f"{column} may be headed {' / '.join(self.accepted_headers.get(column, [column]))}"

    def locate(self, header: Sequence[str], source: str = "input") -> dict[str, int]:
        """Map the name of each column to keep to its position in the header."""
        find = self._find_accepted if self.accepted_headers else self._find_exact
        positions = find(header)
        missing = [name for name in self.required if name not in positions]
        if missing:
            advice = [
                self.header_advice(name) for name in missing if self.accepted_headers
            ]
            raise MissingColumnsError(
                source, missing, "".join(f"; {line}" for line in advice)
            )
        return positions

    def _find_accepted(self, header: Sequence[str]) -> dict[str, int]:
        """The best accepted header wins and, of two that fold alike, the later."""
        last_place = {
            name.strip(WHITESPACE).lower(): place for place, name in enumerate(header)
        }
        positions = {}
        for column, accepted in {ROW_ID: (ROW_ID,), **self.accepted_headers}.items():
            if places := [last_place[name] for name in accepted if name in last_place]:
                positions[column] = places[0]
        return positions

    def _find_exact(self, header: Sequence[str]) -> dict[str, int]:
        """The first of two equal headers counts; a clashing or unnamed extra gets a number."""
        own = {header.index(name) for name in (ROW_ID, *self.columns) if name in header}
        taken = {"", ROW_ID, *self.columns}
        positions = {}
        for place, name in enumerate(header):
            while place not in own and name.lower() in taken:
                name = f"{name}_{place + 1}"
            taken.add(name.lower())
            positions[name] = place
        return positions

    def conform(self, frame: DataFrame, source: str = "input") -> DataFrame:
        """Give a frame's columns their standard names, with nulls for an absent optional one."""
        positions = self.locate(frame.columns, source)
        numbered = frame.toDF(*(f"_{place}" for place in range(len(frame.columns))))
        named = numbered.select(
            *(F.col(f"_{at}").alias(name) for name, at in positions.items())
        )
        return self.with_optional(named)

    def with_optional(self, frame: DataFrame) -> DataFrame:
        """Add each optional column that a frame lacks, filled with nulls."""
        absent = [name for name in self.optional if name not in frame.columns]
        return frame.withColumns({name: F.lit(None).cast("string") for name in absent})


# The required columns of an entitlement export.
ACCESS = Layout(
    "access",
    (
        "user_id",
        "name",
        "email",
        "department",
        "role",
        "system",
        "access_level",
        "last_login",
        "status",
        "mfa_enabled",
    ),
)

# The required columns of a change log.
CHANGE = Layout(
    "change",
    (
        "change_id",
        "description",
        "category",
        "requested_by",
        "approved_by",
        "implemented_by",
        "request_date",
        "approval_date",
        "implementation_date",
        "status",
        "is_emergency",
        "tested",
    ),
)

# The required columns of a risk register.
RISK = Layout(
    "risk",
    (
        "risk_id",
        "risk_description",
        "category",
        "likelihood",
        "impact",
        "control_description",
        "control_effectiveness",
        "owner",
        "mitigation_due_date",
        "status",
    ),
)

# The columns of a receivables ledger and the headers accepted for each, best first.
_LEDGER_HEADERS = {
    "customer": ("customer", "customer name", "client", "account"),
    "invoice_number": (
        "invoice_number",
        "invoice",
        "invoice number",
        "invoice #",
        "document number",
    ),
    "invoice_date": ("invoice_date", "date", "document date"),
    "due_date": ("due_date", "due date", "due", "payment due date"),
    "balance": ("balance", "amount", "open amount", "invoice amount"),
    "status": ("status", "invoice status", "payment status"),
}
LEDGER = Layout(
    "receivables", tuple(_LEDGER_HEADERS), ("invoice_date",), _LEDGER_HEADERS
)

LAYOUTS = (ACCESS, CHANGE, RISK, LEDGER)
