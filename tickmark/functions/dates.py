"""Date and timestamp expressions for the formats used in exports.

Values are validated against a pattern before casting. Spark's cast alone is too lenient (it parses
`2026` as a date), and it rejects invalid input by raising and catching an exception per value.
Most values are already in ISO format and take a fast path that skips all rewriting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tickmark.functions.text import ColumnOrName, as_column, trimmed
from tickmark.period import DateLike, to_naive_datetime

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_YEAR_FIRST = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MONTH_FIRST = r"\d\d?/\d\d?/(?!0000)\d{4}"
_SHORT_YEAR = r"\d\d?/\d\d?/\d\d"
_TIME_OF_DAY = r"(?:[ T]\d\d:\d\d(?::\d\d)?)?"

# Two-digit years from 69 to 99 map to the 1900s; all others map to the 2000s.
_CENTURY_PREFIXES = {r"69|[7-9]\d": "19", r"\d\d": "20"}


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _reorder_year_first(text: Column) -> Column:
    return F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")


def parse_time(value: ColumnOrName) -> Column:
    """Parse `yyyy-M-d` or `M/d/yyyy` with an optional `HH:mm[:ss]`; anything else becomes null."""
    raw, text = as_column(value), trimmed(value)
    has_valid_format = _full_match(
        text, f"(?:{_YEAR_FIRST}|{_MONTH_FIRST}){_TIME_OF_DAY}"
    )
    return (
        F.when(_full_match(raw, _YEAR_FIRST + _TIME_OF_DAY), raw)
        .when(has_valid_format, _reorder_year_first(text))
        .try_cast("timestamp_ntz")
    )


def parse_ledger_date(value: ColumnOrName) -> Column:
    """Parse `yyyy-M-d`, `M/d/yyyy` or `M/d/yy`; anything else, even a timestamp, becomes null."""
    raw, text = as_column(value), trimmed(value)
    has_valid_format = _full_match(text, f"{_YEAR_FIRST}|{_MONTH_FIRST}|{_SHORT_YEAR}")
    for year_pattern, century in _CENTURY_PREFIXES.items():
        text = F.regexp_replace(text, rf"/({year_pattern})\z", f"/{century}$1")
    return (
        F.when(_full_match(raw, _YEAR_FIRST), raw)
        .when(has_valid_format, _reorder_year_first(text))
        .try_cast("date")
    )


def _is_temporal_column(frame: DataFrame, name: str) -> bool:
    return isinstance(
        frame.schema[name].dataType, DateType | TimestampType | TimestampNTZType
    )


def time_column(frame: DataFrame, name: str) -> Column:
    """Return a column as `timestamp_ntz`, parsing it unless it is already a date or timestamp."""
    if _is_temporal_column(frame, name):
        return F.col(name).cast("timestamp_ntz")
    return parse_time(F.col(name).cast("string"))


def ledger_date_column(frame: DataFrame, name: str) -> Column:
    """Return a ledger column as `date`, parsing it unless it is already a date or timestamp."""
    if _is_temporal_column(frame, name):
        return F.col(name).cast("date")
    return parse_ledger_date(F.col(name).cast("string"))


def timestamp_ntz_literal(timestamp: DateLike) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit` alone would apply the local time zone."""
    return F.lit(to_naive_datetime(timestamp).isoformat()).cast("timestamp_ntz")


def format_iso_date(timestamp: ColumnOrName, default: str | None = "") -> Column:
    """Format a date or timestamp as `yyyy-MM-dd`, using `default` for nulls."""
    return F.coalesce(as_column(timestamp).cast("date").cast("string"), F.lit(default))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two `timestamp_ntz` values."""
    return (as_column(end) - as_column(start)).cast("long")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour periods, rounded down. `datediff` would count calendar days instead."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)
