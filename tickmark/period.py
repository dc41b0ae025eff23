"""Audit dates and date helpers. No analysis reads the system clock, so runs are reproducible."""

import calendar
from datetime import date, datetime, time, timedelta

DateLike = datetime | date | str

# Default engagement dates for the named queries.
PRIOR_REVIEW = date(2026, 3, 31)
AS_OF = date(2026, 6, 30)
FOLLOW_UP = date(2026, 9, 30)


def to_naive_datetime(value: DateLike) -> datetime:
    """Convert a value to a naive datetime truncated to seconds. Dates convert to midnight."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value)
        except ValueError:
            raise ValueError(
                f"{value!r} is not an ISO date or time like 2026-06-30"
            ) from None
    if not isinstance(value, date):
        raise ValueError(f"{value!r} is not a date or time")
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(
            f"{value} has a time zone, but exports hold local times without one"
        )
    return value.replace(microsecond=0)


def to_calendar_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO string to a date."""
    return to_naive_datetime(value).date()


def month_ends(start: DateLike, end: DateLike) -> list[date]:
    """Return the month-end dates between `start` and `end`, inclusive."""
    dates = []
    month_end = _end_of_month(to_calendar_date(start))
    while month_end <= to_calendar_date(end):
        dates.append(month_end)
        month_end = _end_of_month(month_end + timedelta(days=1))
    return dates


def _end_of_month(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
