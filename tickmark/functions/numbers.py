"""Expressions for scores and monetary amounts. Amounts are decimal, so sums are order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.functions.text import WHITESPACE, ColumnOrName, as_column, trimmed

AMOUNT_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(30,4)"

_UNSIGNED = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = rf"\A[+-]?{_UNSIGNED}\z"
_PLAIN_DECIMAL = r"\A-?\d++\.?\d*+\z"
_SIGNED_OR_PARENTHESISED = (
    rf"\A(?:{_PADDING}[+-]?{_UNSIGNED}{_PADDING}|\({_UNSIGNED}{_PADDING}\))\z"
)
_ZERO_WITH_EXPONENT = r"\A(?:.*[eE]-0*+\d{6,}|[+-]?[0.]++[eE].*)\z"


def parse_number(value: ColumnOrName) -> Column:
    """Parse a number with optional sign, decimal point and exponent; `NaN` and `3,5` become null."""
    text = trimmed(value)
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def parse_amount(value: ColumnOrName) -> Column:
    """Parse an amount in accounting format, such as `$1,250.50`, or `(90)` for a credit.

    Invalid values and values that overflow `AMOUNT_TYPE` become null. Most values are plain
    decimals once commas and dollar signs are removed, and take a fast path.
    """
    raw = as_column(value).cast("string")
    stripped = _strip_currency_formatting(raw)
    signed = F.translate(raw, f"(),${WHITESPACE}", "-")
    # The cast would spend minutes rounding 1e-99999999, and would treat 0e99 as an overflow.
    sanitised = F.regexp_replace(signed, _ZERO_WITH_EXPONENT, "0")
    return (
        F.when(stripped.rlike(_PLAIN_DECIMAL), stripped)
        .when(
            _strip_currency_formatting(trimmed(raw)).rlike(_SIGNED_OR_PARENTHESISED),
            sanitised,
        )
        .try_cast(AMOUNT_TYPE)
    )


def _strip_currency_formatting(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(",")), F.lit("$"))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by `where`; return 0 if there are none."""
    amounts = as_column(amount) if where is None else F.when(where, as_column(amount))
    return sum_or_zero(amounts).cast(TOTAL_TYPE)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide at double precision, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places using half-even rounding."""
    return F.bround(amount, 2).cast("decimal(30,2)")


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount for display, e.g. `1,250.50`."""
    return F.format_number(amount, 2)
