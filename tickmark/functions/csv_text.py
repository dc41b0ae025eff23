"""Strict RFC 4180 parsing of CSV files whose full contents are stored in a string column.

`from_csv` handles a single record, needs a fixed schema and silently repairs malformed quoting.
Incoming files each have their own header and must be rejected when malformed, so they are parsed
with regular expressions instead. All quantifiers are possessive, so matching is linear in the
file length and needs no backtracking stack.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.functions.text import ColumnOrName

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Exact cell values that spreadsheets and data tools write to represent a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_FIELD = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the leading byte order mark (BOM) that some programs write to UTF-8 files."""
    return F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def first_record(text: ColumnOrName) -> Column:
    """Return the first record of a file, or '' if it has none."""
    return F.regexp_extract(text, _RECORD, 0)


def records(text: ColumnOrName) -> Column:
    """Split a file into records, skipping empty lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields without unquoting them."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_well_formed(text: ColumnOrName, max_fields: Column) -> Column:
    """Check that all quoting is valid and no record has more than `max_fields` fields."""
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"),
        F.greatest(max_fields - 1, F.lit(0)).cast("string"),
        F.lit(r"}+(?:\r?\n|\z))*+\z"),
    )
    return F.rlike(text, pattern)


def null_if_marker(cell: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace a cell with null if it exactly matches a null marker."""
    return F.when(~cell.isin(*markers), cell) if markers else cell
