"""String expressions for export data, which is often padded, mixed-case or null."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The code points that have the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Normalised values of a yes/no field that are treated as "no".
FALSY_STRINGS = ("no", "false", "0", "")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(value: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` strips only spaces."""
    return F.btrim(value, F.lit(WHITESPACE))


def folded(value: ColumnOrName) -> Column:
    """Normalise text for comparison by trimming, lowercasing and replacing null with ''."""
    return F.coalesce(F.lower(trimmed(value)), F.lit(""))


def normalise_columns(*names: str) -> list[Column]:
    """Normalise each column with `folded`, keeping its original name."""
    return [folded(name).alias(name) for name in names]


def trim_to_null(value: ColumnOrName) -> Column:
    """Trim a case-sensitive identifier, converting blanks to null so that they never match."""
    return F.nullif(trimmed(value), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenise the full text into distinct lowercase words and numbers; null yields no tokens."""
    return F.array_distinct(
        F.regexp_extract_all(folded(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only whitespace."""
    return F.coalesce(trimmed(value), F.lit("")) == ""


def all_non_empty(*names: str) -> Column:
    """Check that all the named columns, which must already be normalised, are non-empty."""
    return reduce(operator.and_, (F.col(name) != "" for name in names))


def says_no(flag: ColumnOrName, null_means_no: bool = True) -> Column:
    """Check whether a yes/no flag is "no". Null is "no" by default: a control needs evidence."""
    is_falsy = folded(flag).isin(*FALSY_STRINGS)
    return is_falsy if null_means_no else is_falsy & F.isnotnull(flag)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, evaluating `text` only once."""
    patterns = [
        r"\Q" + keyword.replace(r"\E", r"\E\\E\Q") + r"\E" for keyword in keywords
    ]
    return text.rlike("|".join(patterns)) if patterns else F.lit(False)


def map_literal_values(value: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look up a value in a small constant mapping, falling back to `default`."""
    return case_when(
        ((as_column(value) == key, result) for key, result in mapping.items()), default
    )


def case_when(cases: Iterable[tuple[Column, object]], default=None) -> Column:
    """Build a CASE WHEN expression from `(condition, result)` pairs; the first match applies."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )


def format_message(template: str, *values: ColumnOrName) -> Column:
    """Fill the `%s` placeholders in a template, rendering nulls as "(not recorded)".

    Concatenating is several times faster than `format_string`, which parses the template per row.
    """
    prefix, *suffixes = template.split("%s")
    null_text = F.lit("(not recorded)")
    parts = [F.lit(prefix)] if prefix else []
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [F.coalesce(as_column(value).cast("string"), null_text), F.lit(suffix)]
    return F.concat(*parts)
