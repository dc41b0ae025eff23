"""Lossless JSON canonicalization using only built-in Spark expressions.

Spark's variant type sorts keys and normalizes escapes, but parses some numbers as doubles. To avoid
losing precision, numbers are normalized as text and round-tripped through it as tagged strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.llm.rows import let

_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
_TOKEN = rf'"{_STRING_TAIL}|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
_TAGGED_TOKEN = rf'"n([^"]*+)"|(")s({_STRING_TAIL})'
_NON_CANONICAL_NUMBER = "[0-9][.eE]|[0-9]{19}|-0"

# Numbers that need more trailing or leading zeros than this use scientific notation.
_MOST_ZEROS_AFTER, _MOST_ZEROS_AHEAD = 20, 5


def canonical_json(text: Column) -> Column:
    """Return JSON with sorted keys, no whitespace and normalized numbers, or null if malformed.

    Numbers keep full precision and are formatted as in RFC 8785: `1e2` and `100.0` become `100`,
    `-0` becomes `0`, and `10e399` becomes `1e+400`. An object with duplicate keys is malformed.
    """

    def tag_token(token: Column) -> Column:
        return (
            F.when(
                token.startswith('"'), F.concat(F.lit('"s'), F.substr(token, F.lit(2)))
            )
            .when(
                token.rlike("^[0-9-]"),
                F.concat(F.lit('"n'), _number(token), F.lit('"')),
            )
            .otherwise(token)
        )

    def serialize(parsed: Column) -> Column:
        tokens = F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), 0), tag_token)
        tagged_json = F.to_json(F.try_parse_json(F.array_join(tokens, "")))
        use_fast_path = parsed.isNull() | ~text.rlike(_NON_CANONICAL_NUMBER)
        return F.when(use_fast_path, F.to_json(parsed)).otherwise(
            F.regexp_replace(tagged_json, _TAGGED_TOKEN, "$1$2$3")
        )

    # The parser ignores trailing content, so wrap the text in an array with a sentinel to catch it.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))).try_cast(
        "array<variant>"
    )
    return let(F.when(F.array_size(wrapped) == 2, F.try_parse_json(text)), serialize)


def _number(token: Column) -> Column:
    sign, integer_part, fraction, exponent_text = (
        F.regexp_extract(token, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    significant_digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    exponent = F.when(exponent_text == "", 0).otherwise(
        exponent_text.try_cast("decimal(30,0)")
    )

    def format_number(parts: Column) -> Column:
        digits = parts["digits"]
        point = parts["point"]
        n_digits = F.length(parts["digits"])
        point_pos = point.try_cast("int")
        mantissa = F.rtrim(F.overlay(digits, F.lit("."), 2, 0), F.lit("."))
        exponent_prefix = F.when(point > 0, "e+").otherwise("e")
        return (
            F.when(
                point_pos.between(n_digits, n_digits + _MOST_ZEROS_AFTER),
                F.rpad(digits, point_pos, "0"),
            )
            .when(
                point_pos.between(1, n_digits),
                F.overlay(digits, F.lit("."), point_pos + 1, 0),
            )
            .when(
                point_pos.between(-_MOST_ZEROS_AHEAD, 0),
                F.concat(F.lit("0."), F.lpad(digits, n_digits - point_pos, "0")),
            )
            .otherwise(F.concat(mantissa, exponent_prefix, (point - 1).cast("string")))
        )

    parts = F.struct(
        F.rtrim(significant_digits, F.lit("0")).alias("digits"),
        (exponent + F.length(significant_digits) - F.length(fraction)).alias("point"),
    )
    # A number whose exponent has more than 30 digits is left unchanged.
    return F.when(significant_digits == "", "0").otherwise(
        F.coalesce(F.concat(sign, let(parts, format_number)), token)
    )
