"""The same readings of text, dates and numbers in DuckDB SQL.

Each analysis has a `sql` module that states its result a second time, in plain single-machine SQL
built from these fragments. An auditor can re-perform a result with it, and the tests compare the
two. Lists and thresholds are spelled out there on purpose, so that the two stay independent.
"""

AS_OF = "TIMESTAMP '2026-06-30'"

_WHITESPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME_OF_DAY = r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
_YEAR = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
_FULL_DATE = f"({_YEAR}-[0-9][0-9]?-[0-9][0-9]?|[0-9][0-9]?/[0-9][0-9]?/{_YEAR})"
_DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y"]
_TIMESTAMP_FORMATS = [
    day + clock for day in _DATE_FORMATS for clock in ("", " %H:%M", " %H:%M:%S")
]

SEVERITY_COUNTS = """
    count(*) FILTER (severity = 'Critical') AS critical,
    count(*) FILTER (severity = 'High') AS high,
    count(*) FILTER (severity = 'Medium') AS medium,
    count(*) FILTER (severity = 'Low') AS low"""


def trim(value: str) -> str:
    """Strip Unicode white space from both ends."""
    return f"regexp_replace({value}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def fold(value: str) -> str:
    """Trim and lower-case, with '' for null."""
    return f"coalesce(lower({trim(value)}), '')"


def time(value: str) -> str:
    """Read a date with an optional time of day."""
    return f"""(CASE WHEN regexp_full_match({trim(value)}, '{_FULL_DATE}{_TIME_OF_DAY}')
        THEN try_strptime(replace({trim(value)}, 'T', ' '), {_TIMESTAMP_FORMATS}) END)"""


def format_date(value: str) -> str:
    """Read a date with an optional time of day and show its day, '' if it is unusable."""
    return f"coalesce({time(value)}::DATE::VARCHAR, '')"


def ledger_date(value: str) -> str:
    """Read a ledger date, which may have a two-digit year but no time of day."""
    return f"""(CASE
        WHEN regexp_full_match({trim(value)}, '{_FULL_DATE}')
        THEN try_strptime({trim(value)}, {_DATE_FORMATS})
        WHEN regexp_full_match({trim(value)}, '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9]')
        THEN try_strptime({trim(value)}, '%m/%d/%y') END)::DATE"""


def number(value: str, kind: str = "DOUBLE") -> str:
    """Read digits with an optional sign, point and exponent."""
    return f"""(CASE WHEN regexp_full_match({trim(value)}, '{_NUMBER}')
        THEN try_cast({trim(value)} AS {kind}) END)"""


def amount(value: str) -> str:
    """Read money with dollar signs, commas and brackets."""
    bare = f"translate({trim(value)}, ',$', '')"
    return number(rf"regexp_replace({bare}, '(?s)^\((.*)\)$', '-\1')", "DECIMAL(20,4)")


def whole_days_between(start: str, end: str = AS_OF) -> str:
    """Count elapsed 24-hour periods, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def total(value: str, where: str = "true") -> str:
    """Sum amounts exactly, 0 if there are none."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::DECIMAL(30,4)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide one whole number by another that is positive, rounding halves to even."""
    size = f"abs(({numerator})::HUGEINT)"
    quotient = f"({size} // ({denominator}))"
    rounds_up = (
        f"(2 * ({size} % ({denominator})) + {quotient} % 2 > ({denominator}))::INTEGER"
    )
    return f"(sign({numerator}) * ({quotient} + {rounds_up}))"


def round_to_cents(value: str) -> str:
    """Round an exact total half-even to two decimals."""
    return f"({divide_half_even(f'{value} * 10000', '100')}::DECIMAL(32,0) * 0.01)::DECIMAL(30,2)"


def severity_counts(findings: str) -> str:
    """Count the rows of a query of findings in one row per severity."""
    return f"""SELECT severity, count(finding_type) AS findings
        FROM unnest(['Critical', 'High', 'Medium', 'Low']) AS levels(severity)
            LEFT JOIN ({findings}) USING (severity)
        GROUP BY severity"""
