"""Tests for parsing and normalizing individual values. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickmark.functions import csv_text
from tickmark.functions.dates import (
    parse_ledger_date,
    parse_time,
    timestamp_ntz_literal,
    whole_days_between,
)
from tickmark.functions.numbers import parse_amount, parse_number, to_cents
from tickmark.functions.text import WHITESPACE, contains_any, folded, says_no, trimmed
from tickmark.period import to_naive_datetime, month_ends


@pytest.fixture
def assert_reads(stressed):
    def check(column_fn, expected: dict):
        df = stressed.createDataFrame(pa.table({"value": list(expected)}))
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return check


def test_trims_all_unicode_whitespace_and_nothing_else(assert_reads):
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    assert len(WHITESPACE) == 25 and WHITESPACE.isspace()
    assert_reads(
        trimmed,
        {
            f"{WHITESPACE}A b{WHITESPACE}": "A b",
            zero_width_text: zero_width_text,
            None: None,
        },
    )
    assert_reads(folded, {"\tÉ X\n": "é x", WHITESPACE: "", None: ""})


def test_says_no_matches_only_listed_values(assert_reads):
    expected = {
        " NO ": True,
        "False": True,
        "0": True,
        "": True,
        "n": False,
        "n/a": False,
    }
    assert_reads(says_no, expected | {None: True})
    assert_reads(
        lambda flag: says_no(flag, null_means_no=False), expected | {None: False}
    )
    assert_reads(says_no, {False: True, True: False})


def test_keywords_are_matched_literally(assert_reads):
    expected = {"a.b": True, "axb": False, r"c\Ed": True}
    assert_reads(lambda text: contains_any(text, ["a.b", r"c\Ed"]), expected)
    assert_reads(lambda text: contains_any(text, []), {"anything": False})


def test_parse_time_accepts_iso_and_us_date_formats(assert_reads):
    valid = {
        "2026-3-1": datetime(2026, 3, 1),
        " 03/01/2026 09:05\t": datetime(2026, 3, 1, 9, 5),
        "2026-03-01T09:05:07": datetime(2026, 3, 1, 9, 5, 7),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
        "9999-12-31": datetime(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "2026",
        "2026-02-30",
        "0000-01-01",
        "3/1/26",
        "2026-03-01 24:00",
    ]
    invalid += [
        "2026-03-01 9:05",
        "2026-03-01T09:05:07Z",
        "2026-03-01 09:05:60",
        "soon",
    ]
    assert_reads(parse_time, valid | dict.fromkeys(invalid))


def test_parse_ledger_date_accepts_two_digit_years_and_rejects_timestamps(assert_reads):
    valid = {
        "2026-3-1": date(2026, 3, 1),
        "1/1/68": date(2068, 1, 1),
        "1/1/69": date(1969, 1, 1),
        "2/29/00": date(2000, 2, 29),
        " 12/31/2025 ": date(2025, 12, 31),
    }
    invalid = [None, "2/30/2026", "2026-03-01 10:00:00", "1.3.2026", "1/1/026"]
    assert_reads(parse_ledger_date, valid | dict.fromkeys(invalid))


def test_whole_days_between_floors_elapsed_time_regardless_of_time_zone(assert_reads):
    expected = {
        "2026-06-29 10:00": 0,
        "2026-06-29": 1,
        "2026-06-30 00:00:01": -1,
        "2026-03-01": 121,
        "never": None,
    }
    assert_reads(
        lambda text: whole_days_between(
            parse_time(text), timestamp_ntz_literal("2026-06-30")
        ),
        expected,
    )


def test_parse_number_accepts_only_plain_ascii_numbers(assert_reads):
    valid = {" 3 ": 3.0, "+2.5": 2.5, ".5": 0.5, "4.": 4.0, "3e0": 3.0}
    invalid = [
        None,
        "NaN",
        "Infinity",
        "3,5",
        "2d",
        "0x2",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    assert_reads(parse_number, valid | dict.fromkeys(invalid))


def test_parse_amount_handles_accounting_notation(assert_reads):
    valid = {
        "$1,250.50": "1250.5",
        "($90)": "-90",
        "-$7": "-7",
        "$ 12": "12",
        "1e3": "1000",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "1e-99999999": "0",
        "9999999999999999.9999": "9999999999999999.9999",
    }
    invalid = [
        None,
        "",
        "-",
        "(-5)",
        "abc",
        "Infinity",
        "1_000",
        "75 CR",
        "1e16",
        "1e99999999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_reads(parse_amount, expected | dict.fromkeys(invalid))
    assert_reads(parse_amount, {1.5e10: Decimal(15_000_000_000), float("inf"): None})


def test_to_cents_rounds_half_to_even(assert_reads):
    expected = {"0.125": "0.12", "0.135": "0.14", "-0.125": "-0.12"}
    assert_reads(
        to_cents,
        {Decimal(exact): Decimal(rounded) for exact, rounded in expected.items()},
    )


def test_csv_records_keep_quoted_line_breaks_and_skip_empty_lines(assert_reads):
    assert_reads(
        csv_text.records, {'a,b\r\n\r\n"x\r\ny",\n\n""': ["a,b", '"x\r\ny",', '""']}
    )
    assert_reads(
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquoted),
        {',"a,""b""", c ,\\,': ["", 'a,"b"', " c ", "\\", ""]},
    )


def test_detects_malformed_csv_anywhere_in_large_file(assert_reads):
    large_csv = 'a,"b""\nc"\n' * 50_000
    well_formed = ["a,b", "a\n", "a,\r\n\r\n", '"' + '""' * 50_000 + '"', large_csv]
    malformed = [
        "a,b,c",
        'a,"b',
        'a"b',
        '"a"b',
        '"a" ,b',
        large_csv + '"cut',
        large_csv + ",,",
    ]
    assert_reads(
        lambda text: csv_text.is_well_formed(text, F.lit(2)),
        dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False),
    )


@pytest.mark.parametrize("moment", ["30/6/2026", "2026-02-30", None, datetime.now(UTC)])
def test_rejects_invalid_as_of_time(moment):
    with pytest.raises(ValueError):
        to_naive_datetime(moment)


def test_month_ends_fall_within_period():
    assert month_ends("2027-12-31", "2028-03-30") == [
        date(2027, 12, 31),
        date(2028, 1, 31),
        date(2028, 2, 29),
    ]
