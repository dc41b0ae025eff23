"""Fuzz tests comparing the Spark parsers with the standard library on mostly malformed input."""

import csv
import io
import random
import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import tuples
from tickmark.functions import csv_text
from tickmark.functions.dates import parse_ledger_date, parse_time
from tickmark.functions.numbers import parse_amount
from tickmark.sources.csv_export import CsvExport
from tickmark.sources.layouts import Layout
from tickmark.sources.sinks import write_table


def generate_fuzz_strings(
    tokens: list[str], max_tokens: int, count: int = 20_000
) -> list[str]:
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))
            for _ in range(count)
        }
    )


def generate_date_strings() -> list[str]:
    choice = random.Random(0).choice
    date_parts = ["1", "2", "02", "12", "13", "0", "29", "30", "31", "001"]
    years = [
        "2026",
        "2024",
        "1900",
        "1582",
        "0001",
        "0000",
        "9999",
        "26",
        "68",
        "69",
        "00",
        "202",
    ]
    times = [""] * 6 + [
        " 09:05",
        "T23:59:59",
        " 24:00",
        " 10:60",
        "T10",
        " 10:00:00.5",
        "\t",
    ]
    templates = [
        "{2}-{0}-{1}{3}",
        "{0}/{1}/{2}{3}",
        " {0}/{1}/{2}{3}",
        "{0}-{1}-{2}{3}",
    ]
    texts = (
        choice(templates).format(*map(choice, [date_parts, date_parts, years, times]))
        for _ in range(20_000)
    )
    return sorted(set(texts))


def parse_with_first_matching_format(text: str, formats: list[str]) -> datetime | None:
    for fmt in formats:
        with suppress(ValueError):
            return datetime.strptime(text.strip(), fmt)
    return None


def python_time(text: str):
    time_formats = ["", " %H:%M", "T%H:%M", " %H:%M:%S", "T%H:%M:%S"]
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
        for time_fmt in time_formats
    ]
    return parse_with_first_matching_format(text, formats)


def python_ledger_date(text: str):
    parsed = parse_with_first_matching_format(
        text, ["%Y-%m-%d", "%m/%d/%Y", "%m/%d/%y"]
    )
    return parsed and parsed.date()


def python_amount(text: str):
    normalized = re.sub(r"\A\((.*)\)\Z", r"-\1", re.sub("[,$]", "", text.strip()))
    with suppress(InvalidOperation):
        amount = Decimal(normalized).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if abs(amount) < 10**16:
            return amount
    return None


@pytest.mark.parametrize(
    ("parse", "expected", "texts"),
    [
        pytest.param(parse_time, python_time, generate_date_strings(), id="times"),
        pytest.param(
            parse_ledger_date,
            python_ledger_date,
            generate_date_strings(),
            id="ledger dates",
        ),
        pytest.param(
            parse_amount,
            python_amount,
            generate_fuzz_strings([*"015.,$()-+e \t", "99995"], 7),
            id="amounts",
        ),
    ],
)
def test_parsers_match_python_reference(spark, parse, expected, texts):
    df = spark.createDataFrame(pa.table({"text": texts}))
    parsed = dict(df.select("text", parse("text")).collect())
    assert sum(value is not None for value in parsed.values()) > 300
    assert {
        text: value for text, value in parsed.items() if value != expected(text)
    } == {}


def test_well_formed_csv_splitting_matches_csv_module(spark):
    texts = generate_fuzz_strings(
        ["a", " ", ",", '"', '""', '"b"', "\n", "\r\n", "\\"], 9
    )
    fields_col = F.transform(
        csv_text.records("text"),
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquoted),
    )
    files_df = spark.createDataFrame(pa.table({"text": texts}))
    well_formed = (
        files_df.filter(csv_text.is_well_formed("text", F.lit(10)))
        .select("text", fields_col)
        .collect()
    )
    assert 1_000 < len(well_formed) < len(texts)
    for text, records in well_formed:
        assert records == list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )


def test_arbitrary_text_round_trips_through_csv_export(spark, tmp_path):
    special_chars = [chr(code) for code in (0, 0x1A, 0x85, 0x2028, 0xFEFF, 0x1F600)]
    texts = generate_fuzz_strings([*"a,\"'\\# \t\n\r", "\r\n", *special_chars], 6)
    columns = {"id": texts, "note": texts[::-1], "row_id": range(len(texts))}
    written_table = write_table(
        spark.createDataFrame(pa.table(columns)), str(tmp_path / "t"), "csv"
    )
    export = CsvExport(spark, written_table.location, Layout("pair", ("id", "note")))
    assert tuples(written_table.read()) == set(zip(*columns.values()))
    assert tuples(export.rows()) == set(zip(*columns.values()))
