"""Tests for reading CSV and Parquet exports. The corrupt files are synthetic test data."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from tests.builders import build_arrow_table, column, tuples
from tickmark.functions.csv_text import BYTE_ORDER_MARK, NULL_MARKERS
from tickmark.sources.csv_export import CsvExport, CsvOptions
from tickmark.sources.csv_records import CsvFiles, CorruptFileError
from tickmark.sources.layouts import ACCESS, LEDGER, Layout, MissingColumnsError
from tickmark.sources.tables import read_table

TWO_COLUMN_LAYOUT = Layout("pair", ("id", "note"))


@pytest.fixture
def files(tmp_path):
    def write_files(*texts: str, encoding: str = "utf-8") -> list[str]:
        paths = [tmp_path / f"part {i}.csv" for i in range(len(texts))]
        for path, text in zip(paths, texts):
            path.write_bytes(text.encode(encoding))
        return list(map(str, paths))

    return write_files


def session_with_block_size(spark, block_size: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_size))
    return session


def test_reports_all_missing_columns_case_sensitively():
    header = [name.upper() if name == "role" else name for name in ACCESS.columns[:-1]]
    with pytest.raises(MissingColumnsError, match="role, mfa_enabled") as exc_info:
        ACCESS.locate(header)
    assert exc_info.value.missing == ["role", "mfa_enabled"]


def test_ledger_layout_prefers_highest_priority_alias_and_last_duplicate():
    header = "Account, CLIENT ,Invoice #,due,Amount,amount,Status,invoice date".split(
        ","
    )
    assert LEDGER.locate(header) == {
        "customer": 1,
        "invoice_number": 2,
        "due_date": 3,
        "balance": 5,
        "status": 6,
    }


def test_missing_ledger_column_error_lists_accepted_aliases():
    with pytest.raises(MissingColumnsError, match="open amount"):
        LEDGER.locate(["client", "invoice", "due", "status"])


def test_preserves_raw_field_values(spark, files):
    [path] = files(
        f'{BYTE_ORDER_MARK}id,note\r\n007," a, ""b""\nc\\"\r\n\r\n#8, d \r\n9'
    )
    assert tuples(CsvExport(spark, path, TWO_COLUMN_LAYOUT).rows()) == {
        (1, "007", ' a, "b"\nc\\'),
        (2, "#8", " d "),
        (3, "9", None),
    }


def test_null_markers_require_exact_match(spark, files):
    fields = [*NULL_MARKERS, '"NA"', '""', " NA", "none"]
    [path] = files("id,note\n" + "".join(f"1,{field}\n" for field in fields))
    assert column(CsvExport(spark, path, TWO_COLUMN_LAYOUT).rows(), "note") == [
        None
    ] * 21 + [" NA", "none"]
    custom_markers_df = CsvExport(
        spark, path, TWO_COLUMN_LAYOUT, CsvOptions(null_markers=("",))
    ).rows()
    assert column(custom_markers_df, "note")[:3] == [None, "NA", "N/A"]


def test_keeps_extra_columns_and_uses_first_duplicate_header(spark, files):
    [path] = files("Note,id,note,note,,a.b\n1,2,3,4,5,6\n")
    [row] = CsvExport(spark, path, TWO_COLUMN_LAYOUT).rows().collect()
    assert (row.id, row.note, row["a.b"], len(row)) == ("2", "3", "6", 7)


@pytest.mark.parametrize("multi_line", [True, False])
def test_assigns_row_ids_in_file_order(stressed, files, tmp_path, multi_line):
    files(
        *(
            "id,note\n" + "".join(f"{n},x\n" for n in range(k, k + 500))
            for k in (1, 501, 1001)
        )
    )
    session = stressed.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = CsvExport(
        session, tmp_path, TWO_COLUMN_LAYOUT, CsvOptions(multi_line=multi_line)
    ).rows()
    assert tuples(df, "row_id", "id") == {(n, str(n)) for n in range(1, 1501)}


@pytest.mark.parametrize(
    ("encoding", "line_end"),
    [("UTF-8", "\n"), ("ISO-8859-1", "\r\n"), ("UTF-16", "\r\n")],
)
def test_reads_record_spanning_multiple_blocks(
    spark, files, tmp_path, encoding, line_end
):
    notes = ["é", 'a "b"', "two\nlines", 'three "\n\n," lines'] * 150
    notes[300] = "a note longer than a block\n" * 200
    records = [f'{n},"{note.replace('"', '""')}",x' for n, note in enumerate(notes, 1)]
    parts = records[:2], records[2:-2], records[-2:]
    files(*(line_end.join(["id,note,é", *part]) for part in parts), encoding=encoding)
    options = CsvOptions(encoding=encoding)
    df = CsvExport(
        session_with_block_size(spark, 700), tmp_path, TWO_COLUMN_LAYOUT, options
    ).rows()
    assert tuples(df) == {(n, str(n), note, "x") for n, note in enumerate(notes, 1)}


def test_handles_mixed_line_endings_and_preserves_quoted_newlines(spark, files):
    records = [f"{n},x\r\n" for n in range(500)] + [
        f"{n},x\n" for n in range(500, 1000)
    ]
    for path in files(
        *(f"id,note{line_end}{''.join(records)}" for line_end in ("\n", "\r\n"))
    ):
        df = CsvExport(spark, path, TWO_COLUMN_LAYOUT).rows()
        assert tuples(df) == {(n + 1, str(n), "x") for n in range(1000)}
    [path] = files('id,note\r\n1,"a\r\nb\n\r\n"\r\n2,"c\r"\n')
    assert column(CsvExport(spark, path, TWO_COLUMN_LAYOUT).rows(), "note") == [
        "a\r\nb\n\r\n",
        "c\r",
    ]


def test_supports_carriage_return_line_endings(spark, files):
    export = CsvExport(
        spark,
        files('id,note\r1,"a\rb"\r2,c'),
        TWO_COLUMN_LAYOUT,
        CsvOptions(line_end="\r"),
    )
    assert column(export.rows(), "note") == ["a\rb", "c"]


@pytest.mark.parametrize("block_size", [600, 2**27])
def test_random_quotes_and_newlines_match_stdlib_csv_at_any_block_size(
    spark, files, tmp_path, block_size
):
    rng = random.Random(0)

    def generate_field() -> str:
        text = "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=rng.randrange(6)))
        return rng.choice([f'"{text.replace('"', '""')}"', 'swap 5" disk', 'x""', ""])

    def generate_csv() -> str:
        records = (
            f"{generate_field()},{generate_field()}{rng.choice(['\n', '\r\n', '\n\n'])}"
            for _ in range(70)
        )
        return "id,note\n" + "".join(records)

    texts = [generate_csv() for _ in range(25)]
    sorted_files = [
        io.StringIO(text, newline="") for _, text in sorted(zip(files(*texts), texts))
    ]
    expected_rows = [row for file in sorted_files for row in list(csv.reader(file))[1:]]
    session = session_with_block_size(spark, block_size)
    df = CsvExport(
        session, tmp_path, TWO_COLUMN_LAYOUT, CsvOptions(null_markers=())
    ).rows()
    assert tuples(df) == {
        (n, *row) for n, row in enumerate(filter(None, expected_rows), 1)
    }


def test_splits_each_large_file_into_multiple_blocks(spark, files, tmp_path):
    files(*["id,note\n" + '1,"two\nlines"\n' * 100] * 25)
    records = CsvFiles(
        session_with_block_size(spark, 600), str(tmp_path), "UTF-8", "\n", True
    ).records()
    assert len(tuples(records.rows.select("file", "block").distinct())) == 25 * 3
    assert records.count == 25 * 100


def test_only_records_spanning_blocks_need_shuffle(spark, files):
    [path] = files("id,note\n" + f'1,"{"line\n" * 20}"\n' * 100)
    df = (
        CsvFiles(session_with_block_size(spark, 4_000), path, "UTF-8", "\n", True)
        .records()
        .rows
    )
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    fragments = tuples(df.filter("piece IS NOT NULL"), "number", "block")
    assert fragments == {(39, 0), (39, 4_000), (77, 4_000), (77, 8_000)}


def test_blocks_are_stable_when_parallelism_changes_between_passes(
    spark, files, monkeypatch
):
    session = spark.newSession()
    original_records = CsvFiles.records
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    def read_then_reduce_parallelism(self):
        records = original_records(self)
        session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
        return records

    monkeypatch.setattr(CsvFiles, "records", read_then_reduce_parallelism)
    df = CsvExport(
        session, files("id,note\n" + '1,"a\nb"\n' * 99), TWO_COLUMN_LAYOUT
    ).rows()
    assert tuples(df) == {(row_id, "1", "a\nb") for row_id in range(1, 100)}
    assert "spark.sql.files.minPartitionNum" not in session.conf.getAll


def test_rejects_unterminated_header(spark, files):
    with pytest.raises(CorruptFileError, match="no whole header"):
        CsvExport(spark, files('"id,note\n' + "1,a\n" * 20_000), TWO_COLUMN_LAYOUT)


def test_header_and_record_with_explicit_row_id_can_span_blocks(spark, files):
    [path] = files('\n\r\nrow_id,"a\nb",id,note\n7,,1,"' + "x\n" * 40 + '"\n9,,2,y\n')
    for block_size in (20, 2**20):
        df = CsvExport(
            session_with_block_size(spark, block_size), path, TWO_COLUMN_LAYOUT
        ).rows()
        assert tuples(df, "row_id", "id", "note") == {
            (7, "1", "x\n" * 40),
            (9, "2", "y"),
        }


@pytest.mark.parametrize("block_size", [100, 2**27])
def test_encoding_error_reports_file_name_and_line_number(
    spark, files, tmp_path, block_size
):
    ascii_csv = "id,note\n" + "1,plain\n" * 40
    files(ascii_csv, f"{ascii_csv}2,jürg\n3,jörg\n", encoding="latin-1")
    session = session_with_block_size(spark, block_size)
    with pytest.raises(
        CorruptFileError, match=r"part%201\.csv is not UTF-8 .*line 42; .*encoding"
    ):
        CsvExport(session, tmp_path, TWO_COLUMN_LAYOUT).rows()
    df = CsvExport(
        session, tmp_path, TWO_COLUMN_LAYOUT, CsvOptions(encoding="latin-1")
    ).rows()
    assert column(df, "note")[-2:] == ["jürg", "jörg"]


@pytest.mark.parametrize(
    ("encoding", "note"),
    [
        ("windows-1252", "€5 “net”"),
        ("Shift_JIS", "監査表"),
        ("UTF-32", "é\N{GRINNING FACE}"),
        ("UTF-16BE", "é"),
        ("cp500", "é"),
        ("utf-8-sig", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_decodes_configured_encoding_losslessly(spark, files, encoding, note):
    paths = files(f'"id",note\n1,"{note}\n"\n', encoding=encoding)
    df = CsvExport(
        spark, paths, TWO_COLUMN_LAYOUT, CsvOptions(encoding=encoding)
    ).rows()
    assert tuples(df) == {(1, "1", f"{note}\n")}


def test_undecodable_header_or_unknown_encoding_fails_before_reading_rows(spark, files):
    paths = files("id,note\n", encoding="UTF-16")
    with pytest.raises(
        CorruptFileError, match=r"part%200\.csv is not UTF-8 text in its header"
    ):
        CsvExport(spark, paths, TWO_COLUMN_LAYOUT)
    with pytest.raises(ValueError, match="unknown encoding"):
        CsvExport(spark, paths, TWO_COLUMN_LAYOUT, CsvOptions(encoding="none such"))


def test_rejects_quoted_newline_when_multi_line_is_disabled(spark, files):
    export = CsvExport(
        spark,
        files('id,note\n1,"a\nb"\n'),
        TWO_COLUMN_LAYOUT,
        CsvOptions(multi_line=False),
    )
    with pytest.raises(Exception, match="broken quoting"):
        export.rows()


def test_reads_multiple_paths_with_different_column_order(spark, files):
    paths = files("id,note\n1,é\n", "note,id\nü,2\n", encoding="latin-1")
    df = CsvExport(
        spark, paths, TWO_COLUMN_LAYOUT, CsvOptions(encoding="ISO-8859-1")
    ).rows()
    assert tuples(df, "row_id", "id", "note") == {(1, "1", "é"), (2, "2", "ü")}


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (["id,note\n1,a\n", "note,id\nb,2\n"], "header"),
        (["id,note\n1,a\n2,b,c\n3,d\n"], "more fields"),
        (['id,note\n1,a\n2,"cut\n3,d\n'], "quot"),
        (['id,note\n1,a\n"cut\n3,d\n'], "quot"),
        (['id,note\n1,"a" and "b\n'], "quot"),
        (['id,note\n1,"a\nb" and c\n2,d"\n'], "quot"),
        (["row_id,id,note\nfirst,1,a\n"], "whole number"),
    ],
)
def test_malformed_files_fail_the_job(spark, files, tmp_path, texts, complaint):
    files(*texts)
    with pytest.raises(Exception, match=rf"part%20\d\.csv .*{complaint}"):
        CsvExport(spark, tmp_path, TWO_COLUMN_LAYOUT).rows().collect()


def test_rejects_duplicate_row_ids_across_files(spark, files):
    with pytest.raises(ValueError, match="row_id 1 is repeated in .*part 0.csv"):
        CsvExport(
            spark,
            files("row_id,id,note\n1,a,b\n", "row_id,id,note\n01,c,d\n"),
            TWO_COLUMN_LAYOUT,
        ).rows()


def test_empty_file_reports_all_columns_missing(spark, files):
    with pytest.raises(MissingColumnsError, match="id, note"):
        CsvExport(spark, files(""), TWO_COLUMN_LAYOUT)


def test_parquet_table_can_omit_only_optional_columns(spark, tmp_path):
    change_log = build_arrow_table("change_log", [{}])
    pq.write_table(change_log.drop_columns("system"), tmp_path / "change_log.parquet")
    assert column(read_table(spark, str(tmp_path), "change_log"), "system") == [None]
    pq.write_table(
        change_log.drop_columns("approved_by"), tmp_path / "change_log.parquet"
    )
    with pytest.raises(MissingColumnsError, match="approved_by"):
        read_table(spark, str(tmp_path), "change_log")
