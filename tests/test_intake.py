"""Tests for validating and ingesting delivered files. The malformed files are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

from tests.builders import AS_OF_MIDNIGHT, build_df, tuples, write_data_dir
from tests.comparison import assert_same_rows
from tickmark.functions.csv_text import BYTE_ORDER_MARK, NULL_MARKERS
from tickmark.operators.intake.deliveries import (
    is_accepted,
    validate_deliveries,
    materialize_verdicts,
    parse_records,
)
from tickmark.operators.intake.landing import LandingZone
from tickmark.operators.intake.queries import export_evidence_reliability
from tickmark.sources.layouts import LAYOUTS, LEDGER, RISK
from tickmark.sources.tables import read_table

HEADER = "Client,Invoice #,Due,Amount,Status"


def test_validation_assigns_first_matching_verdict(spark):
    cases = [
        ({"dataset": "Risk", "csv_text": None}, ("unknown dataset", None, None)),
        ({"csv_text": None}, ("unreadable", None, None)),
        ({"csv_text": f"{BYTE_ORDER_MARK}\r\n\n"}, ("unreadable", None, None)),
        ({"csv_text": f'{HEADER}\n"cut off'}, ("unreadable", None, None)),
        ({"csv_text": "Client\na,b"}, ("unreadable", None, None)),
        (
            {"csv_text": "Status,Due,Invoice\na"},
            ("missing columns", ["customer", "balance"], 1),
        ),
        ({"csv_text": f"{BYTE_ORDER_MARK}\n{HEADER}"}, ("accepted", [], 0)),
        ({"csv_text": f'{HEADER}\r\n\r\n"a\r\n\r\nb"\r\nc'}, ("accepted", [], 2)),
        (
            {"dataset": "risk", "csv_text": ",".join(RISK.columns) + " "},
            ("missing columns", ["status"], 0),
        ),
    ]
    validated_df = validate_deliveries(
        build_df(spark, "export_files", [delivery for delivery, _ in cases])
    )
    verdicts_df = validated_df.orderBy("file_id").select(
        "verdict", "missing_columns", "record_count"
    )
    assert verdicts_df.collect() == [expected for _, expected in cases]


def test_parse_records_matches_csv_module(spark, awkward_dir):
    deliveries_df = read_table(spark, awkward_dir, "export_files")
    accepted_df = deliveries_df.join(
        materialize_verdicts(deliveries_df).filter(is_accepted()), "file_id", "semi"
    )
    for layout in LAYOUTS:
        files_df = accepted_df.filter(accepted_df.dataset == layout.dataset)
        expected = []
        for file in files_df.collect():
            buffer = io.StringIO(
                file.csv_text.removeprefix(BYTE_ORDER_MARK), newline=""
            )
            header, *records = filter(None, csv.reader(buffer, strict=True))
            column_indexes = layout.locate(header)
            for record_number, record in enumerate(records, 1):
                fields = (
                    dict(enumerate(record)).get(column_indexes.get(name))
                    for name in layout.columns
                )
                values = (None if field in NULL_MARKERS else field for field in fields)
                expected.append((file.file_id, record_number, *values))
        parsed_df = parse_records(files_df, layout).select(
            "file_id", "record_number", *layout.columns
        )
        assert len(expected) > 10
        assert_same_rows(parsed_df.dropna(subset="record_number").collect(), expected)


def test_only_newer_accepted_delivery_replaces_file(stressed, tmp_path):
    def build_delivery(file_id, file_name, *records, header=HEADER):
        text = "\n".join([header, *records])
        return {
            "file_id": file_id,
            "file_name": file_name,
            "received_at": AS_OF_MIDNIGHT,
            "csv_text": text,
        }

    first_batch = [
        build_delivery(n, name, "old,1", "old,2") for n, name in enumerate("abcd", 11)
    ]
    first_batch[0] = build_delivery(11, "a", *["old,0"] * 20)
    second_batch = [
        build_delivery(21, "a", 'new,3,7/1/26,"$1,000",N/A'),
        build_delivery(22, "b", "refused", header="Client"),
        build_delivery(23, "c"),
        build_delivery(1, "d", "earlier,4"),
    ]
    zone = LandingZone(stressed, str(tmp_path), [LEDGER])
    for batch in (first_batch, second_batch, first_batch + second_batch):
        zone.load(build_df(stressed, "export_files", batch))
    landed_df = zone.read(LEDGER)
    expected_keys = {(21, 1), (12, 1), (12, 2), (14, 1), (14, 2)}
    assert tuples(landed_df, "file_id", "record_number") == expected_keys
    assert tuples(landed_df.filter("file_id = 21"), *LEDGER.columns) == {
        ("new", "3", None, date(2026, 7, 1), Decimal(1000), "")
    }
    [quarantined] = zone.quarantine.read().collect()
    assert (quarantined.file_id, quarantined.csv_text) == (22, "Client\nrefused")
    assert "document number" in quarantined.advice[0]


def test_file_reliability_is_rated_by_tracing_records_to_central_export(
    spark, tmp_path
):
    ledger = [{"due_date": "5/1/26"}, {"due_date": "N/A"}]
    complete = "Alder,AR-1,5/1/26,100,Open"
    undated = "Alder,AR-2,NULL,100,Open"
    records_by_file = {
        "good": [complete, complete],
        "gappy": [complete, undated],
        "padded": [complete, f" {complete}"],
        "foreign": [complete.upper()],
        "bare": [],
    }
    files = [
        {"file_name": name, "csv_text": "\n".join([HEADER, *records_by_file[name]])}
        for name in records_by_file
    ]
    files += [{"file_name": name, "csv_text": None} for name in ("good", "refused")]
    data_dir = write_data_dir(tmp_path, export_files=files, receivables=ledger)
    assert tuples(
        export_evidence_reliability(spark, data_dir, f"{data_dir}/out").drop("dataset")
    ) == {
        ("good", 1, 2, 2, 0, "Reliable"),
        ("gappy", 2, 2, 2, 1, "Partially Reliable"),
        ("padded", 3, 2, 1, 0, "Partially Reliable"),
        ("foreign", 4, 1, 0, 0, "Insufficient"),
        ("bare", 5, 0, 0, 0, "Insufficient"),
        ("refused", None, 0, 0, 0, "Insufficient"),
    }
    untraced_df = spark.read.parquet(f"{data_dir}/out/untraced_records")
    assert tuples(untraced_df, "file_id", "record_number") == {(3, 2), (4, 1)}
