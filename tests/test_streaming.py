"""Tests that streaming monitors match batch results regardless of batching, order and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    days_ago,
    build_df,
    tuples,
    write_parquet_file,
    write_data_dir,
)
from tests.comparison import assert_matches_sql, run_sql, get_reference_sql
from tickmark.catalog import QUERIES
from tickmark.functions.sql import fold
from tickmark.operators.intake.sql import EXPORT_FILE_VALIDATION
from tickmark.operators.receivables.feed import LedgerTable
from tickmark.period import FOLLOW_UP
from tickmark.sources.tables import stream_table
from tickmark.streaming.intake import IntakeMonitor
from tickmark.streaming.monitor import Monitor
from tickmark.streaming.sign_ins import MfaGapMonitor

STREAMED_TABLES = {
    "stream_access_summary": "access_records",
    "stream_account_dormancy": "login_events",
    "stream_ar_customer_exposure": "receivable_updates",
    "stream_change_exceptions": "change_log",
    "stream_daily_mfa_gaps": "login_events",
    "stream_export_intake": "export_files",
    "stream_risk_heat_map": "risk_register",
    "stream_terminated_logins": "login_events",
}


def feed_in_three_runs(session, name: str, source: str, folder: Path) -> Path:
    """Ingest one file per run, checking each result against the reference SQL.

    The second run's checkpoint commit is deleted to simulate a failure at the end of its batch.
    """
    table = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = folder / "data"
    output_dir = folder / "output"
    shutil.copytree(source, data_dir, ignore=shutil.ignore_patterns(table))
    (data_dir / table).mkdir()
    for run, part_file in enumerate(sorted(Path(source, table).iterdir())):
        shutil.copy(part_file, data_dir / table)
        result_df = QUERIES[name](session, str(data_dir), output=str(output_dir))
        assert_matches_sql(result_df, get_reference_sql(name), str(data_dir))
        if run == 1:
            [commits_dir] = output_dir.glob("**/checkpoint/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
    return output_dir


@pytest.fixture(scope="module")
def fed(stressed, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(
                feed_in_three_runs,
                stressed,
                name,
                awkward_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_reference_sql_after_every_run(fed, name):
    fed[name].result()


def test_each_rejected_file_is_quarantined_once(spark, fed, awkward_dir):
    monitor = IntakeMonitor(spark, str(fed["stream_export_intake"].result()))
    rejected_sql = f"SELECT file_id, verdict FROM ({EXPORT_FILE_VALIDATION}) WHERE verdict <> 'accepted'"
    _, expected = run_sql(rejected_sql, awkward_dir)
    assert expected and tuples(monitor.quarantine.read(), "file_id", "verdict") == set(
        expected
    )


def test_each_update_without_invoice_number_is_quarantined_once(
    spark, fed, awkward_dir
):
    ledger = LedgerTable(
        spark, f"{fed['stream_ar_customer_exposure'].result()}/{FOLLOW_UP}"
    )
    missing_number_sql = (
        f"SELECT update_id FROM receivable_updates WHERE {fold('invoice_number')} = ''"
    )
    _, expected = run_sql(missing_number_sql, awkward_dir)
    assert expected and tuples(ledger.quarantine.read(), "update_id") == set(expected)


def test_running_monitor_leaves_session_config_unchanged(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    monitor = MfaGapMonitor(spark, str(tmp_path))
    events_df = stream_table(spark, awkward_dir, "login_events", files_per_batch=1)
    query = monitor.start(events_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        monitor.read(), get_reference_sql("stream_daily_mfa_gaps"), awkward_dir
    )
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_as_of_dates_keep_separate_summaries_in_shared_output_folder(spark, tmp_path):
    def get_finding_counts(as_of: str) -> set:
        summary_df = QUERIES["stream_access_summary"](
            spark, str(tmp_path), as_of, f"{tmp_path}/out"
        )
        return tuples(summary_df, "finding_type", "findings")

    for run in (1, 2):
        rows = [
            {"user_id": f"{run}-{idle_days}", "last_login": days_ago(idle_days)}
            for idle_days in (1, 90, 91)
        ]
        write_parquet_file(
            tmp_path / "access_records.parquet" / f"{run}.parquet",
            "access_records",
            rows,
        )
        assert get_finding_counts("2026-06-30") == {("Dormant Account", run)}
        assert get_finding_counts("2026-12-31") == {("Dormant Account", 3 * run)}
    assert get_finding_counts("2026-06-30") == {("Dormant Account", 2)}


# For each monitor with its own keyed state, the column overrides that key a default row by `id`.
KEY_EXPRESSIONS = {
    "stream_access_summary": {"user_id": "string(id)"},
    "stream_account_dormancy": {"user_id": "string(id)", "event_id": "serial"},
    "stream_ar_customer_exposure": {
        "invoice_number": "string(id)",
        "customer": "string(id + run)",
        "update_id": "serial",
    },
    "stream_export_intake": {"file_name": "string(id)", "file_id": "serial"},
    "stream_risk_heat_map": {"risk_id": "string(id)", "row_id": "serial"},
}


@pytest.mark.parametrize("name", KEY_EXPRESSIONS)
def test_state_bytes_read_per_batch_do_not_grow_with_key_count(
    spark, tmp_path, monkeypatch, name
):
    table = STREAMED_TABLES[name]
    started_queries = []
    original_start = Monitor.start
    write_parquet_file(tmp_path / "receivables.parquet", "receivables", [])

    def start_spy(*args):
        started_queries.append(original_start(*args))
        return started_queries[-1]

    def measure_bytes_read(run: int, start_id: int, end_id: int) -> int:
        ids_df = spark.range(start_id, end_id).selectExpr(
            "id", f"{run} AS run", "4 * id + run AS serial"
        )
        base_df = ids_df.crossJoin(build_df(spark, table, [{}]))
        keyed_df = base_df.withColumns(
            {column: F.expr(expr) for column, expr in KEY_EXPRESSIONS[name].items()}
        )
        keyed_df.drop(*ids_df.columns).write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )
        for committed_file in tmp_path.glob("out/**/commits/*/*.parquet"):
            committed_file.write_text(
                "Spoilt on purpose, so that reading it would fail."
            )
        QUERIES[name](spark, str(tmp_path), output=f"{tmp_path}/out")
        state_operators = started_queries[-1].lastProgress.stateOperators
        return sum(
            operator.customMetrics["rocksdbTotalBytesRead"]
            for operator in state_operators
        )

    monkeypatch.setattr(Monitor, "start", start_spy)
    measure_bytes_read(0, 0, 10_000)
    small_state_bytes = measure_bytes_read(1, 0, 10_000)
    measure_bytes_read(2, 10_000, 100_000)
    large_state_bytes = measure_bytes_read(3, 10_000, 20_000)
    assert 0 < large_state_bytes <= 1.1 * small_state_bytes


def test_single_update_replaces_all_rows_sharing_invoice_number(spark, tmp_path):
    shared_key_rows = [
        {"invoice_number": "TBC", "customer": f"C{n}", "balance": "5"}
        for n in range(2_500)
    ]
    null_key_row = {"invoice_number": None, "customer": "C7", "balance": "-2"}
    update = {
        "invoice_number": "TBC",
        "customer": "C7",
        "balance": "9",
        "status": "Open",
    }
    data_dir = write_data_dir(
        tmp_path,
        receivables=[*shared_key_rows, null_key_row],
        receivable_updates=[update],
    )
    exposure_df = QUERIES["stream_ar_customer_exposure"](spark, data_dir)
    assert tuples(exposure_df.drop("overdue_balance")) == {("C7", 2, 7, 9)}
