"""Intake jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.dates import ledger_date_column, time_column
from tickmark.operators.changes.exceptions import DATE_COLUMNS
from tickmark.operators.intake import evidence, profiles
from tickmark.operators.intake.deliveries import QuarantineTable, materialize_verdicts
from tickmark.operators.intake.landing import LandingZone
from tickmark.operators.receivables.ledger import LEDGER_DATE_COLUMNS
from tickmark.plans.frames import union_all
from tickmark.plans.staging import materialize, staging_scope
from tickmark.sources.layouts import ACCESS, CHANGE, LEDGER, RISK
from tickmark.sources.sinks import write_tables
from tickmark.sources.tables import read_table
from tickmark.storage import new_shared_subfolder

_EXPORTS = {
    "access_records": ACCESS,
    "change_log": CHANGE,
    "risk_register": RISK,
    "receivables": LEDGER,
}


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four exports, raising if any lacks a required column."""
    return union_all(
        profiles.profile_completeness(
            read_table(spark, data_dir, table), table, layout.required
        )
        for table, layout in _EXPORTS.items()
    )


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in the key columns of the access and change exports."""
    key_columns = {
        "access_records": profiles.ACCESS_KEY_COLUMNS,
        "change_log": profiles.CHANGE_KEY_COLUMNS,
    }
    return union_all(
        profiles.profile_nulls(read_table(spark, data_dir, table), table, columns)
        for table, columns in key_columns.items()
    )


def input_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the validity and date range of each date column in the exports."""
    date_columns = [
        ("access_records", ["last_login"], time_column),
        ("change_log", DATE_COLUMNS, time_column),
        ("risk_register", ["mitigation_due_date"], time_column),
        ("receivables", LEDGER_DATE_COLUMNS, ledger_date_column),
    ]
    return union_all(
        profiles.profile_dates(
            read_table(spark, data_dir, table), table, columns, parser
        )
        for table, columns, parser in date_columns
    )


def input_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores, control ratings and balances that fail domain checks."""
    checks_by_table = {
        "risk_register": profiles.build_score_checks(),
        "receivables": profiles.build_balance_checks(),
    }
    return union_all(
        profiles.profile_check_failures(read_table(spark, data_dir, table), checks)
        for table, checks in checks_by_table.items()
    )


def export_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file and quarantine the rejected ones."""
    verdicts_df = materialize_verdicts(read_table(spark, data_dir, "export_files"))
    QuarantineTable(
        spark, f"{output or new_shared_subfolder(spark, 'intake')}/quarantine"
    ).add(verdicts_df)
    return verdicts_df.select(
        "file_id", "file_name", "dataset", "verdict", "missing_columns", "record_count"
    )


def export_landing_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load access, change and risk files into the landing zone and return its current records."""
    zone = LandingZone(
        spark, output or new_shared_subfolder(spark, "landing"), (ACCESS, CHANGE, RISK)
    )
    zone.load(read_table(spark, data_dir, "export_files"))
    return union_all(
        zone.read(layout).select(
            F.lit(layout.dataset).alias("dataset"),
            "file_id",
            "record_number",
            F.array(*layout.columns).alias("cells"),
        )
        for layout in zone.layouts
    )


def ar_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered ledger files with varying headers into a single typed table."""
    zone = LandingZone(
        spark, output or new_shared_subfolder(spark, "landing"), (LEDGER,)
    )
    zone.load(read_table(spark, data_dir, "export_files"))
    return zone.read(LEDGER).select("file_id", "record_number", *LEDGER.columns)


def export_evidence_reliability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rate each delivered file against the central exports and write out unmatched records."""
    deliveries_df = read_table(spark, data_dir, "export_files")
    exports = [
        (layout, read_table(spark, data_dir, table))
        for table, layout in _EXPORTS.items()
    ]
    with staging_scope(spark):
        files_df = materialize(evidence.current_files(deliveries_df))
        traced_df = materialize(
            evidence.trace_records(deliveries_df, files_df, exports)
        )
        table_builders = {
            "evidence_register": lambda: evidence.rate_file_reliability(
                files_df, traced_df
            ),
            "untraced_records": lambda: traced_df.filter(~F.col("is_traced")).drop(
                "is_traced"
            ),
        }
        output_tables = write_tables(
            spark, table_builders, output or new_shared_subfolder(spark, "evidence")
        )
    return output_tables["evidence_register"].read()
