"""Validate and parse CSV files delivered by business units, stored as one file per row.

Each file has its own header, which is resolved per row with Spark expressions. No file names or
headers are collected to the driver, and a malformed file cannot fail the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions import csv_text
from tickmark.functions.text import folded, map_literal_values
from tickmark.plans.staging import materialize
from tickmark.sources.keyed_table import KeyedTable
from tickmark.sources.layouts import LAYOUTS, Layout

ACCEPTED = "accepted"
DELIVERY_ORDER = ("received_at", "file_id")


def _with_header(deliveries_df: DataFrame) -> DataFrame:
    return (
        deliveries_df.withColumn("_text", csv_text.strip_byte_order_mark("csv_text"))
        .withColumn("_first_record", csv_text.first_record("_text"))
        .withColumn(
            "_header",
            F.transform(csv_text.split_fields("_first_record"), csv_text.unquoted),
        )
        .withColumn("_folded_backwards", F.reverse(F.transform("_header", folded)))
    )


def _header_position(layout: Layout, col_name: str) -> Column:
    """Return a column's 1-based position in the header, using the rules of `Layout.locate`."""
    if not layout.accepted_headers:
        return F.nullifzero(F.array_position("_header", col_name))
    positions_from_end = (
        F.nullifzero(F.array_position("_folded_backwards", alias))
        for alias in layout.accepted_headers[col_name]
    )
    return F.size("_header") + 1 - F.coalesce(*positions_from_end)


def _missing_columns(layout: Layout) -> Column:
    if not layout.accepted_headers:
        return F.array_except(F.lit(list(layout.required)), "_header")
    missing_names = (
        F.when(~F.arrays_overlap("_folded_backwards", F.lit(list(aliases))), name)
        for name, aliases in layout.accepted_headers.items()
        if name in layout.required
    )
    return F.array_compact(F.array(*missing_names))


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Add each delivery's `verdict` and, if readable, `missing_columns` and `record_count`."""
    is_known_dataset = F.col("dataset").isin(*(layout.dataset for layout in LAYOUTS))
    is_valid_csv = (F.col("_first_record") != "") & csv_text.is_well_formed(
        "_text", F.size("_header")
    )
    is_readable = F.col("_readable")
    missing_columns = map_literal_values(
        "dataset", {layout.dataset: _missing_columns(layout) for layout in LAYOUTS}
    )
    record_count = F.size(csv_text.records("_text")) - 1
    verdict = (
        F.when(~is_known_dataset, "unknown dataset")
        .when(~is_readable, "unreadable")
        .when(F.size("missing_columns") > 0, "missing columns")
        .otherwise(ACCEPTED)
    )
    return (
        _with_header(deliveries_df)
        .withColumn(
            "_readable", F.coalesce(is_known_dataset & is_valid_csv, F.lit(False))
        )
        .withColumn("missing_columns", F.when(is_readable, missing_columns))
        .select(
            *deliveries_df.columns,
            verdict.alias("verdict"),
            "missing_columns",
            F.when(is_readable, record_count).cast("long").alias("record_count"),
        )
    )


def is_accepted() -> Column:
    """Return a condition that is true for deliveries that passed validation."""
    return F.col("verdict") == ACCEPTED


def materialize_verdicts(deliveries_df: DataFrame) -> DataFrame:
    """Materialize validation results for reuse, keeping `csv_text` only for rejected files."""
    rejected_text = F.when(~is_accepted(), F.col("csv_text"))
    return materialize(
        validate_deliveries(deliveries_df).withColumn("csv_text", rejected_text)
    )


def parse_records(deliveries_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse accepted deliveries into one row per record, with `record_number` and layout columns.

    Null markers and missing trailing fields become null. A file with no records yields one row
    with a null `record_number`, so that it can still replace an earlier delivery.
    """
    metadata_cols = ("file_name", *DELIVERY_ORDER)
    positions = F.array(
        *(_header_position(layout, name).cast("int") for name in layout.columns)
    )
    header_end = F.instr("_text", F.col("_first_record")) + F.length("_first_record")
    body_text = F.substr("_text", header_end)
    field_exprs = {
        name: F.try_element_at("_fields", F.col("_positions")[index])
        for index, name in enumerate(layout.columns)
    }
    return (
        _with_header(deliveries_df)
        .withColumn("_positions", positions)
        .select(
            *metadata_cols,
            "_positions",
            F.posexplode_outer(csv_text.records(body_text)),
        )
        .withColumn("_fields", csv_text.split_fields("col"))
        .withColumns(
            {name: csv_text.unquoted(field) for name, field in field_exprs.items()}
        )
        .select(
            *metadata_cols,
            (F.col("pos") + 1).cast("long").alias("record_number"),
            *(csv_text.null_if_marker(F.col(name)).alias(name) for name in field_exprs),
        )
    )


class QuarantineTable:
    """Rejected deliveries, stored once per `file_id` with their raw text and rejection reason."""

    _SCHEMA = """file_id bigint, file_name string, dataset string, received_at timestamp_ntz,
        verdict string, missing_columns array<string>, advice array<string>, csv_text string"""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, self._SCHEMA, ["file_id"])

    def add(self, validated_df: DataFrame, version: int | None = None) -> None:
        """Upsert the rejected deliveries, listing the expected headers for any missing columns."""

        def build_advice(layout: Layout) -> Column:
            advice_by_column = {
                name: layout.header_advice(name) for name in layout.required
            }
            return F.transform(
                "missing_columns",
                lambda name: map_literal_values(name, advice_by_column),
            )

        advice = map_literal_values(
            "dataset", {layout.dataset: build_advice(layout) for layout in LAYOUTS}
        )
        rejected_df = validated_df.filter(~is_accepted()).withColumn("advice", advice)
        self._table.commit(rejected_df, version, split=False)

    def read(self) -> DataFrame:
        """Return all quarantined deliveries."""
        return self._table.read()
