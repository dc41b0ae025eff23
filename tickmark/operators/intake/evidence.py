"""Rate the reliability of delivered files by matching their records against central exports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.csv_text import null_if_marker
from tickmark.functions.text import is_blank
from tickmark.operators.intake.deliveries import (
    DELIVERY_ORDER,
    is_accepted,
    validate_deliveries,
    parse_records,
)
from tickmark.plans.frames import union_all
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize
from tickmark.sources.layouts import Layout


def current_files(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest accepted `file_id` per dataset and file name, or null if there is none."""
    latest_accepted = F.max(F.when(is_accepted(), F.struct(*DELIVERY_ORDER)))
    return (
        validate_deliveries(deliveries_df)
        .groupBy("dataset", "file_name")
        .agg(latest_accepted["file_id"].alias("file_id"))
    )


def trace_records(
    deliveries_df: DataFrame,
    files_df: DataFrame,
    exports: Iterable[tuple[Layout, DataFrame]],
) -> DataFrame:
    """Return each record of the current files with its required `cells` and an `is_traced` flag.

    A record is traced if a row in its dataset's export matches on all required columns, treating
    null markers as null on both sides. The export side shuffles only one hash per distinct row.
    """
    delivered_dfs, reference_dfs = [], []
    for layout, export_df in exports:
        dataset = F.lit(layout.dataset).alias("dataset")
        dataset_df = deliveries_df.filter(F.col("dataset") == layout.dataset)
        records_df = parse_records(
            dataset_df.join(files_df, "file_id", "semi"), layout
        ).dropna(subset="record_number")
        cells = F.array(*layout.required).alias("cells")
        delivered_dfs.append(
            records_df.select(dataset, "file_id", "record_number", cells)
        )
        cells = F.array(
            *(null_if_marker(F.col(name).cast("string")) for name in layout.required)
        )
        reference_dfs.append(export_df.select(dataset, cells.alias("cells")))
    records_df = materialize(
        union_all(delivered_dfs).withColumn("digest", _record_hash())
    )
    export_hashes_df = (
        union_all(reference_dfs)
        .groupBy(_record_hash().alias("digest"))
        .agg(F.lit(True).alias("is_traced"))
    )
    record_key = F.struct("file_id", "record_number")
    return (
        skew_aware_join(records_df, export_hashes_df, ["digest"], spread_by=record_key)
        .drop("digest")
        .fillna(False)
    )


def rate_file_reliability(files_df: DataFrame, traced_df: DataFrame) -> DataFrame:
    """Rate each current file from its counts of total, traced and incomplete records.

    A record is incomplete if any required field is blank.
    """
    counts_df = traced_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if("is_traced").alias("traced"),
        F.count_if(F.exists("cells", is_blank)).alias("incomplete"),
    )
    is_reliable = (F.col("traced") == F.col("records")) & (F.col("incomplete") == 0)
    rating = (
        F.when(F.col("traced") == 0, "Insufficient")
        .when(is_reliable, "Reliable")
        .otherwise("Partially Reliable")
    )
    return (
        skew_aware_join(files_df, counts_df, ["file_id"], spread_by="file_name")
        .select(
            *files_df.columns,
            *(F.zeroifnull(name).alias(name) for name in counts_df.columns[1:])
        )
        .withColumn("rating", rating)
    )


def _record_hash() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct("dataset", "cells")), 256))
