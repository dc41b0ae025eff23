"""Stratified sampling of entitlements for manual testing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.text import folded
from tickmark.operators.sampling import (
    SAMPLE_SIZES,
    sampling_sort_key,
    default_sample_size_column,
)


def sample_per_system(records: DataFrame, seed: int = 42) -> DataFrame:
    """Sample each system's entitlements, using the default sample size for its population.

    Spark pushes a constant limit on `row_number` below the shuffle, so each input partition
    shuffles only its top rows per system, regardless of the system's size.
    """
    stratified_records = records.withColumn("stratum", folded("system"))
    sample_window = Window.partitionBy("stratum").orderBy(
        sampling_sort_key("row_id", seed)
    )
    candidates = stratified_records.withColumn(
        "sample_number", F.row_number().over(sample_window)
    ).filter(F.col("sample_number") <= max(SAMPLE_SIZES.values()))
    population_sizes = stratified_records.groupBy("stratum").agg(
        F.count("*").alias("population")
    )
    return (
        candidates.join(population_sizes, "stratum")
        .filter(
            F.col("sample_number") <= default_sample_size_column(F.col("population"))
        )
        .select(
            "stratum",
            F.col("sample_number").cast("long"),
            "population",
            "row_id",
            "user_id",
            "role",
            "access_level",
        )
    )
