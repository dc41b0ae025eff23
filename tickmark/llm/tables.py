"""Corpus tables, stored as `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.sources.layouts import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read a table and validate that it has its required columns and any `extra_columns`."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, (*REQUIRED_COLUMNS[name], *extra_columns), name)
