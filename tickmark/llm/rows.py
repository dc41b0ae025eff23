"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a document key that handles null or reused ids. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("content"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body` for use inside higher-order array functions.

    A plain column expression would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the added `columns`."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and add `columns`, replacing any of the same name."""
    field_names = df.schema["row"].dataType.names
    restored_cols = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in columns
    )
    extended_df = df.select(
        "row", *(column.alias(name) for name, column in columns.items())
    )
    return extended_df.select(*restored_cols, *columns)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark reduces a hot key to one row per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    # Make the key's fields nullable, as in a stored key, so a join on it can reuse this shuffle.
    keyed_df = df.withColumn(key, F.col(key).cast(dict(df.dtypes)[key]))
    return (
        keyed_df.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
