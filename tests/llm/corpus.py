"""Small synthetic corpora for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for their intermediate or output columns.
CLASHING_NAMES = (
    """row key id data spans overlap counts stratum capture entry items parts
    _place _salt a.b""".split()
)


def prose(seed: int, n_words: int) -> str:
    """Generate a text of `n_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)


def with_clashing_columns(frame: DataFrame, *more: str) -> DataFrame:
    """Add columns whose names may collide with an operator's, each with its name as its value."""
    return frame.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_NAMES, *more))
    )


def preserves_clashing_columns(result_df: DataFrame) -> bool:
    """Return whether each column from `with_clashing_columns` appears once and is unchanged."""
    rows = result_df.collect()
    unchanged = all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return (
        bool(rows)
        and unchanged
        and len(set(result_df.columns)) == len(result_df.columns)
    )
