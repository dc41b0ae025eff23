"""Pipeline stages from raw documents to token ids, and a runner that materializes each result.

A stage takes a SparkSession, the previous stage's output and the directory containing the other
tables. All stages but the last preserve their input columns, regardless of name. Texts are never
truncated. Nulls and duplicate rows are handled as documented by the underlying operators, and
empty input produces empty output.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.llm.decontamination import drop_contaminated
from tickmark.llm.pieces import encode
from tickmark.llm.quality import drop_low_quality
from tickmark.llm.secret_scan import learn_formats, redact_secrets
from tickmark.llm.simhash import drop_near_duplicates
from tickmark.llm.tables import read_table
from tickmark.plans.staging import materialize_with_cleanup, release

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language's threshold.

    Null and empty texts fail the base rules.
    """
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, also removing exact duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item, or contain a shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped."""
    redacted = redact_secrets(docs, learn_formats(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its n-best tokenizations. A null text produces no tokens.

    Input columns named `ids`, `score`, `alternatives` or `n_pieces` are overwritten.
    """
    return encode(docs).withColumn("n_pieces", F.size("ids").cast("long")).drop("text")


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run stages on `documents`, materializing each result as Parquet for the next to read."""
    docs = read_table(spark, data_dir, "documents")
    for stage in stages:
        previous = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
        release(previous)
    return docs
