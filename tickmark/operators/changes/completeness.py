"""Completeness check of the change log, based on its sequential ticket numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import sum_or_zero
from tickmark.functions.text import trimmed
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, previous_row
from tickmark.plans.staging import materialize

TICKET_PATTERN = r"\ACR-(\d{1,18})\z"

# Each block covers 65,536 consecutive ticket numbers.
_BLOCK_BITS = 16


def check_sequence(log: DataFrame, pattern: str = TICKET_PATTERN) -> DataFrame:
    """Return gaps and duplicates in the ticket numbers, plus a count of malformed IDs.

    The first capture group of `pattern` is the ticket number. Gaps are detected within blocks of
    consecutive numbers and then between blocks, which avoids a global sort.
    """
    digits = F.regexp_extract(trimmed("change_id"), pattern, 1)
    ticket_counts = materialize(
        log.groupBy(F.nullif(digits, F.lit("")).cast("long").alias("number")).agg(
            F.count("*").alias("tickets")
        )
    )
    valid_numbers = ticket_counts.filter(F.isnotnull("number")).withColumn(
        "block", F.shiftright("number", _BLOCK_BITS)
    )
    within_blocks = valid_numbers.select(
        F.lag("number").over(Window.partitionBy("block").orderBy("number")), "number"
    )
    block_bounds = valid_numbers.groupBy("block").agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    between_blocks = add_window_measures(
        block_bounds, [], ["block"], before=previous_row("high")
    ).select("before.high", "low")
    gaps = (
        within_blocks.union(between_blocks)
        .toDF("below", "above")
        .selectExpr(
            "'gap' AS issue",
            "below + 1 AS first_number",
            "above - 1 AS last_number",
            "above - below - 1 AS tickets",
        )
        .filter(F.col("tickets") > 0)
    )
    duplicates = valid_numbers.filter(F.col("tickets") > 1).selectExpr(
        "'repeat' AS issue",
        "number AS first_number",
        "number AS last_number",
        "tickets",
    )
    malformed = ticket_counts.filter(F.isnull("number")).agg(
        F.lit("malformed").alias("issue"), sum_or_zero("tickets").alias("tickets")
    )
    return union_all([gaps, duplicates, malformed])
