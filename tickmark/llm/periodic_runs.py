"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

These runs come from degenerate model output, keyword stuffing and broken templates. Each document
is searched independently with `square_catchers`, so the job is a single scan with no shuffle.
"""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm.arrays import merge_spans, outside
from tickmark.llm.rows import text_or_empty
from tickmark.llm.square_catchers import PeriodicRun, detect_runs
from tickmark.llm.tasks import apply_scalar_udf

MIN_LENGTH = 24
MIN_PERIODS = 3

_RESULT_SCHEMA = (
    "runs array<struct<start: long, period: long, length: long>>, collapsed binary"
)


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add each document's periodic `runs` and its `collapsed` text, with the repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span with a smallest `period` and a `length` of at least `min_length` words and `min_periods`
    periods. Runs may overlap or nest, and are sorted by `start`, then period. A word is dropped if
    it falls after the first period of any run that contains it; the remaining words are joined with
    single spaces.

    Null or empty text has no runs and collapses to an empty string. Very long text is searched in
    full, using memory proportional to its word count. Duplicate rows get identical results, empty
    input gives empty output, and existing `runs` or `collapsed` columns are overwritten.
    """
    if min_length < 1 or min_periods < 3:
        raise ValueError("a run needs a positive length and at least three periods")
    result = apply_scalar_udf(
        partial(_collapse_text, min_length, min_periods),
        _RESULT_SCHEMA,
        text_or_empty().cast("binary"),
    )
    return docs.withColumns(
        {"runs": result["runs"], "collapsed": result["collapsed"].cast("string")}
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties), or null if none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        is_greater = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(is_greater, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _collapse_text(
    min_length: int, min_periods: int, text: bytes
) -> tuple[list[PeriodicRun], bytes]:
    words = text.split()
    if runs := sorted(detect_runs(words, min_length, min_periods)):
        dropped_spans = merge_spans(
            (start + period, start + length) for start, period, length in runs
        )
        words = chain.from_iterable(outside(words, dropped_spans))
    return runs, b" ".join(words)
