"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule has a metric and a conventional limit. A document's *severity* is its maximum ratio of
metric to limit across all rules. Each stratum, such as a language, gets a single severity cutoff,
which scales all of its rule thresholds together.

Cutoffs are certified on labelled documents held out from the choice of rules and grid. At each grid
point, an exact binomial test checks whether more than `max_false_rejection` of good documents would
be rejected. Fixed-sequence testing (lenient to strict) is used within a stratum and a Bonferroni
correction across strata, so all certified cutoffs hold simultaneously at the given confidence
(Angelopoulos et al., "Learn then test", 2021). Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.llm.rows import let, pack_row, text_or_empty, unpack_row
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_count
from tickmark.sources.layouts import require_columns

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Candidate cutoffs range from 0.25x to 16x the conventional limits.
CUTOFF_GRID = tuple(2 ** (step / 8) for step in range(-16, 33))

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


class QualityRule(NamedTuple):
    """A SQL expression over the count columns (higher is worse) and its conventional limit."""

    name: str
    measure: str
    limit: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 1 / 3),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.3),
    QualityRule("echoed_words", "try_divide(n_echo_words, n_words)", 0.2),
)


def add_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the count columns, `base_failed`, `severity` and the `worst_rule` that determines it.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`,
    `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line), `n_repeat_words`
    (words in a repeated 8-gram) and `n_echo_words` (words equal to the previous word). The base
    rules are fixed: a document fails with under 20 words, or over 30% of them repeated. Null or
    empty text has no words, and very long text is counted in full. Empty input gives empty output,
    and existing columns with these names are overwritten.
    """
    # The explode stops Spark from inlining the count expression into every downstream filter on it.
    counts_df = pack_row(docs, counts=F.explode(F.array(_text_counts(text_or_empty()))))
    names = (*COUNT_COLUMNS, "n_lines")
    metrics_df = unpack_row(
        counts_df, **{name: F.col("counts")[name].cast("long") for name in names}
    )
    scores = (
        F.struct(
            (F.zeroifnull(F.expr(sql)) / limit).alias("severity"),
            F.lit(name).alias("rule"),
        )
        for name, sql, limit in rules
    )
    worst = F.array_max(F.array(*scores))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "severity": worst["severity"],
            "worst_rule": worst["rule"],
        }
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select each stratum's cutoff from `labels` (`doc_id`, and `quality` 1 for good, 0 for bad).

    The guarantee covers good documents that pass the base rules. Selects the certified cutoff that
    misclassifies the fewest labelled documents, taking the median on ties. Returns `stratum`,
    `cutoff`, `n_good`, `n_good_rejected`, `n_bad_rejected` and `p_value`. A stratum is omitted if it
    has too few labels to certify a cutoff, or if none certified rejects more bad documents than good.

    Null is treated as its own stratum. Labels with a null id or quality are ignored, a document with
    conflicting labels counts as good, and duplicate rows are counted once.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
        )
    histograms, n_strata = materialize_with_count(
        _build_histograms(metrics_df, labels, stratum)
    )
    candidates = histograms.select(
        "*", F.posexplode(F.lit(list(CUTOFF_GRID))).alias("step", "cutoff")
    ).selectExpr(
        "stratum",
        "cutoff",
        "aggregate(bins, 0L, (n, bin) -> n + bin.good) AS n_good",
        "aggregate(bins, 0L, (n, bin) -> n + if(bin.steps > step, bin.good, 0)) AS n_good_rejected",
        "aggregate(bins, 0L, (n, bin) -> n + if(bin.steps > step, bin.bad, 0)) AS n_bad_rejected",
    )
    rejected = F.col("n_good_rejected")
    trials = F.col("n_good")
    # At or above the mean the CDF is at least 0.5 and the test cannot pass, so skip computing it.
    p_value = F.when(
        rejected < trials * max_false_rejection,
        binomial_cdf(rejected, trials, max_false_rejection),
    )
    # The p-value never decreases with strictness, so passing cutoffs form a prefix of the sequence.
    certified = candidates.withColumn("p_value", p_value).filter(
        F.col("p_value") * n_strata <= 1 - confidence
    )
    gain = F.col("n_bad_rejected") - rejected
    stratum_window = Window.partitionBy("stratum")
    best = certified.withColumn("top", F.max(gain).over(stratum_window)).filter(
        (gain == F.col("top")) & (gain > 0)
    )
    tied_cutoffs = F.array_sort(F.collect_list(F.struct(*certified.columns[1:])))
    median = F.get(tied_cutoffs, (F.size(tied_cutoffs) / 2).cast("int"))
    return materialize(
        best.groupBy("stratum").agg(median.alias("it")).select("stratum", "it.*")
    )


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add or replace the stratum's `cutoff` and a non-null `kept` flag.

    A document is kept if it passes the base rules and its severity is at most the cutoff. If its
    stratum has no cutoff, only the base rules apply. Duplicate rows get identical results.
    """
    packed_df = pack_row(metrics_df, stratum=F.col(stratum), doc_id=F.col("doc_id"))
    cutoff_lookup = cutoffs.select("stratum", "cutoff")
    within_cutoff = F.col("cutoff").isNull() | (
        F.col("row.severity") <= F.col("cutoff")
    )
    return unpack_row(
        skew_aware_join(
            packed_df, cutoff_lookup, ["stratum"], spread_by="doc_id", match_nulls=True
        ),
        cutoff=F.col("cutoff"),
        kept=~F.col("row.base_failed") & within_cutoff,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    **calibration_options: float
) -> DataFrame:
    """Calibrate cutoffs on `labels` and return the rows that `apply_cutoffs` keeps, unchanged."""
    require_columns(docs, ("doc_id", "text", stratum), "documents")
    packed_df = pack_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), stratum=F.col(stratum)
    )
    # Materializing the rows with their metrics is cheaper than shuffling or recomputing them.
    metrics_df = materialize(
        add_quality_metrics(packed_df).select(
            "row", "doc_id", "stratum", "base_failed", "severity"
        )
    )
    cutoffs = calibrate_cutoffs(metrics_df, labels, "stratum", **calibration_options)
    return unpack_row(apply_cutoffs(metrics_df, cutoffs, "stratum").filter("kept"))


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial probability P(X <= `successes`), summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k * (rate / (1 - rate)))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        updated = F.struct(log_term.alias("term"), log_total.alias("total"))
        return F.when(k == 0, acc).otherwise(updated)

    log_p_zero = trials * F.log1p(F.lit(-rate))
    return F.aggregate(
        F.sequence(F.lit(0), successes),
        F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_term,
        lambda acc: F.exp(acc["total"]),
    )


def _build_histograms(
    metrics_df: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count good and bad documents per stratum, binned by the number of grid cutoffs exceeded."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 1).alias("good"))
    )
    n_exceeded = F.size(
        F.filter(F.lit(list(CUTOFF_GRID)), lambda cutoff: F.col("severity") > cutoff)
    )
    return (
        metrics_df.filter(~F.col("base_failed"))
        .select("doc_id", F.col(stratum).alias("stratum"), n_exceeded.alias("steps"))
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "steps")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("steps", "good", "bad")).alias("bins"))
    )


def _text_counts(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        adjacent_duplicates = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(adjacent_duplicates).alias("n_echo_words"),
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts have none and skip the sort."""

    def count_covered(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        starts = let(F.sort_array(indexed), _duplicate_window_starts)
        return F.when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(ngrams, count_covered)
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = F.get(ordered, i - 1)
        next_ngram = F.get(ordered, i + 1)
        return (ngram["text"] == prev_ngram["text"]) | (
            ngram["text"] == next_ngram["text"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, n_words: acc + n_words)
