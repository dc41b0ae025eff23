"""Tests for quality metrics, the binomial test and cutoff calibration."""

import random
from fractions import Fraction
from math import comb
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm import quality, sql
from tickmark.llm.queries import quality_verdicts
from tickmark.llm.tables import read_table
from tickmark.plans.staging import materialize


def build_holdout(spark, rows: list[tuple]):
    """Build the metrics and labels DataFrames from (stratum, severity, quality) rows."""
    schema = "doc_id long, lang string, severity double, quality int"
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    return df.withColumn("base_failed", F.lit(False)), df.select("doc_id", "quality")


def test_counts_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0, 0),
        "é😀 <b> #": (2, 7, 3, 0, 0, 0),
        "x\nx\nx \n\n\nx\r\nx": (5, 5, 0, 2, 0, 4),
        f"{ngram} i {ngram}": (17, 17, 0, 0, 16, 0),
        f"{ngram[:-2]} i {ngram}": (16, 16, 0, 0, 0, 0),
        "z " * 8: (8, 8, 0, 0, 0, 7),
        "z " * 9: (9, 9, 0, 0, 9, 8),
        "one two " * 100_000: (200_000, 600_000, 0, 0, 200_000, 0),
    }
    metrics_df = quality.add_quality_metrics(documents(spark, list(cases))).orderBy(
        "doc_id"
    )
    assert metrics_df.select(*quality.COUNT_COLUMNS).collect() == list(cases.values())


def test_base_rules_at_threshold_boundaries(spark):
    repeated = f"{prose(1, 9)} - {prose(1, 9)} "
    texts = [
        prose(2, 19),
        prose(2, 20),
        repeated + prose(3, 40),
        repeated + prose(3, 41),
    ]
    rows = (
        quality.add_quality_metrics(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in rows] == [True, False, True, False]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 100), (100, 100), (900, 20_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        spark.createDataFrame(cases, "k long, n long").select("*", cdf).collect()
    ):
        expected = Fraction(
            sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


@pytest.mark.parametrize(
    ("n_strata", "n_good", "certified"),
    [(1, 58, 0), (1, 59, 1), (2, 71, 0), (2, 72, 2)],
)
def test_more_strata_need_more_labels(spark, n_strata, n_good, certified):
    # 0.95 ** 59 is the first power under 0.05, and 0.95 ** 72 the first under 0.025.
    rows = [(lang, 0.5, 1) for lang in [None, "en"][:n_strata] for _ in range(n_good)]
    rows += [(lang, 8.0, 0) for lang in [None, "en"][:n_strata]]
    metrics_df, labels = build_holdout(spark, rows)
    cutoffs = quality.calibrate_cutoffs(
        metrics_df.union(metrics_df), labels.union(labels)
    ).collect()
    assert len(cutoffs) == certified and all(0.5 <= row.cutoff < 8 for row in cutoffs)


def test_false_rejection_bound_holds_when_classes_overlap(spark):
    # Good documents have severities uniform on [0, 4], so a cutoff below 3.6 rejects over 10%.
    rng = random.Random(0)
    rows = [
        (
            str(stratum),
            rng.uniform(0, 4) if is_good else rng.uniform(1, 5),
            int(is_good),
        )
        for stratum in range(20)
        for is_good in [True] * 400 + [False] * 800
    ]
    cutoffs = quality.calibrate_cutoffs(
        *build_holdout(spark, rows), max_false_rejection=0.1
    ).collect()
    assert len(cutoffs) == 20 and all(3.6 <= row.cutoff <= 4 for row in cutoffs)


def reference_cutoff(samples: list[tuple[float, int]], n_strata: int) -> float | None:
    """Test every grid point with exact fractions and return the median of the best cutoffs."""
    good, bad = (
        [severity for severity, label in samples if label == target]
        for target in (1, 0)
    )
    rate = Fraction(1, 20)
    n_good = len(good)
    gains = {}
    for cutoff in quality.CUTOFF_GRID:
        false_rejections = sum(severity > cutoff for severity in good)
        p_value = sum(
            comb(n_good, n) * rate**n * (1 - rate) ** (n_good - n)
            for n in range(false_rejections + 1)
        )
        if p_value * n_strata <= Fraction(1, 20):
            gains[cutoff] = (
                sum(severity > cutoff for severity in bad) - false_rejections
            )
    best = [cutoff for cutoff, gain in gains.items() if gain == max(gains.values()) > 0]
    return best[len(best) // 2] if best else None


def test_cutoffs_and_verdicts_match_reference(spark):
    rng = random.Random(1)
    sizes = {"a": 40, "b": 150, "c": 400, "d": 400, None: 250}
    samples_by_lang = {
        lang: [
            (rng.lognormvariate(1 - 1.5 * label, 0.6), label)
            for label in [1, 1, 0] * size
        ]
        for lang, size in sizes.items()
    }
    cutoffs = {
        lang: reference_cutoff(samples, len(sizes))
        for lang, samples in samples_by_lang.items()
    }
    assert cutoffs["a"] is None and len(set(cutoffs.values())) > 2
    metrics_df, labels = build_holdout(
        spark, [(lang, *row) for lang in sizes for row in samples_by_lang[lang]]
    )
    for row in quality.apply_cutoffs(
        metrics_df, quality.calibrate_cutoffs(metrics_df, labels)
    ).collect():
        cutoff = cutoffs[row.lang]
        assert (row.cutoff, row.kept) == (
            cutoff,
            cutoff is None or row.severity <= cutoff,
        )


def test_cutoffs_generalize_to_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read_table(spark, data_dir, "labels")
    docs = (
        read_table(spark, data_dir, "documents")
        .join(labels, "doc_id", "semi")
        .repartition(4)
    )
    metrics_df = materialize(quality.add_quality_metrics(docs).drop("text"))
    verdicts = quality.apply_cutoffs(
        metrics_df,
        quality.calibrate_cutoffs(metrics_df, labels.filter("hash(doc_id) > 0")),
    )
    held_out_df = verdicts.join(labels.filter("hash(doc_id) <= 0"), "doc_id")
    by_quality = held_out_df.filter("cutoff IS NOT NULL AND NOT base_failed").groupBy(
        "quality"
    )
    keep_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.1


def test_missing_stratum_column_raises(spark):
    with pytest.raises(ValueError, match="lacks required columns: lang"):
        quality.drop_low_quality(documents(spark, []), spark.range(0))


def test_handles_edge_case_rows_and_labels(stressed):
    junk = " | ".join(prose(0, 30).split())
    rows = [(n, prose(n, 30)) for n in range(70)] + [
        (70, junk),
        (None, junk),
        (71, None),
        (72, ""),
    ]
    rows += [(None, prose(1, 30)), rows[0]]
    docs = documents(stressed, rows).withColumn("lang", F.lit(None).cast("string"))
    label_rows = [(n, 1) for n in range(70)] + [(70, 0), (0, 0), (None, 1), (70, None)]
    labels = stressed.createDataFrame(label_rows, "doc_id long, quality int")
    docs = with_clashing_columns(docs, "kept", "severity", "n_words")
    filtered_df = quality.drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns and preserves_clashing_columns(
        filtered_df
    )
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        0,
        *range(70),
    ]
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == 74
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0


def test_query_matches_sql_counts_and_keeps_good_documents(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    counts = verdicts.drop("kept", "severity", "worst_rule", "cutoff")
    assert_matches_sql(counts, sql.QUALITY_COUNTS, sample_dir)
    labelled_df = verdicts.join(read_table(spark, sample_dir, "labels"), "doc_id")
    by_quality = labelled_df.filter("cutoff IS NOT NULL AND NOT base_failed").groupBy(
        "quality"
    )
    keep_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
