"""Top-1 label search for many term sets over an arbitrarily large label space.

A label's score is its log prior plus the sum of its gains for the terms in the set. The search
implements MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995) with
joins:

1. Split each term's posting list into a *head* (highest gains) and a *tail* (the rest). Heads are
   always scanned.
2. Score the label with the highest upper bound exactly. Its score is the pruning threshold.
3. Skip as many of the longest tails as possible while their combined upper bound cannot bring a
   label up to the threshold, and scan the others in full. Skipped tails are then probed only for
   labels that can still reach the threshold.

Pruning is safe: a label is excluded only if its upper bound proves that it cannot win or tie.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, running_total
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_metrics

HEAD_SIZE = 32

# Scores are decimals so that their sums do not depend on summation order.
SCORE_TYPE = "decimal(12,6)"

_LABEL_COLUMNS = ["label", "log_prior"]
_CANDIDATE_COLUMNS = ["key", *_LABEL_COLUMNS]


def find_best_labels(
    terms: DataFrame, gains: DataFrame, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return the top-scoring `label` per `key` with a known term. Ties go to the smallest label.

    `terms` holds distinct (`key`, `term`) rows. `gains` has columns `term`, `label`, `log_prior`
    and a positive `gain`, the last two of type `SCORE_TYPE`. The output `confidence` is the best
    label's share of the total likelihood across all labels. Pruned labels contribute their upper
    bound, so confidence is never overestimated.
    """
    gain_rank = running_total(F.lit(1))
    ranked_df, metrics = materialize_with_metrics(
        add_window_measures(
            gains, ["term"], [F.desc("gain"), "label"], place=gain_rank
        ),
        longest=F.max("place"),
        best_prior=F.max("log_prior"),
    )
    heads, tails = (ranked_df.filter(f"place {op} {head_size:d}") for op in ("<=", ">"))
    if (metrics["longest"] or 0) <= head_size:
        return _select_best_candidates(
            _sum_candidate_gains(_join_term_gains(terms, heads)).withColumn(
                "slack", F.lit(0)
            )
        )

    # Deduplicate by known-term set, so keys that differ only in unknown terms are searched once.
    known_terms_by_key = _join_term_gains(
        terms, heads.filter(F.col("place") == 1)
    ).groupBy(F.col("key").alias("asked"))
    term_sets_df = materialize(
        known_terms_by_key.agg(
            F.sort_array(F.collect_list("term")).alias("terms")
        ).withColumn("key", F.unhex(F.md5(F.to_json("terms"))))
    )
    deduped_terms_df = (
        term_sets_df.drop("asked")
        .distinct()
        .select("key", F.explode("terms").alias("term"))
    )
    best_labels_df = materialize(
        _pruned_search(
            materialize(deduped_terms_df), heads, tails, metrics["best_prior"]
        )
    )
    matched_df = skew_aware_join(
        term_sets_df.drop("terms"), best_labels_df, ["key"], spread_by="asked"
    )
    return matched_df.select(F.col("asked").alias("key"), "label", "confidence")


def _pruned_search(
    terms: DataFrame, heads: DataFrame, tails: DataFrame, max_log_prior: Decimal
) -> DataFrame:
    plans_df = _build_pruning_plans(terms, heads, tails, max_log_prior)
    skipped_terms_df = plans_df.filter("is_skipped").select("key", "term")
    bounds_df = plans_df.groupBy("key", "bar").agg(
        F.expr("sum(if(is_skipped, bound, 0)) AS slack")
    )
    partial_scores_df = materialize(
        _sum_candidate_gains(
            _join_term_gains(terms, heads),
            _join_term_gains(plans_df.filter("NOT is_skipped"), tails),
        )
        .join(bounds_df, "key", "left")
        .withColumn("slack", F.zeroifnull("slack"))
    )
    is_pruned = F.expr("coalesce(log_prior + gain + slack < bar, false)")
    candidates_df = partial_scores_df.filter(~is_pruned)
    pruned_df = partial_scores_df.filter(is_pruned).withColumn(
        "gain", F.expr("gain + slack")
    )
    all_gains_df = union_all(
        [
            pruned_df,
            candidates_df,
            _lookup_tail_gains(candidates_df, skipped_terms_df, tails),
        ]
    )
    agg_exprs = F.sum("gain").alias("gain"), F.max("slack").alias("slack")
    return _select_best_candidates(
        all_gains_df.groupBy(*_CANDIDATE_COLUMNS).agg(*agg_exprs)
    )


def _build_pruning_plans(
    terms: DataFrame, heads: DataFrame, tails: DataFrame, max_log_prior: Decimal
) -> DataFrame:
    """Return each key's threshold (`bar`), with the upper `bound` and `is_skipped` flag per tail."""
    tail_stats_df = materialize(
        tails.groupBy("term").agg(
            F.count("*").alias("length"), F.max("gain").alias("bound")
        )
    )
    tail_terms_df = materialize(
        skew_aware_join(terms, tail_stats_df, ["term"], "inner", spread_by="key")
    )
    relative_upper_bound = F.expr(
        "log_prior + sum(gain - zeroifnull(bound)) AS promise"
    )
    top_candidates_df = materialize(
        _join_term_gains(terms, materialize(heads.join(tail_stats_df, "term", "left")))
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(relative_upper_bound, F.sum("gain").alias("gain"))
        .groupBy("key")
        .agg(F.max(F.struct("promise", *_LABEL_COLUMNS, "gain")).alias("leader"))
        .select("key", "leader.*")
    )
    thresholds_df = _sum_candidate_gains(
        top_candidates_df, _lookup_tail_gains(top_candidates_df, tail_terms_df, tails)
    )
    tail_length_window = Window.partitionBy("key").orderBy(F.desc("length"), "term")
    unseen_upper_bound = F.lit(max_log_prior) + F.sum("bound").over(tail_length_window)
    return materialize(
        tail_terms_df.join(
            thresholds_df.selectExpr("key", "log_prior + gain AS bar"), "key"
        ).withColumn("is_skipped", unseen_upper_bound < F.col("bar"))
    )


def _join_term_gains(terms: DataFrame, gains: DataFrame) -> DataFrame:
    return skew_aware_join(
        terms.select("key", "term"), gains, ["term"], "inner", spread_by="key"
    )


def _lookup_tail_gains(
    candidates: DataFrame, terms: DataFrame, tails: DataFrame
) -> DataFrame:
    lookup_keys_df = candidates.select("key", "label").join(
        terms.select("key", "term"), "key"
    )
    return skew_aware_join(
        lookup_keys_df, tails, ["term", "label"], "inner", spread_by="key"
    )


def _sum_candidate_gains(*dfs: DataFrame) -> DataFrame:
    unioned_df = union_all(df.select(*_CANDIDATE_COLUMNS, "gain") for df in dfs)
    return unioned_df.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.sum("gain").cast("decimal(18,6)").alias("gain")
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the top-scoring label per key. The key's `slack` bounds any non-candidate's gain."""
    score = F.col("log_prior") + F.col("gain")
    unseen_prior = F.greatest(1 - F.sum(F.exp("log_prior")), F.lit(0.0))
    unseen_likelihood = unseen_prior * F.exp(F.col("slack") - F.col("top"))
    return (
        candidates.withColumn("top", F.max(score).over(Window.partitionBy("key")))
        .withColumn("behind", F.col("top") - score)
        .groupBy("key", "top", "slack")
        .agg(
            F.min(F.struct("behind", "label"))["label"].alias("label"),
            (1 / (F.sum(F.exp(-F.col("behind"))) + unseen_likelihood)).alias(
                "confidence"
            ),
        )
        .select("key", "label", "confidence")
    )
