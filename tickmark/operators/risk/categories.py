"""Predict risk categories from description text.

The classifier is naive Bayes. Token counts per category are stored in a DataFrame and the
top-scoring category is computed exactly, so it scales to any number of tokens and categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import folded, words
from tickmark.operators.learning import TRAIN, split_by_row_id
from tickmark.plans.best_match import HEAD_SIZE, SCORE_TYPE, find_best_labels
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_metrics


def suggest_categories(register: DataFrame, head_size: int = HEAD_SIZE) -> DataFrame:
    """Predict a category and confidence score for every row of a risk register.

    The model trains on 80% of the labelled rows and holds out the rest for evaluation. Descriptions
    with no in-vocabulary tokens fall back to the majority class. The confidence is the posterior
    probability, or a lower bound on it if a token appears in more than `head_size` categories.
    `head_size` does not affect the predicted category.
    """
    category = F.nullif(folded("category"), F.lit(""))
    tokenized = materialize(
        register.select(
            "row_id",
            F.when(category.isNull(), "unlabelled")
            .otherwise(split_by_row_id())
            .alias("split"),
            category.alias("category"),
            F.sort_array(F.array_distinct(words("risk_description"))).alias("words"),
        ).withColumn("key", F.unhex(F.md5(F.to_json("words"))))
    )
    train_df = tokenized.filter(F.col("split") == TRAIN)
    class_counts, metrics = materialize_with_metrics(
        train_df.groupBy("category").agg(F.count("*").alias("size")),
        rows=F.sum("size"),
        most=F.max("size"),
        commonest=F.min(F.struct(-F.col("size"), "category"))["category"],
    )
    n_train = metrics["rows"] or 1
    priors = class_counts.select("category", (F.col("size") / n_train).alias("prior"))
    terms = (
        tokenized.select("key", "words")
        .distinct()
        .select("key", F.explode("words").alias("term"))
    )
    predictions = materialize(
        find_best_labels(terms, _compute_token_log_ratios(train_df, priors), head_size)
    )
    majority_class = F.lit(metrics["commonest"]).cast("string")
    confidence = F.coalesce("confidence", F.lit((metrics["most"] or 0) / n_train))
    return skew_aware_join(tokenized, predictions, ["key"]).select(
        "row_id",
        "split",
        "category",
        F.coalesce("label", majority_class).alias("predicted_category"),
        F.round(confidence, 6).alias("confidence"),
    )


def _compute_token_log_ratios(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each token's log-likelihood ratio per category, relative to a category without it.

    Smoothing adds one pseudocount per token, split across categories in proportion to their priors.
    """
    tokens = train_df.select("category", F.explode("words").alias("term"))
    token_counts = materialize(tokens.groupBy("term", "category").count())
    return skew_aware_join(
        token_counts, priors, ["category"], spread_by="term"
    ).selectExpr(
        "term",
        "category AS label",
        f"CAST(ln(prior) AS {SCORE_TYPE}) AS log_prior",
        f"CAST(log1p(count / prior) AS {SCORE_TYPE}) AS gain",
    )
