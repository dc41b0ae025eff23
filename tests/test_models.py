"""Tests that evaluate the ML models on held-out rows and degenerate inputs."""

from datetime import datetime, timedelta

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF, column, days_ago, build_df, tuples
from tests.comparison import run_sql
from tickmark.catalog import QUERIES
from tickmark.operators.access.anomalies import rank_anomalies
from tickmark.operators.changes.forecast import forecast_exceptions
from tickmark.operators.changes.sql import CHANGE_FINDINGS_CTES
from tickmark.operators.receivables import collection, sql
from tickmark.operators.receivables.ledger import get_aged_open_items, normalize
from tickmark.operators.receivables.segments import segment_customers
from tickmark.operators.risk.categories import suggest_categories
from tickmark.period import FOLLOW_UP
from tickmark.sources.tables import read_table


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def auc_gain_over_baseline(
    pdf: pd.DataFrame, group_col: str, label_col: str, score_col: str
) -> float:
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    baseline = (
        test[group_col]
        .map(train.groupby(group_col)[label_col].mean())
        .fillna(train[label_col].mean())
    )
    assert len(test) >= 500 and pdf[score_col].between(0, 1).all()
    return roc_auc(test[label_col], test[score_col]) - roc_auc(
        test[label_col], baseline
    )


def test_payment_forecast_beats_bucket_baseline_and_is_calibrated(spark, sample_dir):
    result_df = QUERIES["ar_collection_model"](spark, sample_dir)
    labels_sql = f"""WITH {sql.FOLLOW_UP_CTES}
        SELECT row_id, from_bucket, if(row_id % 5 = 0, 'test', 'train'), to_state = 'Paid'
        FROM followed"""
    assert tuples(result_df.drop("paid_probability")) == set(
        run_sql(labels_sql, sample_dir)[1]
    )
    pdf = result_df.toPandas()
    test = pdf[pdf.split == "test"]
    assert auc_gain_over_baseline(pdf, "aging_bucket", "paid", "paid_probability") > 0
    assert test.paid_probability.mean() == pytest.approx(test.paid.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_payment_probabilities(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "receivables")
    updates_df = read_table(spark, awkward_dir, "receivable_updates")
    transitions_df = collection.track_debt_transitions(
        raw_df, updates_df, AS_OF, FOLLOW_UP
    )
    relabeled_df = transitions_df.withColumn(
        "to_state", F.expr("if(row_id % 5 = 0, 'Paid', to_state)")
    )
    original_probs, relabeled_probs = (
        column(collection.forecast_payment(df, raw_df, AS_OF), "paid_probability")
        for df in (transitions_df, relabeled_df)
    )
    assert len(set(original_probs)) > 1 and relabeled_probs == pytest.approx(
        original_probs, abs=2e-6
    )


def test_exception_forecast_beats_category_baseline_on_later_requests(
    spark, sample_dir
):
    result_df = QUERIES["change_exception_model"](spark, sample_dir)
    labels_sql = f"""WITH {CHANGE_FINDINGS_CTES}
        SELECT row_id, if(requested < '2026-04-01', 'train', 'test'),
            row_id IN (SELECT row_id FROM change_findings), lower(trim(category))
        FROM tickets WHERE requested IS NOT NULL"""
    _, expected = run_sql(labels_sql, sample_dir)
    assert tuples(result_df.drop("exception_probability")) == {
        row[:3] for row in expected
    }
    pdf = result_df.toPandas()
    pdf["category"] = pdf.row_id.map({row[0]: row[3] for row in expected})
    assert (
        auc_gain_over_baseline(
            pdf, "category", "has_exception", "exception_probability"
        )
        > 0.02
    )


@pytest.mark.parametrize(
    ("cut_off", "probability"), [("2026-01-01", 0.5), ("2026-04-01", 0.25)]
)
def test_forecast_handles_empty_or_single_class_training_set(
    spark, cut_off, probability
):
    change_log_df = build_df(
        spark, "change_log", [{}, {"category": None}, {"request_date": "2026-05-01"}]
    )
    assert (
        column(forecast_exceptions(change_log_df, cut_off), "exception_probability")
        == [probability] * 3
    )


def test_category_model_meets_accuracy_threshold_on_held_out_risks(spark, sample_dir):
    pdf = QUERIES["risk_category_model"](spark, sample_dir).toPandas()
    test = pdf[pdf.split == "test"]
    assert len(pdf) == read_table(spark, sample_dir, "risk_register").count()
    assert (test.predicted_category == test.category).mean() >= 0.7
    assert set(pdf.predicted_category) <= set(pdf[pdf.split == "train"].category)
    assert pdf.confidence.between(0, 1).all()


def test_category_model_uses_only_training_rows_and_descriptions(spark):
    train = [
        ("Fire in the depot", "Premises"),
        ("Weak passwords", "Identity"),
        (None, "Identity"),
    ]
    unseen = [(" FIRE ", None), ("fire", "Held Out"), (None, " "), ("", "")]
    rows = [
        {"risk_description": text, "category": category}
        for text, category in train + unseen
    ]
    predictions_df = suggest_categories(build_df(spark, "risk_register", rows))
    assert column(predictions_df, "split")[3:] == [
        "unlabelled",
        "test",
        "unlabelled",
        "unlabelled",
    ]
    assert (
        column(predictions_df, "predicted_category")[3:]
        == ["premises"] * 2 + ["identity"] * 2
    )


def test_category_model_scales_to_forty_thousand_categories(spark):
    unique_word_expr = "translate(id div 2, '0123456789', 'bcdfghjklm')"
    register_df = spark.range(80_000).selectExpr(
        "id AS row_id",
        "concat('kind ', id div 2) AS category",
        f"concat('the risk of ', {unique_word_expr}) AS risk_description",
    )
    test_df = suggest_categories(register_df).where("split = 'test'")
    assert test_df.where("predicted_category = category").count() == 16_000


def test_category_model_combines_words_each_shared_by_over_a_hundred_categories(spark):
    word_expr = "translate(id div 2 {} 110, '0123456789', 'bcdfghjklm')".format
    row_expr = word_expr("div")
    col_expr = word_expr("%")
    register_df = spark.range(2 * 110 * 110).selectExpr(
        "id AS row_id",
        "concat('kind ', id div 2) AS category",
        f"concat('row', {row_expr}, ' place', {col_expr}) AS risk_description",
    )
    test_df = suggest_categories(register_df).where("split = 'test'")
    assert test_df.where("predicted_category = category").count() == 4_840


@pytest.mark.parametrize(("session", "head_size"), [("spark", 100), ("stressed", 2)])
def test_pruned_prediction_matches_exhaustive_scoring(request, session, head_size):
    rng = random.Random(0)
    vocabulary = ["".join(letters) for letters in product("bcdfg", repeat=3)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    risks = [
        (
            f"kind {int(60 * rng.random() ** 2)}",
            set(rng.choices(vocabulary, weights, k=5)),
        )
        for _ in range(600)
    ]
    train = [risk for row_id, risk in enumerate(risks, start=1) if row_id % 5]
    category_counts = Counter(category for category, _ in train)
    word_counts = Counter(
        (word, category) for category, words in train for word in words
    )

    def likelihood(category: str, words: set[str]) -> float:
        prior = category_counts[category] / len(train)
        return prior * math.prod(
            1 + word_counts[word, category] / prior for word in words
        )

    rows = [
        {"category": category, "risk_description": " ".join(words)}
        for category, words in risks
    ]
    register_df = build_df(request.getfixturevalue(session), "risk_register", rows)
    predictions = suggest_categories(register_df, head_size).orderBy("row_id").collect()
    exact_count = 0
    for row, (_, words) in zip(predictions, risks, strict=True):
        scores = [likelihood(category, words) for category in category_counts]
        assert likelihood(row.predicted_category, words) == pytest.approx(
            max(scores), rel=1e-5
        )
        assert 0 < row.confidence <= max(scores) / sum(scores) + 1e-5
        exact_count += row.confidence == pytest.approx(
            max(scores) / sum(scores), abs=1e-5
        )
    assert (exact_count == len(risks)) == (head_size >= len(category_counts))


@pytest.mark.parametrize(("category", "suggestion"), [("Only", "only"), (None, None)])
def test_category_model_handles_single_label_or_no_labels(spark, category, suggestion):
    register_df = build_df(
        spark, "risk_register", [{"category": category}, {"category": None}]
    )
    assert (
        column(suggest_categories(register_df), "predicted_category")
        == [suggestion] * 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    pdf = QUERIES["ar_customer_segments"](
        spark, request.getfixturevalue(tables)
    ).toPandas()
    shares = pdf.filter(like="share_")
    centroids = shares.groupby(pdf.segment).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(shares.sum(axis=1), 1) and np.allclose(
        pdf.distance, assigned_distances
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_get_separate_segments_ordered_by_age(spark, profiles):
    rows = [
        {
            "customer": f"{profile}-{exponent}",
            "due_date": days_ago(days),
            "balance": f"{amount}e{exponent}",
        }
        for profile in range(profiles)
        for exponent in (-1, 0)
        for days, amount in ((0, 3_000), (200, 1 + profile))
    ]
    open_items_df = get_aged_open_items(
        normalize(build_df(spark, "receivables", rows)), AS_OF
    )
    segments = column(segment_customers(open_items_df), "segment", order_by="customer")
    assert segments == [segment for segment in range(1, profiles + 1) for _ in range(2)]


def test_injected_anomalies_rank_highest(spark):
    user_numbers = range(1, 61)
    roster = [
        {"department": "IT" if number > 40 else "Billing"} for number in user_numbers
    ]
    access_records = [
        {"role": "Admin" if number > 40 or number == 2 else "Clerk"}
        for number in user_numbers
    ]
    monday = datetime(2026, 6, 1, 10)
    events = [
        {
            "user_id": f"u{number}",
            "event_time": monday + timedelta(hours=16 * (number == 1)),
        }
        for number in user_numbers
        for _ in range(10)
    ]
    ranked_df = rank_anomalies(
        build_df(spark, "access_records", access_records),
        build_df(spark, "login_events", events),
        build_df(spark, "hr_roster", roster),
        AS_OF,
    )
    assert column(ranked_df, "anomaly_rank", order_by="anomaly_rank") == list(
        user_numbers
    )
    assert tuples(ranked_df.where("anomaly_rank <= 2"), "user_id", "main_signal") == {
        ("u1", "off_hours_sign_ins"),
        ("u2", "privileged_access"),
    }
