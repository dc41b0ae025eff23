"""Predict which change requests are likely to violate a control."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import timestamp_ntz_literal
from tickmark.functions.text import normalise_columns, words
from tickmark.operators.changes.exceptions import is_emergency, with_exception_counts
from tickmark.operators.learning import TEST, TRAIN, with_predicted_probability
from tickmark.period import DateLike


def forecast_exceptions(log: DataFrame, train_cutoff: DateLike) -> DataFrame:
    """Score every dated request with a model trained on requests made before `train_cutoff`.

    The train/test split is time-based and all features are known at request time, so the test
    rows show how well the model would have prioritised audit testing.
    """
    categorical_cols = ("category", "system", "requested_by")
    is_train = F.col("request_date") < timestamp_ntz_literal(train_cutoff)
    examples = (
        with_exception_counts(log)
        .filter(F.isnotnull("request_date"))
        .select(
            "row_id",
            F.when(is_train, TRAIN).otherwise(TEST).alias("split"),
            (F.col("exceptions") > 0).alias("has_exception"),
            *normalise_columns(*categorical_cols),
            is_emergency().alias("emergency"),
            (F.weekday("request_date") >= 5).alias("weekend"),
            words("description").alias("words"),
        )
    )
    predictions = with_predicted_probability(
        examples,
        "has_exception",
        "exception_probability",
        categories=[*categorical_cols, "emergency", "weekend"],
        word_lists=["words"],
    )
    return predictions.select(
        "row_id", "split", "has_exception", "exception_probability"
    )
