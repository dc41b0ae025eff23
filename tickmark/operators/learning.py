"""Binary classifier used by the collection and change-exception forecasts."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.plans.staging import materialize_with_metrics, new_staging_path

TRAIN, TEST = "train", "test"

_NUM_HASH_FEATURES = 2**14
_MAX_ITERATIONS = 25
_HOLDOUT_MODULUS = 5


def split_by_row_id() -> Column:
    """Return a train/test split that holds out every fifth `row_id` for evaluation."""
    return F.when(F.col("row_id") % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)


def with_predicted_probability(
    df: DataFrame,
    label_col: str,
    output_col: str,
    *,
    categories: Sequence[str],
    word_lists: Sequence[str] = (),
    numbers: Sequence[str] = (),
    caution: float = 10.0,
) -> DataFrame:
    """Add the predicted probability of a boolean label, training on rows whose `split` is 'train'.

    The model is a logistic regression. `categories` and `word_lists` use feature hashing, which
    fixes the model size and handles unseen values. `caution` is the L2 regularization strength,
    divided by the training row count so that the penalty does not grow with the data: coefficients
    of rare values shrink towards zero, while those of common values are barely affected. The
    `numbers` columns must be non-null and should be roughly unit scale.
    """
    is_train = F.col("split") == TRAIN
    df, train_metrics = materialize_with_metrics(
        df, rows=F.count_if(is_train), positive=F.count_if(is_train & F.col(label_col))
    )
    if train_metrics["positive"] in (0, train_metrics["rows"]):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        return df.withColumn(
            output_col,
            F.lit((train_metrics["positive"] + 1) / (train_metrics["rows"] + 2)),
        )

    category_terms = F.array(
        *(F.concat_ws("=", F.lit(category), category) for category in categories)
    )
    hasher = HashingTF(
        inputCol="_terms",
        outputCol="_hashed",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(inputCols=[*numbers, "_hashed"], outputCol="features")
    terms_df = df.withColumn("_terms", F.concat(category_terms, *word_lists))
    features_df = assembler.transform(hasher.transform(terms_df))
    estimator = LogisticRegression(
        regParam=caution / train_metrics["rows"],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    fitted_model = estimator.fit(
        features_df.filter(is_train).withColumn("label", F.col(label_col).cast("int"))
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which Spark 4.1 cannot serialize for tasks once it has observed a DataFrame.
    model_path = new_staging_path(df.sparkSession)
    fitted_model.save(model_path)
    model = LogisticRegressionModel.load(model_path)
    # Round off floating-point noise, which varies with task completion order.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features_df).select(
        *df.columns, probability.alias(output_col)
    )
