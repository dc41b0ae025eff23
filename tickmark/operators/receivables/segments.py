"""Segment customers by aging profile for collective credit-risk assessment."""

import operator
from functools import partial, reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide, total
from tickmark.operators.receivables.customers import sum_balance_by_bucket
from tickmark.plans.staging import materialize, materialize_with_count, run_concurrently

_NUM_RESTARTS = 3


def segment_customers(
    items: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by the share of their debt in each aging bucket.

    Segments are numbered in ascending order of debt age. `distance` is the Euclidean distance
    from a customer's profile to the centroid of their segment.
    """
    shares = {
        name: safe_divide(bucket_balance, total("balance"))
        for name, bucket_balance in sum_balance_by_bucket("share").items()
    }
    profiles = materialize(
        items.filter(F.col("balance") > 0)
        .groupBy("customer")
        .agg(*(share.alias(name) for name, share in shares.items()))
    )
    # Round so that profiles differing only by floating-point error get the same feature vector.
    feature_array = F.array(*(F.rint(F.col(name) * 1e12) / 1e12 for name in shares))
    points = profiles.withColumn("features", array_to_vector(feature_array))
    weighted_points, num_distinct_points = materialize_with_count(
        points.groupBy("features").count()
    )
    if num_distinct_points > num_segments:
        assignments = _fit_best_kmeans(weighted_points, num_segments, seed).transform(
            points
        )
    else:
        assignments = points.withColumn("prediction", feature_array)
    age_score = reduce(
        operator.add,
        (F.avg(name) * bucket_index for bucket_index, name in enumerate(shares)),
    )
    mean_profile = F.struct(*(F.avg(name).alias(name) for name in shares))
    centroids = (
        assignments.groupBy("prediction")
        .agg(mean_profile.alias("centre"), age_score.alias("age"))
        .withColumn("segment", F.row_number().over(Window.orderBy("age", "prediction")))
    )
    squared_diffs = (F.pow(F.col(name) - F.col(f"centre.{name}"), 2) for name in shares)
    return assignments.join(F.broadcast(centroids), "prediction").select(
        *profiles.columns,
        "segment",
        F.sqrt(reduce(operator.add, squared_diffs)).alias("distance"),
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, num_segments: int, seed: int
) -> KMeansModel:
    """Fit k-means with several seeds; select by fewest empty clusters, then lowest training cost."""

    def fit_model(run_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=num_segments,
            maxIter=50,
            seed=run_seed,
        )
        return kmeans.fit(weighted_points)

    fit_tasks = [
        partial(fit_model, run_seed) for run_seed in range(seed, seed + _NUM_RESTARTS)
    ]
    return min(
        run_concurrently(weighted_points.sparkSession, fit_tasks),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
