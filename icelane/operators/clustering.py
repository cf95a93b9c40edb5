"""K-means clustering on an array column."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.session import run_concurrently, get_parallelism
from icelane.sources.filesystem import materialize

MAX_ITERATIONS = 300
CONVERGENCE_TOLERANCE = 1e-9


def k_means(
    df: DataFrame, key_column: str, features_column: str, k: int, restarts: int = 4
) -> DataFrame:
    """Add each row's `cluster` and its `distance` to the cluster centroid.

    K-means can converge to a poor local optimum, so the best of several restarts is used. Rows are
    partitioned and sorted by `key_column` before initialization, so results are deterministic.
    """
    spark = df.sparkSession
    df = materialize(df, "points")
    (num_features,) = df.select(F.size(features_column)).first() or (None,)
    if num_features is None:
        return df.selectExpr("*", "int(NULL) AS cluster", "double(NULL) AS distance")

    points_df = df.withColumn("_vector", array_to_vector(F.col(features_column)))
    sorted_df = points_df.repartition(
        get_parallelism(spark), key_column
    ).sortWithinPartitions(key_column)

    def fit_model(seed: int):
        # The default solver fails when there are fewer than k distinct points.
        estimator = KMeans(
            k=k, solver="row", featuresCol="_vector", predictionCol="cluster", seed=seed
        )
        return (
            estimator.setInitSteps(k)
            .setMaxIter(MAX_ITERATIONS)
            .setTol(CONVERGENCE_TOLERANCE)
            .fit(sorted_df)
        )

    models = run_concurrently(
        spark, [partial(fit_model, seed) for seed in range(restarts)]
    )
    # Round costs to ten significant digits so that floating-point noise cannot break ties.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(f"k-means has not converged in {MAX_ITERATIONS} steps")
    clustered_df = (
        best_model.transform(points_df).drop("_vector").withMetadata("cluster", {})
    )
    centroid_sql = ", ".join(
        f"avg({features_column}[{i}])" for i in range(num_features)
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.expr(f"array({centroid_sql}) AS _mean")
    )
    squared_distance_sql = " + ".join(
        f"pow({features_column}[{i}] - _mean[{i}], 2)" for i in range(num_features)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        *clustered_df.columns, f"sqrt({squared_distance_sql}) AS distance"
    )
