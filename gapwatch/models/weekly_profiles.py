"""Cluster watched tables by their failure rate on each weekday."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.times import weekday
from gapwatch.operators.trends import flag_failed_days
from gapwatch.workspace import checkpoint_eagerly


def build_weekly_profiles(
    checks: DataFrame, watch_list: DataFrame, min_days: int = 14
) -> DataFrame:
    """Return Saturday-to-Friday failure rates for tables checked on at least `min_days` days."""

    def failure_rate(weekday_index: int) -> Column:
        failed = F.when(
            F.col("weekday") == weekday_index, F.col("failed").cast("double")
        )
        return F.coalesce(F.avg(failed), F.lit(0.0))

    return (
        flag_failed_days(checks, watch_list)
        .withColumn("weekday", weekday(F.col("check_day")))
        .groupBy("tbl_name")
        .agg(
            F.array(*map(failure_rate, range(7))).alias("profile"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_profiles(
    profiles: DataFrame, max_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Assign each profile a k-means `cluster`. Identical profiles always share a cluster."""
    features_df = checkpoint_eagerly(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # Spark's k-means fails unless `k` is at least 2 and initialisation finds `k` distinct points.
    k = features_df.select("profile").distinct().limit(max_clusters).count()
    if k < 2:
        return features_df.drop("features").withColumn("cluster", F.lit(0))
    kmeans = KMeans(k=k, initSteps=5, seed=seed, tol=0.01, predictionCol="cluster")
    return kmeans.fit(features_df).transform(features_df).drop("features")
