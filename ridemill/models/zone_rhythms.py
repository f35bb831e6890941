"""Cluster zones by hourly pickup profile, such as commuter, office or nightlife."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.operators.zones import filter_by_zones
from ridemill.scratch import materialize

_MAX_ITERATIONS = 1000
_MAX_STARTS = 50


def compute_hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Compute the share of pickups in hours 0 to 23 for each zone in `zones` with at least `min_trips` pickups."""
    hourly_df = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            F.col("pulocationid").alias("locationid"),
            F.hour("pickup_datetime").alias("hour_no"),
        )
        .agg(trips_counted())
    )
    shares_sql = ", ".join(
        f"sum(if(hour_no = {hour}, trips, 0)) / sum(trips)" for hour in range(24)
    )
    return (
        filter_by_zones(hourly_df, zones, "locationid")
        .groupBy("locationid")
        .agg(F.expr("sum(trips) AS pickups"), F.expr(f"array({shares_sql}) AS profile"))
        .withColumnRenamed("pickups", "trips")
        .filter(F.col("trips") >= min_trips)
    )


def cluster_zones_by_rhythm(
    trips: DataFrame, zones: DataFrame, k: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return the zone profiles with a `cluster_no`, numbered in order of each cluster's minimum zone ID.

    K-means runs to convergence. A single run can end in a poor local optimum, so the best of `num_runs` is kept.
    """
    profiles_df = materialize(
        compute_hourly_profiles(trips, zones).sortWithinPartitions("locationid")
    )
    if profiles_df.select("profile").distinct().count() <= k:
        clustered_df = profiles_df.withColumn("cluster", F.col("profile"))
    else:
        clustered_df = _fit_best_kmeans(
            profiles_df.withColumn("features", array_to_vector("profile")), k, num_runs
        )
    cluster_ids_df = (
        clustered_df.groupBy("cluster")
        .agg(F.min("locationid").alias("least"))
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("least")))
    )
    return clustered_df.join(cluster_ids_df, "cluster").select(
        "locationid", "trips", "profile", "cluster_no"
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, num_runs: int) -> DataFrame:
    """Add `cluster` from the lowest-cost run, retrying with new seeds and more init steps if a cluster is empty."""
    kmeans = KMeans(k=k, tol=1e-9, maxIter=_MAX_ITERATIONS, predictionCol="cluster")
    for first_seed in range(0, _MAX_STARTS, num_runs):
        kmeans.setInitSteps(2 + first_seed)
        models = [
            kmeans.setSeed(seed).fit(features_df)
            for seed in range(first_seed, first_seed + num_runs)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if sum(size > 0 for size in best_model.summary.clusterSizes) == k:
            return best_model.transform(features_df)
    raise RuntimeError(f"k-means found no {k} clusters in {_MAX_STARTS} starts")
