"""Cluster stations into types, such as traffic or rural, by their daily nitrogen dioxide profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr

from airshed.sinks.files import write_output
from airshed.workspace import materialize, run_concurrently

_HOURS = 24


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return 24 hourly means, normalised by their average, for each station with data in every local hour.

    Stations with values large enough to overflow the sum are excluded.
    """
    return (
        readings.filter("nitrogen_dioxide > 0")
        .groupBy("station_id", expr("hour(local_time) AS hour"))
        .agg(expr("avg(nitrogen_dioxide) AS mean"))
        .groupBy("station_id")
        .agg(
            expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            expr("avg(mean) AS level"),
        )
        .filter(f"size(means) = {_HOURS} AND level < double('infinity')")
        .selectExpr("station_id", "transform(means, mean -> mean / level) AS profile")
    )


def cluster_stations(
    readings: DataFrame, output_dir: str, k: int = 4, num_runs: int = 5
) -> DataFrame:
    """Return each station's `cluster` and `distance` to its centroid. Writes the centroids to `centres`.

    K-means can converge to a poor local optimum, so the best of `num_runs` initialisations is kept.
    """
    profiles = materialize(compute_daily_profiles(readings))
    assignments = (
        profiles.selectExpr("*", "0 AS cluster")
        if profiles.isEmpty()
        else _assign_best_kmeans_clusters(profiles, k, num_runs)
    )
    mean_profile = array(*(expr(f"avg(profile[{hour}])") for hour in range(_HOURS)))
    centroids = assignments.groupBy("cluster").agg(
        expr("count(*) AS stations"), mean_profile.alias("centre")
    )
    centroids = write_output(centroids, output_dir, "centres")
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # There is only one centroid per cluster, so they are safe to broadcast.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "station_id", "cluster", f"{distance} AS distance"
    )


def _assign_best_kmeans_clusters(
    profiles: DataFrame, k: int, num_runs: int
) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimators = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
