"""Cluster stations by the shape of their daily temperature curve.

Stations in direct sunlight have a sharp midday peak, so they form a separate cluster.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.search import array_literal_sql
from aneroid.operators.register import with_local_time
from aneroid.operators.series import plausible_temperatures

_HOURS = 24
_MIN_STARTS = 3
_MAX_STARTS = 30
_MAX_ITERATIONS = 1000


def daily_profiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the centred mean temperature by local hour for each station with all 24 hours."""
    return (
        with_local_time(plausible_temperatures(readings), stations)
        .groupBy("station_id", "local_hour")
        .agg(F.expr("double(sum(ds1820_temp)) / count(*)").alias("temp"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("local_hour", "temp")))["temp"].alias(
                "means"
            )
        )
        .filter(F.size("means") == _HOURS)
        .withColumn(
            "level", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / _HOURS
        )
        .selectExpr(
            "station_id", "transform(means, mean -> round(mean - level, 12)) AS profile"
        )
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def _fit_k_means(profiles: DataFrame, k: int) -> list[list[float]]:
    """Return the best centroids of several runs, trying more seeds while a cluster is empty."""
    features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=1e-9, seed=seed).fit(features)
        )
        best_model = min(models, key=_model_sort_key)
        if len(models) >= _MIN_STARTS and _model_sort_key(best_model)[0] == -k:
            break
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def fit_centroids(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Return each k-means ``centre``, or the distinct profiles if there are at most ``k``."""
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    if len(centroids) > k:
        centroids = _fit_k_means(profiles, k)
    by_amplitude = sorted(
        centroids, key=lambda centroid: (max(centroid) - min(centroid), centroid)
    )
    centroids_sql = array_literal_sql(by_amplitude, "array<array<double>>")
    return profiles.sparkSession.sql(
        f"SELECT pos + 1 AS cluster_no, col AS centre FROM posexplode({centroids_sql})"
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of each profile's nearest centroid, and the ``distance`` to it."""
    squared_diffs = (
        "zip_with(profile, cluster.centre, (own, typical) -> pow(own - typical, 2))"
    )
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    candidates = f"transform(clusters, cluster -> struct({distance} AS distance, cluster.cluster_no))"
    return (
        profiles.withColumn(
            "clusters", centroids.select(F.collect_list(F.struct("*"))).scalar()
        )
        .withColumn("nearest", F.expr(f"array_min({candidates})"))
        .select(*profiles.columns, "nearest.cluster_no", "nearest.distance")
    )
