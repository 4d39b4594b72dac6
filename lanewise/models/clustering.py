"""Clustering of routes by their hourly travel time profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_of_day
from lanewise.operators.quantiles import medians_by_part
from lanewise.operators.rows import filter_valid_readings
from lanewise.session import checkpoint_with_metrics

_HOURS = range(24)


def build_hourly_profiles(
    traffic: DataFrame, min_hours: int = 12, max_ratio: float = 3.0
) -> DataFrame:
    """Return (route_code, shape) for routes with readings in at least ``min_hours`` distinct hours of the day.

    ``shape`` has 24 values: the ratio of each hour's median duration to the route's overall median,
    capped at ``max_ratio``. Hours without readings default to 1.
    """
    medians = medians_by_part(
        filter_valid_readings(traffic, "time"), "route_code", hour_of_day(), "duration"
    )
    ratios = (
        F.coalesce(F.col("parts")[hour]["median"] / F.col("median"), F.lit(1.0))
        for hour in _HOURS
    )
    profile = F.array(*(F.least(ratio, F.lit(max_ratio)) for ratio in ratios))
    return medians.filter(F.size("parts") >= min_hours).select(
        "route_code", profile.alias("shape")
    )


def cluster_route_profiles(
    traffic: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on :func:`build_hourly_profiles` and return each route's cluster and distance to its centroid."""
    profiles, route_count = checkpoint_with_metrics(
        build_hourly_profiles(traffic), F.count("*")
    )
    if not route_count:
        return profiles.select(
            "route_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("centre_distance")
        )
    features = profiles.withColumn("features", array_to_vector("shape"))
    clustered = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster")
        .fit(features)
        .transform(features)
    )
    mean_profile = F.array(*(F.avg(F.col("shape")[hour]) for hour in _HOURS))
    # There is one centroid per cluster, so the broadcast size is bounded by ``num_clusters``.
    centroids = F.broadcast(
        clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "route_code", "cluster", distance.alias("centre_distance")
    )
