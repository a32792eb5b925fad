"""Cluster stations by the shape of their daily PM2.5 cycle, such as rush-hour or night peaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    hour,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from hazeline.functions.numbers import settled
from hazeline.functions.times import HOURS_PER_DAY
from hazeline.operators import kmeans
from hazeline.plans.warehouse.staging import read_readings
from hazeline.storage import checkpoint_rows


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean PM2.5 by hour of day, normalised by the average of those means.

    Only stations with readings for all 24 hours are included.
    """
    hourly_means = (
        readings.filter(col("pm2_5") > 0)
        .groupBy("station_id", hour("observed_at").alias("hour"))
        .agg(avg("pm2_5").alias("mean"))
    )
    means = sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means")
    station_means = hourly_means.groupBy("station_id").agg(
        means, avg("mean").alias("level")
    )
    profile = transform("means", lambda mean: mean / col("level")).alias("profile")
    return station_means.filter(size("means") == HOURS_PER_DAY).select(
        "station_id", profile
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each station's peak hour, k-means cluster and distance from the cluster mean."""
    profiles = checkpoint_rows(profiles)
    centroids = kmeans.fit_centroids(profiles, "profile", n_clusters)
    assignments = kmeans.with_cluster(profiles, "profile", centroids)
    mean_profile = kmeans.mean_vector("profile", HOURS_PER_DAY).alias("mean_profile")
    cluster_means = assignments.groupBy("cluster").agg(mean_profile)
    rounded_profile = transform("profile", settled)
    return assignments.join(broadcast(cluster_means), "cluster").select(
        "station_id",
        (array_position(rounded_profile, array_max(rounded_profile)) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster",
        sqrt(kmeans.squared_distance("profile", "mean_profile")).alias("distance"),
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stations with a complete daily profile into four clusters."""
    return cluster_profiles(build_daily_profiles(read_readings(spark, data_dir)))
