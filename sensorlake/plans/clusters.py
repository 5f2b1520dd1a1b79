"""Cluster sensors into site types by their daily air quality profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, floor, lit, when

from sensorlake.functions import clock
from sensorlake.functions.measures import weighted_mean
from sensorlake.operators import ordered
from sensorlake.operators.windows import sound_rows
from sensorlake.session import materialize
from sensorlake.sources.datasets import load

# The four six-hour bands of the day, starting at midnight.
AQI_BAND_COLUMNS = ("aqi_night", "aqi_morning", "aqi_afternoon", "aqi_evening")
NUM_CLUSTERS = 4

# K-means has converged when at most this fraction of sensors would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 100


def build_daily_profiles(aggregates: DataFrame) -> DataFrame:
    """Compute each sensor's mean AQI per band, imputing empty bands with its overall mean."""
    band = floor(
        clock.hour_of_window(col("event_time_millis")) / (24 // len(AQI_BAND_COLUMNS))
    )
    overall_mean = weighted_mean("avg_air_quality")

    def compute_band_mean(band_index: int) -> Column:
        weight = when(col("band") == band_index, col("event_count"))
        return coalesce(
            F.sum(col("avg_air_quality") * weight) / F.sum(weight), overall_mean
        )

    band_means = [
        compute_band_mean(band_index).alias(name)
        for band_index, name in enumerate(AQI_BAND_COLUMNS)
    ]
    return (
        sound_rows(aggregates)
        .withColumn("band", band)
        .groupBy("sensor_id")
        .agg(*band_means)
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the cluster ID of the centroid nearest to a profile by Euclidean distance."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow({band} - double('{coordinate}'), 2)"
            for band, coordinate in zip(AQI_BAND_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return expr(f"array_min(array({', '.join(candidates)})).cluster")


def cluster_profiles(profiles_df: DataFrame, kinds: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each profile a ``cluster`` using k-means, initialized with equal-sized groups by total AQI.

    Unlike random initialization, this is deterministic, and the result is at least as compact as
    the initial split. Each iteration runs one aggregation, which returns ``kinds`` centroids.
    """
    order_by = [expr(" + ".join(AQI_BAND_COLUMNS)), "sensor_id"]
    ranked_df = materialize(
        ordered.with_running_totals(
            profiles_df, [], order_by, {"rank": ordered.count_aggregate()}
        )
    )
    sensor_count = ranked_df.count()
    group_size, remainder = divmod(sensor_count, kinds)
    group_ends = [
        group * group_size + min(group, remainder) for group in range(1, kinds)
    ]
    cluster = sum(((col("rank") > end).cast("int") for end in group_ends), lit(0))

    centroid = array(*map(avg, AQI_BAND_COLUMNS)).alias("centre")
    previous_cluster = lit(-1)
    for _ in range(_MAX_ITERATIONS):
        assigned_df = ranked_df.withColumns(
            {"cluster": cluster, "previous": previous_cluster}
        )
        reassigned_count = expr("count_if(cluster <> previous)").alias("moved")
        cluster_stats = (
            assigned_df.groupBy("cluster").agg(centroid, reassigned_count).collect()
        )
        if (
            sum(row["moved"] for row in cluster_stats)
            <= _CONVERGENCE_THRESHOLD * sensor_count
        ):
            # Return the previous assignment: it is the one just shown to be stable under its own centroids.
            return ranked_df.select(
                *profiles_df.columns, previous_cluster.alias("cluster")
            )
        previous_cluster = cluster
        cluster = _nearest_centroid(
            {row["cluster"]: row["centre"] for row in cluster_stats}
        )
    raise RuntimeError(f"the clusters have not settled after {_MAX_ITERATIONS} passes")


def site_kinds(aggregates: DataFrame, kinds: int = NUM_CLUSTERS) -> DataFrame:
    return cluster_profiles(build_daily_profiles(aggregates), kinds)


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four site types by their night, morning, afternoon and evening air quality.

    Returns one row per sensor with its four band means and its ``cluster``, from 0 to 3.
    """
    return site_kinds(load(spark, data_dir, "sensor_aggregates"))
