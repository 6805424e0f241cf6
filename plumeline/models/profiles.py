"""Identify operating patterns by clustering standardized daily sensor profiles, independent of level and scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from plumeline.operators.points import compute_hourly_means
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint

HOURS = 24
MAX_ITERATIONS = 500

# Days whose hourly means vary by no more than this are treated as constant and excluded.
_FLAT_RANGE = 1e-6


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``profile`` of z-scored hourly means for each non-constant sensor-day with all 24 hours."""
    day = date_from_unix_date(floor(col("hour") / HOURS).cast("int"))
    daily_stats = (
        compute_hourly_means(readings)
        .groupBy(*SERIES_KEYS, day.alias("day"))
        .agg(
            sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
            avg("mean").alias("level"),
            stddev_pop("mean").alias("spread"),
        )
        .where(
            (size("means") == HOURS)
            & (array_max("means") - array_min("means") > _FLAT_RANGE)
        )
    )
    profile = transform(
        "means", lambda mean: nanvl((mean - col("level")) / col("spread"), lit(0.0))
    )
    return daily_stats.select(*SERIES_KEYS, "day", profile.alias("profile"))


def assign_clusters(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile to a ``cluster`` using k-means."""
    vectors = checkpoint(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if vectors.isEmpty():
        return vectors.withColumn("cluster", lit(0)).drop("features")
    model = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        seed=1,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the clusters did not settle in {MAX_ITERATIONS} iterations"
        )
    return model.transform(vectors).drop("features")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return one row per cluster with its centroid (``mean_profile``) and sensor-day count."""
    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS)))
    return clustered.groupBy("cluster").agg(
        count("*").alias("sensor_days"), centroid.alias("mean_profile")
    )


def distances_to_means(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each sensor-day's profile to its cluster centroid.

    ``centroids`` has one row per cluster and is broadcast.
    """
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster").select(
        *SERIES_KEYS, "day", "cluster", distance.alias("distance")
    )
