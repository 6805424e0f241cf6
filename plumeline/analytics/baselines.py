"""Per-sensor baseline and standard deviation, estimated by sigma clipping until convergence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    sqrt,
    struct,
)

from plumeline.functions.columns import is_true
from plumeline.functions.iterative import ROUNDING_TOLERANCE, clip_outliers
from plumeline.functions.values import finite
from plumeline.operators.points import build_good_points
from plumeline.operators.skew import Crowding
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint


def clipped_baseline(
    readings: DataFrame, num_stddevs: float = 3.0, min_points: int = 30
) -> DataFrame:
    """Compute each sensor's baseline, spread and suggested alarm threshold (``baseline + num_stddevs * spread``).

    Each sensor's values are aggregated into a histogram, which almost always fits in one task and is
    clipped by a UDF. The few oversized histograms are clipped with iterative distributed passes.
    """
    timeline = build_good_points(readings).map(
        lambda df: df.groupBy(*SERIES_KEYS, "value").agg(count("*").alias("copies"))
    )
    small_histograms = timeline.quiet
    large_histograms = None
    if timeline.crowded is not None:
        histograms = checkpoint(timeline.crowded)
        single_task_histograms, large_histograms = Crowding.measure(
            histograms, SERIES_KEYS
        ).split(histograms)
        small_histograms = small_histograms.union(single_task_histograms)
    clipped = _clip_with_udf(small_histograms, num_stddevs)
    if large_histograms is not None:
        clipped = clipped.unionByName(_clip_iteratively(large_histograms, num_stddevs))
    suggested_threshold = col("baseline") + num_stddevs * col("spread")
    return clipped.where(col("points") >= min_points).withColumn(
        "suggested_threshold", suggested_threshold
    )


def _clip_with_udf(histograms: DataFrame, num_stddevs: float) -> DataFrame:
    bins = sort_array(collect_list(struct("value", "copies")))
    return (
        histograms.groupBy(*SERIES_KEYS)
        .agg(F.sum("copies").alias("points"), bins.alias("bars"))
        .withColumn(
            "clipped", clip_outliers(col("bars.value"), col("bars.copies"), num_stddevs)
        )
        .select(*SERIES_KEYS, "points", "clipped.*")
    )


def _clip_iteratively(histograms: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip large histograms with repeated distributed aggregations.

    A sensor's retained values always form a contiguous range, so each pass only narrows two bounds.
    The bounds table has one row per skewed sensor, so it is small enough to broadcast.
    """
    weight = col("copies")
    offset = col("value") - col("origin")
    max_deviation = finite(col("spread") * num_stddevs * (1 + ROUNDING_TOLERANCE))

    def is_outlier(col_name: str) -> Column:
        return is_true(
            F.abs(col(col_name) - col("origin") - col("mean")) > max_deviation
        )

    def filter_within_bounds(bounds: DataFrame) -> DataFrame:
        joined = histograms.join(broadcast(bounds), list(SERIES_KEYS))
        return joined.where(col("value").between(col("low"), col("high")))

    # Center on the mode of the retained values before summing, to avoid losing precision with large offsets.
    bounds_aggs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        max_by("value", weight).alias("origin"),
    ]
    mean, mean_square = (
        F.sum(term * weight) / F.sum(weight) for term in (offset, offset * offset)
    )
    moment_aggs = [
        F.sum(weight).alias("kept"),
        mean.alias("mean"),
        sqrt(mean_square - mean * mean).alias("spread"),
    ]

    bounds = histograms.groupBy(*SERIES_KEYS).agg(
        F.sum(weight).alias("points"), *bounds_aggs
    )
    while True:
        stats = checkpoint(
            filter_within_bounds(bounds).groupBy(*bounds.columns).agg(*moment_aggs)
        )
        if stats.where(is_outlier("low") | is_outlier("high")).isEmpty():
            baseline = col("origin") + col("mean")
            return stats.select(
                *SERIES_KEYS, "points", "kept", baseline.alias("baseline"), "spread"
            )
        bounds = (
            filter_within_bounds(stats)
            .where(~is_outlier("value"))
            .groupBy(*SERIES_KEYS, "points")
            .agg(*bounds_aggs)
        )
