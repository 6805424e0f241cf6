"""Detect signal faults in sensors that report a good status: flatlines, spikes, drift and level shifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from plumeline.functions.clock import (
    DAY,
    HOUR,
    day_of,
    exact_epoch_seconds,
    plus_seconds,
)
from plumeline.functions.iterative import segment_bounds
from plumeline.operators.medians import with_median
from plumeline.operators.points import build_good_points
from plumeline.schemas import SERIES_KEYS

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_DEVIATION = 1.4826


def flatline_runs(
    readings: DataFrame, min_points: int = 6, min_seconds: int = HOUR
) -> DataFrame:
    """Find runs of consecutive identical values for each sensor."""
    return (
        build_good_points(readings)
        .mark_runs("value", "start_ts")
        # Most runs have a single point. Filtering out each run's first point drops them before aggregation.
        .rows.where(col("ts") > col("start_ts"))
        .groupBy(*SERIES_KEYS, "start_ts")
        .agg(
            F.max("ts").alias("end_ts"),
            (count("*") + 1).alias("points"),
            F.max("value").alias("value"),
        )
        .where(
            (col("points") >= min_points)
            & (col("end_ts") >= plus_seconds("start_ts", min_seconds))
        )
    )


def spikes(
    readings: DataFrame, min_score: float = 4.0, min_points: int = 12
) -> DataFrame:
    """Find outliers by robust z-score, using each sensor's daily median and median absolute deviation."""
    timeline = build_good_points(readings).with_columns(day=day_of("ts"))
    timeline = with_median(
        timeline, "value", "day_median", per=["day"], count_as="day_points"
    )
    timeline = timeline.where(col("day_points") >= min_points)
    timeline = timeline.with_columns(distance=F.abs(col("value") - col("day_median")))
    score = try_divide("distance", MAD_TO_DEVIATION * col("usual_distance"))
    return (
        with_median(timeline, "distance", "usual_distance", per=["day"])
        .rows.select(*SERIES_KEYS, "ts", "value", "day_median", score.alias("score"))
        .where(col("score") > min_score)
    )


def drift_fit(
    readings: DataFrame, min_points: int = 30, min_days: int = 7
) -> DataFrame:
    """Fit a least-squares trend for each sensor with enough history, in a single aggregation pass."""
    has_variance = F.max("value") > F.min("value")
    covariance = covar_pop("value", "days")
    slope = try_divide(covariance, var_pop("days"))
    return (
        build_good_points(readings)
        .rows.withColumn("days", exact_epoch_seconds("ts").cast("double") / DAY)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("points"),
            avg("value").alias("mean_value"),
            when(has_variance, slope).otherwise(0.0).alias("slope_per_day"),
            when(has_variance, try_divide(slope * covariance, var_pop("value"))).alias(
                "r_squared"
            ),
            (F.max("ts") >= plus_seconds(F.min("ts"), min_days * DAY)).alias(
                "long_enough"
            ),
        )
        .where(col("long_enough") & (col("points") >= min_points))
        .drop("long_enough")
    )


def level_shift_segments(
    readings: DataFrame, min_days: int = 3, min_shift: float = 0.15
) -> DataFrame:
    """Segment each sensor's history at sustained shifts in the daily mean above the fraction ``min_shift``.

    Change point detection runs on one value per day, regardless of how many readings the sensor has.
    """
    histories = (
        build_good_points(readings)
        .rows.groupBy(*SERIES_KEYS, day_of("ts").alias("day"))
        .agg(avg("value").alias("mean"))
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(struct("day", "mean"))).alias("history"))
        .withColumn("bounds", segment_bounds(col("history.mean"), min_days, min_shift))
    )
    starts, ends = (
        F.slice("bounds", position, size("bounds") - 1) for position in (1, 2)
    )
    segments = zip_with(
        starts, ends, lambda start, end: F.slice("history", start + 1, end - start)
    )
    total = aggregate("segment.mean", lit(0.0), lambda acc, mean: acc + mean)
    return histories.select(*SERIES_KEYS, explode(segments).alias("segment")).select(
        *SERIES_KEYS,
        array_min("segment.day").alias("first_day"),
        array_max("segment.day").alias("last_day"),
        size("segment").cast("long").alias("days"),
        (total / size("segment")).alias("level"),
    )
