"""Resampling of irregular readings: hourly statistics, daily means, ten-minute grid alignment and interpolation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from plumeline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    POLL_INTERVAL,
    day_of,
    epoch_seconds,
    floor_time,
    micros_between,
    next_period_number,
    period_start,
    plus_seconds,
)
from plumeline.functions.values import is_good
from plumeline.operators.points import build_good_points, points
from plumeline.schemas import SERIES_KEYS


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, first and last of each sensor's good values per clock hour."""
    good_value = when(is_good(), col("value"))
    good_ts = when(is_good(), col("ts"))
    return (
        points(readings)
        .rows.groupBy(*SERIES_KEYS, floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("points"),
            count(good_value).alias("good_points"),
            F.min(good_value).alias("min_value"),
            F.max(good_value).alias("max_value"),
            avg(good_value).alias("mean_value"),
            min_by("value", good_ts).alias("first_value"),
            max_by("value", good_ts).alias("last_value"),
        )
    )


def daily_time_weighted_mean(readings: DataFrame, max_hold: int = HOUR) -> DataFrame:
    """Compute each sensor's daily time-weighted mean.

    Each good value is weighted by the time until the next point or midnight, capped at ``max_hold`` seconds.
    """
    start, seconds = col("start"), col("seconds")
    return (
        points(readings)
        .with_columns(start=epoch_seconds("ts"))
        .look_ahead(next_start="start")
        .rows.withColumn(
            "seconds",
            least(col("next_start") - start, DAY - pmod(start, DAY), lit(max_hold)),
        )
        .where(is_good() & (seconds > 0))
        .groupBy(*SERIES_KEYS, day_of("ts").alias("day"))
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            (F.sum(col("value") * seconds) / F.sum(seconds)).alias("weighted_mean"),
        )
    )


def align_to_grid(
    readings: DataFrame, step: int = POLL_INTERVAL, max_hold: int = HOUR
) -> DataFrame:
    """Forward-fill each sensor's good values onto a ``step``-second grid, expiring them after ``max_hold`` seconds.

    Each point is exploded into only the grid timestamps it covers, which avoids building and joining a full grid.
    """
    expiry_ts = least("next_ts", plus_seconds("ts", max_hold))
    return (
        build_good_points(readings)
        .look_ahead(next_ts="ts")
        .rows.withColumns(
            {
                "first": next_period_number("ts", step),
                "last": next_period_number(expiry_ts, step) - 1,
            }
        )
        .withColumn(
            "mark",
            explode(when(col("first") <= col("last"), sequence("first", "last"))),
        )
        .select(
            *SERIES_KEYS,
            period_start("mark", step).alias("grid_ts"),
            col("ts").alias("source_ts"),
            "value",
        )
    )


def interpolate_bad_points(readings: DataFrame, max_span: int = 6 * HOUR) -> DataFrame:
    """Linearly interpolate each unusable point between good neighbours at most ``max_span`` seconds apart."""
    good_point = when(is_good(), struct("ts", "value"))
    span_micros = micros_between("before.ts", "after.ts")
    value_delta = col("after.value") - col("before.value")
    interpolated_value = col("before.value") + value_delta * (
        micros_between("before.ts", "ts") / span_micros
    )
    return (
        points(readings)
        .look_back(before=good_point)
        .look_ahead(after=good_point)
        .rows.where(~is_good())
        .select(
            *SERIES_KEYS,
            "ts",
            "status",
            col("before.ts").alias("before_ts"),
            col("after.ts").alias("after_ts"),
            when(span_micros <= max_span * MICROS_PER_SECOND, interpolated_value).alias(
                "estimate"
            ),
        )
    )
