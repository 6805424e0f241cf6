"""Threshold exceedance analytics: alarm duration, concurrency and chattering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from plumeline.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    midnight,
    period_number,
    period_start,
    plus_seconds,
)
from plumeline.functions.columns import is_true, all_not_null
from plumeline.functions.values import in_alarm
from plumeline.operators.points import build_good_points
from plumeline.schemas import SERIES_KEYS


def alarm_episodes(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Build the compliance register: each run of consecutive good points above the threshold, with its peak."""
    first_peak_ts = F.min(struct(-col("value"), "ts"))["ts"]
    return (
        build_good_points(readings, master)
        .where(all_not_null("threshold"))
        .look_ahead(cleared_ts=when(~in_alarm(), col("ts")))
        .rows.where(in_alarm())
        # Within a series, cleared_ts uniquely identifies an episode.
        .groupBy(*SERIES_KEYS, "threshold", "cleared_ts")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("points"),
            F.max("value").alias("peak_value"),
            first_peak_ts.alias("peak_ts"),
        )
        .select(
            *SERIES_KEYS,
            "start_ts",
            "last_ts",
            "cleared_ts",
            "points",
            "threshold",
            "peak_value",
            "peak_ts",
        )
    )


def peak_concurrent_alarms(
    readings: DataFrame, master: DataFrame, max_hold: int = HOUR
) -> DataFrame:
    """Return the peak concurrent alarm count and its timestamp per plant and day, to detect alarm floods.

    Each alarm emits +1 at its start and -1 at its end. The cumulative sum is computed within each
    minute and then across minutes, so no single task has to sort a full day for a large plant.
    """
    alarms = (
        build_good_points(readings, master)
        .where(all_not_null("threshold"))
        .look_ahead(next_ts="ts")
        .rows.where(in_alarm())
        .select(
            "plant",
            "ts",
            least("next_ts", plus_seconds("ts", max_hold)).alias("end_ts"),
        )
        .withColumn("day", explode(sequence(day_of("ts"), day_of("end_ts"))))
    )
    is_start = col("step") == 1
    deltas = (
        alarms.withColumn("step", explode(array(lit(1), lit(-1))))
        .withColumn(
            "at",
            when(is_start, greatest("ts", midnight("day"))).otherwise(col("end_ts")),
        )
        .where(day_of("at") == col("day"))
        .groupBy("plant", "day", "at")
        .agg(
            F.sum("step").alias("step"),
            bool_or(col("at") == col("ts")).alias("is_point"),
        )
        .withColumn("minute", period_number("at", MINUTE))
    )
    # Negate the counts so a single min() finds both the highest count and its earliest timestamp.
    minute_peaks = (
        deltas.withColumn(
            "depth",
            -F.sum("step").over(
                Window.partitionBy("plant", "day", "minute").orderBy("at")
            ),
        )
        .groupBy("plant", "day", "minute")
        .agg(
            F.sum("step").alias("step"),
            F.min(when(col("is_point"), struct("depth", "at"))).alias("best"),
        )
    )
    opening_count = F.sum("step").over(
        Window.partitionBy("plant", "day").orderBy("minute")
    ) - col("step")
    peak = F.min(struct("depth", "best.at"))
    return (
        minute_peaks.withColumn("depth", col("best.depth") - opening_count)
        .where(all_not_null("depth"))
        .groupBy("plant", "day")
        .agg((-peak["depth"]).alias("peak_alarms"), peak["at"].alias("peak_ts"))
    )


def deadband_alarm_counts(
    readings: DataFrame, master: DataFrame, clear_ratio: float = 0.95
) -> DataFrame:
    """Count daily alarm activations per sensor, with and without a deadband.

    A deadband alarm clears only at or below ``clear_ratio`` times the threshold. It holds its state
    inside the band, so the last value outside the band determines that state.
    """
    is_above = in_alarm()
    is_outside_band = is_above | (col("value") <= col("threshold") * clear_ratio)
    return (
        build_good_points(readings, master)
        .where(col("threshold") > 0)
        .look_back(was_above=is_above, was_latched=when(is_outside_band, is_above))
        .rows.where(is_above & ~is_true(col("was_above")))
        .groupBy(*SERIES_KEYS, day_of("ts").alias("day"))
        .agg(
            count("*").alias("plain_raises"),
            count_if(~is_true(col("was_latched"))).alias("deadband_raises"),
        )
    )


def rolling_mean(
    readings: DataFrame, master: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compute each sensor's rolling mean of hourly means and its ratio to the threshold.

    Hours without data are excluded rather than treated as zero.
    """
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    rolling_avg = avg("mean").over(trailing_window)
    return (
        build_good_points(readings, master)
        .rows.groupBy(*SERIES_KEYS, period_number("ts", HOUR).alias("hour"))
        .agg(avg("value").alias("mean"), F.min("threshold").alias("threshold"))
        .select(
            *SERIES_KEYS,
            period_start("hour", HOUR).alias("hour_start"),
            count("*").over(trailing_window).alias("hours"),
            rolling_avg.alias("rolling_mean"),
            try_divide(rolling_avg, "threshold").alias("threshold_ratio"),
        )
    )
