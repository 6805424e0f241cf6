"""Permit compliance for continuous monitoring: valid daily averages within limits, and regular calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from plumeline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    boundaries_crossed,
    day_of,
    floor_time,
    micros_between,
    month_end,
)
from plumeline.functions.columns import is_true, all_not_null
from plumeline.functions.values import CALIBRATING, has_status, in_alarm, is_good
from plumeline.operators.medians import with_median
from plumeline.operators.points import points
from plumeline.schemas import SERIES_KEYS


def daily_limit_compliance(
    readings: DataFrame, master: DataFrame, min_capture: float = 0.75
) -> DataFrame:
    """Count valid daily averages and exceedances per month for each sensor that has a threshold.

    Limits apply to averages, not individual readings. Validity depends on the sensor's cadence (its
    median sampling interval). An hour is valid if at least two thirds of its actual or expected points,
    whichever is greater, are good. A day is valid if the ratio of valid to expected reporting hours is
    at least ``min_capture``, and its average weights the valid hours equally. A sensor with a single
    point has no cadence and therefore no valid days.
    """
    sensor_cols = [*SERIES_KEYS, "threshold", "cadence"]

    def count_expected_points(seconds: int) -> Column:
        return greatest(F.round(seconds * MICROS_PER_SECOND / col("cadence")), lit(1))

    hour_is_valid = 3 * count_if(is_good()) >= 2 * greatest(
        count("*"), count_expected_points(HOUR)
    )
    day_is_valid = all_not_null("cadence") & (
        count("hour_mean") >= min_capture * least(count_expected_points(DAY), lit(24))
    )
    timeline = (
        points(readings, master)
        .where(all_not_null("threshold"))
        .look_back(prev_ts="ts")
    )
    return (
        with_median(
            timeline.with_columns(gap=micros_between("prev_ts", "ts")),
            "gap",
            "cadence",
            lower=True,
        )
        .rows.groupBy(*sensor_cols, floor_time("ts", HOUR).alias("hour_start"))
        .agg(when(hour_is_valid, avg(when(is_good(), col("value")))).alias("hour_mean"))
        .groupBy(*sensor_cols, day_of("hour_start").alias("day"))
        # Round so that floating-point summation order cannot push a mean that equals the limit above it.
        .agg(when(day_is_valid, F.round(avg("hour_mean"), 9)).alias("day_mean"))
        .groupBy(*SERIES_KEYS, "threshold", month_end("day").alias("month_end"))
        .agg(
            count("*").alias("reported_days"),
            count("day_mean").alias("valid_days"),
            count_if(in_alarm("day_mean")).alias("days_over_limit"),
            F.max("day_mean").alias("highest_day_mean"),
        )
    )


def calibration_log(readings: DataFrame, max_gap: int = 2 * DAY) -> DataFrame:
    """Return one row per calibration, with the sensor's downtime and the resulting shift in value.

    A calibration is a run of consecutive calibrating points at most ``max_gap`` seconds apart. A large
    ``shift`` between the previous and next good values indicates that the sensor was out of calibration.
    """
    good_point = when(is_good(), struct("ts", "value"))
    is_continuation = col("was_calibrating") & (
        boundaries_crossed("prev_ts", "ts") <= max_gap
    )
    return (
        points(readings)
        .look_back(
            before=good_point, prev_ts="ts", was_calibrating=has_status(CALIBRATING)
        )
        .look_ahead(after=good_point)
        .mark_sections(~is_true(is_continuation), "start_ts")
        .rows.where(has_status(CALIBRATING))
        .groupBy(*SERIES_KEYS, "start_ts", "before", "after")
        .agg(count("*").alias("points"))
        .select(
            *SERIES_KEYS,
            "start_ts",
            col("after.ts").alias("resumed_ts"),
            "points",
            boundaries_crossed("start_ts", "after.ts").alias("seconds_out"),
            (col("after.value") - col("before.value")).alias("shift"),
        )
    )
