"""Rank sensor-days by a multivariate anomaly score over their values, gaps and statuses.

Each day is summarized by a few features, each standardized against the sensor's own baseline. The
covariance of these z-scores is estimated across the whole fleet, and a day's score is its Mahalanobis
distance under that model. Correlated deviations, such as fewer readings and a longer gap, therefore count
as one anomaly, while an unusual combination scores high even if each deviation is small.

The feed's first and last days are incomplete, so they are compared with the same hours of the other days.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    median,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from plumeline.analytics.signal_faults import MAD_TO_DEVIATION
from plumeline.functions.clock import (
    POLL_INTERVAL,
    boundaries_crossed,
    day_of,
    midnight,
    plus_seconds,
    time_literal,
)
from plumeline.functions.columns import null_to_zero
from plumeline.functions.values import finite, in_alarm, is_good
from plumeline.operators.points import points
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint

# Minimum spread per feature, so that a small change on a very stable sensor doesn't produce
# a huge z-score. The value for level is a fraction of the sensor's median level.
MIN_SPREADS = {
    "level": 0.02,
    "variability": 0.03,
    "frozen_share": 0.05,
    "alarm_share": 0.1,
    "unusable_share": 0.1,
    "volume": 0.2,
    "longest_gap": 0.4,
}

# About one in a thousand days would score higher if the z-scores were normally distributed.
_OUTLIER_THRESHOLD = 5.0
_VARIANCE_FLOOR = 0.1

# Z-scores grow logarithmically beyond this value, which preserves their order and prevents overflow in sums.
_MAX_DEVIATION = 100.0


def tag_day_anomalies(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Return each sensor-day's ``score``, ``main_factor`` and ``position`` (rank in its plant by descending score).

    The model is fitted twice. The second fit excludes the outliers found by the first, so that
    anomalies don't contaminate the baseline.
    """
    z_scores = checkpoint(_robust_z_scores(_daily_measures(readings, master)))
    score = _fit_mahalanobis_distance(
        z_scores.where(_fit_mahalanobis_distance(z_scores) < _OUTLIER_THRESHOLD)
    )
    factors = [
        struct(F.abs(name).alias("size"), lit(name).alias("name"))
        for name in MIN_SPREADS
    ]
    top_factor = greatest(*factors)
    main_factor = when(top_factor["size"] > 0, top_factor["name"]).alias("main_factor")
    scored = z_scores.select(
        *SERIES_KEYS, "day", "points", F.round(score, 6).alias("score"), main_factor
    )
    return (
        Timeline.of(
            scored.withColumn("worst_first", -col("score")),
            ["plant"],
            ["worst_first", "type", "tag", "day"],
        )
        .sum_before(worse_days=lit(1))
        .rows.select(*scored.columns, (col("worse_days") + 1).alias("position"))
    )


def _daily_measures(readings: DataFrame, master: DataFrame) -> DataFrame:
    good_value = when(is_good(), col("value"))

    def smoothed_share(condition: Column) -> Column:
        """Return the matching share, shrunk towards zero because 1 of 2 is weaker evidence than 70 of 140."""
        return count_if(condition) / (count("*") + 5)

    return (
        points(readings, master)
        .look_back(prev_ts="ts", prev_value=good_value)
        .rows.withColumn("day", day_of("ts"))
        .select("*", inline(_comparison_windows(readings)))
        .where("counts")
        .groupBy(*SERIES_KEYS, "day", "hours", "is_judged")
        .agg(
            count("*").alias("points"),
            avg(good_value).alias("level"),
            try_divide(stddev_samp(good_value), avg(F.abs(good_value))).alias(
                "variability"
            ),
            smoothed_share(good_value == col("prev_value")).alias("frozen_share"),
            smoothed_share(is_good() & in_alarm()).alias("alarm_share"),
            smoothed_share(~is_good()).alias("unusable_share"),
            log(count("*")).alias("volume"),
            log(F.max(boundaries_crossed("prev_ts", "ts")) + POLL_INTERVAL).alias(
                "longest_gap"
            ),
        )
    )


def _comparison_windows(readings: DataFrame) -> Column:
    """Build one struct per comparison window (``hours``): a whole day, the first day and the last day.

    ``counts`` flags points that fall in the window, and ``is_judged`` flags days that are scored against it.
    """
    start_ts, end_ts = readings.agg(
        greatest(F.min("ts"), plus_seconds(F.min("run_ts"), -POLL_INTERVAL)),
        least(F.max("ts"), F.max("run_ts")),
    ).first()
    start_ts, end_ts = (time_literal(ts or datetime.min) for ts in (start_ts, end_ts))

    def time_of_day(ts: Column) -> Column:
        return ts - midnight(day_of(ts))

    is_last_day = col("day") >= day_of(end_ts)
    is_first_day = (col("day") <= day_of(start_ts)) & ~is_last_day
    windows = {
        "whole": (lit(True), ~is_first_day & ~is_last_day),
        "first": (
            is_first_day | (time_of_day(col("ts")) >= time_of_day(start_ts)),
            is_first_day,
        ),
        "last": (
            is_last_day | (time_of_day(col("ts")) <= time_of_day(end_ts)),
            is_last_day,
        ),
    }
    return array(
        *(
            struct(
                lit(window_name).alias("hours"),
                in_window.alias("counts"),
                is_scored.alias("is_judged"),
            )
            for window_name, (in_window, is_scored) in windows.items()
        )
    )


def _robust_z_scores(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the sensor's median and median absolute deviation."""
    sensor_window = Window.partitionBy(*SERIES_KEYS, "hours")
    centred = features.withColumns(
        {"usual_level": median("level").over(sensor_window)}
        | {name: col(name) - median(name).over(sensor_window) for name in MIN_SPREADS}
    )

    def standardize(name: str) -> Column:
        min_spread = MIN_SPREADS[name] * (
            F.abs("usual_level") if name == "level" else lit(1)
        )
        spread = greatest(
            MAD_TO_DEVIATION * median(F.abs(name)).over(sensor_window), min_spread
        )
        z_score = null_to_zero(finite(try_divide(name, spread)))
        return signum(z_score) * _MAX_DEVIATION * log1p(F.abs(z_score) / _MAX_DEVIATION)

    return centred.withColumns({name: standardize(name) for name in MIN_SPREADS}).where(
        "is_judged"
    )


def _fit_mahalanobis_distance(z_scores: DataFrame) -> Column:
    """Return an expression for the Mahalanobis distance from the origin, fitted to ``z_scores``."""
    names = list(MIN_SPREADS)
    second_moments = z_scores.agg(
        *(null_to_zero(finite(avg(col(a) * col(b)))) for a in names for b in names)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(second_moments, (len(names), len(names)))
    )
    whitening = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, _VARIANCE_FLOOR))
    ).T.tolist()
    components = [
        sum(col(name) * weight for name, weight in zip(names, weights))
        for weights in whitening
    ]
    return sqrt(sum(F.pow(component, 2) for component in components))
