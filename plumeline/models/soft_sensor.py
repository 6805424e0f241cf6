"""Soft sensor that estimates a failed analyser's readings from the other analysers on the same stack."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, median, when

from plumeline.functions.clock import HOUR, midnight, period_number, period_start
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.text import quantity_of, station_of
from plumeline.functions.values import EMISSION_TYPE, finite
from plumeline.models.regression import (
    fit_per_group,
    recency_weighted_median,
    robust_weight,
)
from plumeline.operators.points import compute_hourly_means
from plumeline.session import checkpoint

STACK_KEYS = ("plant", "station")

_RIDGE_PENALTY = 0.05
_LEVEL_HALF_LIFE_HOURS = 48

# A training hour gets half weight when an analyser's deviation is this many times its typical size.
_OUTLIER_SCALE = 6


def soft_sensor_estimates(
    readings: DataFrame,
    cutoff: date,
    target: str = "SO2",
    inputs: Sequence[str] = ("NOX", "DUST"),
    min_hours: int = 48,
) -> DataFrame:
    """Estimate hourly ``target`` values from ``cutoff`` on, using a per-stack linear model trained on earlier data.

    Coefficients are fitted on deviations from the daily median and applied relative to recency-weighted
    levels, so both are robust to analyser recalibration during the training period. All training hours
    are used, with outliers down-weighted.
    """
    quantities = [target, *inputs]
    emissions = readings.where(
        (col("type") == EMISSION_TYPE) & quantity_of().isin(quantities)
    )
    hourly_means = checkpoint(
        compute_hourly_means(emissions)
        .groupBy("plant", station_of().alias("station"), "hour")
        .agg(
            *(
                F.max(when(quantity_of() == name, col("mean"))).alias(name)
                for name in quantities
            )
        )
        .where(all_not_null(*inputs))
    )
    is_past = col("hour") < period_number(midnight(lit(cutoff)), HOUR)
    models = _train(
        hourly_means.where(is_past & all_not_null(target)), target, inputs
    ).where(col("hours") >= min_hours)
    predicted_deviation = sum(
        col(f"weight_swing_{name}") * (col(name) - col(f"level_{name}"))
        for name in inputs
    )
    return (
        hourly_means.where(~is_past)
        .join(models, list(STACK_KEYS))
        .select(
            *STACK_KEYS,
            period_start("hour", HOUR).alias("hour_start"),
            (col(f"level_{target}") + null_to_zero(finite(predicted_deviation))).alias(
                "estimate"
            ),
            col(target).alias("actual"),
        )
    )


def _train(hourly_means: DataFrame, target: str, inputs: Sequence[str]) -> DataFrame:
    quantities = [target, *inputs]
    stack_window = Window.partitionBy(*STACK_KEYS)
    day_window = Window.partitionBy(*STACK_KEYS, floor(col("hour") / 24))
    deviations = {
        f"swing_{name}": col(name) - median(name).over(day_window)
        for name in quantities
    }
    training_df = hourly_means.withColumns(deviations).withColumn(
        "age", F.max("hour").over(stack_window) - col("hour")
    )
    return fit_per_group(
        training_df.withColumn(
            "trust",
            least(
                *(
                    robust_weight(column, stack_window, _OUTLIER_SCALE)
                    for column in deviations
                )
            ),
        ),
        STACK_KEYS,
        f"swing_{target}",
        [f"swing_{name}" for name in inputs],
        _RIDGE_PENALTY,
        count("*").alias("hours"),
        *(
            recency_weighted_median(name, col("age"), _LEVEL_HALF_LIFE_HOURS).alias(
                f"level_{name}"
            )
            for name in quantities
        ),
        weight=col("trust"),
    )
