"""Forecast sensor values and waste figures as of a cutoff, with actuals for comparison."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    sin,
    sinh,
    struct,
    try_divide,
    try_element_at,
    when,
)

from plumeline.analytics.waste import WASTE_STREAM_KEY, monthly_figures
from plumeline.functions.clock import (
    HOUR,
    end_of_month_number,
    midnight,
    month_number,
    period_number,
    plus_seconds,
)
from plumeline.functions.columns import null_to_zero
from plumeline.functions.values import finite
from plumeline.models.regression import (
    feature_contribution,
    fit_per_group,
    recency_weighted_median,
    robust_weight,
)
from plumeline.operators.points import compute_hourly_means
from plumeline.schemas import SERIES_KEYS

_PROFILE_HALF_LIFE_HOURS = 21 * 24
_LEVEL_HALF_LIFE_HOURS = 60
_LEVEL_HALF_LIFE_MONTHS = 4

# A month-over-month change this many times the typical size gets half weight when fitting trend and seasonality.
_OUTLIER_CHANGE_THRESHOLD = 4


def hourly_forecast(
    readings: DataFrame, cutoff: date, hours: int = 48, min_recent_hours: int = 72
) -> DataFrame:
    """Forecast each active sensor's hourly means from midnight on ``cutoff`` as a level plus a daily profile.

    The profile is the mean deviation from the daily median for each hour of the day, which makes it robust
    to drift and level shifts. The level is estimated from the residuals. Both use the full history with
    exponentially decaying weights, and the profile also weights each day by its completeness.
    """
    start = midnight(lit(cutoff))
    age = col("age")
    mean = col("mean")
    day_window = Window.partitionBy(*SERIES_KEYS, floor(col("hour") / 24))
    is_past = age > 0
    profile_weight = when(
        is_past,
        F.pow(0.5, age / _PROFILE_HALF_LIFE_HOURS) * count("*").over(day_window) / 24,
    )
    level_weight = when(is_past, F.pow(0.5, age / _LEVEL_HALF_LIFE_HOURS))
    per_hour_of_day = (
        compute_hourly_means(
            readings.where(col("ts") < plus_seconds(start, hours * HOUR))
        )
        .repartition(*SERIES_KEYS)
        .withColumn("age", period_number(start, HOUR) - col("hour"))
        .withColumns(
            {
                "swing": profile_weight * (mean - median(mean).over(day_window)),
                "swing_weight": profile_weight,
            }
        )
        .groupBy(*SERIES_KEYS, pmod("hour", 24).alias("hour_of_day"))
        .agg(
            null_to_zero(F.sum("swing") / (F.sum("swing_weight") + 0.5)).alias(
                "profile"
            ),
            F.sum(level_weight).alias("weight"),
            F.sum(level_weight * mean).alias("weighted"),
            count_if(age.between(1, 7 * 24)).alias("recent_hours"),
            collect_list(when(~is_past, struct(-age, mean))).alias("actuals"),
        )
    )
    level = try_divide(
        F.sum(col("weighted") - col("weight") * col("profile")), F.sum("weight")
    )
    models = per_hour_of_day.groupBy(*SERIES_KEYS).agg(
        level.alias("level"),
        map_from_entries(collect_list(struct("hour_of_day", "profile"))).alias(
            "profile"
        ),
        map_from_entries(flatten(collect_list("actuals"))).alias("actuals"),
        F.sum("recent_hours").alias("recent_hours"),
    )
    hours_ahead = col("ahead")
    return (
        models.where(col("recent_hours") >= min_recent_hours)
        .withColumn("ahead", explode(sequence(lit(0), lit(hours - 1))))
        .select(
            *SERIES_KEYS,
            plus_seconds(start, hours_ahead * HOUR).alias("hour_start"),
            null_to_zero(
                finite(
                    col("level")
                    + null_to_zero(try_element_at("profile", hours_ahead % 24))
                )
            ).alias("forecast"),
            try_element_at("actuals", hours_ahead).alias("actual"),
        )
    )


def waste_forecast(
    waste: DataFrame, first_month: date, months: int = 3, min_history: int = 24
) -> DataFrame:
    """Forecast each waste stream from ``first_month`` using its trend, yearly seasonality and recent level.

    Trend and seasonality are fitted on month-over-month differences, where a level shift produces one outlier
    and a one-off error two. Outliers are down-weighted, and the level is the recency-weighted median of the
    residuals, so the model uses every observation, tolerates one-off errors and tracks level shifts. Values
    are transformed with asinh, which is log-like but defined at zero.
    """
    value = col("value")
    month = col("month")
    unit = col("unit")
    is_past = month < 0
    stream_window = Window.partitionBy(*WASTE_STREAM_KEY)
    terms = {"size": when(is_past, asinh(value / unit)), **_seasonal_features(month)}
    figures = (
        monthly_figures(waste)
        .withColumn("month", month_number("month_end") - month_number(lit(first_month)))
        .where(month < months)
        .withColumn(
            "unit",
            greatest(
                median(when(is_past & (value > 0), value)).over(stream_window) / 100,
                lit(1e-9),
            ),
        )
    )
    differences = {
        name: term - lag(term).over(stream_window.orderBy(month))
        for name, term in terms.items()
    }
    training_df = figures.withColumns(differences).withColumn(
        "trust", robust_weight("size", stream_window, _OUTLIER_CHANGE_THRESHOLD)
    )
    models = fit_per_group(
        training_df,
        WASTE_STREAM_KEY,
        "size",
        ["sine", "cosine"],
        0.01,
        weight=col("trust"),
    )
    trend_and_seasonality = null_to_zero(
        finite(
            col("intercept") * month + feature_contribution(**_seasonal_features(month))
        )
    )
    level = recency_weighted_median(
        terms["size"] - trend_and_seasonality, F.abs(month), _LEVEL_HALF_LIFE_MONTHS
    )
    forecast = greatest(
        finite(unit * sinh(col("level") + trend_and_seasonality)), lit(0.0)
    )
    return (
        figures.join(models, list(WASTE_STREAM_KEY))
        .groupBy(*models.columns, "unit")
        .agg(
            level.alias("level"),
            count_if(is_past).alias("history"),
            map_from_entries(collect_list(when(~is_past, struct(month, value)))).alias(
                "actuals"
            ),
        )
        .where(col("history") >= min_history)
        .withColumn("month", explode(sequence(lit(0), lit(months - 1))))
        .select(
            *WASTE_STREAM_KEY,
            end_of_month_number(month + month_number(lit(first_month))).alias(
                "month_end"
            ),
            forecast.alias("forecast"),
            try_element_at("actuals", month).alias("actual"),
        )
    )


def _seasonal_features(month: Column) -> dict[str, Column]:
    angle = month * (2 * math.pi / 12)
    return {"sine": sin(angle), "cosine": cos(angle)}
