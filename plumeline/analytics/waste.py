"""Monthly waste analytics: trends, rankings and a scorecard combining waste with sensor metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    try_divide,
    year,
)

from plumeline.functions.clock import end_of_month_number, month_end, month_number
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.values import finite, in_alarm, is_good
from plumeline.operators.periods import fill_missing_periods
from plumeline.operators.points import points
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint

WASTE_STREAM_KEY = ("plant", "tag")


def monthly_figures(waste: DataFrame) -> DataFrame:
    """Return the maximum finite ``value`` per waste stream and ``month_end``, to avoid double-counting."""
    valid_waste = waste.where(
        all_not_null(*WASTE_STREAM_KEY) & finite("value").isNotNull()
    )
    return valid_waste.groupBy(
        *WASTE_STREAM_KEY, month_end("month_end").alias("month_end")
    ).agg(F.max("value").alias("value"))


def monthly_trend(waste: DataFrame) -> DataFrame:
    """Compare each waste stream month over month and year over year. Missing months have a null value."""
    monthly_values = monthly_figures(waste).select(
        *WASTE_STREAM_KEY, month_number("month_end").alias("month"), "value"
    )
    stream_window = Window.partitionBy(*WASTE_STREAM_KEY).orderBy("month")
    ytd_window = Window.partitionBy(
        *WASTE_STREAM_KEY, floor(col("month") / 12)
    ).orderBy("month")
    return fill_missing_periods(monthly_values, WASTE_STREAM_KEY, "month").select(
        *WASTE_STREAM_KEY,
        end_of_month_number("month").alias("month_end"),
        "value",
        lag("value", 1).over(stream_window).alias("previous_month"),
        lag("value", 12).over(stream_window).alias("previous_year"),
        F.sum("value").over(ytd_window).alias("year_to_date"),
    )


def yearly_ranking(waste: DataFrame) -> DataFrame:
    """Rank each plant's waste streams by yearly tonnage, with cumulative shares to prioritize reductions."""
    group_keys = ["year", "plant"]
    total = col("total")
    totals = checkpoint(
        monthly_figures(waste)
        .where(col("value") > 0)
        .groupBy(year("month_end").alias("year"), *WASTE_STREAM_KEY)
        .agg(F.round(F.sum("value"), 6).alias("total"))
    )
    return (
        Timeline.of(
            totals.withColumn("largest_first", -total),
            group_keys,
            ["largest_first", "tag"],
        )
        .sum_before(streams_ahead=lit(1), tonnes_ahead=total)
        .lookup(totals.groupBy(*group_keys).agg(F.sum(total).alias("plant_total")))
        .rows.select(
            *totals.columns,
            (col("streams_ahead") + 1).cast("int").alias("position"),
            try_divide(total, "plant_total").alias("share"),
            try_divide(col("tonnes_ahead") + total, "plant_total").alias(
                "cumulative_share"
            ),
        )
    )


def plant_month_scorecard(
    readings: DataFrame, master: DataFrame, waste: DataFrame, plants: DataFrame
) -> DataFrame:
    """Build one dashboard row per known plant and month with sensor, health and alarm counts and total waste."""
    count_exprs = {
        "sensors": lit(1),
        "points": count("*"),
        "good_points": count_if(is_good()),
        "alarm_points": count_if(is_good() & in_alarm()),
    }
    sensor_counts = (
        points(readings, master)
        .rows.groupBy(*SERIES_KEYS, month_end("ts").alias("month_end"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        sensor_counts.unionByName(monthly_figures(waste), allowMissingColumns=True)
        .groupBy("plant", "month_end")
        .agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in count_exprs),
            F.sum("value").alias("waste_total"),
        )
        .join(plants, "plant")
        .select("plant", "month_end", "plant_code", *count_exprs, "waste_total")
    )
