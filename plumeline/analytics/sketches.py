"""Approximate aggregates using mergeable sketches, whose size is bounded for any tag or plant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from plumeline.functions.clock import day_of, month_end
from plumeline.functions.columns import all_not_null
from plumeline.functions.values import BAD, finite, has_status, in_alarm, is_good
from plumeline.operators.master import with_threshold
from plumeline.schemas import TAG_KEYS

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p98": 0.98}

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# 2^14 registers give a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Enough counters to keep the error in a frequent tag's count below 0.1% of all rows.
_SKETCH_COUNTERS = 4096


def value_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of each tag's good values, for percentile limits and threshold reviews."""
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        readings.where(is_good() & all_not_null("ts", *TAG_KEYS))
        .groupBy(*TAG_KEYS, month_end("ts").alias("month_end"))
        .agg(
            count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def active_tags(readings: DataFrame) -> DataFrame:
    """Estimate distinct tags per plant for each day and its trailing week, plus that week's distinct bad tags.

    Readings are aggregated into daily HyperLogLog sketches; a week is the union of seven of them.
    """
    tag_hash = xxhash64("tag")  # Hash the tag because the sketch ignores empty strings.
    is_sketch_day = col("day") == col("sketched_day")

    def estimate_distinct(sketches: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches))

    return (
        readings.where(all_not_null("ts", "plant", "tag"))
        .groupBy("plant", day_of("ts").alias("sketched_day"))
        .agg(
            hll_sketch_agg(tag_hash, _HLL_LG_CONFIG_K).alias("tags"),
            hll_sketch_agg(when(has_status(BAD), tag_hash), _HLL_LG_CONFIG_K).alias(
                "bad_tags"
            ),
        )
        .withColumn(
            "day", explode(sequence("sketched_day", date_add("sketched_day", 6)))
        )
        .groupBy("plant", "day")
        .agg(
            F.max(when(is_sketch_day, hll_sketch_estimate("tags"))).alias("day_tags"),
            estimate_distinct(col("tags")).alias("week_tags"),
            estimate_distinct(col("bad_tags")).alias("week_bad_tags"),
        )
        .where(all_not_null("day_tags"))
    )


def frequent_alarm_tags(
    readings: DataFrame, master: DataFrame, k: int = 200
) -> DataFrame:
    """Find heavy hitters: tags with at least ``1 / k`` of a plant's alarm readings, with estimated counts.

    The cutoff is 75% of that share, so that sketch error can't cause false negatives.
    """
    valid_readings = readings.where(all_not_null("plant") & finite("value").isNotNull())
    return (
        with_threshold(valid_readings, master, "inner")
        .where(in_alarm())
        .groupBy("plant")
        .agg(
            count("*").alias("plant_alarms"),
            expr(f"approx_top_k(tag, {2 * k}, {max(_SKETCH_COUNTERS, 20 * k)})").alias(
                "top"
            ),
        )
        .select("plant", inline("top").alias("tag", "estimated_alarms"), "plant_alarms")
        .where(col("estimated_alarms") * k >= 0.75 * col("plant_alarms"))
    )
