"""Cross-sensor analytics: flow-weighted emissions, correlations within a station and tag alias detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plumeline.functions.clock import HOUR, day_of, plus_seconds
from plumeline.functions.text import quantity_of, station_of
from plumeline.functions.values import EMISSION_TYPE, is_good
from plumeline.operators.components import connected_components
from plumeline.operators.points import (
    build_good_points,
    compute_hourly_means,
    select_series_readings,
    deduplicate_points,
)
from plumeline.operators.skew import lookup
from plumeline.schemas import SERIES_KEYS

FLOW_QUANTITY = "FLOW"

# Hourly means with a range below this are treated as constant, so their correlation is undefined.
_FLAT_RANGE = 1e-9


def flow_weighted_emissions(readings: DataFrame, max_age: int = 2 * HOUR) -> DataFrame:
    """Compute daily emission loads: concentration times the stack's latest flow within ``max_age`` seconds."""
    stack_keys = ["plant", "station"]
    emissions = select_series_readings(readings).where(
        (col("type") == EMISSION_TYPE) & col("tag").contains(".")
    )
    load = col("value") * col("flow.value")
    return (
        deduplicate_points(
            emissions.withColumn("station", station_of()),
            keys=[*SERIES_KEYS, "station"],
            spread_by=stack_keys,
        )
        .where(is_good())
        .with_columns(is_concentration=quantity_of() != FLOW_QUANTITY)
        .regroup(stack_keys, ties=["is_concentration"])
        .look_back(flow=when(~col("is_concentration"), struct("ts", "value")))
        .rows.where(
            col("is_concentration") & (col("ts") <= plus_seconds("flow.ts", max_age))
        )
        .groupBy(*SERIES_KEYS, "station", day_of("ts").alias("day"))
        .agg(
            count("*").alias("points"),
            avg(load).alias("mean_load"),
            try_divide(F.sum(load), F.sum("flow.value")).alias("flow_weighted_mean"),
        )
        .drop("station")
    )


def station_correlations(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the correlation of hourly means for each pair of sensors in a station.

    The hour is part of the self-join key, which spreads a large station across partitions.
    Tags with fewer than ``min_hours`` hours are filtered out before the join.
    """
    hourly_means = (
        compute_hourly_means(readings.where(col("tag").contains(".")))
        .withColumn("own_hours", count("*").over(Window.partitionBy(*SERIES_KEYS)))
        .where(col("own_hours") >= min_hours)
        .withColumn("station", station_of())
    )
    join_keys = ["plant", "type", "station", "hour"]
    left, right = (
        hourly_means.select(
            *join_keys, col("tag").alias(f"tag_{side}"), col("mean").alias(side)
        )
        for side in "ab"
    )
    both_vary = least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) >= _FLAT_RANGE
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right.hint("merge"), join_keys)
        .where(col("tag_a") < col("tag_b"))
        .groupBy("plant", "type", "tag_a", "tag_b")
        .agg(
            count("*").alias("hours"), when(both_vary, correlation).alias("correlation")
        )
        .where(col("hours") >= min_hours)
    )


def alias_groups(readings: DataFrame, window_size: int = 8) -> DataFrame:
    """Group tags that logged the same signal, directly or through a chain of renames.

    Two tags are linked if they share ``window_size`` consecutive points with equal timestamps and values,
    unless the value is constant. Each window is shuffled as its last timestamp and a 128-bit fingerprint.
    A tag links only to the smallest tag with that fingerprint, so the edge count is linear, not quadratic.
    """
    values = col("trail.value")
    fingerprint_window = Window.partitionBy("print_a", "print_b", "ts", "plant", "type")
    edges = (
        build_good_points(readings)
        .with_trail("trail", struct("ts", "value"), window_size)
        .rows.where(
            (size("trail") == window_size) & (array_min(values) < array_max(values))
        )
        .select(
            *SERIES_KEYS,
            "ts",
            *(xxhash64(lit(salt), "trail").alias(f"print_{salt}") for salt in "ab"),
        )
        .withColumn("least_tag", F.min("tag").over(fingerprint_window))
        .where(col("tag") != col("least_tag"))
        .select(
            struct(*SERIES_KEYS).alias("a"),
            struct("plant", "type", col("least_tag").alias("tag")).alias("b"),
        )
    )
    members = connected_components(edges).select(
        "node.*", col("root.tag").alias("group_tag")
    )
    group_keys = ["plant", "type", "group_tag"]
    group_sizes = members.groupBy(*group_keys).agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, group_keys).select(
        *SERIES_KEYS, "group_tag", "group_size"
    )
