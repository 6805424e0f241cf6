"""The two daily reports: minutes that each tag spent in each health status and each alarm state.

The dashboard metrics depend on these rules:

* Only tags listed as sensors in the master are included. A tag listed twice has each reading counted twice.
* The time since a tag's previous reading is attributed to the state of the *later* reading, with no cap.
* Days are computed independently, so an interval that spans midnight counts towards neither day.
* Plants that share a tag name share one sequence of readings, unless ``per`` separates them.
* Timestamps are truncated to whole seconds before subtracting, and totals to whole minutes after summing.
* A state seen only on the day's first reading has null minutes, not zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lag,
    row_number,
    struct,
    when,
)

from plumeline.functions.clock import MINUTE, day_of, epoch_seconds
from plumeline.functions.columns import all_not_null
from plumeline.functions.values import alarm_label
from plumeline.operators.master import is_sensor
from plumeline.operators.rows import normalize_missing
from plumeline.operators.skew import Crowding, broadcast_if_small, lookup
from plumeline.schemas import TAG_KEYS

REPORT_KEYS = ("day", "plant", "tag")


def health_report(
    readings: DataFrame, master: DataFrame, per: Sequence[str] = ("tag",)
) -> DataFrame:
    """Compute minutes per day, plant, tag and ``status``."""
    return build_minutes_report(
        seconds_in_state(readings, master, ["status"], per), "status"
    )


def alarm_report(
    readings: DataFrame, master: DataFrame, per: Sequence[str] = ("tag",)
) -> DataFrame:
    """Compute minutes per day, plant, tag and ``alarm`` state, regardless of sensor health."""
    return build_minutes_report(
        seconds_in_state(readings, master, ["alarm"], per), "alarm"
    )


def build_minutes_report(durations: DataFrame, state_col: str) -> DataFrame:
    """Aggregate the output of :func:`seconds_in_state` to whole minutes per day, plant, tag and ``state_col``."""
    return durations.groupBy(*REPORT_KEYS, state_col).agg(
        floor(F.sum("seconds") / MINUTE).alias("minutes")
    )


def seconds_in_state(
    readings: DataFrame,
    master: DataFrame,
    state_cols: Sequence[str],
    per: Sequence[str] = ("tag",),
) -> DataFrame:
    """Compute ``seconds`` per day, plant, tag and ``state_cols`` (``status``, ``alarm`` or both).

    ``per`` lists the window partition keys: ``tag``, optionally with ``plant`` and ``type``. The join, window
    and aggregation share a single shuffle by tag. Skewed tags are pre-aggregated to one row per second
    and state, so a day of data fits in one task no matter how many analysers send the tag.
    """
    include_alarm = "alarm" in state_cols
    order_cols = [
        "ts",
        "plant",
        "type",
        "status",
        *(["value", "threshold"] if include_alarm else []),
    ]

    def add_derived_columns(df: DataFrame) -> DataFrame:
        df = df.withColumns({"day": day_of("ts"), "second": epoch_seconds("ts")})
        return df.withColumn("alarm", alarm_label()) if include_alarm else df

    def sum_durations(df: DataFrame) -> DataFrame:
        gap = col("second") - lag("second").over(
            Window.partitionBy(*per, "day").orderBy(*order_cols)
        )
        durations = df.withColumn("seconds", coalesce(gap, when(col("copies") > 1, 0)))
        return durations.groupBy(*REPORT_KEYS, *state_cols).agg(
            F.sum("seconds").alias("seconds")
        )

    valid_readings = normalize_missing(readings).where(all_not_null("ts", *TAG_KEYS))
    skew = Crowding.measure(valid_readings, ["tag"])
    non_skewed, skewed = skew.split(valid_readings)
    result = sum_durations(
        add_derived_columns(
            _join_by_tag(non_skewed, _compact_sensor_master(master, include_alarm))
        )
    )
    if skewed is None:
        return result
    _, skewed_master = skew.split(master)
    pre_aggregated = (
        add_derived_columns(
            lookup(
                skewed,
                broadcast_if_small(
                    _compact_sensor_master(skewed_master, include_alarm)
                ),
                TAG_KEYS,
            )
        )
        .groupBy("second", *REPORT_KEYS, "type", *state_cols)
        .agg(F.min(struct(*order_cols)).alias("first"), F.sum("copies").alias("copies"))
        .withColumns({name: col("first")[name] for name in order_cols})
    )
    return result.unionByName(sum_durations(pre_aggregated))


def _compact_sensor_master(master: DataFrame, with_thresholds: bool) -> DataFrame:
    """Reduce the master to at most three rows per sensor without changing the report.

    Only a reading's first master entry, the one with the lowest threshold, accrues time. The others share its
    timestamp and can only add a state with zero minutes. Duplicates are therefore counted in ``copies``,
    and the second-lowest and highest thresholds represent all those in between.
    """
    sensors = normalize_missing(master).where(is_sensor())
    if not with_thresholds:
        return sensors.groupBy(*TAG_KEYS).agg(count("*").alias("copies"))
    threshold_counts = sensors.groupBy(*TAG_KEYS, "threshold").agg(
        count("*").alias("copies")
    )

    def get_top_n(n: int, order: Column) -> DataFrame:
        ranked = threshold_counts.withColumn(
            "rank", row_number().over(Window.partitionBy(*TAG_KEYS).orderBy(order))
        )
        return ranked.where(col("rank") <= n).drop("rank")

    return (
        get_top_n(2, asc_nulls_first("threshold"))
        .union(get_top_n(1, desc_nulls_last("threshold")))
        .distinct()
    )


def _join_by_tag(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join on type and tag. Type is matched with a range predicate to keep it out of the shuffle key."""
    joined = readings.repartition("tag").join(
        sensors.withColumnRenamed("type", "listed_type"), "tag"
    )
    return joined.where(col("type").between(col("listed_type"), col("listed_type")))
