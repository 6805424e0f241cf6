"""Sensor health metrics and plant-level rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from plumeline.functions.clock import (
    DAY,
    HOUR,
    boundaries_crossed,
    day_of,
    epoch_seconds,
    week_start,
)
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.values import (
    BAD,
    GOOD,
    WASTE_SUB_TYPE,
    alarm_label,
    has_status,
)
from plumeline.operators.points import points, seconds_since_same_day
from plumeline.operators.rows import apply_case_insensitive_collation
from plumeline.operators.time_in_state import health_report
from plumeline.schemas import SERIES_KEYS


def case_insensitive_health_report(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Build the health report, emulating a database collation that ignores case and trailing spaces."""
    sensors = apply_case_insensitive_collation(master).where(
        col("sub_type") != WASTE_SUB_TYPE.lower()
    )
    return health_report(apply_case_insensitive_collation(readings), sensors)


def series_time_in_state(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Sum seconds per sensor, day, status and alarm state, to distinguish real alarms from sensor faults."""
    return (
        points(readings, master)
        .look_back(prev_ts="ts")
        .rows.groupBy(
            *SERIES_KEYS,
            day_of("ts").alias("day"),
            "status",
            alarm_label().alias("alarm")
        )
        .agg(
            count("*").alias("points"),
            null_to_zero(F.sum(seconds_since_same_day("prev_ts"))).alias("seconds"),
        )
    )


def held_status_seconds(readings: DataFrame, max_hold: int = HOUR) -> DataFrame:
    """Sum seconds per sensor, day and status, forward-filling each status for up to ``max_hold`` seconds.

    Unlike the daily report, this carries statuses across midnight and does not attribute long gaps to any state.
    """
    start, end = col("start"), col("end")
    day_start = col("day_number") * DAY
    return (
        points(readings)
        .with_columns(start=epoch_seconds("ts"))
        .look_ahead(next_start="start")
        .rows.withColumn("end", least("next_start", start + max_hold))
        .where(end > start)
        .withColumn(
            "day_number", explode(sequence(floor(start / DAY), floor((end - 1) / DAY)))
        )
        .groupBy(
            *SERIES_KEYS,
            date_from_unix_date(col("day_number").cast("int")).alias("day"),
            "status"
        )
        .agg(
            F.sum(least(end, day_start + DAY) - greatest(start, day_start)).alias(
                "seconds"
            )
        )
    )


def sensor_reliability(readings: DataFrame) -> DataFrame:
    """Compute each sensor's failure and repair counts, mean time between failures and mean time to repair."""
    is_down = has_status(BAD)
    was_down = col("was_down")
    gap_seconds = boundaries_crossed("prev_ts", "ts")
    return (
        points(readings)
        .look_back(prev_ts="ts", was_down=is_down)
        .rows.groupBy(*SERIES_KEYS)
        .agg(
            count_if(is_down & ~was_down).alias("failures"),
            count_if(~is_down & was_down).alias("repairs"),
            null_to_zero(F.sum(when(~is_down, gap_seconds))).alias("up_seconds"),
            null_to_zero(F.sum(when(is_down, gap_seconds))).alias("down_seconds"),
        )
        .withColumn("mtbf_seconds", try_divide("up_seconds", "failures"))
        .withColumn("mttr_seconds", try_divide("down_seconds", "repairs"))
    )


def availability_rollup(health: DataFrame) -> DataFrame:
    """Compute the fraction of good minutes in a health report by day and plant, by day, by plant and overall."""
    levels = array(*(lit(level) for level in ("day_plant", "day", "plant", "all")))
    cube = health.cube("day", "plant").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        null_to_zero(F.sum(when(has_status(GOOD), col("minutes")))).alias(
            "good_minutes"
        ),
        null_to_zero(F.sum("minutes")).alias("total_minutes"),
    )
    # cube() returns no rows for empty input, so add the grand total row explicitly.
    totals = (
        cube.unionByName(
            health.sparkSession.range(1).select(lit("all").alias("level")),
            allowMissingColumns=True,
        )
        .groupBy("level", "day", "plant")
        .agg(
            *(
                null_to_zero(F.sum(col_name)).alias(col_name)
                for col_name in ("good_minutes", "total_minutes")
            )
        )
    )
    availability = try_divide("good_minutes", "total_minutes").alias("availability")
    return totals.select(
        "level", "day", "plant", "good_minutes", "total_minutes", availability
    )


def worst_tags(health: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the tags with the most bad minutes per plant and week. Each task emits only its local ``top_n``."""
    rank_window = Window.partitionBy("week_start", "plant").orderBy(
        desc("bad_minutes"), "tag"
    )
    return (
        health.where(has_status(BAD) & all_not_null("plant") & (col("minutes") > 0))
        .groupBy(week_start("day").alias("week_start"), "plant", "tag")
        .agg(F.sum("minutes").alias("bad_minutes"), count("*").alias("bad_days"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select("week_start", "plant", "position", "tag", "bad_minutes", "bad_days")
    )
