"""Threshold history, point-in-time alarm reports and impact analysis of pending edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct, when

from plumeline.functions.clock import MINUTE, day_of
from plumeline.functions.columns import all_not_null
from plumeline.functions.values import (
    alarm_label,
    finite,
    in_alarm,
    is_good,
    nan_to_null,
)
from plumeline.operators.master import get_min_thresholds
from plumeline.operators.points import (
    seconds_since_same_day,
    select_series_readings,
    deduplicate_points,
)
from plumeline.operators.rows import normalize_missing
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS, TAG_KEYS


def threshold_history(tag_config: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) from tag master edits, ignoring no-op edits."""
    setting = struct("sub_type", "threshold")
    return (
        Timeline.of(
            normalize_missing(tag_config).where(all_not_null(*TAG_KEYS)),
            TAG_KEYS,
            ["run_ts"],
        )
        .keep_greatest("threshold", "sub_type")
        .look_back(setting_before=setting)
        .where(~setting.eqNullSafe(col("setting_before")))
        .sum_before(older_versions=lit(1))
        .look_ahead(valid_to="run_ts")
        .rows.select(
            *TAG_KEYS,
            (col("older_versions") + 1).cast("int").alias("version"),
            "sub_type",
            "threshold",
            col("run_ts").alias("valid_from"),
            "valid_to",
        )
    )


def alarm_report_as_of(readings: DataFrame, tag_config: DataFrame) -> DataFrame:
    """Compute daily alarm minutes per sensor, using the threshold in effect at each reading's timestamp.

    The as-of join unions edits into each tag's timeline as rows with a null plant and forward-fills
    the threshold, which avoids joining every reading to every version of its tag.
    """
    edits = tag_config.where(all_not_null(*TAG_KEYS)).select(
        *TAG_KEYS, col("run_ts").alias("ts"), nan_to_null("threshold").alias("value")
    )
    is_edit = col("plant").isNull()
    return (
        deduplicate_points(
            select_series_readings(readings).unionByName(
                edits, allowMissingColumns=True
            ),
            spread_by=TAG_KEYS,
        )
        .look_back(prev_ts="ts")
        .regroup(TAG_KEYS, ties=["plant"])
        .look_back(in_force=when(is_edit, struct(col("value").alias("threshold"))))
        .rows.where(~is_edit)
        .groupBy(
            day_of("ts").alias("day"),
            *SERIES_KEYS,
            alarm_label("value", "in_force.threshold").alias("alarm"),
        )
        .agg(floor(F.sum(seconds_since_same_day("prev_ts")) / MINUTE).alias("minutes"))
    )


def threshold_change_impact(
    readings: DataFrame, master: DataFrame, tag_config: DataFrame
) -> DataFrame:
    """Compare historical alarms under the old and new thresholds for each sensor whose threshold would change."""
    latest_threshold = F.max(struct("run_ts", finite("threshold").alias("threshold")))[
        "threshold"
    ]
    changes = (
        tag_config.groupBy(*TAG_KEYS)
        .agg(latest_threshold.alias("new_threshold"))
        .join(
            get_min_thresholds(master).withColumnRenamed("threshold", "old_threshold"),
            list(TAG_KEYS),
            "left",
        )
        .where(~col("old_threshold").eqNullSafe(col("new_threshold")))
    )
    exceeds_old = in_alarm("value", "old_threshold")
    exceeds_new = in_alarm("value", "new_threshold")
    group_keys = [*SERIES_KEYS, "old_threshold", "new_threshold"]
    return (
        deduplicate_points(select_series_readings(readings), spread_by=TAG_KEYS)
        .where(is_good())
        .lookup(changes, "inner")
        .rows.groupBy(*group_keys, day_of("ts"))
        .agg(
            count("*").alias("points"),
            count_if(exceeds_old).alias("old_alarms"),
            count_if(exceeds_new).alias("new_alarms"),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("points", "old_alarms", "new_alarms")
            ),
            count_if((col("old_alarms") > 0) != (col("new_alarms") > 0)).alias(
                "changed_days"
            ),
        )
    )
