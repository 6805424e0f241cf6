"""Operations on ``start_ts`` to ``end_ts`` intervals: detecting outages, merging overlaps and counting events.

Each uses a time-ordered sweep instead of a range join, which would pair every interval with every
event for the same plant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit

from plumeline.functions.clock import MICROS_PER_SECOND, MINUTE, micros_between
from plumeline.functions.columns import is_true, null_to_zero, all_not_null
from plumeline.operators.medians import with_median
from plumeline.operators.skew import lookup
from plumeline.operators.timeline import Timeline
from plumeline.session import checkpoint

MIN_OUTAGE_DURATION = 30 * MINUTE
OUTAGE_GAP_MULTIPLIER = 3


def find_outages(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the outages between each key's distinct timestamps, with the columns from :func:`flag_outages`."""
    timestamps = df.where(all_not_null(*keys, time_col)).select(*keys, time_col)
    return flag_outages(
        Timeline.of(timestamps, keys, [time_col]).keep_greatest()
    ).rows.where("is_hole")


def flag_outages(timeline: Timeline) -> Timeline:
    """Add the gap before each row, and set ``is_hole`` if it exceeds both the absolute and per-key thresholds.

    ``gap`` and ``usual_gap`` (the key's lower median gap) are in microseconds.
    """
    (time_col,) = timeline.order
    gaps = timeline.look_back(start_ts=time_col).with_columns(
        end_ts=col(time_col), gap=micros_between("start_ts", time_col)
    )
    threshold = greatest(
        col("usual_gap") * OUTAGE_GAP_MULTIPLIER,
        lit(MIN_OUTAGE_DURATION * MICROS_PER_SECOND),
    )
    return with_median(gaps, "gap", "usual_gap", lower=True).with_columns(
        is_hole=col("gap") > threshold
    )


def label_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Label each group of transitively overlapping or adjacent intervals with its earliest start.

    ``tiebreakers`` distinguishes intervals with the same key and start time.
    """
    timeline = Timeline.of(intervals, keys, ["start_ts", *tiebreakers]).max_before(
        _reach="end_ts"
    )
    labelled = timeline.mark_sections(
        ~is_true(col("start_ts") <= col("_reach")), output_col
    ).rows
    return labelled.withColumn(output_col, col(output_col)["start_ts"]).drop("_reach")


def count_events_within(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the count of events with the same key between ``start_ts`` (exclusive) and ``end_ts`` (inclusive).

    Computed as the difference between the cumulative counts at the two endpoints. ``intervals`` is read twice.
    """
    endpoints = intervals.select(
        *keys,
        explode(array("start_ts", "end_ts")).alias("_at"),
        lit(0).alias("_events"),
    )
    by_timestamp = endpoints.union(events.select(*keys, time_col, lit(1))).groupBy(
        *keys, "_at"
    )
    event_counts = checkpoint(by_timestamp.agg(F.sum("_events").alias("_events")))
    running_counts = (
        Timeline.of(event_counts, keys, ["_at"]).sum_before(_earlier="_events").rows
    )
    joined = intervals
    for endpoint in ("start_ts", "end_ts"):
        endpoint_counts = running_counts.select(
            *keys,
            col("_at").alias(endpoint),
            (col("_earlier") + col("_events")).alias(f"_{endpoint}"),
        )
        joined = lookup(joined, endpoint_counts, [*keys, endpoint], "left")
    return joined.select(
        *intervals.columns,
        null_to_zero(col("_end_ts") - col("_start_ts")).alias(output_col),
    )
