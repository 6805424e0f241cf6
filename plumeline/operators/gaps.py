"""Compute the time gap between each reading and the previous one."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from plumeline.functions.clock import MINUTE, boundaries_crossed, day_of
from plumeline.functions.columns import all_not_null
from plumeline.operators.timeline import Timeline
from plumeline.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def compute_tag_gaps(readings: DataFrame) -> DataFrame:
    """Count the second and minute boundaries crossed since the tag's previous same-day reading at any plant."""
    df = readings.select("ts", "plant", "type", "tag", "status")
    return _with_previous_ts(df, ["tag"], ["ts", "plant", "type", "status"]).select(
        *df.columns,
        boundaries_crossed("prev_ts", "ts").alias("gap_seconds"),
        boundaries_crossed("prev_ts", "ts", MINUTE).alias("gap_minutes"),
    )


def compute_feed_gaps(readings: DataFrame) -> DataFrame:
    """Add the timestamp of the previous same-day reading from any tag, to detect feed-wide gaps."""
    df = readings.select("ts", "plant", "type", "tag")
    return _with_previous_ts(df, [], df.columns)


def _with_previous_ts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``prev_ts``, partitioned by ``keys`` and day.

    Range partitioning cannot split identical rows, so heavily duplicated rows are counted instead of sorted.
    Only one copy needs the lag; the remaining duplicates use their own ``ts`` as ``prev_ts``.
    """
    timeline = Timeline.of(
        df.where(all_not_null("ts")).withColumn("day", day_of("ts")),
        [*keys, "day"],
        order,
    )
    if not timeline.piled:
        return timeline.look_back(prev_ts="ts").rows.select(*df.columns, "prev_ts")
    row_counts = timeline.crowded.groupBy(timeline.crowded.columns).count()
    originals = (
        replace(timeline, crowded=row_counts.drop("count")).look_back(prev_ts="ts").rows
    )
    duplicates = row_counts.select(
        *df.columns, col("ts").alias("prev_ts"), (col("count") - 1).alias("times")
    )
    return originals.select(*df.columns, "prev_ts").union(
        _replicate_rows(duplicates.where(col("times") > 0))
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row by its ``times`` count, in chunks so that a large count is distributed across tasks."""
    chunk_starts = sequence(lit(1), "times", lit(_COPIES_PER_CHUNK))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn("start", explode(chunk_starts)).repartition(
        num_partitions, *df.columns, "start"
    )
    copy_indices = sequence(
        "start", least("times", col("start") + _COPIES_PER_CHUNK - 1)
    )
    return chunks.withColumn("copy", explode(copy_indices)).drop(
        "times", "start", "copy"
    )
