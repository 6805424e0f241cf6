"""Hourly data volume and latency per plant, used to detect a failing feed before it shows up in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.clock import (
    HOUR,
    arrived_on_time,
    boundaries_crossed,
    day_of,
    floor_time,
    week_start,
)
from plumeline.functions.values import is_good
from plumeline.schemas import LONG, extend
from plumeline.session import checkpoint
from plumeline.sources.store import Store
from plumeline.sources.table import Table
from plumeline.streaming.runner import start_stream


def start_feed_volume(
    readings: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that updates ``store.feed_volume``, aggregated by plant and hour of ``run_ts``.

    Each batch stores its partial counts, then totals are recomputed for the affected weeks. There is no
    watermark, so a run is counted no matter how late it arrives.
    """
    stream_dir = store.stream_folder("feed_volume")
    partial_counts = Table(
        stream_dir,
        "partial_counts",
        extend(store.feed_volume.schema, batch_id=LONG),
        ["week"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint(
            batch_df.groupBy("plant", floor_time("run_ts", HOUR).alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(is_good()).alias("good_rows"),
                count_if(~arrived_on_time()).alias("missed_report"),
                F.max(boundaries_crossed("ts", "run_ts")).alias("max_delay_seconds"),
            )
            .withColumns(
                {"week": week_start(day_of("hour_start")), "batch_id": lit(batch_id)}
            )
        )
        affected_weeks = partial_counts.partitions_of(counts_df)
        partial_counts.begin_batch(batch_id, affected_weeks)
        partial_counts.append(counts_df)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("row_count", "good_rows", "missed_report")
        )
        store.feed_volume.overwrite_partitions(
            partial_counts.read(affected_weeks)
            .groupBy("week", "plant", "hour_start")
            .agg(*sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds"))
        )

    return start_stream(readings, process_batch, stream_dir, drain)
