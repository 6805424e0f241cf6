"""Streaming daily status and alarm reports, written when each day closes at 06:30 the next morning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.clock import (
    REPORT_TIME,
    arrived_on_time,
    day_of,
    plus_seconds,
    report_day,
)
from plumeline.functions.columns import is_true
from plumeline.operators.rows import collect_distinct_days, collect_scalar
from plumeline.operators.time_in_state import seconds_in_state
from plumeline.plans.daily_report import store_report
from plumeline.schemas import LONG, DATE, READINGS, columns, extend
from plumeline.session import checkpoint, run_concurrently
from plumeline.sources.store import Store
from plumeline.sources.table import Table
from plumeline.streaming.runner import BatchStateTable, start_stream


def start_daily_report(
    readings: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that reports each day once, using the rows that arrived before its deadline.

    Days are closed based on ``run_ts``. A watermark on ``ts`` would let a single sensor with a fast clock
    close the day for all sensors. Rows for open days are buffered in a table rather than the state store,
    because they are as large as the input and are read only once.
    """
    stream_dir = store.stream_folder("daily_report")
    buffer_table = Table(
        stream_dir, "waiting", extend(READINGS, batch_id=LONG, day=DATE), ["day"]
    )
    state_table = BatchStateTable(stream_dir, columns(closed_day=DATE))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = state_table.before(batch_id)
        closed_days_df = batch_df.select(
            report_day(plus_seconds("run_ts", -REPORT_TIME)).alias("closed_day")
        ).union(previous_state_df)
        state_df = state_table.save(
            batch_id, closed_days_df.agg(F.max("closed_day").alias("closed_day"))
        )
        previous_closed_day, closed_day = (
            collect_scalar(df, F.max("closed_day"))
            for df in (previous_state_df, state_df)
        )
        was_closed, is_closed = (
            is_true(col("day") <= cutoff)
            for cutoff in (previous_closed_day, closed_day)
        )

        on_time_df = batch_df.where(arrived_on_time()).withColumns(
            {"batch_id": lit(batch_id), "day": day_of("ts")}
        )
        buffer_table.begin_batch(batch_id)
        buffer_table.append(on_time_df.where(~is_closed))
        if closed_day != previous_closed_day:
            _write_reports(
                buffer_table.read()
                .unionByName(on_time_df)
                .where(is_closed & ~was_closed),
                store,
            )
            # Retain the rows of days closed by this batch in case the batch is retried.
            buffer_table.delete(was_closed)

    return start_stream(readings, process_batch, stream_dir, drain)


def _write_reports(readings: DataFrame, store: Store) -> None:
    durations_df = checkpoint(
        seconds_in_state(
            readings, store.tag_master.read_existing(), ["status", "alarm"]
        )
    )
    days = collect_distinct_days(durations_df)
    run_concurrently(
        store.spark,
        lambda: store_report(store, "status", durations_df, days),
        lambda: store_report(store, "alarm", durations_df, days),
    )
