"""Streaming alerts for sensors that have stopped reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.clock import (
    DAY,
    day_of,
    plus_seconds,
    time_literal,
    week_start,
)
from plumeline.operators.points import select_series_readings
from plumeline.operators.rows import collect_scalar
from plumeline.operators.timeline import Timeline
from plumeline.schemas import BOOLEAN, SERIES_KEYS, SILENCE_ALERTS, extend
from plumeline.sources.store import Store
from plumeline.streaming.runner import BatchStateTable, start_stream

_STATE_SCHEMA = extend(SILENCE_ALERTS, overdue=BOOLEAN, was_overdue=BOOLEAN)


def start_silence_alerts(
    readings: DataFrame, store: Store, drain: bool = False, patience: int = DAY
) -> StreamingQuery:
    """Start a stream that upserts an alert into ``store.silence_alerts`` for each gap over ``patience`` seconds.

    An alert opens as soon as other sensors' run timestamps advance past the timeout. Its
    ``resumed_ts`` is set when the sensor reports again.
    """
    folder = store.stream_folder("silence_alerts")
    state = BatchStateTable(folder, _STATE_SCHEMA)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_state = state.save(
            batch_id, update_silence_state(state.before(batch_id), batch_df, patience)
        )
        changed_alerts = new_state.where(
            col("overdue") & (~col("was_overdue") | col("resumed_ts").isNotNull())
        )
        store.silence_alerts.upsert(
            changed_alerts.withColumn("week", week_start(day_of("last_heard_ts"))),
            [*SERIES_KEYS, "last_heard_ts"],
        )

    return start_stream(readings, handle_batch, folder, drain)


def update_silence_state(
    prev_state: DataFrame, readings: DataFrame, patience: int
) -> DataFrame:
    """Return each sensor's open reporting gap (its state), plus any overdue gaps closed by this batch."""
    open_gaps = prev_state.where(col("resumed_ts").isNull()).select(
        *SERIES_KEYS, "last_heard_ts", "overdue"
    )
    heartbeats = open_gaps.union(
        select_series_readings(readings).select(*SERIES_KEYS, "run_ts", lit(False))
    )
    latest_run_ts = collect_scalar(heartbeats, F.max("last_heard_ts"))
    if latest_run_ts is None:
        return prev_state
    return (
        Timeline.of(
            heartbeats.withColumnRenamed("overdue", "was_overdue"),
            SERIES_KEYS,
            ["last_heard_ts"],
        )
        .keep_greatest("was_overdue")
        .look_ahead(resumed_ts="last_heard_ts")
        .with_columns(
            overdue=coalesce("resumed_ts", time_literal(latest_run_ts))
            > plus_seconds("last_heard_ts", patience)
        )
        .rows.where(col("overdue") | col("resumed_ts").isNull())
    )
