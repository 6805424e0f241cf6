"""Emit an event whenever a sensor enters or leaves the alarm state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.clock import time_literal
from plumeline.functions.columns import is_true, all_not_null
from plumeline.functions.values import in_alarm, is_good
from plumeline.operators.master import get_min_thresholds
from plumeline.operators.points import select_series_readings
from plumeline.operators.timeline import Timeline
from plumeline.schemas import ALARM_EVENTS, BOOLEAN, SERIES_KEYS, TAG_KEYS, extend
from plumeline.sources.store import Store
from plumeline.streaming.runner import BatchStateTable, start_stream

_STATE_SCHEMA = extend(ALARM_EVENTS, alarmed=BOOLEAN, is_latest=BOOLEAN)


def start_alarm_events(
    readings: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that appends ``raised`` and ``cleared`` events to ``store.alarm_events`` exactly once."""
    stream_dir = store.stream_folder("alarm_events")
    state_table = BatchStateTable(stream_dir, _STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        master_df = store.tag_master.read_existing()
        state_df = state_table.save(
            batch_id,
            update_alarm_state(state_table.before(batch_id), batch_df, master_df),
        )
        store.alarm_events.overwrite_partitions(
            state_df.where(all_not_null("event")).withColumn("batch_id", lit(batch_id))
        )

    return start_stream(readings, process_batch, stream_dir, drain)


def update_alarm_state(
    previous_state_df: DataFrame, readings: DataFrame, master_df: DataFrame
) -> DataFrame:
    """Return the batch's ``event`` rows, plus a row per sensor with its latest ``ts`` and ``alarmed`` state.

    Good readings are processed in arrival order. Events can't be retracted, so a reading is skipped unless
    it is newer than all preceding ones. The previous state is included as an initial row with a null
    ``run_ts``. The last accepted row is therefore the earliest arrival with the latest ``ts`` so far,
    which can be found with a single running maximum.
    """
    initial_state_df = previous_state_df.where("is_latest").select(
        *SERIES_KEYS, "ts", "alarmed"
    )
    good_df = (
        select_series_readings(readings)
        .where(is_good())
        .select(*SERIES_KEYS, "run_ts", "ts", (-col("value")).alias("negated"))
    )
    combined_df = good_df.unionByName(initial_state_df, allowMissingColumns=True)
    timeline = Timeline.of(
        combined_df, SERIES_KEYS, ["run_ts", "ts", "negated"], spread_by=TAG_KEYS
    )
    if timeline.piled:
        timeline = timeline.keep_greatest("alarmed")

    value = (-col("negated")).alias("value")
    last_accepted = col("last")
    arrival_priority = time_literal(datetime.max) - coalesce(
        "run_ts", time_literal(datetime.min)
    )
    candidate = struct("ts", arrival_priority.alias("earliness"), "alarmed", value)
    is_accepted = ~is_true(col("ts") <= last_accepted["ts"])
    was_alarmed = coalesce(last_accepted["alarmed"], in_alarm(last_accepted["value"]))
    is_alarmed = when(is_accepted, coalesce("alarmed", in_alarm(value))).otherwise(
        was_alarmed
    )
    is_transition = all_not_null("run_ts") & (is_alarmed != was_alarmed)
    return (
        timeline.max_before_and_next({"last": candidate}, {"next_ts": "ts"})
        .lookup(get_min_thresholds(master_df), "inner")
        .with_columns(
            ts=greatest("ts", last_accepted["ts"]),
            value=value,
            alarmed=is_alarmed,
            event=when(is_transition, when(is_alarmed, "raised").otherwise("cleared")),
            is_latest=col("next_ts").isNull(),
        )
        .rows.where(all_not_null("event") | col("is_latest"))
        .select(_STATE_SCHEMA.names)
    )
