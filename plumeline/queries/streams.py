"""Queries that replay the input tables through the streaming jobs, restarting them between deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import all_not_null
from plumeline.operators.rows import union_with_label, waste_as_readings
from plumeline.plans.daily_report import read_stored_reports
from plumeline.plans.maintenance import load_history
from plumeline.schemas import (
    ALARM_EVENTS,
    FEED_VOLUME,
    LANDED,
    LIVE_ALARM_EVENTS,
    PLANT_WINDOWS,
    SILENCE_ALERTS,
)
from plumeline.session import new_scratch_path
from plumeline.sources.inputs import InputFolder, read_input, read_inputs
from plumeline.sources.store import Store
from plumeline.streaming.alarm_events import start_alarm_events
from plumeline.streaming.daily_report import start_daily_report
from plumeline.streaming.feed_volume import start_feed_volume
from plumeline.streaming.ingest import start_ingest
from plumeline.streaming.latest_values import start_latest_values
from plumeline.streaming.live_alarms import start_live_alarms
from plumeline.streaming.plant_windows import start_plant_windows
from plumeline.streaming.runner import replay
from plumeline.streaming.silence_alerts import start_silence_alerts


def stream_ingest(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Run the streaming ingest and return the landed rows that end up in the store."""
    store = Store.scratch(spark)
    landing = InputFolder(spark, new_scratch_path(spark, "landing"))
    load_history(
        store, *read_inputs(spark, data_dir, "readings", "waste", "tag_master")
    )
    landing.deliver("tag_config", read_input(spark, data_dir, "tag_config"))
    landed = read_input(spark, data_dir, "landed")
    replay(
        {"landed": landed},
        landing,
        lambda: start_ingest(landing, store, drain=True),
        deliveries,
    )
    return union_with_label(
        "target",
        readings=store.readings.read().where(all_not_null("batch_id")),
        waste=waste_as_readings(store.waste.read().where(all_not_null("run_ts"))),
    ).select("target", *LANDED.names)


def stream_daily_report(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the health and alarm reports for every day that the stream has finalized."""
    return read_stored_reports(
        _replay_readings(spark, data_dir, start_daily_report, deliveries)
    )


def stream_latest_values(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each sensor's latest value, health status and alarm state."""
    return _replay_readings(
        spark, data_dir, start_latest_values, deliveries
    ).latest_values.read()


def stream_alarm_events(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each sensor's transitions into and out of the alarm state."""
    store = _replay_readings(spark, data_dir, start_alarm_events, deliveries)
    return store.alarm_events.read().select(ALARM_EVENTS.names)


def stream_threshold_updates(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the alarms raised or cleared in each run by a new reading or a threshold update."""
    store = Store.scratch(spark)
    landing = InputFolder(spark, new_scratch_path(spark, "landing"))
    load_history(store, master=read_input(spark, data_dir, "tag_master"))
    inputs = {
        name: read_input(spark, data_dir, name) for name in ("readings", "tag_config")
    }
    replay(
        inputs,
        landing,
        lambda: start_live_alarms(*map(landing.stream, inputs), store, True),
        deliveries,
    )
    return store.live_alarm_events.read().select(LIVE_ALARM_EVENTS.names)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each period of more than a day in which a sensor sent no data, and when it resumed."""
    store = _replay_readings(spark, data_dir, start_silence_alerts, deliveries)
    return store.silence_alerts.read().select(SILENCE_ALERTS.names)


def stream_plant_windows(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Count each plant's active, bad and alarming sensors in one-hour windows that slide every ten minutes."""
    store = _replay_readings(spark, data_dir, start_plant_windows, deliveries)
    return store.plant_windows.read().select(PLANT_WINDOWS.names)


def stream_feed_volume(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the total row count, good row count and arrival delay per plant and hour."""
    store = _replay_readings(spark, data_dir, start_feed_volume, deliveries)
    return store.feed_volume.read().select(FEED_VOLUME.names)


def _replay_readings(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    deliveries: int,
) -> Store:
    store = Store.scratch(spark)
    landing = InputFolder(spark, new_scratch_path(spark, "landing"))
    readings, master = read_inputs(spark, data_dir, "readings", "tag_master")
    load_history(store, master=master)
    replay(
        {"readings": readings},
        landing,
        lambda: start(landing.stream("readings"), store, drain=True),
        deliveries,
    )
    return store
