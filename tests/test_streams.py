"""Test streaming output between deliveries and the idempotency of micro-batch replays."""

from datetime import date
from pathlib import Path

import pytest

from plumeline.plans.daily_report import read_stored_reports
from plumeline.plans.maintenance import load_history
from plumeline.schemas import LANDED, READINGS, TAG_CONFIG, TAG_MASTER
from plumeline.streaming.alarm_events import start_alarm_events
from plumeline.streaming.daily_report import start_daily_report
from plumeline.streaming.feed_volume import start_feed_volume
from plumeline.streaming.ingest import start_ingest
from plumeline.streaming.latest_values import start_latest_values
from plumeline.streaming.live_alarms import start_live_alarms
from plumeline.streaming.plant_windows import start_plant_windows
from plumeline.streaming.silence_alerts import start_silence_alerts
from tests.support import parse_ts, list_data_files, make_df, reading, collect_sorted


def delete_last_checkpoint_commit(store):
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(store.root.path).glob("streams/*/progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, store, landing):
    """Return a function that delivers readings and drains a stream, optionally replaying its last micro-batch."""
    load_history(
        store, master=make_df(spark, [("Emission", "S.SO2", "SO2", 50.0)], TAG_MASTER)
    )

    def deliver(start_query, *rows, replay=False):
        landing.deliver("readings", make_df(spark, list(rows), READINGS))
        start_query(landing.stream("readings"), store, drain=True).awaitTermination()
        if replay:
            delete_last_checkpoint_commit(store)
            replay_query = start_query(landing.stream("readings"), store, drain=True)
            replay_query.awaitTermination()
            assert replay_query.recentProgress[0].numInputRows > 0

    return deliver


def test_ingest_deduplicates_within_and_across_batches(spark, store, landing):
    def deliver(run_time, *times):
        rows = [
            (
                parse_ts(run_time),
                f"2024-01-15 {ts}:00",
                None,
                "Emission",
                "S.SO2",
                1.0,
                "Good",
            )
            for ts in times
        ]
        landing.deliver("landed", make_df(spark, rows, LANDED))
        start_ingest(landing, store, drain=True).awaitTermination()

    deliver("10:10", "10:00", "10:00")
    delete_last_checkpoint_commit(store)
    deliver("10:20", "10:00", "10:10")
    deliver("10:10", "10:00")
    expected = [
        (parse_ts("10:00"), parse_ts("10:10")),
        (parse_ts("10:10"), parse_ts("10:20")),
    ]
    assert collect_sorted(store.readings.read(), "ts", "run_ts") == expected
    assert store.batch_export.read().count() == 2
    assert collect_sorted(store.deliveries.read().groupBy().sum("row_count")) == [(5,)]


def test_ingest_keeps_running_without_drain(store, landing):
    query = start_ingest(landing, store)
    try:
        assert not query.awaitTermination(2)
    finally:
        query.stop()


def test_daily_report_is_written_once_when_run_ts_reaches_deadline(feed, store):
    future_reading = reading("2024-01-20 10:00", run="10:10")
    feed(
        start_daily_report,
        reading("10:00"),
        future_reading,
        reading("10:10", 99, run="2024-01-16 06:20"),
        replay=True,
    )
    assert read_stored_reports(store).isEmpty()

    feed(start_daily_report, reading("10:20", run="2024-01-16 06:30"), replay=True)
    monday_rows = [
        (date(2024, 1, 15), *row)
        for row in [("Alarm", 10), ("Good", 10), ("No Alarm", None)]
    ]
    assert (
        collect_sorted(read_stored_reports(store), "day", "state", "minutes")
        == monday_rows
    )

    files_before = list_data_files(store.tag_health)
    feed(start_daily_report, reading(None, run="2024-01-21 06:30"))
    saturday_rows = [(date(2024, 1, 20), state, None) for state in ("Good", "No Alarm")]
    assert (
        collect_sorted(read_stored_reports(store), "day", "state", "minutes")
        == monday_rows + saturday_rows
    )
    assert files_before < list_data_files(store.tag_health)


def test_late_row_does_not_overwrite_latest_value(feed, store):
    feed(
        start_latest_values, reading("10:00", 99, "Bad"), reading("10:00", tag="S.NOX")
    )
    feed(start_latest_values, reading("09:00", run="10:10"), replay=True)
    assert collect_sorted(
        store.latest_values.read(), "tag", "ts", "alarm", "last_good_ts"
    ) == [
        ("S.NOX", parse_ts("10:00"), "No Alarm", parse_ts("10:00")),
        ("S.SO2", parse_ts("10:00"), "Alarm", parse_ts("09:00")),
    ]


def test_alarm_state_persists_across_restarts_without_duplicate_events(feed, store):
    feed(start_alarm_events, reading("10:00", 99))
    feed(start_alarm_events, reading("10:10", 98), reading("09:00", 1, run="10:10"))
    feed(
        start_alarm_events,
        reading("10:20", 1, "Bad"),
        reading("10:30", 50),
        replay=True,
    )
    assert collect_sorted(store.alarm_events.read(), "ts", "event") == [
        (parse_ts("10:00"), "raised"),
        (parse_ts("10:30"), "cleared"),
    ]


def test_silence_alert_opens_on_timeout_and_closes_when_sensor_resumes(feed, store):
    def collect_alerts():
        return collect_sorted(
            store.silence_alerts.read(), "tag", "last_heard_ts", "resumed_ts"
        )

    feed(
        start_silence_alerts, reading("10:00"), reading("2024-01-16 10:00", tag="S.NOX")
    )
    assert collect_alerts() == []
    feed(
        start_silence_alerts,
        reading("2024-01-16 10:00:00.000001", tag="S.NOX"),
        replay=True,
    )
    assert collect_alerts() == [("S.SO2", parse_ts("10:00"), None)]
    feed(start_silence_alerts, reading("2024-01-16 12:00"))
    assert collect_alerts() == [
        ("S.SO2", parse_ts("10:00"), parse_ts("2024-01-16 12:00"))
    ]


def test_sensor_is_counted_once_per_window_across_batches(feed, store):
    feed(start_plant_windows, reading("08:05"))
    too_late = reading("08:04", tag="S.NOX", run="14:35")
    within_allowed_lateness = [
        reading("08:05", 99, run="14:35"),
        reading("08:10", 1, "Bad", run="14:35"),
    ]
    feed(start_plant_windows, *within_allowed_lateness, too_late, replay=True)
    assert collect_sorted(
        store.plant_windows.read(),
        "window_start",
        "sensors",
        "bad_sensors",
        "alarm_sensors",
    ) == [
        (parse_ts("07:10"), 1, 0, 1),
        *(
            (parse_ts(start), 1, 1, 1)
            for start in ("07:20", "07:30", "07:40", "07:50", "08:00")
        ),
        (parse_ts("08:10"), 1, 1, 0),
    ]


def test_feed_volume_counts_runs_once_regardless_of_lateness(feed, store):
    feed(start_feed_volume, reading("10:00"), reading("14:00"))
    feed(start_feed_volume, reading("14:10"))
    feed(
        start_feed_volume,
        reading("10:10", status="Bad"),
        reading("1969-07-20 20:17"),
        replay=True,
    )
    assert collect_sorted(
        store.feed_volume.read(), "hour_start", "row_count", "good_rows"
    ) == [
        (parse_ts("1969-07-20 20:00"), 1, 1),
        (parse_ts("10:00"), 2, 1),
        (parse_ts("14:00"), 2, 2),
    ]


def test_latest_values_apply_tag_master_changes_to_idle_sensors(spark, feed, store):
    feed(start_latest_values, reading("10:00", 40))
    store.tag_master.overwrite(
        make_df(spark, [("Emission", "S.SO2", "SO2", 20.0)], TAG_MASTER)
    )
    feed(start_latest_values, reading("10:10", tag="S.NOX"))
    assert collect_sorted(store.latest_values.read(), "tag", "alarm") == [
        ("S.NOX", "No Alarm"),
        ("S.SO2", "Alarm"),
    ]


def test_threshold_update_reevaluates_idle_sensor_across_restarts(
    spark, feed, store, landing
):
    def start_query(readings, store, drain):
        return start_live_alarms(readings, landing.stream("tag_config"), store, drain)

    def update_threshold(run_time, threshold):
        landing.deliver(
            "tag_config",
            make_df(
                spark,
                [(parse_ts(run_time), "Emission", "S.SO2", "SO2", threshold)],
                TAG_CONFIG,
            ),
        )

    update_threshold("10:10", 70.0)
    feed(start_query, reading("10:00", 60), replay=True)
    update_threshold("10:20", 20.0)
    start_query(landing.stream("readings"), store, drain=True).awaitTermination()
    assert collect_sorted(store.live_alarms.read(), "value", "threshold", "alarm") == [
        (60.0, 20.0, "Alarm")
    ]
    update_threshold("09:00", 99.0)
    feed(start_query, reading("10:30", 10), replay=True)
    assert collect_sorted(
        store.live_alarm_events.read(), "run_ts", "event", "cause", "threshold"
    ) == [
        (parse_ts("10:00"), "raised", "reading", 50.0),
        (parse_ts("10:10"), "cleared", "threshold", 70.0),
        (parse_ts("10:20"), "raised", "threshold", 20.0),
        (parse_ts("10:30"), "cleared", "reading", 20.0),
    ]
    assert collect_sorted(store.tag_master.read(), "threshold") == [(20.0,)]
