"""Tests that live alarms retain only alarm events and per-sensor state from each micro-batch."""

from plumeline.plans.maintenance import load_history
from plumeline.schemas import READINGS, TAG_CONFIG, TAG_MASTER
from plumeline.streaming import live_alarms
from tests.support import parse_ts, make_df, reading, collect_sorted


def drain(spark, store, landing, readings, threshold_updates):
    load_history(
        store, master=make_df(spark, [("Emission", "S.SO2", "SO2", 50.0)], TAG_MASTER)
    )
    landing.deliver("readings", make_df(spark, readings, READINGS))
    config_rows = [
        (parse_ts(run_ts), "Emission", "S.SO2", "SO2", threshold)
        for run_ts, threshold in threshold_updates.items()
    ]
    landing.deliver("tag_config", make_df(spark, config_rows, TAG_CONFIG))
    streams = map(landing.stream, ("readings", "tag_config"))
    live_alarms.start_live_alarms(*streams, store, drain=True).awaitTermination()
    return collect_sorted(store.live_alarm_events.read(), "run_ts", "event", "cause")


def test_checkpoints_only_events_and_latest_state(spark, store, landing, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = live_alarms.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(live_alarms, "checkpoint", record_checkpoint)
    readings = [reading(f"10:{minute:02}", minute) for minute in range(60)]
    assert drain(spark, store, landing, readings, {}) == [
        (parse_ts("10:51"), "raised", "reading")
    ]
    assert max(df.count() for df in checkpointed_dfs) == 2


def test_alarms_use_only_latest_reading_and_threshold_per_run(
    spark, store, landing, whole_and_sliced
):
    readings = [
        reading(f"10:00:{second:02}", 99 - second, run="10:10") for second in range(40)
    ]
    events = drain(spark, store, landing, readings, {"10:10": 70.0, "10:20": 55.0})
    assert events == [(parse_ts("10:20"), "raised", "threshold")]
