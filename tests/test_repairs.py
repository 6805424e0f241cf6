"""Test that repair jobs preserve unaffected data and recover from a failure between any two writes."""

from datetime import date

import pytest

from plumeline.plans import alarm_register
from plumeline.plans.alarm_register import refresh_alarm_register
from plumeline.plans.daily_report import run_daily_report, read_stored_reports
from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.plans.maintenance import load_history
from plumeline.plans.reloading import reload_day
from plumeline.plans.spelling_repair import repair_spellings
from plumeline.schemas import LANDED, PLANTS, READINGS, TAG_MASTER, WASTE
from tests.support import (
    Stopped,
    parse_ts,
    list_data_files,
    make_df,
    reading,
    collect_sorted,
    stop,
)

SATURDAY, SUNDAY, MONDAY = (date(2024, 1, day) for day in (13, 14, 15))
MASTER = [("Emission", tag, "SO2", 50.0) for tag in ("S.SO2", "T.SO2")]


def build_landed_df(spark, *points):
    rows = [
        (parse_ts("12:00"), ts, "North", "Emission", "S.SO2", value, "Good")
        for ts, value in points
    ]
    return make_df(spark, rows, LANDED)


def list_partition_files(day, *tables):
    return {
        file for table in tables for file in list_data_files(table) if str(day) in file
    }


def test_reload_replaces_one_day_and_type_despite_failures(
    spark, store, landing, monkeypatch
):
    history = [
        reading("2024-01-14 10:00"),
        reading("09:00", tag="T.SO2"),
        reading("09:00", type="Water"),
    ]
    load_history(
        store,
        make_df(spark, history, READINGS),
        master=make_df(spark, MASTER, TAG_MASTER),
    )
    run_daily_report(store, days=[SUNDAY, MONDAY])
    tables = (store.readings, store.tag_health, store.tag_alarm)
    sunday_files = list_partition_files(SUNDAY, *tables)
    # The last timestamp is intentionally truncated.
    timestamps = [
        "2024-01-15 10:00:00",
        "2024-01-15 10:30:00",
        "2024-01-14 11:00:00",
        "2024-01-15 1",
    ]
    landing.deliver(
        "landed", build_landed_df(spark, *((ts, 99.0) for ts in timestamps))
    )

    for table, step in (
        (store.readings, "replace_readings"),
        (store.tag_alarm, "store_alarm"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(table, "replace", stop)
            reload_day(MONDAY, landing, store)
        assert collect_sorted(
            store.run_log.read().where("status = 'Failed'"), "day", "method_name"
        ) == [(MONDAY, step)]
    reload_day(MONDAY, landing, store)

    assert collect_sorted(store.readings.read([MONDAY]), "u_id") == [
        ("NorthEmissionS.SO2|1705312800.0",),
        ("NorthEmissionS.SO2|1705314600.0",),
        ("NorthWaterS.SO2|1705309200.0",),
    ]
    monday_report = read_stored_reports(store).where(f"day = '{MONDAY}'")
    assert collect_sorted(monday_report, "tag", "state", "minutes") == [
        ("S.SO2", "Alarm", 30),
        ("S.SO2", "Good", 30),
    ]
    assert collect_sorted(store.rejected_reloads.read(), "ts") == [(timestamps[-1],)]
    assert list_partition_files(SUNDAY, *tables) == sunday_files


def test_reload_clears_day_with_no_landed_rows(spark, store, landing):
    load_history(
        store,
        make_df(spark, [reading("10:00")], READINGS),
        master=make_df(spark, MASTER, TAG_MASTER),
    )
    run_daily_report(store, days=[MONDAY])
    landing.deliver("landed", build_landed_df(spark))
    reload_day(MONDAY, landing, store)
    assert store.readings.read().isEmpty() and read_stored_reports(store).isEmpty()


def test_incremental_register_refresh_loses_no_changes_on_failure(
    spark, store, landing, monkeypatch
):
    values = {"08:00": 60, "08:10": 1, "09:00": 70, "09:10": 1, "10:00": 80}
    history = [reading(ts, value) for ts, value in values.items()] + [
        reading("08:00", 99, tag="T.SO2")
    ]
    load_history(
        store,
        make_df(spark, history, READINGS),
        master=make_df(spark, MASTER, TAG_MASTER),
    )
    assert refresh_alarm_register(store).count() == 4
    points = {"09:00": 1.0, "10:10": 90.0, "10:20": 1.0, "11:00": 55.0}
    landing.deliver(
        "landed",
        build_landed_df(
            spark, *((f"2024-01-15 {ts}:00", value) for ts, value in points.items())
        ),
    )
    run_ingest(landing, store, IngestOptions(apply_settings=False))

    recomputed = set()
    original_alarm_episodes = alarm_register.alarm_episodes

    def spy_alarm_episodes(readings, master):
        recomputed.update(collect_sorted(readings, "tag"))
        return original_alarm_episodes(readings, master)

    monkeypatch.setattr(alarm_register, "alarm_episodes", spy_alarm_episodes)
    for table, write_method in (
        (store.alarm_register, "replace"),
        (store.registered_batches, "append"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(table, write_method, stop)
            refresh_alarm_register(store)
    refresh_alarm_register(store)

    assert recomputed == {("S.SO2",)}
    assert collect_sorted(
        store.alarm_changes.read([1]),
        "start_ts",
        "change",
        "points",
        "peak_value",
        "cleared_ts",
    ) == [
        (parse_ts("09:00"), "deleted", 1, 70.0, parse_ts("09:10")),
        (parse_ts("10:00"), "updated", 2, 90.0, parse_ts("10:20")),
        (parse_ts("11:00"), "inserted", 1, 55.0, None),
    ]
    assert collect_sorted(store.alarm_register.read(), "peak_value") == [
        (55.0,),
        (60.0,),
        (90.0,),
        (99.0,),
    ]
    files_before = list_data_files(store.alarm_register)
    assert (
        refresh_alarm_register(store).isEmpty()
        and refresh_alarm_register(store, everything=True).isEmpty()
    )
    assert list_data_files(store.alarm_register) == files_before


def test_spelling_repair_is_idempotent_after_failure_between_tables(
    spark, store, monkeypatch
):
    # These misspellings are synthetic test data.
    readings = [
        reading("10:00", plant="NORTH", tag=" s.so2"),
        reading("10:10", plant="NORTH", status="good "),
    ]
    readings += [
        reading(None, plant="NORTH"),
        reading("2024-01-14 10:00", tag="T.SO2"),
        reading("2024-01-13 10:00"),
    ]
    waste = [(date(2023, 12, 31), "north", "waste", "Y.ASH", 1.0, None)]
    master = [MASTER[0], ("emission", "T.SO2", "SO2", 50.0)]
    tables = zip(
        [readings, waste, master, [("North", "NOR", 1)]],
        [READINGS, WASTE, TAG_MASTER, PLANTS],
    )
    load_history(store, *(make_df(spark, rows, schema) for rows, schema in tables))
    saturday_files = list_partition_files(SATURDAY, store.readings)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.tag_master, "replace", stop)
        repair_spellings(store)
    repair_spellings(store)

    assert (
        collect_sorted(store.readings.read(), "plant", "status")
        == [("North", "Good")] * 5
    )
    assert collect_sorted(store.readings.read([MONDAY]), "u_id")[0] == (
        "NorthEmissionS.SO2|1705312800.0",
    )
    assert collect_sorted(store.waste.read(), "u_id") == [
        ("NorthwasteY.ASH|1703980800.0",)
    ]
    assert collect_sorted(store.tag_master.read()) == MASTER
    assert collect_sorted(store.replaced_spellings.read()) == [
        ("readings", "plant", "NORTH", "North", 3),
        ("readings", "status", "good ", "Good", 1),
        ("readings", "tag", " s.so2", "S.SO2", 1),
        ("tag_master", "type", "emission", "Emission", 1),
        ("waste", "plant", "north", "North", 1),
    ]
    assert set(collect_sorted(store.stale_days.read())) == {(SUNDAY,), (MONDAY,)}
    files_before = list_data_files(store.readings)
    assert repair_spellings(
        store
    ).isEmpty() and saturday_files < files_before == list_data_files(store.readings)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_refresh_recomputes_only_from_first_affected_episode(
    spark, store, landing, monkeypatch, broadcast_rows
):
    values = {"08:00": 60, "08:10": 1, "2024-01-16 09:00": 70, "2024-01-16 09:10": 1}
    history = [
        reading(ts, value, tag=tag)
        for ts, value in values.items()
        for tag in ("S.SO2", "T.SO2")
    ]
    load_history(
        store,
        make_df(spark, history, READINGS),
        master=make_df(spark, MASTER, TAG_MASTER),
    )
    refresh_alarm_register(store)
    ts_by_tag = {"S.SO2": "2024-01-16 09:10:00", "T.SO2": "2024-01-17 09:00:00"}
    landed = [
        (parse_ts("2024-01-17 12:00"), ts, "North", "Emission", tag, 90.0, "Good")
        for tag, ts in ts_by_tag.items()
    ]
    landing.deliver("landed", make_df(spark, landed, LANDED))
    run_ingest(landing, store, IngestOptions(apply_settings=False))

    recomputed = []
    original_alarm_episodes = alarm_register.alarm_episodes

    def spy_alarm_episodes(readings, master):
        recomputed.extend(collect_sorted(readings, "tag", "value"))
        return original_alarm_episodes(readings, master)

    monkeypatch.setattr(alarm_register, "alarm_episodes", spy_alarm_episodes)
    monkeypatch.setattr(alarm_register, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert collect_sorted(
        refresh_alarm_register(store),
        "tag",
        "start_ts",
        "change",
        "points",
        "cleared_ts",
    ) == [
        ("S.SO2", parse_ts("2024-01-16 09:00"), "updated", 2, None),
        ("T.SO2", parse_ts("2024-01-17 09:00"), "inserted", 1, None),
    ]
    assert recomputed == [
        ("S.SO2", 1.0),
        ("S.SO2", 70.0),
        ("S.SO2", 90.0),
        ("T.SO2", 90.0),
    ]


def test_series_with_new_rows_is_fully_refreshed_after_threshold_change(
    spark, store, landing
):
    history = [reading("08:00", 60), reading("08:10", 1)]
    load_history(
        store,
        make_df(spark, history, READINGS),
        master=make_df(spark, MASTER, TAG_MASTER),
    )
    refresh_alarm_register(store)
    store.tag_master.overwrite(
        make_df(spark, [("Emission", "S.SO2", "SO2", 65.0)], TAG_MASTER)
    )
    landing.deliver("landed", build_landed_df(spark, ("2024-01-15 11:00:00", 70.0)))
    run_ingest(landing, store, IngestOptions(apply_settings=False))
    changes = collect_sorted(refresh_alarm_register(store), "start_ts", "change")
    assert changes == [(parse_ts("08:00"), "deleted"), (parse_ts("11:00"), "inserted")]
