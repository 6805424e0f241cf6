"""Tests for the report jobs: which day partitions they overwrite, and rerun safety."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from plumeline.operators.rows import conform_to_schema
from plumeline.operators.time_in_state import health_report
from plumeline.plans.daily_report import (
    backfill_report,
    refresh_late_days,
    run_daily_report,
    read_stored_reports,
)
from plumeline.plans.maintenance import as_stored_readings, delete_day, load_history
from plumeline.schemas import READINGS, TAG_HEALTH, TAG_MASTER
from tests.support import (
    Stopped,
    parse_ts,
    list_data_files,
    make_df,
    reading,
    collect_sorted,
    stop,
)

SUNDAY = date(2024, 1, 14)
MONDAY = date(2024, 1, 15)
TUESDAY_MORNING = parse_ts("2024-01-16 06:30")
ON_TIME_READINGS = [
    reading("2024-01-14 10:00"),
    reading("2024-01-14 10:30"),
    reading("10:00"),
    reading("10:10", 99, "Bad"),
]


@pytest.fixture
def master(spark):
    return make_df(spark, [("Emission", "S.SO2", "SO2", 50.0)], TAG_MASTER)


@pytest.fixture
def readings(spark):
    return make_df(spark, ON_TIME_READINGS, READINGS)


def test_recomputing_a_day_overwrites_only_its_partition(readings, master, store):
    load_history(store, readings, master=master)
    run_daily_report(store, days=[SUNDAY, MONDAY])
    store.readings.delete(col("status") == "Bad")
    run_daily_report(store, TUESDAY_MORNING)
    health_rows = collect_sorted(store.tag_health.read(), "day", "status", "minutes")
    assert health_rows == [(SUNDAY, "Good", 30), (MONDAY, "Good", None)]
    delete_day(store, MONDAY)
    run_daily_report(store, TUESDAY_MORNING)
    assert collect_sorted(read_stored_reports(store), "report", "day") == [
        ("alarm", SUNDAY),
        ("health", SUNDAY),
    ]
    assert set(collect_sorted(store.run_log.read(), "day", "job_name")) == {
        (MONDAY, "report"),
        (MONDAY, "report_rebuild"),
    }


def test_failure_between_table_writes_is_logged_and_rerun_recovers(
    readings, master, store, monkeypatch
):
    load_history(store, readings, master=master)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.tag_alarm, "replace", stop)
        run_daily_report(store, TUESDAY_MORNING)
    assert collect_sorted(store.run_log.read(), "day", "method_name", "status") == [
        (MONDAY, "measure_states", "passed"),
        (MONDAY, "store_alarm", "Failed"),
        (MONDAY, "store_health", "passed"),
    ]
    run_daily_report(store, TUESDAY_MORNING)
    assert collect_sorted(read_stored_reports(store), "state", "minutes") == [
        ("Alarm", 10),
        ("Bad", 10),
        ("Good", None),
        ("No Alarm", None),
    ]
    assert collect_sorted(store.run_log.read(), "status") == [("passed",)] * 3


def test_missing_master_raises_and_preserves_existing_report(readings, master, store):
    load_history(store, readings)
    backfill_report(readings, master, store, "status")
    with pytest.raises(FileNotFoundError, match="tag_master"):
        run_daily_report(store, TUESDAY_MORNING)
    assert store.tag_health.read([MONDAY]).count() == 2


def test_late_data_refresh_rewrites_only_affected_day_and_is_idempotent(
    spark, readings, master, store, monkeypatch
):
    backfill_report(readings, master, store, "status")
    sunday_files = {
        file for file in list_data_files(store.tag_health) if str(SUNDAY) in file
    }
    late_rows = [
        reading("10:00", run=TUESDAY_MORNING),
        reading("10:04", 1, "Uncertain", run=TUESDAY_MORNING),
    ]
    all_readings_df = make_df(spark, ON_TIME_READINGS + late_rows, READINGS)

    assert collect_sorted(
        refresh_late_days(all_readings_df, master, store),
        "status",
        "change",
        "old_minutes",
        "minutes",
    ) == [
        ("Bad", "updated", 10, 6),
        ("Good", "updated", None, 0),
        ("Uncertain", "inserted", None, 4),
    ]
    assert collect_sorted(store.tag_health.read()) == collect_sorted(
        health_report(all_readings_df, master)
    )
    files_after_refresh = list_data_files(store.tag_health)
    assert sunday_files < files_after_refresh
    monkeypatch.setattr("plumeline.plans.daily_report.seconds_in_state", stop)
    assert refresh_late_days(all_readings_df, master, store).isEmpty()
    assert list_data_files(store.tag_health) == files_after_refresh


def test_refresh_includes_late_runs_stored_out_of_order(spark, readings, master, store):
    load_history(store, readings)
    backfill_report(readings, master, store, "status")
    for batch_id, (ts, run_ts) in enumerate(
        [("10:20", "2024-01-18 10:00"), ("2024-01-14 11:00", "2024-01-17 10:00")], 1
    ):
        store.readings.append(
            as_stored_readings(
                make_df(spark, [reading(ts, run=run_ts)], READINGS), batch_id
            )
        )
        refresh_late_days(store.readings.read(), master, store)
    assert collect_sorted(store.tag_health.read()) == collect_sorted(
        health_report(store.readings.read(), master)
    )


def test_backfill_clears_days_without_known_sensors_and_skips_days_without_readings(
    spark, readings, master, store
):
    backfill_report(readings, master, store, "status")
    backfill_report(
        make_df(spark, [reading("10:00", tag="unlisted")], READINGS),
        master,
        store,
        "status",
    )
    assert collect_sorted(store.tag_health.read(), "day") == [(SUNDAY,)]


def test_conform_to_schema_enforces_target_schema(spark):
    result_df = make_df(
        spark,
        [(MONDAY, "North", "S.SO2", "Good", 5)],
        "a date, b string, c string, d string, e int",
    )
    assert conform_to_schema(result_df, TAG_HEALTH).schema == TAG_HEALTH
    with pytest.raises(ValueError, match="don't fit"):
        conform_to_schema(result_df.drop("e"), TAG_HEALTH)
    with pytest.raises(AnalysisException):
        conform_to_schema(
            result_df.select("a", "b", "c", "e", "d"), TAG_HEALTH
        ).collect()
