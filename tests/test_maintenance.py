"""Tests for store and run log maintenance: rejected rows, preservation of unrelated data, and idempotency."""

import math
from datetime import date

import pytest

from plumeline.plans import maintenance
from plumeline.plans.run_log import RunLog, replace_run_log
from plumeline.schemas import (
    READINGS,
    STEP_OUTCOMES,
    TAG_CONFIG,
    TAG_MASTER,
    TIMESTAMP_NTZ,
    WASTE,
    extend,
)
from tests.support import (
    parse_ts,
    list_data_files,
    make_df,
    reading,
    collect_sorted,
    stop,
)

SUNDAY = date(2024, 1, 14)
MONDAY = date(2024, 1, 15)


def test_master_upsert_rejects_null_keys_and_is_idempotent(spark, store):
    master_rows = [
        ("Water", "A", "PH", 50.0),
        ("Water", "B", "PH", 60.0),
        ("Water", None, "PH", 1.0),
    ]
    updates = [
        ("Water", "B", "PH", math.nan),
        ("Water", "C", "PH", 80.0),
        (None, "D", "PH", 2.0),
    ]
    updates = make_df(
        spark, [(parse_ts("10:00"), *update) for update in updates], TAG_CONFIG
    )
    maintenance.load_history(store, master=make_df(spark, master_rows, TAG_MASTER))

    changes_df = maintenance.upsert_master(store, updates)
    assert collect_sorted(changes_df, "tag", "change") == [
        ("A", "unchanged"),
        ("B", "updated"),
        ("C", "inserted"),
    ]
    assert (
        collect_sorted(maintenance.upsert_master(store, updates), "change")
        == [("unchanged",)] * 3
    )
    assert collect_sorted(store.tag_master.read(), "tag", "threshold") == [
        ("A", 50.0),
        ("B", None),
        ("C", 80.0),
    ]
    assert collect_sorted(store.rejected_settings.read(), "threshold") == [
        (1.0,),
        (2.0,),
    ]


def test_readings_upsert_keeps_latest_run_and_is_idempotent(spark, store):
    existing_rows = [
        reading("10:00", 1),
        reading("10:00", 1),
        reading("10:10", 2, run="12:00"),
        reading("10:20", 3, tag=None),
    ]
    incoming_rows = [
        reading("10:00", 4, run="11:00"),
        reading("10:10", 5, run="11:00"),
        reading(None, 6),
    ]
    maintenance.load_history(store, make_df(spark, existing_rows, READINGS))
    for _ in range(2):
        maintenance.upsert_readings(store, make_df(spark, incoming_rows, READINGS))
        assert collect_sorted(store.readings.read(), "ts", "value") == [
            (parse_ts("10:00"), 4.0),
            (parse_ts("10:10"), 2.0),
        ]
        assert collect_sorted(store.rejected_readings.read(), "value") == [
            (3.0,),
            (6.0,),
        ]


def test_delete_day_is_noop_for_already_deleted_or_empty_day(spark, store):
    rows = [
        reading(ts, type=reading_type)
        for ts in ("2024-01-14 23:59:59", "00:00")
        for reading_type in ("Emission", "Water", None)
    ]
    maintenance.load_history(store, make_df(spark, rows, READINGS))
    maintenance.delete_day(store, MONDAY)
    assert collect_sorted(store.readings.read().where("type = 'Emission'"), "day") == [
        (SUNDAY,)
    ]
    assert store.readings.read().count() == 5
    files_before = list_data_files(store.readings)
    maintenance.delete_day(store, MONDAY)
    maintenance.delete_day(store, date(2020, 1, 1))
    assert list_data_files(store.readings) == files_before


def test_compaction_keeps_earliest_duplicate_in_one_file_and_skips_other_days(
    spark, store
):
    for run_ts in ("10:30", "10:10", "10:20"):
        rows = [
            reading("10:00", math.nan, run=run_ts),
            reading("10:00", 2, run=run_ts),
            reading("2024-01-14 10:00", run=run_ts),
        ]
        maintenance.load_history(store, make_df(spark, rows, READINGS))
    assert collect_sorted(maintenance.compact_readings(store, [MONDAY])) == [
        (MONDAY, "Emission", 6, 2, 1)
    ]
    assert (
        collect_sorted(store.readings.read().where(f"day = '{MONDAY}'"), "run_ts")
        == [(parse_ts("10:10"),)] * 2
    )
    assert sorted(str(MONDAY) in file for file in list_data_files(store.readings)) == [
        False,
        False,
        False,
        True,
    ]
    assert collect_sorted(
        maintenance.compact_readings(store), "day", "rows_before", "rows_after"
    ) == [
        (SUNDAY, 3, 1),
        (MONDAY, 2, 2),
    ]


def test_revise_waste_records_revisions_once_and_keeps_latest_poll(spark, store):
    november = date(2023, 11, 30)
    december = date(2023, 12, 31)
    existing_rows = [
        (month, "North", "waste", tag, 1.0, "Good")
        for month, tag in [(november, "A"), (december, "A")]
    ]
    polls = [("A", 2.0, "08:00"), ("B", 3.0, "08:00"), ("B", 3.0, "12:00")]
    polled_rows = [
        (december, "North", "waste", tag, value, "Good", parse_ts(run_ts))
        for tag, value, run_ts in polls
    ]
    maintenance.load_history(store, waste=make_df(spark, existing_rows, WASTE))
    for rows in (polled_rows[:2], polled_rows, []):
        maintenance.revise_waste(
            store, make_df(spark, rows, extend(WASTE, run_ts=TIMESTAMP_NTZ))
        )
    assert collect_sorted(
        store.waste_revisions.read(),
        "run_ts",
        "tag",
        "change",
        "old_value",
        "new_value",
    ) == [
        (parse_ts("08:00"), "A", "revised", 1.0, 2.0),
        (parse_ts("08:00"), "B", "added", None, 3.0),
        (parse_ts("12:00"), "A", "removed", 2.0, None),
    ]
    assert collect_sorted(store.waste.read(), "month_end", "tag") == [
        (november, "A"),
        (december, "B"),
    ]


def test_replace_run_log_overwrites_only_matching_day_and_job(spark, store):
    def make_outcomes_df(step, *partitions):
        rows = [
            (
                parse_ts("10:00"),
                day,
                job,
                None,
                step,
                None,
                None,
                None,
                None,
                parse_ts("10:01"),
            )
            for day, job in partitions
        ]
        return make_df(spark, rows, STEP_OUTCOMES)

    replace_run_log(
        store,
        make_outcomes_df(
            "old", (SUNDAY, "ingest"), (MONDAY, "ingest"), (MONDAY, "Ingest")
        ),
    )
    replace_run_log(store, make_outcomes_df("new", (MONDAY, "ingest")))
    for table in (store.run_log, store.run_log_copy):
        assert collect_sorted(table.read(), "day", "job_name", "method_name") == [
            (SUNDAY, "ingest", "old"),
            (MONDAY, "Ingest", "old"),
            (MONDAY, "ingest", "new"),
        ]


def test_log_write_failure_does_not_mask_original_exception(store, monkeypatch):
    monkeypatch.setattr(store.run_log, "overwrite_partitions", stop)
    with pytest.raises(KeyError), RunLog(store, "ingest", MONDAY) as log, log.step(
        "poll", plant="North"
    ):
        raise KeyError("made-up channel")
