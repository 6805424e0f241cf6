"""Tests for batch ingestion: all outputs, and recovery after a failure."""

import math
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from plumeline.operators.deliveries import build_delivery_history
from plumeline.plans.daily_report import report_new_batches
from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.plans.maintenance import load_history
from plumeline.schemas import LANDED, PLANTS, READINGS, TAG_CONFIG, TAG_MASTER, WASTE
from plumeline.sources.inputs import InputFolder
from tests.support import (
    Stopped,
    parse_ts,
    list_data_files,
    make_df,
    reading,
    collect_sorted,
    stop,
)

TODAY = date(2024, 1, 15)
NOVEMBER = date(2023, 11, 30)
DECEMBER = date(2023, 12, 31)


def sensor_row(run_ts, ts, value=1.0):
    return (parse_ts(run_ts), ts, "North", "Emission", "S.SO2", value, "Good")


def waste_row(run_ts, value, plant="North"):
    return (parse_ts(run_ts), None, plant, "waste", "Y.ASH", value, "Good")


FIRST_RUN_ROWS = [
    sensor_row("10:10", "2024-01-15 10:00:00"),
    sensor_row("10:10", "2024-01-15 10:05:00.25", math.nan),
    sensor_row("10:10", "2024-01-15 10"),  # Intentionally truncated timestamp.
    waste_row("10:10", 5.0),
    waste_row("10:10", 6.0, "South"),
]
SECOND_RUN_ROWS = [
    sensor_row("10:20", "2024-01-15 10:15:00", 30.0),
    waste_row("10:20", 7.0),
]


@pytest.fixture
def land(spark, landing):
    return lambda rows: landing.deliver("landed", make_df(spark, rows, LANDED))


@pytest.fixture
def stocked(spark, store, landing):
    waste_rows = [
        (NOVEMBER, "North", "waste", "Y.ASH", 1.0, "Good"),
        (DECEMBER, "West", "waste", "Y.ASH", 1.0, "Good"),
    ]
    master_rows = [("Emission", "S.SO2", "SO2", 50.0), ("Water", "O.PH", "PH", 9.0)]
    load_history(
        store,
        make_df(spark, [reading("10:00")], READINGS),
        make_df(spark, waste_rows, WASTE),
        make_df(spark, master_rows, TAG_MASTER),
    )
    landing.deliver(
        "tag_config",
        make_df(
            spark, [(parse_ts("10:10"), "Emission", "S.SO2", "SO2", 20.0)], TAG_CONFIG
        ),
    )
    return store


def assert_both_runs_applied(store):
    assert collect_sorted(store.readings.read(), "ts", "value", "u_id") == [
        (parse_ts("10:00"), 1.0, "NorthEmissionS.SO2|1705312800.0"),
        (parse_ts("10:00"), 1.0, "NorthEmissionS.SO2|1705312800.0"),
        (parse_ts("10:05:00.250"), None, "NorthEmissionS.SO2|1705313100.25"),
        (parse_ts("10:15"), 30.0, "NorthEmissionS.SO2|1705313700.0"),
    ]
    assert collect_sorted(store.waste.read(), "month_end", "plant", "value") == [
        (NOVEMBER, "North", 1.0),
        (DECEMBER, "North", 7.0),
    ]
    assert collect_sorted(store.tag_master.read(), "tag", "threshold") == [
        ("O.PH", 9.0),
        ("S.SO2", 20.0),
    ]
    assert collect_sorted(
        store.snapshot("master", TAG_MASTER).read()
    ) == collect_sorted(store.tag_master.read())
    assert collect_sorted(store.rejected_landed.read(), "ts", "reason") == [
        ("2024-01-15 10", "malformed_ts")
    ]
    assert collect_sorted(
        store.batch_export.read().groupBy("export_day", "type").count()
    ) == [
        (TODAY, "Emission", 3),
        (TODAY, "waste", 3),
    ]
    assert set(collect_sorted(store.run_log.read(), "day", "job_name", "status")) == {
        (TODAY, "ingest", "passed")
    }


def test_ingest_is_incremental_and_idempotent(spark, stocked, landing, land):
    land(FIRST_RUN_ROWS)
    run_ingest(landing, stocked, today=TODAY)
    land(SECOND_RUN_ROWS)
    run_ingest(landing, stocked, today=TODAY)
    assert_both_runs_applied(stocked)
    snapshot_df = spark.read.csv(
        (stocked.outbox / "readings_snapshot").path, header=True
    )
    assert collect_sorted(snapshot_df, "ts", "u_id") == [
        ("2024-01-15 10:15:00.000000", "NorthEmissionS.SO2|1705313700.0")
    ]

    tables = [stocked.readings, stocked.waste, stocked.tag_master, stocked.batch_export]
    files_before = [list_data_files(table) for table in tables]
    land(FIRST_RUN_ROWS)
    run_ingest(landing, stocked, today=TODAY)
    assert [list_data_files(table) for table in tables] == files_before


def test_failure_is_logged_and_raised_and_next_run_resumes(
    stocked, landing, land, monkeypatch
):
    land(FIRST_RUN_ROWS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stocked.deliveries, "replace", stop)
        run_ingest(landing, stocked, today=TODAY)
    (failure,) = stocked.run_log.read().where("status = 'Failed'").collect()
    assert (failure.method_name, failure.error) == (
        "mark_applied",
        "Stopped: made-up stop",
    )
    assert "run_ingest" in failure.error_loc

    land(SECOND_RUN_ROWS)
    run_ingest(landing, stocked, today=TODAY)
    assert_both_runs_applied(stocked)


def test_late_arriving_run_does_not_overwrite_newer_run(spark, stocked, landing, land):
    land(SECOND_RUN_ROWS)
    run_ingest(landing, stocked, today=TODAY)
    land(FIRST_RUN_ROWS)
    landing.deliver(
        "tag_config",
        make_df(
            spark, [(parse_ts("09:00"), "Emission", "S.SO2", "SO2", 99.0)], TAG_CONFIG
        ),
    )
    run_ingest(landing, stocked, today=TODAY)
    assert_both_runs_applied(stocked)


def test_missing_landing_folder_raises_and_is_logged(store, landing):
    with pytest.raises(AnalysisException):
        run_ingest(landing, store, today=TODAY)
    assert collect_sorted(store.run_log_copy.read(), "method_name", "status") == [
        ("find_new_runs", "Failed")
    ]


def test_single_table_waste_poll_deletes_earlier_sensor_rows_at_month_end_timestamp(
    spark, store, landing, land, monkeypatch
):
    month_end_ts = "2023-12-31 00:00:00"
    options = IngestOptions(single_table=True)
    load_history(
        store,
        make_df(
            spark,
            [reading(month_end_ts, 1), reading("2023-12-31 00:00:01", 2)],
            READINGS,
        ),
    )
    land(
        [
            sensor_row("10:00", month_end_ts, 3.0),
            sensor_row("10:10", month_end_ts, 4.0),
            waste_row("10:10", 5.0),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.deliveries, "replace", stop)
        run_ingest(landing, store, options)
    run_ingest(landing, store, options)
    assert collect_sorted(store.readings.read(), "value", "type") == [
        (2.0, "Emission"),
        (4.0, "Emission"),
        (5.0, "waste"),
    ]


def test_new_batches_update_revisions_and_reports_exactly_once(stocked, landing, land):
    land(FIRST_RUN_ROWS + SECOND_RUN_ROWS)
    run_ingest(landing, stocked, IngestOptions(record_revisions=True))
    assert collect_sorted(stocked.waste_revisions.read(), "plant", "change") == [
        ("North", "added"),
        ("North", "revised"),
        ("South", "added"),
        ("South", "removed"),
        ("West", "removed"),
    ]
    report_new_batches(stocked)
    assert collect_sorted(stocked.tag_health.read(), "status", "minutes") == [
        ("Good", 15)
    ]
    assert collect_sorted(stocked.tag_alarm.read(), "alarm", "minutes") == [
        ("Alarm", 10),
        ("No Alarm", 5),
    ]
    files_before = list_data_files(stocked.tag_alarm)
    report_new_batches(stocked)
    assert list_data_files(stocked.tag_alarm) == files_before


def test_run_split_across_deliveries_is_fully_loaded_and_row_counts_reconcile(
    spark, store, landing, land
):
    def collect_delivery_history():
        return collect_sorted(
            build_delivery_history(store.step_outcomes()),
            "plant",
            "method_name",
            "status",
            "row_count",
        )

    north_rows = FIRST_RUN_ROWS[:4]
    south_rows = FIRST_RUN_ROWS[4:]
    load_history(
        store, plants=make_df(spark, [("North", "NOR", 1), ("South", "SOU", 2)], PLANTS)
    )
    land(north_rows)
    land(north_rows)
    run_ingest(landing, store)
    north_outcomes = [
        ("North", "load_rows", "Failed", 3),
        ("North", "poll_plant", "passed", 4),
    ]
    assert collect_delivery_history() == [
        *north_outcomes,
        ("South", "poll_plant", "Failed", 0),
    ]

    land(south_rows)
    land(north_rows)
    run_ingest(landing, store)
    assert collect_delivery_history() == [
        *north_outcomes,
        ("South", "load_rows", "passed", 1),
        ("South", "poll_plant", "passed", 1),
    ]
    assert collect_sorted(store.waste.read(), "plant", "value") == [
        ("North", 5.0),
        ("South", 6.0),
    ]
    assert collect_sorted(
        store.run_log.read().where("plant IS NOT NULL"),
        "day",
        "plant",
        "method_name",
        "status",
    ) == [(TODAY, *outcome[:3]) for outcome in collect_delivery_history()]

    land([sensor_row("10:10", "2024-01-15 10:07:00")])
    run_ingest(landing, store)
    assert (store.readings.read().count(), store.rejected_landed.read().count()) == (
        3,
        1,
    )
    assert collect_sorted(
        store.deliveries.read().groupBy("repeated").sum("row_count")
    ) == [(False, 6), (True, 8)]
    assert set(collect_sorted(store.run_log.read(), "day")) == {(TODAY,)}


@pytest.mark.parametrize("single_table", [False, True])
def test_split_waste_poll_is_merged_without_duplicates_on_retry(
    store, landing, land, monkeypatch, single_table
):
    options = IngestOptions(single_table=single_table, apply_settings=False)
    land([waste_row("10:10", 5.0)])
    run_ingest(landing, store, options)
    land([waste_row("10:10", 6.0, "South"), waste_row("10:00", 1.0)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.deliveries, "replace", stop)
        run_ingest(landing, store, options)
    run_ingest(landing, store, options)
    assert collect_sorted(
        (store.readings if single_table else store.waste).read(), "value"
    ) == [(5.0,), (6.0,)]


def test_ingested_files_are_not_reread(spark, store, tmp_path):
    landing = InputFolder(spark, str(tmp_path / "Süd 100% +"))
    landing.deliver("landed", make_df(spark, FIRST_RUN_ROWS, LANDED).coalesce(1))
    run_ingest(landing, store)
    for file in tmp_path.glob("S*/landed.parquet/*/part-*"):
        file.write_text("corrupted on purpose")
    landing.deliver("landed", make_df(spark, SECOND_RUN_ROWS, LANDED))
    run_ingest(landing, store)
    assert store.readings.read().count() == 3
