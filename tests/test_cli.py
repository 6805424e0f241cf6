"""End-to-end tests of the store lifecycle through the CLI."""

import uuid
from datetime import date

import pytest

from plumeline.cli import main
from plumeline.schemas import LANDED, READINGS, TAG_MASTER
from plumeline.sources.database import SETTINGS_PREFIX, Database
from tests.support import (
    parse_ts,
    make_df,
    reading,
    collect_sorted,
    session_settings,
    write_inputs,
)


@pytest.fixture
def database(spark):
    with session_settings(
        spark,
        {f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
    ):
        yield Database.from_settings(spark)


def test_store_lifecycle_from_initial_load_to_day_reload(
    spark, store, landing, database, tmp_path
):
    def run_cli(*args):
        main([*args, "--store", store.root.path])

    def land_reading(run_ts, ts):
        landing.deliver(
            "landed",
            make_df(
                spark,
                [(parse_ts(run_ts), ts, "North", "Emission", "S.SO2", 9.0, "Good")],
                LANDED,
            ),
        )

    def collect_alarm_minutes(report_df):
        return collect_sorted(report_df.where("alarm = 'Alarm'"), "day", "minutes")

    (tmp_path / "settings").mkdir()
    (tmp_path / "settings" / "tags.csv").write_text(
        "type,tag,sub_type,threshold\nEmission,S.SO2,SO2,5\n"
    )
    run_cli(
        "load",
        "--data",
        write_inputs(tmp_path / "history", readings=[reading("10:00")] * 2),
    )
    run_cli("load-config", "--files", str(tmp_path / "settings"))
    land_reading("10:10", "2024-01-15 10:10:00")
    run_cli("ingest", "--landing", landing.root.path)
    run_cli("report", "--run-time", "2024-01-16T06:30")
    assert collect_alarm_minutes(store.tag_alarm.read()) == [(date(2024, 1, 15), 10)]

    land_reading("2024-01-16 09:00", "2024-01-15 10:30:00")
    run_cli("stream", "ingest", "--landing", landing.root.path, "--drain")
    run_cli("stream", "alarm-events", "--landing", landing.root.path, "--drain")
    assert collect_sorted(store.alarm_events.read(), "ts", "event") == [
        (parse_ts("10:10"), "raised")
    ]
    run_cli("refresh-late", "--days", "2024-01-09", "2024-01-15")
    run_cli("sync-reports")
    assert collect_alarm_minutes(database.read("tag_alarm")) == [
        (date(2024, 1, 15), 30)
    ]

    run_cli("compact")
    run_cli("export", "--outbox", str(tmp_path / "outbox"), "--export-format", "csv")
    assert (
        spark.read.csv(str(tmp_path / "outbox" / "daily_export"), header=True).count()
        == 3
    )
    run_cli("delete-day", "2024-01-15")
    assert store.readings.read().isEmpty()
    run_cli("report", "--new-batches")
    run_cli("sync-reports", "--days", "2024-01-15", "2024-01-15")
    assert database.read("tag_alarm").isEmpty()
    run_cli(
        "reload", "--landing", landing.root.path, "--days", "2024-01-15", "2024-01-15"
    )
    assert collect_sorted(store.readings.read(), "ts") == [
        (parse_ts("10:10"),),
        (parse_ts("10:30"),),
    ]
    run_cli("report", "--new-batches")
    assert collect_alarm_minutes(store.tag_alarm.read()) == [(date(2024, 1, 15), 20)]


def test_queries_run_on_ingested_data_and_step_outcomes(
    spark, store, landing, tmp_path
):
    def run_cli(*args):
        main([*args, "--store", store.root.path])

    def run_query(name, *columns):
        main(
            ["query", name, "--data", store.root.path, "--output", str(tmp_path / name)]
        )
        return collect_sorted(spark.read.parquet(str(tmp_path / name)), *columns)

    plants = [("North", "NOR", 1), ("South", "SOU", 2)]
    tag_master = [("Emission", "S.SO2", "SO2", 5.0)]
    run_cli(
        "load",
        "--data",
        write_inputs(tmp_path / "history", plants=plants, tag_master=tag_master),
    )
    for time in ("10:10", "10:40"):
        row = (
            parse_ts(time),
            f"2024-01-15 {time}:00",
            "North",
            "Emission",
            "S.SO2",
            9.0,
            "Good",
        )
        landing.deliver("landed", make_df(spark, [row], LANDED))
        run_cli("ingest", "--landing", landing.root.path)
    assert run_query("alarm_episodes", "start_ts", "points") == [(parse_ts("10:10"), 2)]
    assert run_query(
        "missed_and_slow_runs", "job_name", "expected_slots", "missed_slots"
    ) == [("ingest", 4, 2)]
    assert run_query("failure_streaks", "plant", "method_name", "attempts") == [
        ("South", "poll_plant", 2)
    ]

    run_cli("repair-spellings")
    run_cli("reload-day", "2024-01-15", "--landing", landing.root.path)
    run_cli("refresh-register")
    run_cli("stream", "live-alarms", "--landing", landing.root.path, "--drain")
    assert [
        table.read().count()
        for table in (store.tag_alarm, store.alarm_register, store.live_alarms)
    ] == [1, 1, 1]


def test_loads_store_from_database_with_different_column_names(spark, store, database):
    rows = [reading("10:00"), reading("10:10")]
    database.append(
        make_df(spark, rows, READINGS).withColumnsRenamed(
            {"ts": "taken", "tag": "tag/name"}
        ),
        "sensor_rows",
    )
    main(
        [
            "load-database",
            "--store",
            store.root.path,
            "--readings",
            "sensor_rows",
            "--time-column",
            "taken",
        ]
    )
    assert collect_sorted(store.readings.read(), *READINGS.names) == rows


def test_loads_tag_master_with_read_partitioned_by_tag(spark, store, database):
    tags = ["A.SO2", "B.NOX", "C.DUST"]
    rows = [
        tuple(tag if name == "tag" else None for name in TAG_MASTER.names)
        for tag in tags
    ]
    make_df(spark, rows, TAG_MASTER).write.option(
        "createTableColumnTypes", "tag VARCHAR(9)"
    ).jdbc(database.url, "tags")
    main(
        [
            "load-database",
            "--store",
            store.root.path,
            "--master",
            "tags",
            "--slices",
            "2",
        ]
    )
    assert collect_sorted(store.tag_master.read(), *TAG_MASTER.names) == rows


def test_query_command_writes_result(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", readings=[reading("10:00"), reading("10:10", status="Bad")]
    )
    main(
        [
            "query",
            "sensor_reliability",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "result")), "failures", "down_seconds"
    ) == [(1, 600)]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "tag_health_report" in capsys.readouterr().out
