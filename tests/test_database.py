"""Tests for JDBC reads and writes, using the embedded database bundled with Spark. No server is started."""

from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from plumeline.schemas import READINGS
from plumeline.sources.database import SETTINGS_PREFIX, Database
from tests.support import parse_ts, make_df, reading, collect_sorted, session_settings

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def database(spark):
    return Database.from_settings(spark, or_in_memory=True)


@pytest.fixture
def minutes(spark):
    return lambda *rows: make_df(spark, list(rows), "day date, minutes long")


def test_partitioned_read_returns_each_row_exactly_once(spark, database):
    timestamps = [
        None,
        parse_ts("10:00:00.000001"),
        *(parse_ts("10:00") + timedelta(minutes=minute) for minute in range(9)),
    ]
    rows = [
        reading(ts, tag=' Süd "x"\n' * 500, status=status)
        for ts in timestamps
        for status in ("", None, None)
    ]
    source_df = make_df(spark, rows, READINGS)
    database.append(source_df, "readings")
    result_df = database.read("readings", "ts", slices=4)
    assert result_df.select(spark_partition_id()).distinct().count() == 4
    assert (result_df.dtypes, collect_sorted(result_df)) == (
        source_df.dtypes,
        collect_sorted(source_df),
    )


def test_appends_accumulate_and_empty_batch_is_noop(database, minutes):
    for batch_df in (minutes((MONDAY, 1)), minutes(), minutes((MONDAY, 1))):
        database.append(batch_df, "report")
    assert collect_sorted(database.read("report")) == [(MONDAY, 1)] * 2


def test_append_replaces_only_rows_with_matching_keys(database, minutes):
    database.append(
        minutes((None, 1), (MONDAY, 2), (MONDAY, 3), (TUESDAY, 4)), "report"
    )
    database.append(minutes((None, 5), (MONDAY, 6)), "report", replacing=["day"])
    assert collect_sorted(database.read("report")) == [
        (None, 5),
        (MONDAY, 6),
        (TUESDAY, 4),
    ]


def test_constraint_violation_rolls_back_batch_insert_and_delete(database, minutes):
    database.execute(
        'CREATE TABLE report ("day" DATE, "minutes" BIGINT CHECK ("minutes" >= 0))'
    )
    database.append(minutes((MONDAY, 1)), "report")
    with pytest.raises(Py4JJavaError):
        database.append(
            minutes(*((MONDAY, value) for value in range(20, -2, -1))),
            "report",
            replacing=["day"],
        )
    assert collect_sorted(database.read("report")) == [(MONDAY, 1)]
    assert (
        database.read(
            "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
        ).count()
        == 1
    )


def test_task_retry_does_not_create_duplicates(database, minutes, monkeypatch):
    original_load = Database.load
    pending_retries = [True]

    def load_with_task_retry(self, rows, table, *options):
        original_load(self, rows, table, *options)
        if not rows.isEmpty() and pending_retries and pending_retries.pop():
            original_load(self, rows.limit(1), table)

    monkeypatch.setattr(Database, "load", load_with_task_retry)
    database.append(minutes((MONDAY, 1), (TUESDAY, 2)), "report")
    assert not pending_retries
    assert collect_sorted(database.read("report")) == [(MONDAY, 1), (TUESDAY, 2)]


def test_connection_uses_session_config_and_repr_hides_password(spark):
    # Dummy URL and password; no connection is opened.
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:example://db.invalid",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example://db.invalid",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)


def test_outlier_timestamp_does_not_skew_partitions(spark, database):
    rows = [
        reading(parse_ts("10:00") + timedelta(minutes=minute)) for minute in range(39)
    ] + [reading("1970-01-01 00:00")]
    database.append(make_df(spark, rows, READINGS), "readings")
    partition_sizes_df = (
        database.read("readings", "ts", slices=4).groupBy(spark_partition_id()).count()
    )
    assert collect_sorted(partition_sizes_df, "count") == [(10,)] * 4


def test_read_supports_date_partition_column(database, minutes):
    rows = [(None, 0), (MONDAY, 1), (TUESDAY, 2)]
    database.append(minutes(*rows), "report")
    assert collect_sorted(database.read("report", "day", slices=2)) == rows


@pytest.mark.parametrize(("tags", "sizes"), [(39, [10, 10, 10, 10]), (0, [1])])
def test_read_supports_string_partition_column(spark, database, tags, sizes):
    rows = [(None,), *((f"Süd's {i:02}",) for i in range(tags))]
    database.execute('CREATE TABLE master ("tag" VARCHAR(20))')
    database.append(make_df(spark, rows, "tag string"), "master")
    result_df = database.read("master", "tag", slices=4)
    assert collect_sorted(result_df) == rows
    assert [
        size
        for (size,) in collect_sorted(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
    ] == sizes


def test_timestamps_in_jvm_dst_gap_round_trip_unchanged(spark, database):
    timezone_cls = spark._jvm.java.util.TimeZone
    rows = [
        reading(ts)
        for ts in (
            None,
            "2024-03-10 02:30:00.000001",
            "2024-03-10 03:30",
            "2024-11-03 01:30",
        )
    ]
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    try:
        database.load(make_df(spark, rows, READINGS), "readings")
        database.append(
            make_df(spark, rows[:2], READINGS), "readings", replacing=["ts"]
        )
        assert collect_sorted(database.read("readings", "ts", slices=3)) == rows
    finally:
        timezone_cls.setDefault(original_timezone)
    assert collect_sorted(database.read("readings")) == rows
