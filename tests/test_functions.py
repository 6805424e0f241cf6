"""Tests for column expressions, checked against hand-computed values and Python's datetime arithmetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from plumeline.functions import clock, text, values
from plumeline.schemas import READINGS
from tests.support import parse_ts, make_df, reading

EPOCH = datetime(1970, 1, 1)


def evaluate_expression(spark, expression, schema, *rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in make_df(spark, rows, schema).select(expression).collect()
    ]


def test_reading_id_uses_shortest_lossless_decimal(spark):
    rows = [
        reading("00:10"),
        reading("00:10:00.500"),
        reading("00:10:00.000001"),
        reading("00:10", plant=None),
    ]
    assert evaluate_expression(spark, text.reading_id(), READINGS, *rows) == [
        "NorthEmissionS.SO2|1705277400.0",
        "NorthEmissionS.SO2|1705277400.5",
        "NorthEmissionS.SO2|1705277400.000001",
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
        min_size=30,
        max_size=30,
    )
)
def test_timestamp_arithmetic_matches_python(spark, timestamps):
    timestamps = [
        *timestamps,
        EPOCH - timedelta(microseconds=500_000),
        datetime(2024, 3, 10, 2, 30),
    ]

    def evaluate(expression):
        return evaluate_expression(spark, expression, "ts timestamp_ntz", *timestamps)

    assert evaluate(clock.epoch_seconds("ts")) == [
        (ts - EPOCH) // timedelta(seconds=1) for ts in timestamps
    ]
    assert evaluate(clock.next_period_number("ts", 600)) == [
        -((EPOCH - ts) // timedelta(minutes=10)) for ts in timestamps
    ]
    assert evaluate(clock.floor_time("ts", 3600)) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    expected_micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    assert [
        Decimal(epoch_str) * 1_000_000 for epoch_str in evaluate(text.epoch_text("ts"))
    ] == expected_micros


def test_boundaries_crossed_counts_boundaries_not_elapsed_time(spark):
    ts_pairs = [
        (parse_ts("00:00:59"), parse_ts("00:01")),
        (parse_ts("09:00:00.900"), parse_ts("09:01:00.100")),
        (None, parse_ts("00:01")),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(
        spark, clock.boundaries_crossed("a", "b"), schema, *ts_pairs
    ) == [1, 60, None]
    assert evaluate_expression(
        spark, clock.boundaries_crossed("a", "b", clock.MINUTE), schema, *ts_pairs
    ) == [1, 1, None]


def test_previous_month_end_handles_january_and_leap_years(spark):
    run_timestamps = [
        parse_ts("2024-01-15"),
        parse_ts("2024-03-31"),
        parse_ts("2023-03-01"),
    ]
    assert evaluate_expression(
        spark, clock.previous_month_end("ts"), "ts timestamp_ntz", *run_timestamps
    ) == [
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2023, 2, 28),
    ]


def test_report_day_is_previous_day(spark):
    assert evaluate_expression(
        spark, clock.report_day("ts"), "ts timestamp_ntz", parse_ts("2024-03-01 06:30")
    ) == [date(2024, 2, 29)]


def test_alarm_flag_requires_value_strictly_above_threshold(spark):
    cases = [
        (51.0, 50.0),
        (50.0, 50.0),
        (51.0, None),
        (None, 50.0),
        (math.nan, 50.0),
        (51.0, math.nan),
    ]
    assert evaluate_expression(
        spark, values.alarm_flag(), "value double, threshold double", *cases
    ) == [1, 0, 0, 0, 0, 0]


def test_station_is_tag_prefix_before_last_dot(spark):
    assert evaluate_expression(
        spark, text.station_of(), "tag string", "a.b.SO2", ".X", "X.", "X"
    ) == ["a.b", "", "X", None]


def test_coerce_timestamp_preserves_null_and_raises_on_malformed_input(spark):
    parsed_ts = clock.coerce_timestamp("text", "dd/MM/yyyy HH:mm")
    assert evaluate_expression(
        spark, parsed_ts, "text string", "15/01/2024 10:20", None
    ) == [parse_ts("10:20"), None]
    with pytest.raises(PySparkException, match="not a time: soon"):
        evaluate_expression(spark, parsed_ts, "text string", "soon")
