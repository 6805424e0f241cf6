"""Example-based and property-based tests for the daily time-in-state reports."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.operators.rows import filter_by_days
from plumeline.operators.time_in_state import (
    alarm_report,
    health_report,
    seconds_in_state,
)
from plumeline.schemas import READINGS, SERIES_KEYS, TAG_MASTER
from tests.support import parse_ts, make_df, reading, collect_sorted

MASTER = [
    ("Emission", "A", "Stack", 50.0),
    ("Emission", "B", "Stack", None),
    ("Emission", "C", "Waste", 50.0),
    ("Emission", "D", None, 50.0),
    *(("Emission", tag, "Stack", 50.0) for tag in "FGHJ"),
]

SAMPLE_READINGS = [
    # Each gap is attributed to the later reading and never spans midnight. A value at the threshold is not an alarm.
    reading("2024-01-14 23:50", 10, tag="A"),
    reading("00:00", 10, tag="A"),
    reading("00:10", 50, tag="A"),
    reading("00:20", 60, "Bad", tag="A"),
    reading("03:20", 70, tag="A"),
    # Single readings: null threshold (B), waste tag (C), null sub-type (D) and missing from the tag master (E).
    *(reading("08:00", 999, tag=tag) for tag in "BCDE"),
    # A 59.2-second gap counts as 60 because timestamps are truncated to whole seconds.
    reading("09:00:00.900", tag="F"),
    reading("09:01:00.100", tag="F"),
    # Two plants share the same tag name.
    reading("10:00", tag="G"),
    reading("10:04", tag="G", plant="South"),
    reading("10:10", tag="G"),
    # Two 50-second gaps are summed before truncating to minutes. Null and NaN values are not alarms.
    reading("11:00", tag="H"),
    reading("11:00:50", None, "Bad", tag="H"),
    reading("11:01:40", math.nan, "Bad", tag="H"),
    # Timestamp ties are broken by status in ascending order.
    reading("12:00", tag="J"),
    reading("12:10", 1, "Bad", tag="J"),
    reading("12:10", 99, tag="J"),
]

EXPECTED_HEALTH_MINUTES = {
    ("North", "A", "Good"): 190,
    ("North", "A", "Bad"): 10,
    ("North", "B", "Good"): None,
    ("North", "F", "Good"): 1,
    ("North", "G", "Good"): 6,
    ("South", "G", "Good"): 4,
    ("North", "H", "Good"): None,
    ("North", "H", "Bad"): 1,
    ("North", "J", "Good"): 0,
    ("North", "J", "Bad"): 10,
}


def collect_report_minutes(
    spark, report_fn, readings=SAMPLE_READINGS, master=MASTER, **options
):
    day_df = filter_by_days(make_df(spark, readings, READINGS), [date(2024, 1, 15)])
    return {
        row[1:4]: row[4]
        for row in collect_sorted(
            report_fn(day_df, make_df(spark, master, TAG_MASTER), **options)
        )
    }


def test_health_minutes(spark):
    assert collect_report_minutes(spark, health_report) == EXPECTED_HEALTH_MINUTES


def test_alarm_minutes(spark):
    assert collect_report_minutes(spark, alarm_report) == {
        ("North", "A", "Alarm"): 190,
        ("North", "A", "No Alarm"): 10,
        ("North", "B", "No Alarm"): None,
        ("North", "F", "No Alarm"): 1,
        ("North", "G", "No Alarm"): 6,
        ("South", "G", "No Alarm"): 4,
        ("North", "H", "No Alarm"): 1,
        ("North", "J", "Alarm"): 0,
        ("North", "J", "No Alarm"): 10,
    }


def test_duplicate_master_rows_only_change_null_minutes_to_zero(spark):
    assert collect_report_minutes(spark, health_report, master=MASTER * 2) == {
        key: value or 0 for key, value in EXPECTED_HEALTH_MINUTES.items()
    }


def test_duration_is_attributed_to_lower_of_two_thresholds(spark):
    master = [("Emission", "S.SO2", "SO2", 10.0), ("Emission", "S.SO2", "SO2", 20.0)]
    assert collect_report_minutes(
        spark, alarm_report, [reading("10:00", 15), reading("10:10", 15)], master
    ) == {
        ("North", "S.SO2", "Alarm"): 10,
        ("North", "S.SO2", "No Alarm"): 0,
    }


def test_alarm_report_includes_states_from_all_thresholds(spark):
    values = {
        "below all": 0,
        "above the least": 1.5,
        "in the middle": 50,
        "above all": 999,
    }
    master = [
        ("Emission", tag, "SO2", float(threshold))
        for tag in values
        for threshold in range(1, 100)
    ]
    readings = [reading("10:00", value, tag=tag) for tag, value in values.items()]
    assert collect_report_minutes(spark, alarm_report, readings, master) == {
        ("North", "below all", "No Alarm"): 0,
        ("North", "above the least", "Alarm"): None,
        ("North", "above the least", "No Alarm"): 0,
        ("North", "in the middle", "Alarm"): 0,
        ("North", "in the middle", "No Alarm"): 0,
        ("North", "above all", "Alarm"): 0,
    }


def test_durations_can_be_computed_per_plant(spark):
    per_plant_minutes = {("North", "G", "Good"): 10, ("South", "G", "Good"): None}
    assert (
        collect_report_minutes(spark, health_report, per=SERIES_KEYS)
        == EXPECTED_HEALTH_MINUTES | per_plant_minutes
    )


@pytest.mark.usefixtures("whole_and_sliced")
def test_full_day_of_polls_excludes_interval_ending_at_midnight(spark):
    polls = [
        reading(parse_ts("00:00") + timedelta(minutes=10 * slot), tag="A")
        for slot in range(145)
    ]
    assert collect_report_minutes(spark, health_report, polls * 2) == {
        ("North", "A", "Good"): 1430
    }


readings_strategy = st.lists(
    st.builds(
        reading,
        st.datetimes(parse_ts("2024-01-14 23:00"), parse_ts("01:00")),
        st.sampled_from([None, 1, 99]),
        st.sampled_from([None, "Good", "Bad"]),
        tag=st.sampled_from("AB"),
        plant=st.sampled_from([None, "North", "South"]),
    ),
    min_size=20,
    max_size=40,
)


@settings(max_examples=4, deadline=None, database=None)
@given(readings_strategy)
def test_daily_seconds_per_tag_span_first_to_last_reading(spark, rows):
    result_df = seconds_in_state(
        make_df(spark, rows, READINGS),
        make_df(spark, MASTER, TAG_MASTER),
        ["status", "alarm"],
    )
    totals = Counter()
    for row in result_df.collect():
        totals[row.day, row.tag] += row.seconds or 0
    for day, tag in {(ts.date(), tag) for ts, _, _, tag, *_ in rows}:
        timestamps = [
            row[0].replace(microsecond=0)
            for row in rows
            if (row[0].date(), row[3]) == (day, tag)
        ]
        assert totals[day, tag] == (max(timestamps) - min(timestamps)).total_seconds()


@settings(max_examples=3, deadline=None, database=None)
@given(readings_strategy)
def test_multi_day_report_matches_single_day_reports_in_any_row_order(spark, rows):
    master_df = make_df(spark, MASTER, TAG_MASTER)
    shuffled_df = make_df(spark, rows[::-1], READINGS).repartition(3)
    per_day_rows = [
        row
        for day in (14, 15)
        for row in collect_sorted(
            alarm_report(filter_by_days(shuffled_df, [date(2024, 1, day)]), master_df)
        )
    ]
    assert (
        collect_sorted(alarm_report(make_df(spark, rows, READINGS), master_df))
        == per_day_rows
    )
