"""Tests for computing alarm events in a single pass over a batch."""

from plumeline.operators.rows import create_empty_df
from plumeline.schemas import READINGS, TAG_MASTER
from plumeline.streaming import alarm_events
from tests.support import parse_ts, make_df, reading, collect_sorted
from tests.test_plans import get_query_plan


def advance_alarm_state(spark, rows, state_df=None):
    tag_master_df = make_df(spark, [("Emission", "S.SO2", "SO2", 50.0)], TAG_MASTER)
    state_df = state_df or create_empty_df(spark, alarm_events._STATE_SCHEMA)
    return alarm_events.update_alarm_state(
        state_df, make_df(spark, rows, READINGS), tag_master_df
    )


def test_batch_plan_has_single_window_operator(spark):
    plan = get_query_plan(advance_alarm_state(spark, [reading("10:00", 99)]))
    assert plan.count("Window [") == 1


def test_state_keeps_first_row_at_latest_timestamp_when_rows_are_skipped(
    spark, whole_and_sliced
):
    rows = [
        reading("10:00", 1),
        reading("10:00", 1, run="10:10"),
        reading("09:00", 1, run="10:20"),
    ]
    result_df = advance_alarm_state(spark, rows + [reading("10:00", 99)] * 30)
    state_df = make_df(spark, collect_sorted(result_df), alarm_events._STATE_SCHEMA)
    assert collect_sorted(state_df, "event", "ts", "alarmed", "is_latest") == [
        (None, parse_ts("10:00"), True, True),
        ("raised", parse_ts("10:00"), True, False),
    ]
    next_state_df = advance_alarm_state(
        spark, [reading("10:00", 1, run="10:30"), reading("10:30", 2)], state_df
    )
    assert collect_sorted(next_state_df, "event", "ts", "value") == [
        ("cleared", parse_ts("10:30"), 2.0)
    ]
