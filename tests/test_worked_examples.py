"""Test the analysis queries against hand-calculated results."""

from datetime import date, timedelta

import pytest

from plumeline.queries import analyses, ingest
from tests.support import parse_ts, reading, collect_sorted, write_inputs

MONDAY = date(2024, 1, 15)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_fn, readings, **tables):
        tags = {row[3] for row in readings}
        master = [("Emission", tag, tag.partition(".")[2], 50.0) for tag in tags]
        return query_fn(
            spark,
            write_inputs(
                tmp_path / "data",
                **{"readings": readings, "tag_master": master} | tables,
            ),
        )

    return run_query


def generate_day_timestamps(interval_minutes, day=15):
    return [
        parse_ts(f"2024-01-{day} 00:00") + timedelta(minutes=minute)
        for minute in range(0, 24 * 60, interval_minutes)
    ]


def test_day_validity_depends_on_sensor_sampling_interval(run):
    slow_readings = [
        reading(ts, 999, tag="slow.SO2")
        for ts in generate_day_timestamps(120)
        + generate_day_timestamps(120, day=16)[:8]
    ]
    fast_readings = [
        reading(ts, 10, tag="fast.SO2") for ts in generate_day_timestamps(10)
    ]
    sparse_readings = [
        reading(ts, 999, tag="fast.SO2") for ts in generate_day_timestamps(60, day=16)
    ]
    result_df = run(
        analyses.daily_limit_compliance, slow_readings + fast_readings + sparse_readings
    )
    assert collect_sorted(
        result_df,
        "tag",
        "reported_days",
        "valid_days",
        "days_over_limit",
        "highest_day_mean",
    ) == [
        ("fast.SO2", 2, 1, 0, 10.0),
        ("slow.SO2", 2, 1, 1, 999.0),
    ]


def test_calibrations_without_good_reading_between_them_are_not_merged(run):
    calibration_times = ["10:10", "10:20", "10:40", "2024-01-22 10:00"]
    rows = [reading(ts, 0, "Calibrating") for ts in calibration_times]
    rows += [
        reading("10:00", 5),
        reading("10:30", 0, "Bad"),
        reading("2024-01-22 10:10", 7),
    ]
    assert collect_sorted(
        run(analyses.calibration_log, rows), "start_ts", "points", "shift"
    ) == [
        (parse_ts("10:10"), 2, 2.0),
        (parse_ts("10:40"), 1, 2.0),
        (parse_ts("2024-01-22 10:00"), 1, 2.0),
    ]


def test_concurrent_alarms_expire_at_next_reading_or_after_one_hour(run):
    points = [
        ("A", "08:00", 99),
        ("B", "09:00", 99),
        ("B", "09:20", 1),
        ("C", "09:10", 99),
        ("D", "09:20", 99),
    ]
    result_df = run(
        analyses.peak_concurrent_alarms,
        [reading(ts, value, tag=f"{name}.SO2") for name, ts, value in points],
    )
    assert collect_sorted(result_df) == [("North", MONDAY, 2, parse_ts("09:10"))]


def test_deadband_alarm_clears_only_at_95_percent_of_threshold(run):
    rows = [
        reading(ts, value)
        for ts, value in zip(
            generate_day_timestamps(10), [51, 49, 51, 47.5, 51, 52, 50, 51]
        )
    ]
    assert collect_sorted(
        run(analyses.deadband_alarm_counts, rows), "plain_raises", "deadband_raises"
    ) == [(4, 2)]


def test_as_of_alarm_report_uses_threshold_effective_at_reading_time(run):
    config_changes = [
        (parse_ts(ts), "Emission", "S.SO2", "SO2", threshold)
        for ts, threshold in [("09:00", 50.0), ("10:20", 30.0)]
    ]
    rows = [reading(ts, 40) for ts in ("10:00", "10:10", "10:20", "10:45")]
    assert [
        row[-2:]
        for row in collect_sorted(
            run(analyses.alarm_report_as_of, rows, tag_config=config_changes)
        )
    ] == [
        ("Alarm", 35),
        ("No Alarm", 10),
    ]


def test_concentration_joins_to_latest_flow_within_two_hour_lookback(run):
    flows = [reading("08:00", 10, tag="S.FLOW"), reading("09:00", 30, tag="S.FLOW")]
    concentrations = [
        reading("07:50", 99),
        reading("08:00", 2),
        reading("11:00", 6),
        reading("11:01", 99),
    ]
    result_df = run(analyses.flow_weighted_emissions, flows + concentrations)
    assert collect_sorted(result_df, "points", "mean_load", "flow_weighted_mean") == [
        (2, 100.0, 5.0)
    ]


def test_association_rules_require_min_support_and_report_confidence_and_lift(run):
    hours = generate_day_timestamps(60)
    rows = [reading(ts, 99) for ts in hours[:10]] + [
        reading(ts, 0, "Bad", tag="S.FLOW") for ts in hours[:5]
    ]
    rows += [reading(ts, 99, tag="S.NOX") for ts in hours[6:20]]
    assert collect_sorted(run(analyses.alarm_combination_rules, rows * 2)) == [
        ("FLOW:Bad", "SO2:Alarm", 5, 1.0, 2.0),
        ("SO2:Alarm", "FLOW:Bad", 5, 0.5, 2.0),
    ]


def test_empty_input_returns_no_rules_but_keeps_rollup_grand_total(run):
    assert collect_sorted(run(analyses.alarm_combination_rules, [])) == []
    assert collect_sorted(run(analyses.plant_availability_rollup, [])) == [
        ("all", None, None, 0, 0, None)
    ]


def test_validation_quarantines_rows_with_invalid_timestamps(spark, store, tmp_path):
    # All timestamps except the first are intentionally invalid.
    timestamps = ["2024-01-15 10:00:00", None, "2024-02-30 10:00:00"]
    landed = [
        (parse_ts("10:10"), ts, "North", reading_type, "S.SO2", 1.0, "Good")
        for ts in timestamps
        for reading_type in ("Water", "waste")
    ]
    ingest.landed_validation(
        spark, write_inputs(tmp_path / "data", landed=landed), store
    )
    assert collect_sorted(store.failed_validation.read(), "ts", "type", "reason") == [
        (None, "Water", "missing_ts"),
        (timestamps[2], "Water", "malformed_ts"),
    ]
