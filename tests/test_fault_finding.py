"""Tests for anomaly and incident detection, using a small sensor fleet with injected faults."""

import math
import random
from datetime import date, timedelta

import pytest

from plumeline.analytics.incidents import fault_incidents
from plumeline.models.anomalies import tag_day_anomalies
from plumeline.operators.points import points
from plumeline.queries import analyses, predictions
from plumeline.schemas import READINGS, STEP_OUTCOMES, TAG_MASTER
from plumeline.sources.inputs import read_input
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    parse_ts,
    data_folder,
    make_df,
    reading,
    collect_sorted,
    write_inputs,
)


def test_injected_anomalies_rank_highest_with_expected_main_factor(spark):
    rng = random.Random(17)
    rows = [reading(None), reading("10:00", math.nan, plant=None)]
    for tag in (
        "shifted",
        "noisy",
        "frozen",
        "failing",
        "absent",
        *(f"sound {i}" for i in range(7)),
    ):
        for step in range(14 * 48):
            ts = parse_ts("00:00") + timedelta(minutes=30 * step)
            value = rng.gauss(100, 3)
            status = "Good"
            fault = tag if ts.day == 20 else None
            if fault == "shifted":
                value += 40
            elif fault == "noisy":
                value += 45 * (-1) ** step
            elif fault == "frozen":
                value = 100
            elif fault == "failing":
                status = "Bad"
            elif fault == "absent" and 4 <= ts.hour < 18:
                continue
            rows.append(reading(ts, value, status, tag=tag))

    ranked_df = tag_day_anomalies(
        make_df(spark, rows, READINGS), make_df(spark, [], TAG_MASTER)
    )
    result = collect_sorted(ranked_df, "position", "score", "day", "tag", "main_factor")
    assert [row[0] for row in result] == list(range(1, 12 * 14 + 1))
    assert {row[2] for row in result[:5]} == {date(2024, 1, 20)}
    assert dict(row[3:] for row in result[:5]) == {
        "shifted": "level",
        "noisy": "variability",
        "frozen": "frozen_share",
        "failing": "unusable_share",
        "absent": "longest_gap",
    }
    assert result[4][1] > 3 * result[5][1]


@pytest.mark.usefixtures("whole_and_sliced")
def test_injected_faults_are_attributed_to_correct_component(spark):
    def is_in_interval(ts, start, end):
        return parse_ts(start) <= ts < parse_ts(end)

    rows, polls = [], []
    for ts in (parse_ts("00:00") + timedelta(minutes=10 * slot) for slot in range(144)):
        for job in ("ingest_a", "ingest_b", "ingest_c"):
            poll_failed = is_in_interval(ts, "12:00", "13:00") or (
                job == "ingest_a" and ts == parse_ts("22:00")
            )
            if not is_in_interval(ts, "15:00", "18:00"):
                polls.append(
                    (
                        ts,
                        ts.date(),
                        job,
                        "North",
                        "poll",
                        None,
                        None,
                        "timeout" if poll_failed else None,
                        None,
                        ts,
                    )
                )
        for tag in (
            f"{station}.{quantity}"
            for station in "AB"
            for quantity in ("SO2", "NOX", "DUST")
        ):
            is_link_down = is_in_interval(ts, "12:00", "13:00") or is_in_interval(
                ts, "16:00", "17:00"
            )
            is_missing = (
                tag == "B.DUST"
                and is_in_interval(ts, "06:00", "07:00")
                or tag == "A.NOX"
                and is_in_interval(ts, "09:00", "15:30")
            )
            is_bad = (
                tag == "A.SO2"
                and is_in_interval(ts, "02:00", "03:00")
                or tag == "B.SO2"
                and is_in_interval(ts, "06:30", "07:30")
            )
            if not is_link_down and not is_missing:
                rows.append(reading(ts, 1, "Bad" if is_bad else "Good", tag=tag))

    incidents_df = fault_incidents(
        make_df(spark, rows * 2, READINGS), make_df(spark, polls * 2, STEP_OUTCOMES)
    )
    columns = [
        "start_ts",
        "end_ts",
        "cause",
        "culprit",
        "sensors",
        "bad_points",
        "silences",
        "failed_polls",
    ]
    assert collect_sorted(incidents_df, *columns) == [
        (parse_ts("02:00"), parse_ts("03:00"), "sensor", "A.SO2", 1, 6, 0, 0),
        (parse_ts("05:50"), parse_ts("07:30"), "station", "B", 2, 6, 1, 0),
        (parse_ts("08:50"), parse_ts("15:30"), "sensor", "A.NOX", 1, 0, 1, 0),
        (parse_ts("11:50"), parse_ts("13:00"), "plant_link", "North", 5, 0, 5, 18),
        (parse_ts("15:50"), parse_ts("17:00"), "plant_link", "North", 6, 0, 6, 0),
    ]


def test_each_symptom_belongs_to_exactly_one_incident(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "odd", **generate_edge_case_tables(4))
    totals = (
        analyses.fault_incident_causes(spark, input_dir)
        .groupBy()
        .sum("bad_points", "silences")
        .first()
    )
    bad_points_df = points(read_input(spark, input_dir, "readings")).rows.where(
        "status = 'Bad'"
    )
    assert tuple(totals) == (
        bad_points_df.count(),
        analyses.outages_with_failed_steps(spark, input_dir).count(),
    )


def test_partial_first_and_last_days_of_healthy_sensors_are_not_outliers(spark):
    rng = random.Random(2)
    timestamps = [
        parse_ts("13:00") + timedelta(minutes=30 * step) for step in range(14 * 48 - 9)
    ]
    assert timestamps[-1].hour == 8
    rows = [
        reading(
            ts,
            rng.gauss(100 + 30 * math.sin(ts.hour * math.pi / 12), 3),
            tag=f"every {step}",
        )
        for step in (1, 2, 4, 48)
        for ts in timestamps[::-step]
    ]
    scores_df = tag_day_anomalies(
        make_df(spark, rows, READINGS), make_df(spark, [], TAG_MASTER)
    )
    assert max(collect_sorted(scores_df, "score")) < (5,)


def test_extreme_outliers_are_ranked_by_magnitude(spark):
    outliers_by_day = {3: 1e6, 6: 1e12, 9: 1e9}
    rows = [
        reading(parse_ts("10:00") + timedelta(days=day), outliers_by_day.get(day, 10))
        for day in range(100)
    ]
    ranked_df = tag_day_anomalies(
        make_df(spark, rows, READINGS), make_df(spark, [], TAG_MASTER)
    )
    assert [
        day.day - 15 for _, day in collect_sorted(ranked_df, "position", "day")[:3]
    ] == [6, 9, 3]


def incidents_without_polls(spark, rows):
    return collect_sorted(
        fault_incidents(
            make_df(spark, rows, READINGS), make_df(spark, [], STEP_OUTCOMES)
        ),
        "cause",
        "sensors",
    )


def test_healthy_low_frequency_sensors_produce_no_incidents(spark):
    rows = [
        reading(
            parse_ts("00:00") + timedelta(hours=hour, minutes=10 * i),
            tag=f"{station}.PH",
        )
        for hour in range(0, 48, 4)
        for i, station in enumerate("ABCD")
    ]
    assert incidents_without_polls(spark, rows) == []


def test_delayed_rows_at_single_station_plant_are_attributed_to_plant_link(spark):
    timestamps = [
        parse_ts("00:00") + timedelta(minutes=10 * slot) for slot in range(60)
    ]
    rows = [
        reading(ts, tag=tag, run="06:00" if 4 <= ts.hour < 6 else ts)
        for ts in timestamps
        for tag in ("A.SO2", "A.NOX")
    ]
    assert incidents_without_polls(spark, rows) == [("plant_link", 2)]


def test_station_size_counts_active_sensors_regardless_of_row_count(spark):
    status_by_ts = {"10:00": "Good", "10:10": "Bad", "10:20": "Bad", "10:30": "Good"}
    active_rows = [
        reading(ts, 1, status, tag=f"A.{i}")
        for ts, status in status_by_ts.items()
        for i in range(3)
    ]
    retired_rows = [
        reading(f"09:{minute}0", tag=f"A.old{i}")
        for minute in range(6)
        for i in range(9)
    ]
    assert incidents_without_polls(spark, active_rows + retired_rows) == [
        ("station", 3)
    ]


def test_sample_data_link_incidents_have_evidence_and_last_day_is_not_overflagged(
    spark,
):
    input_dir = data_folder("sf0.01")
    link_incidents = (
        analyses.fault_incident_causes(spark, input_dir)
        .where("cause = 'plant_link'")
        .collect()
    )
    assert link_incidents and all(
        incident.sensors > 1 or incident.failed_polls for incident in link_incidents
    )
    anomalies_pdf = (
        predictions.tag_day_anomalies(spark, input_dir).toArrow().to_pandas()
    )
    top_anomaly_days = anomalies_pdf[anomalies_pdf.position <= 20].day
    assert (
        top_anomaly_days == date(2024, 1, 31)
    ).mean() < 3 / anomalies_pdf.day.nunique()
