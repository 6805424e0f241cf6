"""Tests for sigma clipping and level-shift detection, checked against brute-force references using exact fractions."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from plumeline.analytics.baselines import clipped_baseline
from plumeline.analytics.signal_faults import level_shift_segments
from plumeline.operators.points import build_good_points
from plumeline.queries import analyses
from plumeline.schemas import READINGS, SERIES_KEYS
from plumeline.sources.inputs import read_input
from tests.support import parse_ts, data_folder, make_df, reading, collect_sorted


def reference_sigma_clip(values):
    remaining = [Fraction(value) for value in values]
    while True:
        mean_value, variance = mean(remaining), pvariance(remaining)
        inliers = [
            value for value in remaining if (value - mean_value) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                float(mean_value),
                math.sqrt(variance),
                mean_value + 3 * math.sqrt(variance),
            )
        remaining = inliers


def reference_segmentation(daily_means):
    levels = [level for _, level in daily_means]
    candidate_splits = range(3, len(daily_means) - 2)
    if candidate_splits:
        best_split = min(
            candidate_splits,
            key=lambda split: sum(
                len(segment) * pvariance(segment)
                for segment in (levels[:split], levels[split:])
            ),
        )
        if abs(mean(levels[:best_split]) - mean(levels[best_split:])) > Fraction(
            15, 100
        ) * abs(mean(levels)):
            return reference_segmentation(
                daily_means[:best_split]
            ) + reference_segmentation(daily_means[best_split:])
    return [
        (
            daily_means[0][0],
            daily_means[-1][0],
            len(daily_means),
            pytest.approx(float(mean(levels))),
        )
    ]


def get_good_quality_series(readings):
    series = defaultdict(list)
    for *key, ts, value in collect_sorted(
        build_good_points(readings).rows, *SERIES_KEYS, "ts", "value"
    ):
        series[tuple(key)].append((ts, value))
    return series


def expected_baselines(readings):
    return [
        (
            *key,
            *(
                pytest.approx(stat, rel=1e-9, abs=1e-9)
                for stat in reference_sigma_clip([value for _, value in points])
            ),
        )
        for key, points in get_good_quality_series(readings).items()
        if len(points) >= 30
    ]


def expected_segments(readings):
    expected = []
    for key, points in get_good_quality_series(readings).items():
        values_by_day = defaultdict(list)
        for ts, value in points:
            values_by_day[ts.date()].append(Fraction(value))
        expected += [
            (*key, *segment)
            for segment in reference_segmentation(
                [(day, mean(values)) for day, values in values_by_day.items()]
            )
        ]
    return expected


def build_readings_df(spark, values_by_tag, interval):
    rows = []
    invalid_rows = [reading("00:00:02", math.inf), reading(None)]
    for tag, values in values_by_tag.items():
        rows += [
            reading(parse_ts("00:00") + i * interval, value, tag=tag)
            for i, value in enumerate(values)
        ]
        invalid_rows.append(reading("00:00:01", 1e6, "Bad", tag=tag))
    return make_df(spark, rows + rows[:5] + invalid_rows, READINGS)


@pytest.mark.usefixtures("whole_and_sliced")
def test_sigma_clipping_matches_reference_on_edge_cases(spark):
    rng = random.Random(11)
    values_by_tag = {
        "too short": [1.0] * 29,
        "constant": [0.1] * 30,
        "exactly three deviations": [0.1] * 27 + [0.7] * 3,
        "outliers behind outliers": [rng.gauss(0, 1) for _ in range(60)]
        + [10.0**power for power in range(1, 5)],
        "large offset": [1e9 + rng.gauss(0, 0.001) for _ in range(60)] + [0.0],
    }
    readings = build_readings_df(spark, values_by_tag, timedelta(minutes=10))
    assert collect_sorted(clipped_baseline(readings)) == expected_baselines(readings)


def test_segmentation_matches_reference_on_edge_cases(spark):
    values_by_tag = {
        "too short": [1, 1, 1, 9, 9],
        "constant": [0.1] * 9,
        "zero": [0] * 9,
        "exactly fifteen percent": [92.5] * 3 + [107.5] * 3,
        "tied cuts": [0.1, 0.1, 0.1, 0.2, 0.1, 0.1, 0.1],
        "around zero": [-1, -1, -1, 1, 1, 1],
        "stairs": [10] * 4 + [20] * 5 + [5] * 3 + [5.1] * 7,
    }
    readings = build_readings_df(spark, values_by_tag, timedelta(days=2))
    assert collect_sorted(level_shift_segments(readings)) == expected_segments(readings)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (analyses.clipped_baseline, expected_baselines),
        (analyses.level_shift_segments, expected_segments),
    ],
)
def test_query_matches_reference_on_sample_data(spark, query, expected):
    input_dir = data_folder("sf0.01")
    assert collect_sorted(query(spark, input_dir)) == expected(
        read_input(spark, input_dir, "readings")
    )
