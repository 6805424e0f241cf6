"""Test order-dependent operators against plain Python references, with and without slicing of skewed keys."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from plumeline.operators.components import connected_components
from plumeline.operators.gaps import compute_feed_gaps
from plumeline.operators.intervals import count_events_within, label_overlaps
from plumeline.operators.medians import with_median
from plumeline.operators.skew import SKEW_THRESHOLD_SETTING, lookup
from plumeline.operators.timeline import SLICE, Timeline
from plumeline.schemas import READINGS
from tests.support import parse_ts, make_df, reading, collect_sorted, session_settings


@pytest.fixture
def sequences():
    """Return mostly null sequences, so many slices have no value to carry over. One key is null and one has few rows."""
    rng = random.Random(3)
    sizes = {"large": 150, None: 61, "small": 4}
    return {
        key: [rng.choice([None] * 6 + [1, 1, 2, 7]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def line(spark, sequences, whole_and_sliced):
    rows = [
        (key, step, value)
        for key, values in sequences.items()
        for step, value in enumerate(values)
    ]
    return Timeline.of(
        make_df(spark, rows[::-1], "key string, step long, value long"),
        ["key"],
        ["step"],
    )


def collect_by_key(timeline, column):
    result = defaultdict(list)
    for key, _, value in collect_sorted(timeline.rows, "key", "step", column):
        result[key].append(value)
    return result


def compute_expected_per_row(sequences, reference_fn):
    """Apply ``reference_fn`` to the non-null values before and after each row."""
    return {
        key: [
            reference_fn(
                list(filter(None, values[:i])), list(filter(None, values[i + 1 :]))
            )
            for i in range(len(values))
        ]
        for key, values in sequences.items()
    }


@pytest.mark.parametrize(
    ("method", "answer"),
    [
        (Timeline.look_back, lambda before, _: before[-1] if before else None),
        (Timeline.look_ahead, lambda _, after: after[0] if after else None),
        (Timeline.sum_before, lambda before, _: sum(before)),
        (Timeline.max_before, lambda before, _: max(before, default=None)),
    ],
)
def test_scans_match_python_reference(line, sequences, method, answer):
    assert collect_by_key(
        method(line, result="value"), "result"
    ) == compute_expected_per_row(sequences, answer)


@pytest.mark.parametrize(("versions", "piled"), [(2, False), (9, True)])
def test_keeps_greatest_version_with_few_or_many_duplicates(
    spark, sliced, versions, piled
):
    rows = [
        (None, step, rank or None, f"v{rank}")
        for step in range(20)
        for rank in range(versions)
    ]
    timeline = Timeline.of(
        make_df(spark, rows, "key string, step long, rank long, label string"),
        ["key"],
        ["step"],
    )
    assert timeline.piled == piled
    assert (
        collect_sorted(timeline.keep_greatest("rank").rows)
        == rows[versions - 1 :: versions]
    )


def test_runs_are_labelled_with_their_start(line, sequences):
    expected = defaultdict(list)
    for key, values in sequences.items():
        for _, run in groupby(values, lambda value: value is None):
            expected[key] += [len(expected[key])] * len(list(run))
    assert (
        collect_by_key(line.mark_runs(col("value").isNull(), "start"), "start")
        == expected
    )


def test_trailing_windows_span_short_and_empty_slices(line, sequences):
    windowed_timeline = line.where(col("value").isNotNull()).with_trail(
        "trail", col("value"), 5
    )
    non_null_values = {
        key: list(filter(None, values))
        for key, values in sequences.items()
        if any(values)
    }
    assert collect_by_key(windowed_timeline, "trail") == {
        key: [values[max(0, i - 4) : i + 1] for i in range(len(values))]
        for key, values in non_null_values.items()
    }


@pytest.mark.parametrize(
    ("lower", "median"), [(False, statistics.median), (True, statistics.median_low)]
)
def test_medians_are_exact(spark, whole_and_sliced, lower, median):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(40) for _ in range(size)] for size in (1, 2, 50, 51)
    } | {0: [1] * 20 + [9] * 20}
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    timeline = Timeline.of(
        make_df(spark, rows, "key long, step long, value long"), ["key"], ["step"]
    )
    result_df = with_median(
        timeline, "value", "median", lower=lower, count_as="size"
    ).rows
    assert set(collect_sorted(result_df, "key", "median", "size")) == {
        (key, median(values), len(values)) for key, values in groups.items()
    }


def test_skewed_key_is_sliced_evenly_despite_bursty_data(spark):
    id_col = col("id")
    df = spark.range(300_000).select(
        when(id_col % 3 == 0, -1).otherwise(id_col % 1000).alias("key"),
        when(id_col < 290_000, id_col).otherwise(id_col * 1_000_000).alias("step"),
    )
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "10000"}):
        timeline = Timeline.of(df, ["key"], ["step"])
    slice_sizes = [
        size for _, size in timeline.crowded.groupBy(SLICE).count().collect()
    ]
    assert sum(slice_sizes) == 100_000
    assert max(slice_sizes) < 10_000
    assert timeline.quiet.count() == 200_000


def test_regroup_requires_shuffle_keys(line):
    with pytest.raises(ValueError, match="must include"):
        line.regroup(["value"])


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="cannot join on id"):
        lookup(spark.range(3), make_df(spark, [(1,)], "id int"), ["id"])


def test_slicing_preserves_all_duplicate_rows(spark, sliced):
    readings_df = make_df(
        spark,
        [reading("10:00")] * 25_000 + [reading("09:00"), reading("11:00")],
        READINGS,
    )
    assert collect_sorted(
        compute_feed_gaps(readings_df).groupBy("ts", "prev_ts").count()
    ) == [
        (parse_ts("09:00"), None, 1),
        (parse_ts("10:00"), parse_ts("09:00"), 1),
        (parse_ts("10:00"), parse_ts("10:00"), 24_999),
        (parse_ts("11:00"), parse_ts("10:00"), 1),
    ]


@pytest.fixture
def spans():
    rng = random.Random(7)
    starts = [
        parse_ts("00:00") + timedelta(minutes=rng.randrange(300)) for _ in range(60)
    ]
    return [
        ("North", i, start, start + timedelta(minutes=rng.randrange(8)))
        for i, start in enumerate(starts)
    ]


SPANS_SCHEMA = "plant string, number long, start_ts timestamp_ntz, end_ts timestamp_ntz"


def test_overlapping_intervals_share_a_label(spark, whole_and_sliced, spans):
    expected, group_start, group_end = [], None, None
    for _, span_id, start, end in sorted(spans, key=lambda span: span[2]):
        if group_end is None or start > group_end:
            group_start, group_end = start, end
        group_end = max(group_end, end)
        expected.append((span_id, group_start))
    labelled_df = label_overlaps(
        make_df(spark, spans, SPANS_SCHEMA), ["plant"], ["number"], "opened"
    )
    assert collect_sorted(labelled_df, "number", "opened") == sorted(expected)


def test_event_count_is_start_exclusive_and_end_inclusive(
    spark, whole_and_sliced, spans
):
    events = [
        (plant, start) for _, _, start, _ in spans for plant in ("North", "South")
    ]
    counts_df = count_events_within(
        make_df(spark, spans, SPANS_SCHEMA),
        make_df(spark, events, "plant string, ts timestamp_ntz"),
        ["plant"],
        "ts",
        "events",
    )
    assert collect_sorted(counts_df, "number", "events") == [
        (span_id, sum(plant == "North" and start < ts <= end for plant, ts in events))
        for _, span_id, start, end in spans
    ]


def test_connected_components_of_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(9).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((120, leaf) for leaf in range(100, 110)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    assert dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    ) == (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([120, *range(100, 110)], 100)
        | {200: 200, 201: 200}
    )


def test_all_skewed_keys_are_sliced_when_too_many_to_broadcast(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr("plumeline.operators.skew.MAX_CROWDED_KEYS", 2)
    rows = [
        (key, step)
        for key, size in enumerate([20, 20, 20, 20, 20, 20, 3])
        for step in range(size)
    ]
    timeline = Timeline.of(
        make_df(spark, rows, "key long, step long"), ["key"], ["step"]
    )
    assert (timeline.crowding.limit, timeline.crowding.few, timeline.quiet.count()) == (
        12,
        False,
        3,
    )
    labels_df = make_df(
        spark, [(key, -key) for key in range(7)], "key long, label long"
    )
    result_df = timeline.lookup(labels_df).sum_before(earlier=lit(1)).rows
    assert collect_sorted(result_df, "key", "step", "earlier", "label") == [
        (key, step, step, -key) for key, step in rows
    ]
