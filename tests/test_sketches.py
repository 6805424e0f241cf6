"""Test that sketch estimates stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from plumeline.queries import analyses
from tests.odd_tables import generate_edge_case_tables
from tests.support import parse_ts, data_folder, reading, write_inputs


def generate_high_cardinality_tags() -> dict[str, list[tuple]]:
    """Generate more distinct tags than any sketch can track exactly, including a few heavy hitters."""
    tags = [f"T{i}" for i in range(20_000)]
    skewed_tags = tags + [
        tag for rank, tag in enumerate(tags[:100], 1) for _ in range(4000 // rank)
    ]
    return {
        "readings": [
            reading(parse_ts("00:00") + timedelta(days=i % 9), i % 997 + 1, tag=tag)
            for i, tag in enumerate(skewed_tags)
        ],
        "tag_master": [("Emission", tag, "SO2", 0.0) for tag in tags],
    }


@pytest.fixture(scope="module", params=["sample", "odd", "many tags"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("input"),
        **(
            generate_edge_case_tables(2)
            if request.param == "odd"
            else generate_high_cardinality_tags()
        ),
    )


@pytest.fixture
def readings(folder):
    return pd.read_parquet(f"{folder}/readings.parquet")


def test_percentiles_are_observed_values_within_rank_error(spark, folder, readings):
    good = readings[(readings.status == "Good") & np.isfinite(readings.value)].dropna(
        subset="ts"
    )
    groups = good.groupby(
        ["type", "tag", (good.ts + pd.offsets.MonthEnd(0)).dt.date]
    ).value
    result = analyses.approx_value_percentiles(spark, folder).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = np.sort(groups.get_group((row.type, row.tag, row.month_end)))
        assert row.row_count == len(values)
        for estimate, quantile in [(row.p50, 0.5), (row.p95, 0.95), (row.p98, 0.98)]:
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_distinct_tag_counts_are_within_five_percent(spark, folder, readings):
    valid_df = readings.dropna(subset=["ts", "plant", "tag"]).assign(
        day=lambda df: df.ts.dt.date
    )
    by_plant = dict(
        list(
            valid_df[["plant", "day", "tag", "status"]]
            .drop_duplicates()
            .groupby("plant")
        )
    )
    result = analyses.approx_active_tags(spark, folder).collect()
    assert len(result) == valid_df.groupby(["plant", "day"]).ngroups
    for plant, day, *estimates in result:
        week = by_plant[plant][
            by_plant[plant].day.between(day - timedelta(days=6), day)
        ]
        exact_counts = [
            subset.tag.nunique()
            for subset in (week[week.day == day], week, week[week.status == "Bad"])
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_tags_include_all_heavy_hitters_and_exclude_rare_tags(
    spark, folder, readings
):
    master = pd.read_parquet(f"{folder}/tag_master.parquet")
    thresholds = (
        master[np.isfinite(master.threshold)]
        .groupby(["type", "tag"], as_index=False)
        .threshold.min()
    )
    joined = readings[np.isfinite(readings.value)].merge(thresholds)
    counts = joined[joined.value > joined.threshold].groupby(["plant", "tag"]).size()
    totals = counts.groupby("plant").transform("sum")
    result = {
        (row.plant, row.tag): row
        for row in analyses.approx_frequent_alarm_tags(spark, folder).collect()
    }
    assert (
        set(counts[counts >= totals / 200].index)
        <= set(result)
        <= set(counts[counts >= totals / 400].index)
    )
    for key, row in result.items():
        assert row.plant_alarms == totals[key]
        assert abs(row.estimated_alarms - counts[key]) <= totals[key] / 400
