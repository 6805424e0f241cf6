"""Test the physical plan properties needed at scale: shuffle counts, join strategies and pushdown."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, count, lit, max_by, md5, when

from plumeline.operators.master import with_threshold
from plumeline.operators.time_in_state import alarm_report
from plumeline.queries import analyses, transforms
from plumeline.sources.inputs import read_inputs
from tests.support import data_folder, session_settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate a tag master above the broadcast threshold."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_readings_shuffles(plan: str) -> int:
    """Count the Exchange nodes between the plan root and its single readings scan."""
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    (scan_index,) = [
        i
        for i, (_, line) in enumerate(nodes)
        if re.search(r"FileScan parquet \[ts#", line)
    ]
    depth, shuffles = nodes[scan_index][0], 0
    for indent, line in reversed(nodes[:scan_index]):
        if indent < depth:
            depth = indent
            shuffles = shuffles + ("Exchange" in line)
    return shuffles


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, folder: alarm_report(
            *read_inputs(spark, folder, "readings", "tag_master")
        ),
        transforms.gap_minutes,
        transforms.previous_ts_any_tag,
        analyses.series_time_in_state,
        analyses.held_status_seconds,
        analyses.alarm_episodes,
        analyses.alarm_report_as_of,
        analyses.deadband_alarm_counts,
        analyses.rolling_day_mean,
        analyses.threshold_change_impact,
        analyses.flatline_runs,
        analyses.spike_readings,
        analyses.ten_minute_grid,
        analyses.interpolate_bad_readings,
        analyses.flow_weighted_emissions,
    ],
)
def test_readings_are_shuffled_once_and_stay_in_the_jvm(spark, no_broadcasts, query):
    plan = get_query_plan(query(spark, data_folder("sf0.001")))
    assert count_readings_shuffles(plan) == 1
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop|Broadcast", plan)


def test_small_tag_master_is_broadcast(spark):
    plan = get_query_plan(transforms.alarm_flag(spark, data_folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert count_readings_shuffles(plan) == 0


def test_aqe_splits_skewed_join_even_before_group_by_on_join_keys(spark, no_broadcasts):
    row_id = col("id")
    type_col = lit("Emission").alias("type")
    tag_col = (
        when(row_id % 3 == 0, 0).otherwise(row_id % 1000).cast("string").alias("tag")
    )
    readings = spark.range(60_000).select(
        type_col, tag_col, md5(row_id.cast("string")).alias("status")
    )
    master = spark.range(1000).select(type_col, tag_col, lit(1.0).alias("threshold"))
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, skew_conf):
        joined = with_threshold(readings, master)
        per_tag = joined.groupBy("type", "tag").agg(
            count("*"), max_by("status", "threshold")
        )
        assert sum(row[2] for row in per_tag.collect()) == 60_000
        assert "skew=true" in get_query_plan(per_tag)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    folder = data_folder("sf0.001")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(ts,2024-01-15T00:00)" in get_query_plan(
            transforms.filter_day(spark, folder)
        )
        assert "value" not in get_query_plan(
            analyses.plant_availability_rollup(spark, folder)
        )
