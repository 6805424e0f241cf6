"""Test that deduplicating resent readings does not shuffle day partitions that only receive late rows."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from plumeline.operators import skew
from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.plans.maintenance import load_history
from plumeline.schemas import LANDED, READINGS
from tests.support import parse_ts, make_df, collect_sorted, session_settings

RUN_TS = parse_ts("2024-01-20 10:10")


def get_shuffle_write_records(spark) -> dict[int, int]:
    """Return the shuffle write record count for each retained stage of the job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("resent")
        for stage in tracker.getJobInfo(job).stageIds
    }
    retained_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return {
        stage: status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    }


@pytest.fixture
def job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "resent")
    yield
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_late_rows_in_large_batch_do_not_shuffle_existing_partition(
    spark, store, landing, monkeypatch, job_group
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    timestamps = [
        parse_ts("2024-01-15 00:00") + timedelta(minutes=minute)
        for minute in range(1440)
    ] + [parse_ts("2024-01-20 10:00")]
    history = [
        (ts, plant, "Emission", "A", 1.0, "Good", ts)
        for ts in timestamps
        for plant in ("North", None)
    ]
    load_history(store, make_df(spark, history, READINGS))
    late = [
        ("15 00:00:00", "North"),
        ("15 12:00:30", "North"),
        ("15 12:00:30", None),
        ("15 23:59:00", None),
    ]
    on_time = [
        (f"20 10:0{minute}:00", plant)
        for minute in (0, 1, 1)
        for plant in ("North", None)
    ]
    incoming = enumerate(late + on_time)
    landed = [
        (RUN_TS, f"2024-01-{ts}", plant, "Emission", "A", float(value), "Good")
        for value, (ts, plant) in incoming
    ]
    landing.deliver("landed", make_df(spark, landed, LANDED))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_ingest(landing, store, IngestOptions(store_once=True, apply_settings=False))

    assert 0 < max(get_shuffle_write_records(spark).values()) <= 2 * len(landed)
    inserted_df = store.readings.read().where(col("batch_id") == 1)
    assert collect_sorted(inserted_df, "value", "plant") == [
        (1.0, "North"),
        (2.0, None),
        (6.0, "North"),
        (7.0, None),
    ]
