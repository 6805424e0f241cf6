"""Test that jobs writing the readings table avoid unnecessary sorts and shuffles."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from plumeline.operators import skew
from plumeline.operators.master import with_registered
from plumeline.plans import maintenance
from plumeline.plans.spelling_repair import repair_spellings
from plumeline.queries.catalog import named_queries
from plumeline.schemas import READINGS, TAG_MASTER
from tests.support import (
    parse_ts,
    list_data_files,
    make_df,
    reading,
    collect_sorted,
    session_settings,
    write_inputs,
)
from tests.test_plans import get_query_plan

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def writes(monkeypatch):
    """Record the path and physical plan of each readings write, and whether Spark's implicit sort by day was enabled."""
    recorded_writes = []
    original_save = DataFrameWriter.save

    def record_and_save(writer, path, **options):
        if re.search(r"(?<!_superseded)/readings(/|$)", path):
            df = writer._df
            plan = df._jdf.queryExecution().executedPlan().toString()
            recorded_writes.append(
                {
                    "path": path,
                    "plan": plan,
                    "sorted": df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY)
                    == "0",
                }
            )
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    return recorded_writes


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_compaction_shuffles_and_sorts_once_into_bounded_files(
    spark, store, writes, monkeypatch
):
    rows = [
        reading(f"10:{minute:02}", tag=tag) for minute in range(30) for tag in "BAB"
    ]
    maintenance.load_history(store, make_df(spark, rows, READINGS))
    monkeypatch.setattr(maintenance, "COMPACTED_ROWS_RANGE", (30, 30))
    assert collect_sorted(
        maintenance.compact_readings(store), "rows_before", "rows_after"
    ) == [(90, 60)]
    assert (count_shuffles(writes[-1]["plan"]), writes[-1]["plan"].count("Sort [")) == (
        1,
        1,
    )
    tables = [
        pq.ParquetFile(file).read(["tag", "ts"])
        for file in list_data_files(store.readings)
    ]
    assert len(tables) == 3
    assert all(
        table == table.sort_by([("tag", "ascending"), ("ts", "ascending")])
        for table in tables
    )


def test_compaction_keeps_earliest_of_many_duplicates(spark, store, sliced):
    rows = [reading(None, run=f"10:{minute}") for minute in range(59, 9, -1)] + [
        reading(None, 2, run="11:00")
    ]
    maintenance.load_history(store, make_df(spark, rows, READINGS))
    assert collect_sorted(maintenance.compact_readings(store)) == [
        (None, "Emission", 51, 2, 2)
    ]
    assert collect_sorted(store.readings.read(), "value", "run_ts") == [
        (1.0, parse_ts("10:10")),
        (2.0, parse_ts("11:00")),
    ]


def test_spelling_repair_rewrites_readings_without_shuffle(spark, store, writes):
    # The misspelled tag is synthetic test data.
    rows = [reading("10:00", tag=tag) for tag in ("S.SO2", "S.SO2", "s.so2 ")]
    maintenance.load_history(store, make_df(spark, rows, READINGS))
    repair_spellings(store)
    assert [count_shuffles(write["plan"]) for write in writes] == [0, 0]
    assert collect_sorted(store.readings.read(), "tag") == [("S.SO2",)] * 3


def test_registration_check_against_large_master_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    master_df = make_df(
        spark,
        [("Emission", tag, "SO2", 1.0) for tag in ("A", "A", "B", "C", None)],
        TAG_MASTER,
    )
    readings_df = make_df(
        spark, [reading("10:00", tag=tag) for tag in ("A", "X", "X", None)], READINGS
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = with_registered(readings_df, master_df)
        assert count_shuffles(get_query_plan(result_df)) == 0
        assert collect_sorted(result_df, "tag", "registered") == [
            (None, False),
            ("A", True),
            ("X", False),
            ("X", False),
        ]


def test_upsert_shuffles_once_and_writes_one_file_per_small_partition(
    spark, store, writes
):
    rows = [
        reading(f"2024-01-{day} 10:00", tag=tag)
        for day in (14, 15)
        for tag in "ABCDEFA"
    ]
    maintenance.upsert_readings(store, make_df(spark, rows, READINGS))
    assert [count_shuffles(write["plan"]) for write in writes] == [1]
    assert store.readings.read().count() == 12
    assert list(
        Counter(Path(file).parent for file in list_data_files(store.readings)).values()
    ) == [1, 1]


WRITE_JOBS = [
    "ingest_polls",
    "ingest_single_table",
    "append_rows",
    "delete_emission_day",
    "ingest_then_report",
    "stream_ingest",
    "reload_emission_day",
]


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_job_writes_zstd_compressed_readings_without_sorting(
    spark, tmp_path, writes, name
):
    landed = [
        (
            parse_ts("2024-01-31 10:10"),
            "2024-01-31 10:00:00",
            "North",
            "Emission",
            "S.SO2",
            1.0,
            "Good",
        )
    ]
    readings = [
        reading("10:00"),
        reading("10:00", type="Water"),
        reading("2024-01-14 10:00"),
    ]
    named_queries()[name](
        spark, write_inputs(tmp_path / "inputs", readings=readings, landed=landed)
    )
    assert len(writes) > 1 and not any(write["sorted"] for write in writes)
    files = Path(writes[0]["path"].removeprefix("file:")).rglob("part-*")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
