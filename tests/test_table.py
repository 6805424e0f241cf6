"""Test which rows and partitions each Table write modifies, and recovery from interrupted writes."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from plumeline.schemas import LONG, DATE, STRING, columns
from plumeline.sources.files import Location
from plumeline.sources.table import Table
from tests.support import Stopped, list_data_files, make_df, collect_sorted

SCHEMA = columns(day=DATE, key=STRING, batch_id=LONG)
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
ROWS = [(None, "n", 1), (MONDAY, None, 1), (MONDAY, "a", 1), (TUESDAY, "b", 1)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, list(values), SCHEMA)


@pytest.fixture(params=[["day"], []], ids=["partitioned", "flat"])
def table(request, spark, tmp_path, rows):
    table = Table(Location(spark, str(tmp_path)), "things", SCHEMA, request.param)
    table.append(rows(*ROWS))
    return table


partitioned = pytest.mark.parametrize(
    "table", [["day"]], indirect=True, ids=["partitioned"]
)


def test_unwritten_table_is_empty(spark, tmp_path):
    result = Table(Location(spark, str(tmp_path)), "things", SCHEMA).read()
    assert (result.schema, result.count()) == (SCHEMA, 0)


def test_append_keeps_duplicates_and_empty_batch_adds_no_rows(table, rows):
    table.append(rows(*ROWS))
    table.append(rows())
    assert collect_sorted(table.read()) == [row for row in ROWS for _ in range(2)]


def test_upsert_updates_and_inserts_with_null_safe_keys(table, rows):
    table.upsert(
        rows((None, "n", 2), (MONDAY, None, 2), (MONDAY, "c", 2)), ["day", "key"]
    )
    assert collect_sorted(table.read()) == [
        (None, "n", 2),
        (MONDAY, None, 2),
        (MONDAY, "a", 1),
        (MONDAY, "c", 2),
        ROWS[3],
    ]


@partitioned
def test_upsert_rejects_duplicate_keys(table, rows):
    with pytest.raises(ValueError, match="repeated key"):
        table.upsert(rows((MONDAY, "a", 2), (MONDAY, "a", 3)), ["day", "key"])


@partitioned
def test_delete_empties_partition_without_rewriting_others(table):
    unaffected_files = {
        file for file in list_data_files(table) if str(MONDAY) not in file
    }
    table.delete(col("day") == MONDAY)
    assert collect_sorted(table.read()) == [ROWS[0], ROWS[3]]
    files_after = list_data_files(table)
    assert unaffected_files == files_after
    table.delete(col("day") == MONDAY)
    assert list_data_files(table) == files_after


def test_delete_keeps_rows_where_predicate_is_null(table):
    table.delete(col("key") != "b")
    assert collect_sorted(table.read()) == [ROWS[1], ROWS[3]]


@partitioned
def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows((TUESDAY, "x", 2)), [MONDAY])
    assert collect_sorted(table.read()) == ROWS


@partitioned
@pytest.mark.parametrize("write", [Table.replace, Table.overwrite_partitions])
def test_failed_write_preserves_existing_rows(table, write):
    failing_df = table.read().withColumn(
        "key", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write(table, failing_df)
    assert collect_sorted(table.read()) == ROWS


def test_failure_after_deleting_old_files_loses_no_rows(table, rows, monkeypatch):
    def fail_during_publish(*_):
        folder = Path(table.location.path)
        shutil.rmtree(folder / f"day={MONDAY}" if table.partition_by else folder)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_publish", fail_during_publish)
        table.upsert(rows((MONDAY, "a", 2)), ["day", "key"])
    expected = [*ROWS[:2], (MONDAY, "a", 2), ROWS[3]]
    assert collect_sorted(table.read()) == expected

    table.upsert(rows((TUESDAY, "c", 3)), ["day", "key"])
    on_disk_df = table.spark.read.schema(SCHEMA).parquet(table.location.path)
    assert (
        collect_sorted(on_disk_df, *SCHEMA.names)
        == collect_sorted(table.read())
        == [*expected, (TUESDAY, "c", 3)]
    )


@partitioned
def test_batch_retry_is_idempotent_despite_orphaned_task_output(table, rows):
    batch_df = rows((MONDAY, "x", 2), (TUESDAY, "y", 2))
    table.begin_batch(2)
    table.append(batch_df.where(col("day") == MONDAY))
    # Simulate output from a task that committed just before its job was killed.
    orphaned_path = (
        f"{table.location.path}/_temporary/0/task_202401150000000000_0001_m_000000"
    )
    batch_df.where(col("day") == TUESDAY).write.partitionBy("day").parquet(
        orphaned_path
    )

    table.begin_batch(2)
    table.append(batch_df)
    assert collect_sorted(table.read()) == [
        *ROWS[:3],
        (MONDAY, "x", 2),
        ROWS[3],
        (TUESDAY, "y", 2),
    ]


def test_successful_write_cleans_up_staging(table, rows, tmp_path):
    table.upsert(rows((MONDAY, "a", 2)), ["day", "key"])
    assert not list((tmp_path / "_staging" / "things").iterdir())


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_recovers_from_failure_between_renames_without_rewriting_files(
    table, rows, monkeypatch, renames
):
    original_move_to = Location.move_to
    file_snapshots = []

    def move_then_fail(source, target):
        original_move_to(source, target)
        file_snapshots.append(
            {file.name for file in Path(table.location.path).parent.rglob("part-*")}
        )
        if len(file_snapshots) == min(renames, 4 if table.partition_by else 3):
            raise Stopped

    expected = [ROWS[0], (MONDAY, "x", 2)] if table.partition_by else [(MONDAY, "x", 2)]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", move_then_fail)
        table.replace(
            rows(expected[-1]), [MONDAY, TUESDAY] if table.partition_by else None
        )
    assert collect_sorted(table.read()) == expected
    table._recover()
    assert (
        collect_sorted(
            table.spark.read.schema(SCHEMA).parquet(table.location.path), *SCHEMA.names
        )
        == expected
    )
    assert {Path(file).name for file in list_data_files(table)} <= file_snapshots[0]


@partitioned
def test_retry_reads_only_partitions_from_previous_attempts(table, rows):
    table.begin_batch(2, [MONDAY])
    table.append(rows((MONDAY, "x", 2)))
    # Add a corrupt file so that any read of this partition fails.
    Path(table.location.path, f"day={TUESDAY}", "part-unreadable.parquet").write_text(
        "not Parquet"
    )
    table.begin_batch(2, [MONDAY, TUESDAY])
    assert collect_sorted(table.read([MONDAY])) == ROWS[1:3]
