"""Maintenance of the readings, waste and tag master tables: load, upsert, replace, delete and compact."""

import math
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lit,
    min_by,
    row_number,
)

from plumeline.functions.clock import day_of, midnight, week_start
from plumeline.functions.columns import all_not_null
from plumeline.functions.text import reading_id
from plumeline.functions.values import EMISSION_TYPE
from plumeline.operators.master import merge_master
from plumeline.operators.points import deduplicate_points
from plumeline.operators.polls import compute_poll_revisions, select_superseding_polls
from plumeline.operators.rows import (
    collect_distinct_days,
    normalize_missing,
    collect_scalar,
)
from plumeline.operators.skew import Crowding
from plumeline.schemas import READINGS, SERIES_KEYS, TAG_KEYS, TIMESTAMP_NTZ
from plumeline.session import checkpoint, run_concurrently
from plumeline.sources.csv_files import parse_config_lines, read_config_files
from plumeline.sources.store import Store
from plumeline.sources.table import Table

READING_KEY = (*SERIES_KEYS, "ts")

# Sort order of compacted files. Rows are duplicates if they match on these columns and on value.
_FILE_SORT_COLUMNS = ("day", "tag", "plant", "ts", "type", "status")

# Compaction distributes rows across all cores, within these bounds on rows per task: fewer rows
# produce small files, and more may spill to disk during the sort.
COMPACTED_ROWS_RANGE = (250_000, 2_000_000)


def as_stored_readings(
    readings: DataFrame, batch_id: Column | int | None = None
) -> DataFrame:
    """Normalize missing values and add the storage columns ``u_id``, ``batch_id`` and ``day``."""
    storage_cols = {
        "u_id": reading_id(),
        "batch_id": lit(batch_id).cast("long"),
        "day": day_of("ts"),
    }
    return normalize_missing(readings).withColumns(storage_cols)


def as_stored_waste(waste: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Add ``u_id`` and ``batch_id`` to waste rows. Historical data loaded outside a run gets a null ``run_ts``."""
    if "run_ts" not in waste.columns:
        waste = waste.withColumn("run_ts", lit(None).cast(TIMESTAMP_NTZ))
    storage_cols = {
        "u_id": reading_id(midnight("month_end")),
        "batch_id": lit(batch_id).cast("long"),
    }
    return normalize_missing(waste).withColumns(storage_cols)


def load_history(
    store: Store,
    readings: DataFrame | None = None,
    waste: DataFrame | None = None,
    master: DataFrame | None = None,
    plants: DataFrame | None = None,
) -> None:
    """Append historical data to a store, e.g. for an initial load. ``plants`` overwrites the stored plant list."""
    loads = []
    if readings is not None:
        loads.append(lambda: store.readings.append(as_stored_readings(readings)))
    if waste is not None:
        loads.append(lambda: store.waste.append(as_stored_waste(waste)))
    if master is not None:
        loads.append(lambda: store.tag_master.append(normalize_missing(master)))
    if plants is not None:
        loads.append(lambda: store.plants.overwrite(plants))
    run_concurrently(store.spark, *loads)


def mark_stale(store: Store, days: Sequence[date]) -> None:
    """Mark the reports for ``days`` as stale. Call before changing data, so a crash can't leave them unmarked."""
    if days:
        store.stale_days.append(
            store.spark.createDataFrame(pa.table({"day": days})).coalesce(1)
        )


def upsert_master(store: Store, updates_df: DataFrame) -> DataFrame:
    """Upsert tag settings into the tag master and return the result with a ``change`` column.

    Rows with a null type or tag can never match a reading, so they are quarantined, whether stored or incoming.
    """
    existing_df = store.tag_master.read()
    null_key_df = updates_df.unionByName(existing_df, allowMissingColumns=True).where(
        ~all_not_null(*TAG_KEYS)
    )
    _quarantine_rows(store.rejected_settings, null_key_df)
    merged_df = checkpoint(merge_master(existing_df, updates_df))
    store.tag_master.replace(merged_df)
    return merged_df


def upsert_readings(store: Store, readings: DataFrame) -> None:
    """Upsert readings by plant, type, tag and timestamp, applying corrections and dropping duplicates.

    Only the days present in ``readings`` are rewritten and marked stale. Rows with an incomplete key are quarantined.
    """
    has_key = all_not_null(*READING_KEY)

    def quarantine_null_keys(df: DataFrame) -> None:
        _quarantine_rows(
            store.rejected_readings,
            df.where(~has_key).withColumn("week", week_start(day_of("run_ts"))),
        )

    def merge_latest_versions(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        quarantine_null_keys(existing_df)
        versions = (
            existing_df.where(has_key)
            .unionByName(incoming_df)
            .select(*READINGS.names, "batch_id", "day")
        )
        # Cluster by day and timestamp so that one shuffle handles both deduplication and file layout.
        latest = deduplicate_points(
            versions, keys=["day"], spread_by=["day"], order=["ts", *SERIES_KEYS]
        )
        return as_stored_readings(latest.rows, col("batch_id"))

    incoming_df = as_stored_readings(readings.where(has_key))
    days = collect_distinct_days(incoming_df)
    quarantine_null_keys(readings)
    if days:
        mark_stale(store, days)
        store.readings.replace(
            merge_latest_versions(store.readings.read(days), incoming_df),
            days,
            rebalance=False,
        )


def replace_waste_months(
    store: Store, polled: DataFrame, batch_id: int | None = None
) -> None:
    """Overwrite each polled month with its latest poll, across all plants. No-op if there are no waste rows."""
    months = store.waste.partitions_of(polled)
    if months:
        latest = select_superseding_polls(
            store.waste.read(months), as_stored_waste(polled, batch_id), batch_id
        )
        store.waste.replace_filled(latest)


def revise_waste(store: Store, polled: DataFrame, batch_id: int | None = None) -> None:
    """Replace waste months and record each poll's changes. Revisions are written first, as they need the old rows."""
    existing_df = store.waste.read(store.waste.partitions_of(polled))
    store.waste_revisions.upsert(
        compute_poll_revisions(existing_df, polled), ["run_ts", "plant", "tag"]
    )
    replace_waste_months(store, polled, batch_id)


def delete_day(store: Store, day: date, reading_type: str = EMISSION_TYPE) -> None:
    """Delete one day's readings of the given type and mark the day stale. No other day is read or written."""
    mark_stale(store, [day])
    store.readings.delete(col("type") == reading_type, [day])


def compact_readings(store: Store, days: Sequence[date] | None = None) -> DataFrame:
    """Deduplicate readings, keeping the earliest, and compact ``days`` (default: all) into a few large files.

    Files are sorted by tag so that a single-sensor scan can skip most of each file. Returns row counts
    before and after compaction, and the number of remaining runs, per day and type.
    """
    existing_df = store.readings.read(days)
    counts_before = checkpoint(
        existing_df.groupBy("day", "type").agg(count("*").alias("rows_before"))
    )
    deduped_df = _deduplicate_keep_earliest(
        existing_df.drop("u_id"),
        collect_scalar(counts_before, F.sum("rows_before")) or 0,
    )
    store.readings.replace(
        as_stored_readings(deduped_df, col("batch_id")), days, rebalance=False
    )

    counts_after = (
        store.readings.read(days)
        .groupBy("day", "type", "run_ts")
        .agg(count("*").alias("rows_after"))
    )
    totals = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    counts = counts_before.unionByName(counts_after, allowMissingColumns=True)
    return counts.groupBy("day", "type").agg(
        *totals, count("run_ts").alias("runs_after")
    )


def load_configuration(store: Store, folder: str) -> DataFrame:
    """Store the valid lines of the CSV files in ``folder``, quarantine the invalid ones, and return both."""
    parsed = parse_config_lines(read_config_files(store.spark, folder))
    run_concurrently(
        store.spark,
        lambda: store.configuration.overwrite(parsed.where("valid")),
        lambda: store.rejected_lines.overwrite(parsed.where(~col("valid"))),
    )
    return parsed


def _deduplicate_keep_earliest(df: DataFrame, row_count: int) -> DataFrame:
    """Return the earliest row of each duplicate group, range-partitioned and sorted.

    One shuffle handles both deduplication and file layout. A group can't be split across range partitions,
    so skewed groups that are too large for one task are pre-aggregated.
    """
    unskewed_df, skewed_df = Crowding.measure(df, [*_FILE_SORT_COLUMNS, "value"]).split(
        df
    )
    if skewed_df is not None:
        earliest_aggs = F.min("run_ts").alias("run_ts"), min_by(
            "batch_id", "run_ts"
        ).alias("batch_id")
        unskewed_df = unskewed_df.unionByName(
            skewed_df.groupBy(*_FILE_SORT_COLUMNS, "value").agg(*earliest_aggs)
        )
    min_rows, max_rows = COMPACTED_ROWS_RANGE
    rows_per_task = max(
        min_rows,
        min(row_count / df.sparkSession.sparkContext.defaultParallelism, max_rows),
    )
    # Partition by the hash of the value, because grouping by a double would trigger another shuffle.
    partition_cols = [*_FILE_SORT_COLUMNS, F.hash("value")]
    partitioned_df = unskewed_df.repartitionByRange(
        math.ceil(row_count / rows_per_task) or 1, *partition_cols
    )
    window = Window.partitionBy(*partition_cols).orderBy(
        "value", asc_nulls_last("run_ts")
    )
    is_first = (row_number().over(window) == 1) | ~lag("value").over(window).eqNullSafe(
        col("value")
    )
    return (
        partitioned_df.withColumn("is_first", is_first)
        .where("is_first")
        .drop("is_first")
    )


def _quarantine_rows(table: Table, rejected_df: DataFrame) -> None:
    """Merge rejected rows into a quarantine table, dropping duplicates."""
    table.merge(
        normalize_missing(rejected_df),
        lambda existing, incoming: existing.union(incoming).distinct(),
    )
