"""Exports for consumers outside Spark: CSV snapshots and exports partitioned by day."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit

from plumeline.functions.clock import day_of
from plumeline.operators.polls import Batch
from plumeline.operators.rows import normalize_missing, union_readings_waste
from plumeline.session import run_concurrently
from plumeline.sources.store import Store
from plumeline.sources.table import Table


def write_snapshots(store: Store, **dataframes: DataFrame) -> dict[str, Table]:
    """Overwrite one CSV snapshot per named DataFrame and return the snapshot tables."""
    snapshots = {
        name: store.snapshot(name, df.schema) for name, df in dataframes.items()
    }
    writes = (
        partial(snapshots[name].overwrite, normalize_missing(df))
        for name, df in dataframes.items()
    )
    run_concurrently(store.spark, *writes)
    return snapshots


def export_batch(store: Store, batch: Batch, batch_id: int) -> None:
    """Export an ingest batch by run day. Each batch overwrites its own partitions, so retries are idempotent."""
    export_df = union_readings_waste(batch.readings, batch.waste)
    store.batch_export.overwrite_partitions(
        export_df.withColumns(
            {"export_day": day_of("run_ts"), "batch_id": lit(batch_id)}
        )
    )


def export_days(
    store: Store,
    readings: DataFrame,
    waste: DataFrame,
    days: Sequence[date] | None = None,
) -> None:
    """Overwrite the daily export partitions for ``days``, or for every day in the input by default.

    Readings are partitioned by run day, so late-arriving data never changes a partition that was already
    consumed. Waste rows are assigned to the first day of the following month.
    """
    export_df = union_readings_waste(
        readings.withColumn("export_day", day_of("run_ts")),
        waste.withColumn("export_day", date_add("month_end", 1)),
    )
    if days is not None:
        export_df = export_df.where(col("export_day").isin(list(days)))
    store.daily_export.overwrite_partitions(normalize_missing(export_df))
