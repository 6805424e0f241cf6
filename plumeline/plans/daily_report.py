"""The daily report job: compute and store health and alarm minutes for the previous day or for specified days."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from plumeline.functions.clock import arrived_on_time, day_of, time_literal
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.operators.rows import (
    conform_to_schema,
    collect_distinct_days,
    create_empty_df,
    filter_by_days,
    union_with_label,
)
from plumeline.operators.skew import broadcast_if_small, lookup, null_safe_anti_join
from plumeline.operators.time_in_state import (
    REPORT_KEYS,
    seconds_in_state,
    build_minutes_report,
)
from plumeline.plans.run_log import RunLog, utc_now
from plumeline.session import checkpoint
from plumeline.sources.inputs import InputFolder
from plumeline.sources.store import Store
from plumeline.sources.table import Table

JOB_NAME = "report"
REBUILD_JOB_NAME = "report_rebuild"


def run_daily_report(
    store: Store,
    run_time: datetime | None = None,
    days: Sequence[date] | None = None,
    source: InputFolder | None = None,
) -> None:
    """Rebuild both reports for ``days``, which defaults to the day before ``run_time`` (default: now).

    The readings and the master are read from the store unless ``source`` is given, and are shuffled once
    for both reports. Each day is fully overwritten and other days are left unchanged, so a run interrupted
    between the two tables is safe to rerun. If ``days`` is given, the run is logged as a separate job
    under the latest of them, so it doesn't affect the scheduled run's log.
    """
    job_name = JOB_NAME if days is None else REBUILD_JOB_NAME
    if days is None:
        days = [(run_time or utc_now()).date() - timedelta(days=1)]

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        if source:
            return filter_by_days(source.read("readings"), days), source.read(
                "tag_master"
            )
        return store.readings.read_existing(days), store.tag_master.read_existing()

    if days:
        with RunLog(store, job_name, max(days), run_time) as run_log:
            rebuild_reports(run_log, read_inputs, days)


def rebuild_reports(
    run_log: RunLog,
    read_inputs: Callable[[], tuple[DataFrame, DataFrame]],
    days: Sequence[date],
) -> None:
    """Overwrite ``days`` in both reports, logging each step. ``read_inputs`` returns their readings and the master."""
    with run_log.step("measure_states"):
        durations = checkpoint(seconds_in_state(*read_inputs(), ["status", "alarm"]))
    run_log.run_steps(
        store_health=lambda: store_report(run_log.store, "status", durations, days),
        store_alarm=lambda: store_report(run_log.store, "alarm", durations, days),
    )


def backfill_report(
    readings: DataFrame, master: DataFrame, store: Store, state_col: str
) -> None:
    """Rebuild the report for ``state_col`` (``status`` or ``alarm``) for every day that has readings."""
    table = get_report_table(store, state_col)
    report = conform_to_schema(
        build_minutes_report(
            seconds_in_state(readings, master, [state_col]), state_col
        ),
        table.schema,
    )
    # Only existing partitions that got no output rows need checking: those whose day has readings must be cleared.
    unwritten_days = [date.fromisoformat(day) for day in table.replace_filled(report)]
    if unwritten_days and (
        days_to_clear := collect_distinct_days(filter_by_days(readings, unwritten_days))
    ):
        table.replace(create_empty_df(store.spark, table.schema), days_to_clear)


def report_new_batches(store: Store) -> None:
    """Rebuild both reports for the days that received new rows or were marked stale since the last call."""
    applied_batches = (
        store.deliveries.read()
        .where(~col("repeated"))
        .select("batch_id", "day")
        .distinct()
    )
    unreported_batches = checkpoint(
        applied_batches.join(store.reported_batches.read(), "batch_id", "left_anti")
    )
    stale_days = collect_distinct_days(store.stale_days.read())
    days = sorted({*collect_distinct_days(unreported_batches), *stale_days})
    if days:
        run_daily_report(store, days=days)
        store.reported_batches.append(unreported_batches.select("batch_id").distinct())
    if stale_days:
        store.stale_days.delete(col("day").isin(stale_days))


def refresh_late_days(
    readings: DataFrame,
    master: DataFrame,
    store: Store,
    state_col: str = "status",
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Update a stored report with late-arriving readings that missed their scheduled run.

    Returns the rows that were ``inserted``, ``updated`` or ``removed``, with their ``old_minutes``. Only the
    (day, tag) pairs with late rows since the last refresh are recomputed, so a repeated refresh is a no-op.
    If ``days`` is given, all late rows on those days are included and the high-water mark is not advanced.
    """
    table = get_report_table(store, state_col)
    join_keys = ["day", "tag"]
    if "batch_id" not in readings.columns:
        readings = readings.withColumn("batch_id", lit(None).cast("long"))
    candidates = (
        _filter_since_last_refresh(readings, store, state_col)
        if days is None
        else filter_by_days(readings, days)
    )
    watermark_aggs = [F.max(name).alias(name) for name in ("run_ts", "batch_id")]
    late_keys = broadcast_if_small(
        candidates.where(~arrived_on_time())
        .groupBy(day_of("ts").alias("day"), "tag")
        .agg(*watermark_aggs)
    )
    late_days = collect_distinct_days(late_keys)

    affected_readings = lookup(
        filter_by_days(readings, late_days).withColumn("day", day_of("ts")),
        late_keys,
        join_keys,
        "left_semi",
    )
    new_report = (
        build_minutes_report(
            seconds_in_state(affected_readings, master, [state_col]), state_col
        )
        if late_days
        else table.read([])
    )
    changes = checkpoint(
        _diff_reports(
            lookup(table.read(late_days), late_keys, join_keys, "left_semi"),
            new_report,
            state_col,
        )
    )

    def apply_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        upserts = changes.where(col("change") != "removed").select(existing.columns)
        return null_safe_anti_join(existing, incoming, [*REPORT_KEYS, state_col]).union(
            upserts
        )

    table.merge(changes, apply_changes)
    if late_days and days is None:
        store.late_refreshes.append(
            late_keys.agg(lit(state_col).alias("state"), *watermark_aggs)
        )
    return changes


def _filter_since_last_refresh(
    readings: DataFrame, store: Store, state_col: str
) -> DataFrame:
    """Return the readings added since the last refresh. Runs can arrive out of order, so batch IDs are checked too."""
    watermarks = store.late_refreshes.read().where(col("state") == state_col)
    last_run_ts, last_batch_id = watermarks.agg(
        F.max("run_ts"), null_to_zero(F.max("batch_id"))
    ).first()
    if last_run_ts is None:
        return readings
    return readings.where(
        (col("run_ts") > time_literal(last_run_ts)) | (col("batch_id") > last_batch_id)
    )


def _diff_reports(
    old_report: DataFrame, new_report: DataFrame, state_col: str
) -> DataFrame:
    combined = new_report.withColumn("is_new", lit(True)).unionByName(
        old_report.withColumnRenamed("minutes", "old_minutes").withColumn(
            "is_new", lit(False)
        ),
        allowMissingColumns=True,
    )
    change_type = (
        when(bool_and("is_new"), "inserted")
        .when(~bool_or("is_new"), "removed")
        .when(~F.max("minutes").eqNullSafe(F.max("old_minutes")), "updated")
    )
    metrics = (F.max(name).alias(name) for name in ("old_minutes", "minutes"))
    return (
        combined.groupBy(*REPORT_KEYS, state_col)
        .agg(change_type.alias("change"), *metrics)
        .where(all_not_null("change"))
    )


def read_stored_reports(store: Store) -> DataFrame:
    """Read and union both report tables, with the status or alarm label in the ``state`` column."""
    return union_with_label(
        "report",
        health=store.tag_health.read().withColumnRenamed("status", "state"),
        alarm=store.tag_alarm.read().withColumnRenamed("alarm", "state"),
    )


def get_report_table(store: Store, state_col: str) -> Table:
    return {"status": store.tag_health, "alarm": store.tag_alarm}[state_col]


def store_report(
    store: Store, state_col: str, durations: DataFrame, days: Sequence[date]
) -> None:
    """Aggregate ``durations`` to minutes and overwrite ``days`` in the report table for ``state_col``."""
    table = get_report_table(store, state_col)
    table.replace(
        conform_to_schema(build_minutes_report(durations, state_col), table.schema),
        days,
    )
