"""Incremental refresh of the stored register of exceedances from newly ingested readings."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from plumeline.analytics.alarms import alarm_episodes
from plumeline.functions.clock import day_of, week_start
from plumeline.functions.columns import is_true, null_to_zero, all_not_null
from plumeline.operators.master import get_min_thresholds
from plumeline.operators.rows import collect_distinct_days, collect_scalar
from plumeline.operators.skew import MAX_BROADCAST_ROWS, lookup, null_safe_anti_join
from plumeline.schemas import SERIES_KEYS, TAG_KEYS
from plumeline.session import checkpoint
from plumeline.sources.store import Store

EPISODE_KEYS = (*SERIES_KEYS, "start_ts")
METRIC_COLUMNS = ("points", "peak_value", "cleared_ts")


def refresh_alarm_register(store: Store, everything: bool = False) -> DataFrame:
    """Refresh the register and return the episodes that were ``inserted``, ``updated`` or ``deleted``.

    Only series with new rows since the last refresh are recomputed, starting from the earliest time those
    rows can affect. Set ``everything`` for a full refresh, which is required after thresholds are edited or a
    job other than the ingest modifies readings. Changes are persisted before they are applied and the batch
    is recorded last, so an interrupted run loses none of them.
    """
    register = store.alarm_register
    deliveries = store.deliveries.read()
    last_processed_batch = collect_scalar(
        store.registered_batches.read(), F.max("batch_id")
    )
    latest_batch = collect_scalar(deliveries, null_to_zero(F.max("batch_id")))
    if last_processed_batch == latest_batch and not everything:
        return store.alarm_changes.read([])

    readings = store.readings.read_existing()
    master = store.tag_master.read_existing()
    old_episodes = register.read()
    thresholds = get_min_thresholds(master)
    is_incremental = last_processed_batch is not None and not everything
    if store.registered_thresholds.exists():
        store.registered_thresholds.replace(
            store.registered_thresholds.read().intersect(thresholds)
        )
    if is_incremental:
        is_new = col("batch_id") > last_processed_batch
        new_readings = store.readings.read(
            collect_distinct_days(deliveries.where(is_new))
        ).where(is_new)
        restarts = _find_restart_times(
            new_readings, old_episodes, store.registered_thresholds.read()
        )
        old_episodes = _filter_since_restart(old_episodes, "start_ts", restarts)
        readings = _load_readings_since_restart(
            readings, checkpoint(lookup(restarts, thresholds, TAG_KEYS, "left_semi"))
        )
    new_episodes = alarm_episodes(readings, master)
    changes = checkpoint(
        _diff_episodes(old_episodes, new_episodes).withColumn(
            "batch_id", lit(latest_batch).cast("long")
        )
    )

    def apply_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        upserts = changes.where(col("change") != "deleted").select(existing.columns)
        return null_safe_anti_join(existing, incoming, EPISODE_KEYS).union(upserts)

    store.alarm_changes.merge(
        changes, lambda existing, incoming: existing.union(incoming).distinct()
    )
    register.merge(changes, apply_changes)
    if not is_incremental:
        store.registered_thresholds.replace(thresholds)
    store.registered_batches.append(
        store.spark.range(latest_batch, latest_batch + 1, numPartitions=1).toDF(
            "batch_id"
        )
    )
    return changes.select(store.alarm_changes.schema.names)


def _find_restart_times(
    new_readings: DataFrame, register: DataFrame, unchanged_thresholds: DataFrame
) -> DataFrame:
    """For each series with new readings, find the ``restart_ts`` before which none of its episodes can change.

    This is the earliest new timestamp, or the start of the episode still open at that time. It is null (recompute
    all history) unless the series' threshold is in ``unchanged_thresholds``, i.e. unedited since the last full refresh.
    """
    first_new_ts = new_readings.groupBy(*SERIES_KEYS).agg(F.min("ts").alias("ts"))
    affected_episodes = lookup(register, first_new_ts, SERIES_KEYS).where(
        ~is_true(col("cleared_ts") < col("ts"))
    )
    earliest = (
        first_new_ts.union(affected_episodes.select(*SERIES_KEYS, "start_ts"))
        .groupBy(*SERIES_KEYS)
        .agg(F.min("ts").alias("ts"))
    )
    restart_ts = when(all_not_null("threshold"), col("ts")).alias("restart_ts")
    return checkpoint(
        lookup(earliest, unchanged_thresholds, TAG_KEYS, "left").select(
            *SERIES_KEYS, restart_ts
        )
    )


def _filter_since_restart(df: DataFrame, ts_col: str, restarts: DataFrame) -> DataFrame:
    return (
        lookup(df, restarts, SERIES_KEYS)
        .where(~is_true(col(ts_col) < col("restart_ts")))
        .select(df.columns)
    )


def _load_readings_since_restart(readings: DataFrame, restarts: DataFrame) -> DataFrame:
    """Load each series' readings from its restart time onward, pruning partitions before the earliest restart.

    If there are too many series to broadcast, those with the earliest restart times are still broadcast. This
    limits the shuffle to the days that the remaining series need, rather than the full history.
    """
    restart_day = day_of("restart_ts")
    daily_counts = (
        restarts.groupBy(restart_day.alias("day"))
        .agg(count("*").alias("series"))
        .orderBy("day")
        .collect()
    )
    if not daily_counts:
        return readings.limit(0)
    if daily_counts[0].day is not None:
        readings = readings.where(col("day") >= daily_counts[0].day)
    running_totals = accumulate(row.series for row in daily_counts)
    days_over_limit = [
        row.day
        for row, total in zip(daily_counts, running_totals)
        if total > MAX_BROADCAST_ROWS
    ]
    if not days_over_limit:
        return _filter_since_restart(readings, "ts", broadcast(restarts))
    if days_over_limit[0] is None:
        return _filter_since_restart(readings, "ts", restarts)
    is_recent = col("day") >= days_over_limit[0]
    early_restarts = broadcast(
        restarts.where(~is_true(restart_day >= days_over_limit[0]))
    )
    return _filter_since_restart(
        readings.where(~is_recent), "ts", early_restarts
    ).union(_filter_since_restart(readings.where(is_recent), "ts", restarts))


def _diff_episodes(old_episodes: DataFrame, new_episodes: DataFrame) -> DataFrame:
    """Return the changed episodes, with the old metrics for deletes and the new metrics for inserts and updates."""
    before, after = col("before"), col("after")
    return (
        old_episodes.select(*EPISODE_KEYS, struct(*METRIC_COLUMNS).alias("before"))
        .join(
            new_episodes.select(*EPISODE_KEYS, struct(*METRIC_COLUMNS).alias("after")),
            list(EPISODE_KEYS),
            "full",
        )
        .where(~before.eqNullSafe(after))
        .select(
            *EPISODE_KEYS,
            when(before.isNull(), "inserted")
            .when(after.isNull(), "deleted")
            .otherwise("updated")
            .alias("change"),
            *(coalesce(after, before)[name].alias(name) for name in METRIC_COLUMNS),
            week_start(day_of("start_ts")).alias("week"),
        )
    )
