"""Ten-minute ingest job: load landed polls into readings, waste and the tag master, and write exports and a log.

All pending files are read once and processed as one batch, with the same result as processing their runs
sequentially. Files are recorded in the ``deliveries`` ledger only after every write has succeeded, and
each write is idempotent, so a job interrupted at any point resumes without losing or duplicating rows.
The ledger accounts for every landed row as stored, quarantined or duplicate.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from plumeline.functions.clock import day_of, midnight, time_literal
from plumeline.functions.columns import any_of, is_true, all_not_null
from plumeline.functions.values import is_waste
from plumeline.operators import skew
from plumeline.operators.deliveries import (
    PART_KEYS,
    summarize_delivery_parts,
    flag_duplicate_deliveries,
    build_plant_outcomes,
)
from plumeline.operators.polls import Batch, assemble_batch, with_parsed_time
from plumeline.operators.rows import (
    create_empty_df,
    collect_scalar,
    union_readings_waste,
)
from plumeline.operators.skew import broadcast_if_small, null_safe_anti_join
from plumeline.plans.exports import export_batch, write_snapshots
from plumeline.plans.maintenance import (
    READING_KEY,
    as_stored_readings,
    as_stored_waste,
    replace_waste_months,
    revise_waste,
    upsert_master,
)
from plumeline.plans.run_log import RunLog, utc_now
from plumeline.schemas import TAG_CONFIG
from plumeline.session import checkpoint
from plumeline.sources.inputs import InputFolder
from plumeline.sources.store import Store

JOB_NAME = "ingest"


@dataclass(frozen=True)
class IngestOptions:
    """Options that control how ingested rows are stored.

    ``store_once`` keeps only the first row per plant, type, tag and timestamp; otherwise duplicates and
    corrections are all appended. ``single_table`` stores waste rows in the readings table. When waste
    has its own table, ``record_revisions`` also stores the changes made by each poll, based on the
    poll's first batch. Disable ``apply_settings`` when another job maintains the tag master.
    """

    store_once: bool = False
    single_table: bool = False
    record_revisions: bool = False
    apply_settings: bool = True


def run_ingest(
    landing: InputFolder,
    store: Store,
    options: IngestOptions = IngestOptions(),
    today: date | None = None,
    landed: DataFrame | None = None,
) -> None:
    """Ingest unprocessed deliveries and tag settings from the landing folder.

    Streaming callers pass their micro-batch as ``landed``, with a ``file`` column, to avoid listing the folder.
    The log is written under the day of the latest run. ``today`` is used only if the job fails before any
    run is identified. If there is nothing to ingest, the existing log is left unchanged.
    """
    settings_steps = (
        {"update_master": lambda: _update_master(landing, store)}
        if options.apply_settings
        else {}
    )
    with RunLog(store, JOB_NAME, today or utc_now().date()) as log:
        with log.step("find_new_runs", file=landing.root.path):
            arrivals = _Arrivals.find(landing, store, landed)
        if arrivals is None or not arrivals.days:
            log.run_steps(**settings_steps)
            if arrivals is not None:
                arrivals.record(store)
            log.discard()
            return

        log.file_under(arrivals.last_run)
        batch_id = arrivals.batch_id
        months = arrivals.months
        with log.step("assemble_batch"):
            days = [stats.day for stats in arrivals.days if stats.day]
            store.readings.begin_batch(
                batch_id, days + months if options.single_table else days
            )
            batch = assemble_batch(arrivals.rows)
            if options.store_once:
                existing_df = store.readings.read(days).where(arrivals.extent())
                new_df = _deduplicate_new_readings(
                    batch.readings, existing_df, arrivals.sparse_days
                )
                batch = replace(batch, readings=checkpoint(new_df))
        if options.single_table:
            write_steps = {
                "store_rows": lambda: _write_single_table(
                    store, batch, batch_id, months
                )
            }
        else:
            store_waste = (
                revise_waste if options.record_revisions else replace_waste_months
            )
            write_steps = {
                "store_readings": lambda: store.readings.append(
                    as_stored_readings(batch.readings, batch_id)
                )
            }
            if months:
                write_steps["store_waste"] = lambda: store_waste(
                    store, batch.waste, batch_id
                )
        rejected_df = batch.rejected.withColumn("batch_id", lit(batch_id))
        log.run_steps(
            **write_steps,
            **settings_steps,
            quarantine=lambda: store.rejected_landed.overwrite_partitions(rejected_df),
            snapshot_batch=lambda: _snapshot_batch(store, batch),
            export_batch=lambda: export_batch(store, batch, batch_id),
        )
        with log.step("mark_applied"):
            if store.plants.exists():
                log.include(_store_plant_outcomes(store, arrivals))
            arrivals.record(store)


@dataclass(frozen=True)
class _Arrivals:
    """Pending input: the ``rows`` to ingest and the ``parts`` (including duplicates) to record in the ledger.

    ``days`` holds summary statistics per measurement day. Rows without one are grouped under a null day.
    """

    batch_id: int
    rows: DataFrame
    parts: DataFrame
    days: list[Row]
    run_days: list[date]

    @classmethod
    def find(
        cls, landing: InputFolder, store: Store, landed: DataFrame | None
    ) -> "_Arrivals | None":
        ledger = store.deliveries.read()
        if (
            landed is None
            and (landed := landing.read_new_files("landed", ledger)) is None
        ):
            return None
        batch_id = (
            (collect_scalar(ledger, F.max("batch_id")) or 0) + 1
            if store.deliveries.exists()
            else 1
        )
        rows = checkpoint(with_parsed_time(landed))
        audit_cols = {
            "batch_id": lit(batch_id),
            "run_day": day_of("run_ts"),
            "processing_ts": time_literal(utc_now()),
        }
        parts = checkpoint(
            flag_duplicate_deliveries(
                summarize_delivery_parts(rows), ledger
            ).withColumns(audit_cols)
        )
        summary = (
            parts.groupBy("repeated", "day")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.max("run_ts").alias("last_run"),
                F.min("plant").alias("first_plant"),
                F.max("plant").alias("last_plant"),
                collect_set("month_end").alias("months"),
                collect_set("run_day").alias("run_days"),
            )
            .collect()
        )
        if any(stats.repeated for stats in summary):
            rows = null_safe_anti_join(
                rows,
                broadcast_if_small(parts.where("repeated").select(*PART_KEYS)),
                PART_KEYS,
            )
        run_days = sorted({day for stats in summary for day in stats.run_days})
        return cls(
            batch_id,
            rows.drop("file"),
            parts,
            [stats for stats in summary if not stats.repeated],
            run_days,
        )

    def ledger(self, store: Store) -> DataFrame:
        """Return the ledger for these run days plus the new parts. Files replayed by a stream are recorded once."""
        existing_df = store.deliveries.read(self.run_days)
        return existing_df.union(
            self.parts.join(existing_df, "file", "left_anti").select(
                existing_df.columns
            )
        )

    def record(self, store: Store) -> None:
        if self.run_days:
            store.deliveries.replace(self.ledger(store), self.run_days)

    @property
    def last_run(self) -> datetime:
        return max(stats.last_run for stats in self.days)

    @property
    def months(self) -> list[date]:
        return sorted({month for stats in self.days for month in stats.months})

    @property
    def sparse_days(self) -> list[date]:
        """The days with the fewest rows, up to a combined row count within the broadcast limit."""
        by_size = sorted(
            (stats.row_count, stats.day) for stats in self.days if stats.day
        )
        totals = accumulate(row_count for row_count, _ in by_size)
        return [
            day
            for (_, day), total in zip(by_size, totals, strict=True)
            if total <= skew.MAX_BROADCAST_ROWS
        ]

    def extent(self) -> Column:
        """Build a Parquet pushdown predicate for stored readings that could share a key with this batch."""
        return any_of(
            [
                col("ts").between(
                    time_literal(stats.first_ts), time_literal(stats.last_ts)
                )
                & (
                    col("plant").between(stats.first_plant, stats.last_plant)
                    | col("plant").isNull()
                )
                for stats in self.days
                if stats.day
            ]
        )


def _deduplicate_new_readings(
    readings: DataFrame, existing_df: DataFrame, sparse_days: list[date]
) -> DataFrame:
    """Return the earliest row for each key not in ``existing_df``, using a single shuffle.

    A few late rows can span entire stored days. For these ``sparse_days``, ``existing_df`` is prefiltered
    with a broadcast semi-join on the key hash.
    """
    key_hash = xxhash64(*READING_KEY).alias("key_hash")
    is_sparse = col("day").isin(sparse_days)
    hashes = broadcast(
        readings.withColumn("day", day_of("ts")).where(is_sparse).select(key_hash)
    )
    matched_df = (
        existing_df.where(is_sparse)
        .select(*READING_KEY, key_hash)
        .join(hashes, "key_hash", "left_semi")
    )
    existing_keys = matched_df.select(*READING_KEY).union(
        existing_df.where(~is_sparse).select(*READING_KEY)
    )
    return (
        readings.select(*READING_KEY, struct("run_ts", "status", "value").alias("sent"))
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            F.min("sent").alias("first"),
            bool_and(all_not_null("sent")).alias("is_unseen"),
        )
        .where("is_unseen")
        .select(*READING_KEY, "first.*")
    )


def _write_single_table(
    store: Store, batch: Batch, batch_id: int, months: list[date]
) -> None:
    """Write readings and waste to one table.

    A waste poll deletes all earlier rows at its month-end timestamp, including sensor rows.
    """
    existing_df = store.readings.read(months)
    batch_df = union_readings_waste(batch.readings, batch.waste)
    polls = batch_df.unionByName(
        existing_df.where(all_not_null("batch_id")), allowMissingColumns=True
    ).where(is_waste())
    latest_polls = polls.groupBy("ts").agg(F.max("run_ts")).collect()
    is_superseded = any_of(
        [
            (col("ts") == time_literal(ts)) & (col("run_ts") < time_literal(run_ts))
            for ts, run_ts in latest_polls
        ]
    )
    store.readings.delete(
        (col("ts") == midnight("day")) & (col("batch_id").isNull() | is_superseded),
        months,
    )
    store.readings.append(
        as_stored_readings(batch_df.where(~is_true(is_superseded)), batch_id)
    )


def _store_plant_outcomes(store: Store, arrivals: _Arrivals) -> DataFrame:
    """Recompute and store plant outcomes for these run days, so a late delivery corrects its poll's outcome."""
    table = store.outcomes_of("deliveries")
    plants = [plant for (plant,) in store.plants.read().select("plant").collect()]
    table.overwrite_partitions(
        build_plant_outcomes(arrivals.ledger(store), plants, JOB_NAME)
    )
    return table.read(arrivals.run_days)


def _update_master(landing: InputFolder, store: Store) -> None:
    """Replay tag settings from the earliest run in any new file, so late deliveries can't overwrite newer ones.

    Edits are rare. If there are none, the master is rewritten only once, to clean it up after the initial load.
    """
    new_df = (
        landing.read_new_files("tag_config", store.applied_settings.read())
        if landing.has("tag_config")
        else None
    )
    if new_df is None and store.applied_settings.exists():
        return
    settings = create_empty_df(store.spark, TAG_CONFIG)
    files = []
    if new_df is not None:
        files = new_df.inputFiles()
        if first_run := collect_scalar(new_df, F.min("run_ts")):
            settings = landing.read("tag_config").where(
                col("run_ts") >= time_literal(first_run)
            )
    upsert_master(store, settings)
    write_snapshots(store, master=store.tag_master.read())
    store.applied_settings.append(landing.file_table(files))


def _snapshot_batch(store: Store, batch: Batch) -> None:
    readings = as_stored_readings(batch.readings).drop("batch_id", "day")
    write_snapshots(
        store, readings=readings, waste=as_stored_waste(batch.waste).drop("batch_id")
    )
