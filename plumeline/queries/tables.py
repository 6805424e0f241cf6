"""Queries for table maintenance, exports and the run log, using stored copies of the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import rows
from plumeline.operators.log_rows import log_rows
from plumeline.operators.master import with_registered
from plumeline.operators.polls import assemble_batch
from plumeline.operators.spellings import SpellingCorrector
from plumeline.plans import maintenance, run_log
from plumeline.plans.exports import export_days, write_snapshots
from plumeline.plans.spelling_repair import repair_spellings
from plumeline.schemas import READINGS, RUN_LOG
from plumeline.session import new_scratch_path
from plumeline.sources.csv_files import write_config_files
from plumeline.sources.database import Database
from plumeline.sources.inputs import read_input, read_inputs
from plumeline.sources.store import Store


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed readings without deduplicating and return the readings table."""
    store = _create_store_with_readings(spark, data_dir)
    landed = assemble_batch(read_input(spark, data_dir, "landed")).readings
    store.readings.append(maintenance.as_stored_readings(landed))
    return store.readings.read().select(READINGS.names)


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed readings and return the readings table, with one row per sensor and timestamp."""
    store = Store.scratch(spark)
    readings, landed = read_inputs(spark, data_dir, "readings", "landed")
    maintenance.upsert_readings(store, readings)
    maintenance.upsert_readings(store, assemble_batch(landed).readings)
    return store.readings.read().select(
        *maintenance.READING_KEY, "value", "status", "run_ts"
    )


def delete_emission_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Delete the emission rows for ``day`` and return the remaining readings."""
    store = _create_store_with_readings(spark, data_dir)
    maintenance.delete_day(store, day)
    return store.readings.read().select(READINGS.names)


def readings_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings in the store and return before and after row counts per day and type."""
    return maintenance.compact_readings(_create_store_with_readings(spark, data_dir))


def master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all tag config edits and return the tag master with the change made to each tag."""
    store = Store.scratch(spark)
    master, tag_config = read_inputs(spark, data_dir, "tag_master", "tag_config")
    maintenance.load_history(store, master=master)
    return maintenance.upsert_master(store, tag_config)


def store_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings and waste rows after spelling repair, flagging changed rows and registered tags.

    The stored tables don't track which rows changed, so the stored spelling corrections are reapplied to the inputs.
    """
    store = Store.scratch(spark)
    readings, waste, master, plants = read_inputs(
        spark, data_dir, "readings", "waste", "tag_master", "plants"
    )
    maintenance.load_history(store, readings, waste, master, plants)
    repair_spellings(store)
    combined = rows.union_with_label(
        "source", readings=readings.drop("run_ts"), waste=rows.waste_as_readings(waste)
    )
    repaired = SpellingCorrector(store.replaced_spellings.read()).repair(
        rows.normalize_missing(combined)
    )
    return with_registered(repaired, store.tag_master.read())


def split_by_quality(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write good readings and all other readings to separate tables and return their labelled union."""
    store = store or Store.scratch(spark)
    good, bad = rows.split_by_quality(read_input(spark, data_dir, "readings"))
    return rows.union_with_label(
        "target",
        good=store.publish("good_readings", good),
        bad=store.publish("bad_readings", bad),
    )


def config_csv_scan(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse the manually maintained config files, storing valid lines and quarantining malformed ones."""
    folder = new_scratch_path(spark, "config-files")
    write_config_files(read_input(spark, data_dir, "config_lines"), folder)
    return maintenance.load_configuration(store or Store.scratch(spark), folder)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained config files and return the configuration table."""
    store = Store.scratch(spark)
    config_csv_scan(spark, data_dir, store)
    return store.configuration.read()


def csv_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write CSV snapshots of the landed readings, landed waste and tag master, then read them back."""
    landed, master = read_inputs(spark, data_dir, "landed", "tag_master")
    readings, waste = rows.route_by_type(landed.drop("run_ts"))
    snapshots = write_snapshots(
        store or Store.scratch(spark), readings=readings, waste=waste, master=master
    )
    return rows.union_with_label(
        "target", **{name: snapshot.read() for name, snapshot in snapshots.items()}
    )


def export_daily(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export readings and waste partitioned by run day, then read the export back."""
    store = store or Store.scratch(spark)
    export_days(store, *read_inputs(spark, data_dir, "readings", "waste"))
    return store.daily_export.read()


def run_log_replace(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the stored run log after each run has overwritten the entries for its job and day."""
    store = store or Store.scratch(spark)
    run_log.replace_run_log(store, read_input(spark, data_dir, "step_outcomes"))
    return store.run_log.read().select(RUN_LOG.names)


def replace_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_log_replace`` and read the log back from its dated CSV copies."""
    store = Store.scratch(spark)
    run_log_replace(spark, data_dir, store)
    return store.run_log_copy.read().select(RUN_LOG.names)


def jdbc_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the log rows for all runs to the ``run_log`` database table and read it back."""
    database = database or Database.from_settings(spark, or_in_memory=True)
    database.append(log_rows(read_input(spark, data_dir, "step_outcomes")), "run_log")
    return database.read("run_log", "processing_ts")


def _create_store_with_readings(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    maintenance.load_history(store, readings=read_input(spark, data_dir, "readings"))
    return store
