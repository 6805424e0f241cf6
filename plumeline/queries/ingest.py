"""Queries that run the ingest job and its individual steps on stored copies of the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from plumeline.operators import polls
from plumeline.operators.deliveries import build_delivery_history
from plumeline.operators.rows import (
    normalize_missing,
    union_with_label,
    union_readings_waste,
    waste_as_readings,
)
from plumeline.plans.alarm_register import refresh_alarm_register
from plumeline.plans.daily_report import report_new_batches, read_stored_reports
from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.plans.maintenance import load_history, replace_waste_months, revise_waste
from plumeline.plans.reloading import reload_day
from plumeline.session import new_scratch_path
from plumeline.sources.inputs import InputFolder, read_input, read_inputs
from plumeline.sources.store import Store

_MEASUREMENT_COLUMNS = ("ts", "plant", "type", "tag", "value", "status")


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the stored readings and waste."""
    store = Store.scratch(spark)
    load_history(
        store, *read_inputs(spark, data_dir, "readings", "waste", "tag_master")
    )
    run_ingest(InputFolder(spark, data_dir), store)
    combined = union_with_label(
        "target",
        readings=store.readings.read(),
        waste=waste_as_readings(store.waste.read()),
    )
    return combined.select("target", *_MEASUREMENT_COLUMNS, "u_id")


def ingest_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs into a single table of sensor and waste rows and return it."""
    store = Store.scratch(spark)
    readings, waste, master = read_inputs(
        spark, data_dir, "readings", "waste", "tag_master"
    )
    load_history(store, readings=union_readings_waste(readings, waste), master=master)
    run_ingest(InputFolder(spark, data_dir), store, IngestOptions(single_table=True))
    return store.readings.read().select(*_MEASUREMENT_COLUMNS)


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the alarm report for days with new rows, using the updated tag master."""
    store = _create_store_with_readings_and_master(spark, data_dir)
    run_ingest(InputFolder(spark, data_dir), store)
    report_new_batches(store)
    return store.tag_alarm.read()


def plant_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's poll and load history after an ingest in which half the plants deliver late."""
    store = Store.scratch(spark)
    landing = InputFolder(spark, new_scratch_path(spark, "landing"))
    landed, plants = read_inputs(spark, data_dir, "landed", "plants")
    load_history(store, plants=plants)
    for bucket in range(2):
        landing.deliver(
            "landed", landed.where(pmod(xxhash64("plant"), lit(2)) == bucket)
        )
        run_ingest(landing, store, IngestOptions(apply_settings=False))
    return build_delivery_history(store.step_outcomes())


def alarm_register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the resulting changes to the alarm register."""
    store = _create_store_with_readings_and_master(spark, data_dir)
    refresh_alarm_register(store)
    run_ingest(InputFolder(spark, data_dir), store, IngestOptions(apply_settings=False))
    return refresh_alarm_register(store).drop("batch_id")


def reload_emission_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 31)
) -> DataFrame:
    """Replace the emission rows for ``day`` with the landed rows and return that day's health and alarm reports."""
    store = _create_store_with_readings_and_master(spark, data_dir)
    reload_day(day, InputFolder(spark, data_dir), store)
    return read_stored_reports(store)


def assemble_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed rows and tag settings into the readings, waste and master rows that an ingest would store."""
    landed, tag_config = read_inputs(spark, data_dir, "landed", "tag_config")
    batch = polls.assemble_batch(landed)
    master = normalize_missing(tag_config)
    return union_with_label(
        "target",
        readings=batch.readings,
        waste=waste_as_readings(batch.waste),
        master=master,
    )


def landed_validation(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count each landed run's rows by route and defect, and quarantine rows with unparseable timestamps."""
    landed, plants = read_inputs(spark, data_dir, "landed", "plants")
    (store or Store.scratch(spark)).failed_validation.overwrite(
        polls.assemble_batch(landed).rejected
    )
    return polls.validate_runs(landed, plants)


def batch_has_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each landed run contains waste rows."""
    return polls.flag_runs_with_waste(read_input(spark, data_dir, "landed"))


def replace_waste_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each polled month with its latest poll and return the waste table."""
    store = Store.scratch(spark)
    waste, landed = read_inputs(spark, data_dir, "waste", "landed")
    load_history(store, waste=waste)
    replace_waste_months(store, polls.assemble_batch(landed).waste)
    return store.waste.read().select(waste.columns)


def waste_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waste values that each poll added, removed or revised."""
    store = Store.scratch(spark)
    waste, landed = read_inputs(spark, data_dir, "waste", "landed")
    load_history(store, waste=waste)
    revise_waste(store, polls.assemble_batch(landed).waste)
    return store.waste_revisions.read()


def _create_store_with_readings_and_master(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    readings, master = read_inputs(spark, data_dir, "readings", "tag_master")
    load_history(store, readings=readings, master=master)
    return store
