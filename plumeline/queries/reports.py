"""Queries for the daily health and alarm reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumeline.functions.clock import arrived_on_time
from plumeline.operators.time_in_state import (
    REPORT_KEYS,
    health_report,
    seconds_in_state,
)
from plumeline.plans.daily_report import (
    backfill_report,
    refresh_late_days,
    run_daily_report,
    read_stored_reports,
)
from plumeline.schemas import SERIES_KEYS
from plumeline.sources.inputs import InputFolder, read_inputs
from plumeline.sources.store import Store


def tag_health_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill and return the minutes spent in each health status per day, plant and tag."""
    store = store or Store.scratch(spark)
    backfill_report(
        *read_inputs(spark, data_dir, "readings", "tag_master"), store, "status"
    )
    return store.tag_health.read()


def tag_alarm_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill and return the minutes spent above and not above the threshold per day, plant and tag."""
    store = store or Store.scratch(spark)
    backfill_report(
        *read_inputs(spark, data_dir, "readings", "tag_master"), store, "alarm"
    )
    return store.tag_alarm.read()


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    run_time: datetime = datetime(2024, 1, 16, 6, 30),
) -> DataFrame:
    """Run the daily report job as of ``run_time`` and return the stored health and alarm reports."""
    store = store or Store.scratch(spark)
    run_daily_report(store, run_time, source=InputFolder(spark, data_dir))
    return read_stored_reports(store)


def late_data_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the daily health reports after including late-arriving readings."""
    store = Store.scratch(spark)
    readings, master = read_inputs(spark, data_dir, "readings", "tag_master")
    backfill_report(readings.where(arrived_on_time()), master, store, "status")
    return refresh_late_days(readings, master, store)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the health report for all readings into the report for on-time readings and return the result."""
    table = Store.scratch(spark).tag_health
    readings, master = read_inputs(spark, data_dir, "readings", "tag_master")
    table.append(health_report(readings.where(arrived_on_time()), master))
    table.upsert(health_report(readings, master), [*REPORT_KEYS, "status"])
    return table.read()


def time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum seconds per series, day, status and alarm state, so plants that share a tag name stay separate."""
    readings, master = read_inputs(spark, data_dir, "readings", "tag_master")
    return seconds_in_state(readings, master, ["status", "alarm"], per=SERIES_KEYS)
