"""Queries that apply the jobs' individual transformations to entire input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeline.functions import clock, text, values
from plumeline.operators import gaps, master, rows
from plumeline.operators.log_rows import log_rows
from plumeline.schemas import EXPORT, SERIES_KEYS
from plumeline.sources.inputs import read_input, read_inputs

# Some plant loggers write timestamps in day-first format.
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with only the columns that the reports need."""
    return read_input(spark, data_dir, "readings").drop("run_ts")


def filter_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return the readings measured on ``day``."""
    return rows.filter_by_days(normalize_missing(spark, data_dir), [day])


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the readings."""
    return rows.normalize_missing(read_input(spark, data_dir, "readings"))


def enrich_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its sub-type and threshold from the tag master."""
    return master.enrich_with_master(
        scan_table(spark, data_dir), read_input(spark, data_dir, "tag_master")
    )


def filter_non_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose tag is listed as a sensor in the tag master. Reports count only these."""
    return enrich_with_master(spark, data_dir).where(master.is_sensor())


def alarm_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the threshold and alarm state label to each reading."""
    return enrich_with_master(spark, data_dir).withColumn("alarm", values.alarm_label())


def alarm_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's threshold and a flag that is 1 when the value exceeds it."""
    return enrich_with_master(spark, data_dir).withColumn(
        "alarm_flag", values.alarm_flag()
    )


def plant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sensor and waste row with its plant's abbreviation and company code."""
    readings, waste, plants = read_inputs(
        spark, data_dir, "readings", "waste", "plants"
    )
    combined = rows.union_with_label(
        "source", readings=readings, waste=rows.waste_as_readings(waste)
    )
    return master.with_plant_labels(
        rows.normalize_missing(combined.select("source", "ts", *SERIES_KEYS, "value")),
        plants,
    )


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed row with its target table."""
    readings, waste = rows.route_by_type(
        rows.normalize_missing(read_input(spark, data_dir, "landed"))
    )
    return rows.union_with_label("target", readings=readings, waste=waste)


def union_readings_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union readings and waste under a common schema."""
    return rows.normalize_missing(
        rows.union_readings_waste(*read_inputs(spark, data_dir, "readings", "waste"))
    )


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the readings to the export schema by column position, which casts the run timestamp to a date."""
    readings = normalize_missing(spark, data_dir)
    return rows.conform_to_schema(
        readings.select("run_ts", "ts", *SERIES_KEYS, "value", "status"), EXPORT
    )


def gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seconds and minutes since the previous reading for the same tag and day."""
    return gaps.compute_tag_gaps(read_input(spark, data_dir, "readings"))


def gap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add only the seconds since the tag's previous reading, which is the value that the reports sum."""
    return gap_minutes(spark, data_dir).drop("gap_minutes")


def previous_ts_any_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp of the previous reading on the same day, across all tags."""
    return gaps.compute_feed_gaps(read_input(spark, data_dir, "readings"))


def reading_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a string ID to each reading."""
    return normalize_missing(spark, data_dir).withColumn("u_id", text.reading_id())


def previous_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each landed row's waste reporting month as the last day of the month before its run."""
    landed = read_input(spark, data_dir, "landed")
    return landed.select(
        "run_ts", *SERIES_KEYS, clock.previous_month_end("run_ts").alias("month_end")
    )


def report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step outcome with the day that a report started at its run timestamp would cover."""
    outcomes = read_input(spark, data_dir, "step_outcomes")
    return outcomes.select(
        "job_name",
        "method_name",
        "run_ts",
        clock.report_day("run_ts").alias("report_day"),
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed timestamps, including the day-first format. Unparseable values become null."""
    parsed = clock.coerce_timestamp("ts", DAY_FIRST_FORMAT, strict=False)
    return read_input(spark, data_dir, "landed").select(
        "run_ts", *SERIES_KEYS, "ts", parsed.alias("parsed_ts")
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each step outcome to a run log row."""
    return log_rows(read_input(spark, data_dir, "step_outcomes"))
