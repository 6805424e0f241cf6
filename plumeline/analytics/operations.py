"""Job run analytics: failed steps, missed runs and the resulting data gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    struct,
    unix_date,
    when,
)

from plumeline.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    POLL_INTERVAL,
    boundaries_crossed,
    day_of,
    period_number,
)
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.text import normalise_error
from plumeline.operators.intervals import count_events_within, find_outages
from plumeline.operators.periods import fill_missing_periods
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint


def has_failed() -> Column:
    """Return a predicate that is true when ``error`` is non-null, even if the message is empty."""
    return all_not_null("error")


def outages(readings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find gaps in each sensor's data and count the plant's failed steps during each gap."""
    gap_seconds = floor(col("gap") / MICROS_PER_SECOND).alias("seconds")
    gaps = checkpoint(
        find_outages(readings, SERIES_KEYS, "ts").select(
            *SERIES_KEYS, "start_ts", "end_ts", gap_seconds
        )
    )
    failures = outcomes.where(has_failed() & all_not_null("plant")).distinct()
    return count_events_within(gaps, failures, ["plant"], "run_ts", "failed_steps")


def failure_summary(outcomes: DataFrame) -> DataFrame:
    """Count failures per day, step, plant and error family, with their share of the step's outcomes."""
    outcome_counts = (
        outcomes.distinct()
        # Wrap the three join keys in a struct so the join is null-safe when plant is null.
        .groupBy(
            struct("day", "method_name", "plant").alias("step"),
            normalise_error().alias("error_family"),
        )
        .agg(
            count("*").alias("failures"),
            count_distinct("job_name").alias("jobs"),
            F.min("processing_ts").alias("first_ts"),
            F.max("processing_ts").alias("last_ts"),
        )
        .transform(checkpoint)
    )
    step_totals = outcome_counts.groupBy("step").agg(
        F.sum("failures").alias("outcomes")
    )
    failure_rate = (col("failures") / col("outcomes")).alias("failure_rate")
    failures = lookup(
        outcome_counts.where(all_not_null("error_family")),
        broadcast_if_small(step_totals),
        ["step"],
    )
    return failures.select(
        "step.*",
        "error_family",
        "failures",
        "jobs",
        "first_ts",
        "last_ts",
        failure_rate,
    )


def failure_streaks(outcomes: DataFrame, min_attempts: int = 2) -> DataFrame:
    """Find consecutive failed runs of each step, along with the run in which it recovered."""
    step_keys = ["job_name", "method_name", "plant"]
    return (
        Timeline.of(
            outcomes.select(*step_keys, "run_ts", has_failed().alias("failed")),
            step_keys,
            ["run_ts"],
        )
        .keep_greatest("failed")
        .look_ahead(recovered_run_ts=when(~col("failed"), col("run_ts")))
        .rows.where("failed")
        .groupBy(*step_keys, "recovered_run_ts")
        .agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("attempts"),
        )
        .where(col("attempts") >= min_attempts)
        .select(
            *step_keys, "first_run_ts", "last_run_ts", "attempts", "recovered_run_ts"
        )
    )


def schedule_adherence(outcomes: DataFrame, job_prefix: str = "ingest") -> DataFrame:
    """Count missed slots, failed runs and overruns per day for each job on a ten-minute schedule."""
    runs = (
        outcomes.where(col("job_name").startswith(job_prefix))
        .groupBy("job_name", "run_ts")
        .agg(
            F.max("processing_ts").alias("end_ts"),
            bool_or(has_failed()).alias("failed"),
        )
    )
    slot = period_number("run_ts", POLL_INTERVAL)
    run_seconds = boundaries_crossed("run_ts", "end_ts")
    daily_stats = runs.groupBy("job_name", day_of("run_ts").alias("run_day")).agg(
        count_distinct(slot).alias("used_slots"),
        F.min(slot).alias("first_slot"),
        F.max(slot).alias("last_slot"),
        count_if("failed").alias("failed_runs"),
        count_if(run_seconds > POLL_INTERVAL).alias("slow_runs"),
        F.max(run_seconds).alias("max_seconds"),
    )
    job_window = Window.partitionBy("job_name")
    slots_per_day = DAY // POLL_INTERVAL
    day_start_slot = unix_date("run_day").cast("long") * slots_per_day
    first_expected_slot = greatest(F.min("first_slot").over(job_window), day_start_slot)
    last_expected_slot = least(
        F.max("last_slot").over(job_window), day_start_slot + slots_per_day - 1
    )
    return (
        fill_missing_periods(daily_stats, ["job_name"], "run_day")
        .withColumn("expected_slots", last_expected_slot - first_expected_slot + 1)
        .withColumn("missed_slots", col("expected_slots") - null_to_zero("used_slots"))
        .select(
            "job_name",
            "run_day",
            "expected_slots",
            "missed_slots",
            "failed_runs",
            "slow_runs",
            "max_seconds",
        )
        .fillna(0, ["failed_runs", "slow_runs"])
    )
