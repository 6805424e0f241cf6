"""Analytical queries over full input tables."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.analytics import (
    alarms,
    audits,
    baselines,
    combinations,
    compliance,
    health,
    incidents,
    operations,
    resampling,
    signal_faults,
    sketches,
    stations,
    thresholds,
    waste,
)
from plumeline.operators.time_in_state import health_report
from plumeline.sources.inputs import read_input, read_inputs
from plumeline.sources.store import Store


def series_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds per sensor, day, health status and alarm state."""
    return health.series_time_in_state(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def health_report_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health report, ignoring case and trailing spaces."""
    return health.case_insensitive_health_report(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def held_status_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily seconds per status, forward-filling each status for up to an hour."""
    return health.held_status_seconds(read_input(spark, data_dir, "readings"))


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's failures, repairs, mean time between failures (MTBF) and mean time to repair (MTTR)."""
    return health.sensor_reliability(read_input(spark, data_dir, "readings"))


def plant_availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up data availability by plant and day, with subtotals and a grand total."""
    return health.availability_rollup(
        health_report(*read_inputs(spark, data_dir, "readings", "tag_master"))
    )


def worst_tags_per_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by bad minutes for each plant and week."""
    return health.worst_tags(
        health_report(*read_inputs(spark, data_dir, "readings", "tag_master"))
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exceedance with its start, end and peak."""
    return alarms.alarm_episodes(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def peak_concurrent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of sensors concurrently in alarm per plant and day."""
    return alarms.peak_concurrent_alarms(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def alarm_combination_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between alarm and fault types that occur at a station in the same hour."""
    return combinations.association_rules(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def deadband_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily alarm activations with and without a five percent deadband."""
    return alarms.deadband_alarm_counts(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's rolling 24-hour mean with its threshold at hourly intervals."""
    return alarms.rolling_mean(*read_inputs(spark, data_dir, "readings", "tag_master"))


def daily_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's valid daily averages per month, and how many exceeded its limit."""
    return compliance.daily_limit_compliance(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )


def calibration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calibration with its downtime and the resulting step change in values."""
    return compliance.calibration_log(read_input(spark, data_dir, "readings"))


def alarm_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alarm minutes using the thresholds in effect at the time."""
    return thresholds.alarm_report_as_of(
        *read_inputs(spark, data_dir, "readings", "tag_config")
    )


def threshold_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the validity periods of each tag's settings for auditing."""
    history = thresholds.threshold_history(read_input(spark, data_dir, "tag_config"))
    return (store or Store.scratch(spark)).publish("threshold_history", history)


def threshold_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how pending tag master edits would change each sensor's historical alarms."""
    inputs = read_inputs(spark, data_dir, "readings", "tag_master", "tag_config")
    return thresholds.threshold_change_impact(*inputs)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's baseline level and spread, and derive a suggested alarm threshold."""
    return baselines.clipped_baseline(read_input(spark, data_dir, "readings"))


def hourly_tag_stats(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish hourly statistics per sensor for charting and long-term retention."""
    hourly = resampling.hourly_stats(read_input(spark, data_dir, "readings"))
    return (store or Store.scratch(spark)).publish("hourly_tag_stats", hourly)


def daily_time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily mean, weighting each good value by its duration."""
    return resampling.daily_time_weighted_mean(read_input(spark, data_dir, "readings"))


def ten_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to a ten-minute grid using its last good value."""
    return resampling.align_to_grid(read_input(spark, data_dir, "readings"))


def interpolate_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate bad or missing readings from the surrounding good values."""
    return resampling.interpolate_bad_points(read_input(spark, data_dir, "readings"))


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that sent a constant value for an hour or more while reporting good health."""
    return signal_faults.flatline_runs(read_input(spark, data_dir, "readings"))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier readings relative to each sensor's typical value for the day."""
    return signal_faults.spikes(read_input(spark, data_dir, "readings"))


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per sensor to identify those that need calibration."""
    return signal_faults.drift_fit(read_input(spark, data_dir, "readings"))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's history at persistent level shifts."""
    return signal_faults.level_shift_segments(read_input(spark, data_dir, "readings"))


def flow_weighted_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily emission loads from each stack's concentrations and flow."""
    return stations.flow_weighted_emissions(read_input(spark, data_dir, "readings"))


def station_tag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between sensors at the same station."""
    return stations.station_correlations(read_input(spark, data_dir, "readings"))


def tag_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags that logged the same signal."""
    return stations.alias_groups(read_input(spark, data_dir, "readings"))


def plant_month_scorecard(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish health, exceedance and waste metrics for the dashboard, one row per plant and month."""
    inputs = read_inputs(spark, data_dir, "readings", "tag_master", "waste", "plants")
    return (store or Store.scratch(spark)).publish(
        "plant_month_scorecard", waste.plant_month_scorecard(*inputs)
    )


def waste_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year trends for each waste stream."""
    return waste.monthly_trend(read_input(spark, data_dir, "waste"))


def waste_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's waste streams by yearly amount, with cumulative shares."""
    return waste.yearly_ranking(read_input(spark, data_dir, "waste"))


def master_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that the reports drop or duplicate, and tag master entries with no data."""
    return audits.master_coverage(
        *read_inputs(spark, data_dir, "readings", "waste", "tag_master")
    )


def reading_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string IDs shared by multiple readings, with the cause of each collision."""
    return audits.id_collisions(read_input(spark, data_dir, "readings"))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data completeness per sensor."""
    return audits.poll_completeness(read_input(spark, data_dir, "readings"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival latency and count readings that miss the morning report."""
    return audits.arrival_lateness(read_input(spark, data_dir, "readings"))


def outages_with_failed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's data, with the plant's failed steps during each gap."""
    return operations.outages(
        *read_inputs(spark, data_dir, "readings", "step_outcomes")
    )


def step_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by day, step, plant and error type."""
    return operations.failure_summary(read_input(spark, data_dir, "step_outcomes"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that failed in consecutive runs, and when they recovered."""
    return operations.failure_streaks(read_input(spark, data_dir, "step_outcomes"))


def missed_and_slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingest runs that were missed, failed or exceeded their ten-minute interval."""
    return operations.schedule_adherence(read_input(spark, data_dir, "step_outcomes"))


def fault_incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group concurrent faults into incidents and attribute each to a sensor, a station or a plant's link."""
    return incidents.fault_incidents(
        *read_inputs(spark, data_dir, "readings", "step_outcomes")
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles per tag."""
    return sketches.value_percentiles(read_input(spark, data_dir, "readings"))


def approx_active_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active tags and bad tags per plant, by day and trailing week."""
    return sketches.active_tags(read_input(spark, data_dir, "readings"))


def approx_frequent_alarm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tags that account for a large share of each plant's alarm readings."""
    return sketches.frequent_alarm_tags(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )
