"""Queries that train models on the input tables up to a cutoff and compare predictions with later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumeline.models import anomalies, fault_risk, forecasts, profiles, soft_sensor
from plumeline.session import checkpoint
from plumeline.sources.inputs import read_input, read_inputs
from plumeline.sources.store import Store


def next_day_fault_risk(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    cutoff: date = date(2024, 1, 24),
) -> DataFrame:
    """Train and save a model, then score each sensor's next-day fault risk for every day from ``cutoff`` onward."""
    model_path = (
        (store or Store.scratch(spark)).model_folder(f"fault_risk_{cutoff}").path
    )
    history = checkpoint(
        fault_risk.health_history(read_input(spark, data_dir, "readings"))
    )
    fault_risk.train(history, cutoff, model_path)
    return fault_risk.score(history.where(col("day") >= cutoff), model_path)


def hourly_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 29)
) -> DataFrame:
    """Forecast each active sensor's hourly means for the two days starting at ``cutoff``."""
    return forecasts.hourly_forecast(read_input(spark, data_dir, "readings"), cutoff)


def waste_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Forecast each waste stream's values for the month of ``cutoff`` and the following two months."""
    return forecasts.waste_forecast(read_input(spark, data_dir, "waste"), cutoff)


def soft_sensor_estimates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 24)
) -> DataFrame:
    """Estimate each stack's sulphur dioxide from its nitrogen oxides and dust, starting at ``cutoff``."""
    return soft_sensor.soft_sensor_estimates(
        read_input(spark, data_dir, "readings"), cutoff
    )


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group sensor-days into four clusters by daily profile shape and store each cluster's mean profile."""
    clustered = profiles.assign_clusters(
        profiles.daily_profiles(read_input(spark, data_dir, "readings"))
    )
    means = (store or Store.scratch(spark)).publish(
        "mean_profiles", profiles.mean_profiles(clustered)
    )
    return profiles.distances_to_means(clustered, means)


def tag_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensor-days by anomaly score within each plant."""
    return anomalies.tag_day_anomalies(
        *read_inputs(spark, data_dir, "readings", "tag_master")
    )
