"""Parse raw poll data and split it into readings, waste figures and rejected rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from plumeline.functions.clock import parse_landed_time, previous_month_end
from plumeline.functions.columns import all_not_null
from plumeline.functions.values import finite, is_waste, nan_to_null
from plumeline.operators.master import with_plant_labels
from plumeline.operators.rows import normalize_missing, route_by_type
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.schemas import READINGS, WASTE, WASTE_REVISIONS

PARSED_TIME = "parsed_ts"


@dataclass(frozen=True)
class Batch:
    """Raw rows split by destination. Each row appears in exactly one DataFrame and retains its ``run_ts``."""

    readings: DataFrame
    waste: DataFrame
    rejected: DataFrame


def with_parsed_time(raw_df: DataFrame) -> DataFrame:
    """Add ``PARSED_TIME`` unless already present, so that reused DataFrames are parsed only once."""
    return (
        raw_df
        if PARSED_TIME in raw_df.columns
        else raw_df.withColumn(PARSED_TIME, parse_landed_time("ts"))
    )


def assemble_batch(raw_df: DataFrame) -> Batch:
    """Parse and route rows from any number of runs. Supports batch and streaming DataFrames.

    Waste rows have no event time and are assigned to the month before their run. Sensor rows with a
    missing or malformed timestamp are rejected unchanged, with a ``reason``.
    """
    sensor_rows, waste_rows = route_by_type(with_parsed_time(raw_df))
    readings = sensor_rows.withColumn("ts", col(PARSED_TIME)).where(all_not_null("ts"))
    waste = waste_rows.withColumn("month_end", previous_month_end("run_ts"))
    return Batch(
        readings=normalize_missing(readings).select(READINGS.names),
        waste=normalize_missing(waste).select(*WASTE.names, "run_ts"),
        rejected=sensor_rows.withColumn("reason", _timestamp_error_reason())
        .where(all_not_null("reason"))
        .drop(PARSED_TIME),
    )


def validate_runs(raw_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Count each run's rows by route and by data quality issue."""
    route = when(is_waste(), "waste_rows").otherwise(
        coalesce(_timestamp_error_reason(), lit("accepted"))
    )
    is_accepted = col("route") == "accepted"
    routes = ("waste_rows", "accepted", "missing_ts", "malformed_ts")
    return (
        with_plant_labels(with_parsed_time(raw_df), plants)
        .withColumn("route", route)
        .groupBy("run_ts")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(col("route") == name).alias(name) for name in routes),
            count_if(is_accepted & col("plant_code").isNull()).alias("unknown_plant"),
            count_if(is_accepted & nan_to_null("value").isNull()).alias(
                "missing_value"
            ),
        )
        .withColumn(
            "waste_month", when(col("waste_rows") > 0, previous_month_end("run_ts"))
        )
    )


def flag_runs_with_waste(raw_df: DataFrame) -> DataFrame:
    """Return a ``has_waste`` flag per run. Runs with waste rows overwrite a stored month."""
    return raw_df.groupBy("run_ts").agg(bool_or(is_waste()).alias("has_waste"))


def select_superseding_polls(
    stored: DataFrame, incoming: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Select the rows of each month's latest incoming poll, skipping months already stored from a later run.

    A poll may span multiple batches, so its rows stored by batches other than ``batch_id`` are included.
    """
    poll_keys = ["month_end", "run_ts"]
    runs = incoming.select(*poll_keys, lit(True).alias("is_new")).union(
        stored.select(*poll_keys, lit(False))
    )
    latest_runs = (
        runs.groupBy("month_end")
        .agg(F.max(struct("run_ts", "is_new")).alias("last"))
        .where("last.is_new")
    )
    candidates = incoming.unionByName(stored.where(col("batch_id") != lit(batch_id)))
    # Safe to broadcast: there is only one row per month.
    return candidates.join(
        broadcast(latest_runs.select("month_end", "last.run_ts")),
        poll_keys,
        "left_semi",
    )


def compute_poll_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the figures each waste poll adds, removes or revises relative to the previous poll or stored month.

    Polls that are not newer than the stored run for their month are skipped as stale.
    """
    stored_runs = stored.groupBy("month_end").agg(F.max("run_ts").alias("stored_run"))
    polls = (
        incoming.select("month_end", "run_ts")
        .distinct()
        .join(stored_runs, "month_end", "left")
        .where(col("stored_run").isNull() | (col("run_ts") > col("stored_run")))
        .withColumn(
            "next_run",
            lead("run_ts").over(Window.partitionBy("month_end").orderBy("run_ts")),
        )
        .transform(broadcast_if_small)
    )
    first_polls = broadcast_if_small(
        polls.groupBy("month_end").agg(F.min("run_ts").alias("next_run"))
    )
    current = lookup(incoming, polls, ["month_end", "run_ts"])
    superseded = lookup(stored, first_polls, ["month_end"]).unionByName(
        current, allowMissingColumns=True
    )

    figure_keys = ["month_end", "plant", "tag"]
    old_df = superseded.select(
        col("next_run").alias("run_ts"),
        *figure_keys,
        finite("value").alias("old_value"),
    )
    new_df = current.select("run_ts", *figure_keys, finite("value").alias("new_value"))
    old_value = col("old_value")
    new_value = col("new_value")
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .where(all_not_null("run_ts", *figure_keys))
        .groupBy("run_ts", *figure_keys)
        .agg(F.max(old_value).alias("old_value"), F.max(new_value).alias("new_value"))
        .where(~old_value.eqNullSafe(new_value))
        .withColumn(
            "change",
            when(old_value.isNull(), "added")
            .when(new_value.isNull(), "removed")
            .otherwise("revised"),
        )
        .select(WASTE_REVISIONS.names)
    )


def _timestamp_error_reason() -> Column:
    return when(col("ts").isNull(), "missing_ts").when(
        col(PARSED_TIME).isNull(), "malformed_ts"
    )
