"""Detect duplicate deliveries and derive each plant's poll and load outcomes.

A *delivery* is the set of rows for one run and plant that land in the same folder. A run may arrive as
multiple deliveries, in any order. Deliveries are identified by row count and checksum, which distinguishes
redelivered data from additional rows for the same run and plant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    inline,
    lit,
    regexp_replace,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from plumeline.functions.clock import day_of, previous_month_end
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.values import is_waste
from plumeline.operators.log_rows import FAILED, PASSED
from plumeline.operators.polls import PARSED_TIME
from plumeline.operators.skew import null_safe_anti_join
from plumeline.schemas import STORED_OUTCOMES

# A part is the subset of a delivery's rows stored in one file.
PART_KEYS = ("file", "run_ts", "plant")

POLL_STEP, LOAD_STEP = "poll_plant", "load_rows"

_DELIVERY_KEYS = ("run_ts", "plant", "delivery_rows", "delivery_checksum")


def summarize_delivery_parts(raw_df: DataFrame) -> DataFrame:
    """Summarize rows per part and target ``day`` or ``month_end``, adding the delivery's row count and checksum.

    ``raw_df`` must include the ``file`` and ``PARSED_TIME`` columns.
    """
    ts = when(~is_waste(), col(PARSED_TIME))
    partition_cols = day_of(ts).alias("day"), when(
        is_waste(), previous_month_end("run_ts")
    ).alias("month_end")
    row_hash = xxhash64(to_json(struct("ts", "type", "tag", "value", "status")))
    delivery_window = Window.partitionBy("folder", "run_ts", "plant")
    return (
        raw_df.groupBy(*PART_KEYS, *partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(row_hash.cast("decimal(19)")).alias("hash_sum"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
        .repartition("run_ts", "plant")
        .withColumn("folder", regexp_replace("file", "/[^/]*$", ""))
        .withColumns(
            {
                "delivery_rows": F.sum("row_count").over(delivery_window),
                "delivery_checksum": xxhash64(F.sum("hash_sum").over(delivery_window)),
            }
        )
    )


def flag_duplicate_deliveries(parts: DataFrame, applied: DataFrame) -> DataFrame:
    """Flag parts as ``repeated`` if their delivery is already in ``applied`` or duplicates another in this batch."""
    is_batch_duplicate = col("folder") != F.min("folder").over(
        Window.partitionBy(*_DELIVERY_KEYS)
    )
    applied_keys = applied.select(struct(*_DELIVERY_KEYS).alias("known")).distinct()
    flagged = parts.withColumn("repeated", is_batch_duplicate).join(
        applied_keys, struct(*_DELIVERY_KEYS) == col("known"), "left"
    )
    return flagged.withColumn("repeated", col("repeated") | all_not_null("known")).drop(
        "known"
    )


def build_plant_outcomes(
    parts: DataFrame, plants: list[str], job_name: str
) -> DataFrame:
    """Build poll and load outcomes per run and plant. Any of ``plants`` with no delivery gets only a failed poll.

    The load step fails if any row was rejected. Plant names not in ``plants`` are grouped under a null plant.
    """
    is_loadable = all_not_null("day") | all_not_null("month_end")
    delivered = (
        parts.where(~col("repeated"))
        .groupBy("run_ts", when(col("plant").isin(plants), col("plant")).alias("plant"))
        .agg(
            F.sum("row_count").alias("polled"),
            null_to_zero(F.sum(when(is_loadable, col("row_count")))).alias("loaded"),
            F.max("file").alias("file"),
            F.max("processing_ts").alias("processing_ts"),
        )
    )
    runs = delivered.groupBy("run_ts").agg(
        F.max("processing_ts").alias("processing_ts")
    )
    expected = runs.withColumn("plant", explode(lit(plants).cast("array<string>")))
    polls = delivered.unionByName(
        null_safe_anti_join(expected, delivered, ["run_ts", "plant"]),
        allowMissingColumns=True,
    )

    rejected_count = col("polled") - col("loaded")
    steps = {
        POLL_STEP: (
            null_to_zero("polled"),
            when(~all_not_null("polled"), "no delivery"),
        ),
        LOAD_STEP: (
            col("loaded"),
            when(
                rejected_count > 0, format_string("%d unreadable times", rejected_count)
            ),
        ),
    }
    outcomes = (
        struct(
            lit(name).alias("method_name"),
            count.alias("row_count"),
            error.alias("error"),
        )
        for name, (count, error) in steps.items()
    )
    return (
        polls.select("*", inline(array(*outcomes)))
        .where(all_not_null("row_count"))
        .withColumns({"day": day_of("run_ts"), "job_name": lit(job_name)})
        .to(STORED_OUTCOMES)
    )


def build_delivery_history(outcomes: DataFrame) -> DataFrame:
    """Return poll and load outcomes with ``failed_streak``, the running count of consecutive failures.

    Each plant has one outcome per step and run, so window size is bounded by the number of runs.
    """
    is_failed = all_not_null("error")
    step_window = Window.partitionBy("plant", "method_name").orderBy("run_ts")
    last_success_number = null_to_zero(
        F.max(when(~is_failed, col("number"))).over(step_window)
    )
    return (
        outcomes.where(col("method_name").isin(POLL_STEP, LOAD_STEP))
        .withColumn("number", row_number().over(step_window).cast("long"))
        .select(
            "run_ts",
            "plant",
            "method_name",
            "day",
            when(is_failed, FAILED).otherwise(PASSED).alias("status"),
            "row_count",
            (col("number") - last_success_number).alias("failed_streak"),
        )
    )
