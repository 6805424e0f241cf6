"""Data quality checks: master data coverage, id uniqueness, completeness and timeliness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plumeline.functions.clock import (
    DAY,
    POLL_INTERVAL,
    arrived_on_time,
    boundaries_crossed,
    day_of,
    period_number,
)
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.text import reading_id
from plumeline.functions.values import WASTE_SUB_TYPE, is_good
from plumeline.operators.periods import fill_missing_periods
from plumeline.operators.points import select_series_readings
from plumeline.operators.rows import normalize_missing
from plumeline.operators.skew import lookup
from plumeline.schemas import SERIES_KEYS, TAG_KEYS

_SLOTS_PER_DAY = DAY // POLL_INTERVAL
_SLOTS_PER_WORD = 48


def master_coverage(
    readings: DataFrame, waste: DataFrame, master: DataFrame
) -> DataFrame:
    """Audit each tag against the master table.

    Flags tags that have no data, and tags that the reports drop, duplicate or merge across plants.
    """
    series_counts = (
        readings.select(*SERIES_KEYS)
        .union(waste.select(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .count()
    )
    data_rows = null_to_zero(F.sum("count"))
    master_rows = count_if(col("count").isNull())
    plant_count = count("plant")
    finding = (
        when(~all_not_null(*TAG_KEYS), "null_key")
        .when(master_rows == 0, "unregistered")
        .when(data_rows == 0, "silent")
        .when(master_rows > 1, "duplicated")
        .when(count("sub_type") == 0, "no_sub_type")
        .when(bool_or(col("sub_type") == WASTE_SUB_TYPE), "waste")
        .when(plant_count > 1, "shared")
        .otherwise("ok")
    )
    return (
        series_counts.unionByName(master, allowMissingColumns=True)
        .groupBy(*TAG_KEYS)
        .agg(
            data_rows.alias("data_rows"),
            master_rows.alias("master_rows"),
            plant_count.alias("plants"),
            finding.alias("finding"),
        )
    )


def id_collisions(readings: DataFrame) -> DataFrame:
    """Find duplicate reading ids and classify each as a series ``collision``, version ``conflict`` or ``repeat``.

    Only an eight-byte hash of each id is shuffled to find candidates, whose full ids are then compared.
    """
    valid_readings = normalize_missing(readings).where(all_not_null(*SERIES_KEYS, "ts"))
    valid_readings = valid_readings.withColumn(
        "id_hash", xxhash64(concat(*SERIES_KEYS), "ts")
    )
    duplicate_hashes = valid_readings.groupBy("id_hash").count().where(col("count") > 1)
    cause = (
        when(col("key_count") > 1, "collision")
        .when(col("version_count") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        lookup(valid_readings, duplicate_hashes, ["id_hash"], "left_semi")
        .groupBy(reading_id().alias("u_id"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(*SERIES_KEYS).alias("key_count"),
            count_distinct(struct("value", "status")).alias("version_count"),
        )
        .where(col("row_count") > 1)
        .withColumn("cause", cause)
    )


def poll_completeness(readings: DataFrame) -> DataFrame:
    """Compare each sensor's daily count of populated ten-minute slots to its maximum, including days without data."""
    daily_slots = (
        select_series_readings(readings)
        .withColumn(
            "slot", pmod(period_number("ts", POLL_INTERVAL), _SLOTS_PER_DAY).cast("int")
        )
        .groupBy(*SERIES_KEYS, day_of("ts").alias("day"))
        .agg(
            _count_distinct_slots(lit(True)).alias("slots"),
            _count_distinct_slots(is_good()).alias("good_slots"),
        )
        .withColumn(
            "completeness",
            col("slots") / F.max("slots").over(Window.partitionBy(*SERIES_KEYS)),
        )
    )
    return fill_missing_periods(daily_slots, SERIES_KEYS, "day").fillna(0)


def arrival_lateness(readings: DataFrame) -> DataFrame:
    """Summarize arrival latency per plant and day, and count the readings that missed the morning report.

    Percentiles are exact. They are computed from a histogram with one-second bins, whose size is
    independent of the number of sensors.
    """
    window = Window.partitionBy("day", "plant")
    row_count = col("rows")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("rows_so_far") * 100 >= col("all_rows") * percent, col("delay"))
        )

    return (
        readings.where(all_not_null("ts"))
        .groupBy(
            day_of("ts").alias("day"),
            "plant",
            boundaries_crossed("ts", "run_ts").alias("delay"),
        )
        .agg(count("*").alias("rows"), count_if(~arrived_on_time()).alias("missed"))
        .withColumns(
            {
                "rows_so_far": F.sum(row_count).over(window.orderBy("delay")),
                "all_rows": F.sum(row_count).over(window),
            }
        )
        .groupBy("day", "plant")
        .agg(
            F.sum(row_count).alias("row_count"),
            null_to_zero(F.sum(when(col("delay") < 0, row_count))).alias("early_rows"),
            F.sum("missed").alias("missed_report"),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def _count_distinct_slots(condition: Column) -> Column:
    """Count distinct ``slot`` values matching ``condition``, using bitmaps to allow map-side aggregation."""
    slot = col("slot")
    bitmask = call_function("shiftleft", lit(1).cast("long"), slot % _SLOTS_PER_WORD)
    bitmap_words = [
        bit_or(
            when(
                condition & slot.between(first_slot, first_slot + _SLOTS_PER_WORD - 1),
                bitmask,
            ).otherwise(0)
        )
        for first_slot in range(0, _SLOTS_PER_DAY, _SLOTS_PER_WORD)
    ]
    return sum(bit_count(word) for word in bitmap_words).cast("long")
