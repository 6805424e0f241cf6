"""Enrich data with the tag master and plant list, and upsert edits into the master.

The master grows with the number of sensors, so no join forces a broadcast. Spark broadcasts it while it
is below the auto-broadcast threshold, and otherwise shuffles and splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from plumeline.functions.columns import all_not_null
from plumeline.functions.values import WASTE_SUB_TYPE, finite, nan_to_null
from plumeline.operators.rows import normalize_missing
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.schemas import TAG_KEYS


def enrich_with_master(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``sub_type`` and ``threshold``. Unmatched tags get nulls, and duplicate master entries fan out rows."""
    joined = lookup(readings, master, TAG_KEYS, "left")
    return normalize_missing(joined.select(*readings.columns, "sub_type", "threshold"))


def is_sensor() -> Column:
    """Return whether a master row describes a sensor. Rows with a null ``sub_type`` do not match."""
    return col("sub_type") != WASTE_SUB_TYPE


def get_min_thresholds(master: DataFrame) -> DataFrame:
    """Return the minimum finite ``threshold`` per type and tag, excluding tags that have none."""
    valid_df = master.where(all_not_null(*TAG_KEYS) & finite("threshold").isNotNull())
    return valid_df.groupBy(*TAG_KEYS).agg(F.min("threshold").alias("threshold"))


def with_threshold(df: DataFrame, master: DataFrame, how: str = "left") -> DataFrame:
    """Add the minimum ``threshold`` for each row's tag. An inner join drops rows without one."""
    return lookup(df, get_min_thresholds(master), TAG_KEYS, how)


def with_registered(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add a ``registered`` flag indicating whether the row's type and tag exist in the master.

    Joins against the unregistered tags, which remain small enough to broadcast when the master is not.
    """
    unregistered_tags = (
        df.select(*TAG_KEYS)
        .distinct()
        .join(master, list(TAG_KEYS), "left_anti")
        .withColumn("unlisted", lit(True))
    )
    joined = lookup(df, broadcast_if_small(unregistered_tags), TAG_KEYS, "left")
    return joined.select(
        *df.columns,
        (all_not_null(*TAG_KEYS) & ~all_not_null("unlisted")).alias("registered")
    )


def with_plant_labels(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Add ``plant_abbr`` and ``plant_code``, null for an unknown plant."""
    return df.join(plants, "plant", "left").select(
        *df.columns, "plant_abbr", "plant_code"
    )


def merge_master(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert ``edits`` into the master, returning one row per type and tag with its ``change`` type.

    The latest edit overwrites all of a tag's settings, even with nulls. Duplicates within a run or the master
    are resolved by highest threshold, then sub-type, so the result is independent of row order.
    """
    settings = struct(nan_to_null("threshold").alias("threshold"), "sub_type")
    versions = master.select(*TAG_KEYS, settings.alias("stored")).unionByName(
        edits.select(
            *TAG_KEYS, struct("run_ts", settings.alias("setting")).alias("edit")
        ),
        allowMissingColumns=True,
    )
    merged = (
        versions.where(all_not_null(*TAG_KEYS))
        .groupBy(*TAG_KEYS)
        .agg(
            F.max("stored").alias("stored"), F.max("edit")["setting"].alias("incoming")
        )
    )
    stored = col("stored")
    incoming = col("incoming")
    change_type = (
        when(stored.isNull(), "inserted")
        .when(incoming != stored, "updated")
        .otherwise("unchanged")
    )
    resolved = coalesce(incoming, stored)
    return merged.select(
        *TAG_KEYS,
        resolved["sub_type"].alias("sub_type"),
        resolved["threshold"].alias("threshold"),
        change_type.alias("change")
    )
