"""Maintain a live table of each sensor's current value, health and alarm state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.values import GOOD, alarm_label, has_status
from plumeline.operators.master import with_threshold
from plumeline.operators.points import PRECEDENCE, select_series_readings
from plumeline.operators.skew import null_safe_anti_join
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint
from plumeline.sources.store import Store
from plumeline.streaming.runner import start_stream


def start_latest_values(
    readings: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that updates ``store.latest_values``. Late data never overwrites a newer measurement.

    Selecting the latest row with ``max`` allows partial aggregation before the shuffle and limits the state
    to one row per sensor. Every batch re-evaluates the alarm state of all sensors against the current tag
    master, including sensors with no new readings.
    """
    latest_df = (
        select_series_readings(readings)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(struct("ts", *PRECEDENCE)).alias("latest"),
            F.max(when(has_status(GOOD), col("ts"))).alias("last_good_ts"),
        )
        .select(*SERIES_KEYS, "latest.*", "last_good_ts")
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(updates_df.drop("run_ts"))
        merged_df = null_safe_anti_join(
            store.latest_values.read().drop("alarm"), updates_df, SERIES_KEYS
        ).unionByName(updates_df)
        labeled_df = with_threshold(
            merged_df, store.tag_master.read_existing()
        ).withColumn("alarm", alarm_label())
        store.latest_values.replace(labeled_df)

    return start_stream(
        latest_df, process_batch, store.stream_folder("latest_values"), drain, "update"
    )
