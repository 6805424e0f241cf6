"""Clean and deduplicate readings for all per-sensor analyses.

The stored table is append-only, so it contains duplicates and corrections. A *point* is the deduplicated
record for one series and timestamp: the row from the latest run, with ties broken by status and value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, when

from plumeline.functions.clock import HOUR, boundaries_crossed, day_of, period_number
from plumeline.functions.columns import all_not_null
from plumeline.functions.values import finite, is_good
from plumeline.operators.master import get_min_thresholds
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS, TAG_KEYS

# Deduplication keeps the row that sorts highest by these columns for each series and timestamp.
PRECEDENCE = ("run_ts", "status", "value")


def select_series_readings(readings: DataFrame) -> DataFrame:
    """Select readings with non-null series keys and timestamp, replacing non-finite values with null."""
    valid_df = readings.where(all_not_null(*SERIES_KEYS, "ts"))
    return valid_df.select(
        *SERIES_KEYS, "ts", "run_ts", "status", finite("value").alias("value")
    )


def deduplicate_points(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    spread_by: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ("ts",),
) -> Timeline:
    """Deduplicate rows with the :func:`select_series_readings` schema to one point per ``keys`` and ``order``."""
    return Timeline.of(df, keys, order, spread_by).keep_greatest(*PRECEDENCE)


def points(readings: DataFrame, master: DataFrame | None = None) -> Timeline:
    """Build a timeline of points per series. If ``master`` is given, add the minimum ``threshold`` (null if none)."""
    if master is None:
        return deduplicate_points(select_series_readings(readings))
    return deduplicate_points(
        select_series_readings(readings), spread_by=TAG_KEYS
    ).lookup(get_min_thresholds(master))


def build_good_points(readings: DataFrame, master: DataFrame | None = None) -> Timeline:
    """Return the points that are valid measurements. Good readings later corrected to bad are excluded."""
    return points(readings, master).where(is_good())


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` of good points per series and ``hour`` (hours since the Unix epoch)."""
    by_hour = build_good_points(readings).rows.groupBy(
        *SERIES_KEYS, period_number("ts", HOUR).alias("hour")
    )
    return by_hour.agg(avg("value").alias("mean"))


def seconds_since_same_day(prev_ts_col: str) -> Column:
    """Return whole seconds from ``prev_ts_col`` to ``ts``. Gaps across midnight are null and count for neither day."""
    return when(
        day_of(prev_ts_col) == day_of("ts"), boundaries_crossed(prev_ts_col, "ts")
    )
