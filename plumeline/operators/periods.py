"""Fill gaps in daily and monthly time series with null rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_missing_periods(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add a row with null measures for each missing period between a key's first and last periods.

    ``period_col`` must be a date or integer column, with at most one row per key and period.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    period_ranges = df.withColumn("_last", coalesce(next_period - 1, period_col))
    filled = period_ranges.withColumn("_period", explode(sequence(period_col, "_last")))
    is_original = col("_period") == col(period_col)
    measures = [
        when(is_original, col(name)).alias(name)
        for name in df.columns
        if name not in (*keys, period_col)
    ]
    return filled.select(*keys, col("_period").alias(period_col), *measures)
