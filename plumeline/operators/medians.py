"""Compute exact medians per key, with support for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from plumeline.functions.columns import all_not_null
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.operators.timeline import Timeline
from plumeline.session import checkpoint


def with_median(
    timeline: Timeline,
    value_col: str,
    output_col: str,
    per: Sequence[str] = (),
    lower: bool = False,
    count_as: str | None = None,
) -> Timeline:
    """Add the exact median of ``value_col``, grouped by the timeline keys and ``per``. Group keys must be non-null.

    For an even count, the median is the mean of the two middle values, or the smaller one if ``lower`` is set.
    ``count_as`` names an optional column for the value count. Non-skewed keys each fit in a single task;
    skewed keys are ranked across multiple tasks.
    """
    group_cols = [*timeline.keys, *per]

    def alias_outputs(median: Column, count: Column) -> list[Column]:
        return (
            [median.alias(output_col), count.alias(count_as)]
            if count_as
            else [median.alias(output_col)]
        )

    def add_median_by_window(df: DataFrame) -> DataFrame:
        median = (
            expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value_col}`)")
            if lower
            else F.median(value_col)
        )
        window = Window.partitionBy(*group_cols)
        return df.select(
            "*", *alias_outputs(median.over(window), F.count(value_col).over(window))
        )

    def add_median_by_rank(df: DataFrame) -> DataFrame:
        low = F.min(value_col).cast("double")
        high = F.max(value_col).cast("double")
        aggs = alias_outputs(low if lower else low / 2 + high / 2, F.max("size"))
        medians = (
            _find_middle_values(df, group_cols, value_col)
            .groupBy(*group_cols)
            .agg(*aggs)
        )
        return lookup(df, broadcast_if_small(medians), group_cols, "left")

    return timeline.map(add_median_by_window, add_median_by_rank)


def _find_middle_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the one or two distinct values at the middle ranks of each group."""
    histogram = checkpoint(
        df.where(all_not_null(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("copies"))
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("copies").alias("size"))
    ranked = (
        Timeline.of(histogram, group_cols, [value_col])
        .sum_before(below="copies")
        .lookup(group_sizes)
        .rows
    )
    count_above = col("size") - col("below") - col("copies")
    return ranked.where(2 * greatest("below", count_above) <= col("size"))
