"""Row-level cleaning, filtering and routing."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, FloatType, StructType

from plumeline.functions.clock import day_of, midnight, time_literal
from plumeline.functions.text import fold_case
from plumeline.functions.values import GOOD, has_status, is_waste, nan_to_null
from plumeline.schemas import QUALITY_SPLIT


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that and prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def collect_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Evaluate a single aggregate over ``df`` and return its value."""
    return df.agg(agg_expr).first()[0]


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def apply_case_insensitive_collation(df: DataFrame) -> DataFrame:
    """Make comparisons on every string column ignore case and trailing spaces."""
    return df.withColumns(
        {name: fold_case(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` by position to match ``schema``.

    Raises if the column counts differ or if an SQL insert would reject a cast.
    """
    if len(df.columns) != len(schema):
        raise ValueError(
            f"the columns {df.columns} don't fit a table with {schema.names}"
        )
    return df.toDF(*schema.names).to(schema)


def filter_by_days(readings: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the readings measured on any of ``days``.

    Stored tables use partition pruning on ``day``. Other inputs use a time range that can be pushed down to Parquet.
    """
    days = sorted(days)
    if not days:
        return readings.limit(0)
    if "day" in readings.columns:
        return readings.where(col("day").isin(days))
    start = time_literal(datetime.combine(days[0], time.min))
    end = time_literal(datetime.combine(days[-1], time.max))
    return readings.where(col("ts").between(start, end) & day_of("ts").isin(days))


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct days in ``df``, from ``day`` if that column exists and otherwise from ``ts``."""
    days = df.select("day" if "day" in df.columns else day_of("ts")).distinct().dropna()
    return sorted(day for (day,) in days.collect())


def days_between(start: date, end: date) -> list[date]:
    """Return every day from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def route_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into sensor rows and waste rows. Rows without a type count as sensor rows."""
    return df.where(~is_waste()), df.where(is_waste())


def split_by_quality(
    readings: DataFrame, good_status: str = GOOD
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those whose status is exactly ``good_status`` and the rest."""
    is_good = has_status(good_status)
    cleaned = normalize_missing(readings)
    return cleaned.where(is_good).select(QUALITY_SPLIT.names), cleaned.where(
        ~is_good
    ).select(QUALITY_SPLIT.names)


def waste_as_readings(waste: DataFrame) -> DataFrame:
    """Convert waste rows to the readings layout, timestamped at 00:00 on the last day of their month."""
    return waste.withColumn("ts", midnight("month_end")).drop("month_end")


def union_readings_waste(readings: DataFrame, waste: DataFrame) -> DataFrame:
    """Union readings and waste rows, keeping duplicates and filling missing columns with null."""
    return readings.unionByName(waste_as_readings(waste), allowMissingColumns=True)


def union_with_label(label_col: str, **parts: DataFrame) -> DataFrame:
    """Union ``parts`` by column name, prepending a ``label_col`` column that names each row's source."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in parts.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
