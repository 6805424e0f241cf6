"""Predict the probability that each sensor reports a bad status on the next day."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    lead,
    lit,
    log,
    unix_date,
    when,
)

from plumeline.functions.clock import day_of
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.values import BAD, GOOD, has_status
from plumeline.operators.points import select_series_readings
from plumeline.schemas import SERIES_KEYS

FEATURES = (
    "bad_today",
    "bad_share",
    "ends_bad",
    "doubtful_share",
    "log_rows",
    "bad_week_share",
    "usual_log_odds",
)
MAX_ITERATIONS = 500


def health_history(readings: DataFrame) -> DataFrame:
    """Build end-of-day ``FEATURES`` and the next-day ``faulted`` label for each sensor and day.

    Readings are aggregated to one row per sensor and day before any window function is applied.
    """
    daily_stats = (
        select_series_readings(readings)
        .groupBy(*SERIES_KEYS, day_of("ts").alias("day"))
        .agg(
            count("*").alias("rows"),
            count_if(has_status(BAD)).alias("bad_rows"),
            count_if(~has_status(BAD) & ~has_status(GOOD)).alias("doubtful_rows"),
            F.max(when(has_status(BAD), col("ts")))
            .eqNullSafe(F.max("ts"))
            .alias("ends_bad"),
        )
        .withColumn("day_number", unix_date("day"))
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_number")
    is_bad_day = col("bad_rows") > 0
    bad_days, other_days = (
        count_if(condition).over(series_window)
        for condition in (is_bad_day, ~is_bad_day)
    )
    features = {
        "bad_today": is_bad_day,
        "bad_share": col("bad_rows") / col("rows"),
        "ends_bad": col("ends_bad"),
        "doubtful_share": col("doubtful_rows") / col("rows"),
        "log_rows": log("rows"),
        "bad_week_share": avg(is_bad_day.cast("double")).over(
            series_window.rangeBetween(-6, 0)
        ),
        "usual_log_odds": log((bad_days + 1) / (other_days + 1)),
    }
    has_next_day = lead("day_number").over(series_window) == col("day_number") + 1
    return daily_stats.select(
        *SERIES_KEYS,
        "day",
        *(features[name].cast("double").alias(name) for name in FEATURES),
        when(has_next_day, lead(is_bad_day).over(series_window)).alias("faulted"),
    )


def train(history: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a logistic regression on the days whose label was known before ``cutoff``.

    One all-zero example per class is added, so training also works with no history or no recorded faults.
    """
    labelled = history.where(all_not_null("faulted") & (date_add("day", 1) < cutoff))
    examples = labelled.select(col("faulted").cast("long").alias("label"), *FEATURES)
    dummy_examples = history.sparkSession.range(2, numPartitions=1).select(
        "id", *(lit(0.0) for _ in FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS),
    ]
    model = Pipeline(stages=stages).fit(examples.union(dummy_examples))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fault model did not converge in {MAX_ITERATIONS} iterations"
        )
    model.write().overwrite().save(model_path)


def score(history: DataFrame, model_path: str) -> DataFrame:
    """Predict ``risk`` for each sensor and day in ``history`` using the saved model."""
    risk = null_to_zero(vector_to_array(col("probability"))[1]).alias("risk")
    return (
        PipelineModel.load(model_path)
        .transform(history)
        .select(*SERIES_KEYS, "day", risk, "faulted")
    )
