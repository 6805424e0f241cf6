"""Fit a separate linear model for each group in a single aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    median,
    nullif,
    percentile,
    try_divide,
    when,
)

from plumeline.functions.columns import ColumnOrName, null_to_zero

# Variance below this fraction of the mean square is treated as floating-point error.
_MIN_VARIANCE = 1e-12

_WEIGHT_SCALE = 1e9


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    ridge_penalty: float,
    *extra_aggs: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Fit a ridge regression of ``target`` on a small set of ``features``, with an optional sample ``weight``.

    Rows with a null target are excluded from the fit. Returns one row per group with ``intercept``, a
    ``weight_<feature>`` coefficient per feature, and ``extra_aggs``. ``ridge_penalty`` is relative to each
    feature's variance, and constant features get a zero coefficient.
    """
    model_cols = (*features, target)
    sample_weight = when(col(target).isNotNull(), 1.0 if weight is None else weight)

    def mean(*factors: str) -> Column:
        return try_divide(
            F.sum(math.prod(map(col, factors), start=sample_weight)),
            F.sum(sample_weight),
        )

    def covariance(row: str, name: str) -> Column:
        has_variance = mean(row, row) - mean(row) ** 2 > _MIN_VARIANCE * mean(row, row)
        return null_to_zero(
            when(has_variance, mean(row, name) - mean(row) * mean(name))
        ) * (1 + ridge_penalty * (row == name))

    model = df.groupBy(*keys).agg(
        *(mean(name).alias(f"_mean_{name}") for name in model_cols),
        *(
            covariance(row, name).alias(_matrix_cell_name(row, name))
            for row in features
            for name in model_cols
        ),
        *extra_aggs,
    )
    # Solve the normal equations by Gauss-Jordan elimination, with one DataFrame column per matrix cell.
    for pivot in features:
        scale = null_to_zero(try_divide(lit(1.0), _matrix_cell_name(pivot, pivot)))
        model = model.withColumns(
            {
                _matrix_cell_name(pivot, name): col(_matrix_cell_name(pivot, name))
                * scale
                for name in model_cols
            }
        )
        model = model.withColumns(
            {
                _matrix_cell_name(row, name): col(_matrix_cell_name(row, name))
                - col(_matrix_cell_name(row, pivot))
                * col(_matrix_cell_name(pivot, name))
                for row in features
                if row != pivot
                for name in model_cols
            }
        )
    model = model.withColumnsRenamed(
        {_matrix_cell_name(name, target): f"weight_{name}" for name in features}
    )
    mean_contribution = sum(
        col(f"weight_{name}") * col(f"_mean_{name}") for name in features
    )
    model = model.withColumn("intercept", col(f"_mean_{target}") - mean_contribution)
    return model.select([name for name in model.columns if not name.startswith("_")])


def feature_contribution(**features: Column) -> Column:
    """Return the dot product of ``features`` and the :func:`fit_per_group` coefficients on the same row."""
    return sum(col(f"weight_{name}") * value for name, value in features.items())


def robust_weight(
    value_col: str, window: WindowSpec, outlier_threshold: float
) -> Column:
    """Return a Cauchy weight that down-weights outliers.

    The weight is near 1 for typical values, 0.5 at ``outlier_threshold`` times the median absolute value
    over ``window``, and approaches 0 beyond that.
    """
    magnitude = F.abs(value_col)
    scale = coalesce(
        nullif(median(magnitude).over(window), lit(0)),
        avg(magnitude).over(window) / 100,
    )
    return 1 / (1 + null_to_zero(try_divide(magnitude, outlier_threshold * scale)) ** 2)


def recency_weighted_median(
    value: ColumnOrName, age: Column, half_life: float
) -> Column:
    """Return a weighted median aggregate in which a value's weight halves with every ``half_life`` of ``age``."""
    return percentile(
        value, 0.5, floor(_WEIGHT_SCALE * F.pow(0.5, age / half_life)) + 1
    )


def _matrix_cell_name(row: str, column: str) -> str:
    return f"_cell_{row}_{column}"
