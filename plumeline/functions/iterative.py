"""Pandas UDFs for two iterative per-sensor algorithms that have no built-in Spark equivalent.

Both operate on small arrays that Spark has pre-aggregated from the sensor's readings.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for floating-point comparisons.
ROUNDING_TOLERANCE = 1e-12


def clip_outliers(values: Column, counts: Column, num_stddevs: float) -> Column:
    """Sigma-clip a histogram until convergence, returning ``kept`` (count), ``baseline`` (mean) and ``spread`` (stddev)."""

    @pandas_udf("kept long, baseline double, spread double")
    def clip(values_batch: pd.Series, counts_batch: pd.Series) -> pd.DataFrame:
        results = [
            _clip(*histogram, num_stddevs)
            for histogram in zip(values_batch, counts_batch)
        ]
        return pd.DataFrame(results, columns=["kept", "baseline", "spread"])

    return clip(values, counts)


def segment_bounds(levels: Column, min_length: int, min_shift: float) -> Column:
    """Split ``levels`` by binary segmentation and return the boundary offsets, including 0 and its length."""

    @pandas_udf("array<int>")
    def segment(levels_batch: pd.Series) -> pd.Series:
        return levels_batch.map(lambda series: _segment(series, min_length, min_shift))

    return segment(levels)


def _clip(
    values: np.ndarray, counts: np.ndarray, num_stddevs: float
) -> tuple[int, float, float]:
    while True:
        # Center on one of the values to avoid losing precision when they have a large offset.
        origin = values[len(values) // 2]
        mean = np.average(values - origin, weights=counts)
        distances = np.abs(values - origin - mean)
        stddev = np.sqrt(np.average(distances**2, weights=counts))
        is_outlier = distances > num_stddevs * stddev * (1 + ROUNDING_TOLERANCE)
        if not is_outlier.any():
            return counts.sum(), origin + mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]


def _segment(levels: np.ndarray, min_length: int, min_shift: float) -> list[int]:
    bounds, pending = [0], [(0, len(levels))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(levels[start:end], min_length, min_shift)
        if split is None:
            bounds.append(end)
        else:
            pending += [(start + split, end), (start, start + split)]
    return bounds


def _find_best_split(
    levels: np.ndarray, min_length: int, min_shift: float
) -> int | None:
    """Return the earliest split that maximizes explained variance if its mean shift is large enough, else None."""
    left_sizes = np.arange(min_length, len(levels) - min_length + 1)
    if not len(left_sizes):
        return None
    centered = levels - levels[0]
    cusum = np.cumsum(centered - centered.mean())[left_sizes - 1]
    shifts = cusum / left_sizes + cusum / (len(levels) - left_sizes)
    gains = cusum * shifts
    best = np.argmax(gains >= gains.max() * (1 - ROUNDING_TOLERANCE))
    return (
        int(left_sizes[best])
        if abs(shifts[best]) > min_shift * abs(levels.mean()) * (1 + ROUNDING_TOLERANCE)
        else None
    )
