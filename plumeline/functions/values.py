"""Column expressions for measurements, health statuses and alarm states."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from plumeline.functions.columns import ColumnOrName, as_column, is_true

# Case-sensitive values shared by the plants, the tag master and the dashboard.
GOOD = "Good"
BAD = "Bad"
CALIBRATING = "Calibrating"
ALARM = "Alarm"
NO_ALARM = "No Alarm"
EMISSION_TYPE = "Emission"
WASTE_TYPE = "waste"
WASTE_SUB_TYPE = "Waste"


def nan_to_null(column: ColumnOrName) -> Column:
    return when(~isnan(column), as_column(column))


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < math.inf, as_column(column))


def has_status(status: str) -> Column:
    return col("status").eqNullSafe(status)


def is_good() -> Column:
    """Check whether a row has a ``Good`` status and a finite value."""
    return has_status(GOOD) & finite("value").isNotNull()


def is_waste() -> Column:
    return col("type").eqNullSafe(WASTE_TYPE)


def in_alarm(
    value: ColumnOrName = "value", threshold: ColumnOrName = "threshold"
) -> Column:
    """Check whether ``value`` is strictly above ``threshold``. Return false if either is missing.

    NaN counts as missing, although Spark sorts it above every number.
    """
    return is_true(nan_to_null(value) > as_column(threshold))


def alarm_label(
    value: ColumnOrName = "value", threshold: ColumnOrName = "threshold"
) -> Column:
    return when(in_alarm(value, threshold), ALARM).otherwise(NO_ALARM)


def alarm_flag(
    value: ColumnOrName = "value", threshold: ColumnOrName = "threshold"
) -> Column:
    return in_alarm(value, threshold).cast("int")
