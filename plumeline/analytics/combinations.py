"""Co-occurrence analysis and association rule mining for station alarms and faults."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_set,
    concat_ws,
    explode,
    size,
    sort_array,
    when,
)

from plumeline.functions.clock import HOUR, period_number
from plumeline.functions.columns import all_not_null
from plumeline.functions.text import station_of
from plumeline.functions.values import ALARM, BAD, finite, has_status, in_alarm, is_good
from plumeline.operators.master import is_sensor
from plumeline.operators.skew import lookup
from plumeline.schemas import TAG_KEYS
from plumeline.session import checkpoint


def station_conditions(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Collect the distinct ``conditions``, such as ``SO2:Alarm`` or ``FLOW:Bad``, per plant, station and hour.

    Station-hours without any conditions are omitted.
    """
    sensors = (
        master.where(is_sensor())
        .groupBy(*TAG_KEYS, "sub_type")
        .agg(F.min(finite("threshold")).alias("threshold"))
    )
    candidates = readings.where(
        all_not_null("plant", "ts")
        & col("tag").contains(".")
        & (has_status(BAD) | is_good())
    )
    state = when(has_status(BAD), BAD).when(in_alarm(), ALARM)
    return (
        lookup(candidates, sensors, TAG_KEYS)
        .where(state.isNotNull())
        .groupBy(
            "plant",
            station_of().alias("station"),
            period_number("ts", HOUR).alias("hour"),
        )
        .agg(collect_set(concat_ws(":", "sub_type", state)).alias("conditions"))
    )


def association_rules(
    readings: DataFrame,
    master: DataFrame,
    min_cases: int = 5,
    support_divisor: int = 1000,
) -> DataFrame:
    """Mine association rules between conditions. An alarm implied by another with high confidence is redundant.

    An itemset is frequent if it occurs in at least ``min_cases`` station-hours and has a support of at
    least ``1 / support_divisor``. Each item yields a rule with that item as the ``consequent`` and the
    remaining items as the ``antecedent``.
    """
    transactions = checkpoint(station_conditions(readings, master).select("conditions"))
    total = transactions.count()
    min_count = max(min_cases, -(-total // support_divisor))
    # Subtract 0.5 so that rounding the support back up to a count cannot exceed min_count.
    model = FPGrowth(
        itemsCol="conditions", minSupport=min(1.0, (min_count - 0.5) / max(total, 1))
    ).fit(transactions)
    itemsets = checkpoint(
        model.freqItemsets.where(col("freq") >= min_count).withColumn(
            "items", sort_array("items")
        )
    )

    rules = (
        itemsets.where(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .select(array_remove("items", col("consequent")), "consequent", "freq")
        .toDF("others", "consequent", "cases")
    )
    item_counts = itemsets.where(size("items") == 1).select(col("items")[0], "freq")
    rules = lookup(rules, itemsets.toDF("others", "with_others"), ["others"])
    confidence = col("cases") / col("with_others")
    return lookup(
        rules, item_counts.toDF("consequent", "with_consequent"), ["consequent"]
    ).select(
        array_join("others", "|").alias("antecedent"),
        "consequent",
        "cases",
        confidence.alias("confidence"),
        (confidence * total / col("with_consequent")).alias("lift"),
    )
