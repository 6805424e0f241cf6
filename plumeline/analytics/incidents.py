"""Group concurrent faults into incidents and attribute each to a plant link, a station or a sensor.

There are four symptom types: runs of bad statuses, data gaps (silences), late-arriving rows and failed polls.
Each symptom is attributed to the broadest root cause that explains it:

* ``plant_link``: most of the plant's polls failed, or it delivered no data while several sensors were due.
  Covers gaps and delays whose midpoint falls within the failure and that do not last much longer than it.
* ``station``: overlapping symptoms affect multiple sensors at a station, and more than half of those
  in service at the time.
* ``sensor``: all remaining symptoms, one incident per tag. A delay alone does not create an incident.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    lit,
    sequence,
    struct,
    when,
)

from plumeline.analytics.operations import has_failed
from plumeline.functions.clock import (
    MICROS_PER_SECOND,
    POLL_INTERVAL,
    day_of,
    floor_time,
    micros_between,
    plus_seconds,
)
from plumeline.functions.columns import null_to_zero, all_not_null
from plumeline.functions.text import station_of
from plumeline.functions.values import BAD, has_status
from plumeline.operators.intervals import (
    MIN_OUTAGE_DURATION,
    find_outages,
    label_overlaps,
    flag_outages,
)
from plumeline.operators.points import points, select_series_readings
from plumeline.operators.rows import union_with_label
from plumeline.operators.skew import lookup
from plumeline.operators.timeline import Timeline
from plumeline.schemas import SERIES_KEYS
from plumeline.session import checkpoint

_STATION_KEY = ("plant", "station")
_INCIDENT_KEY = ("plant", "cause", "culprit", "opened")


def fault_incidents(readings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per incident with its ``cause``, failing component (``culprit``), time range and symptom counts."""
    candidate_failures = checkpoint(_link_failures(readings, outcomes))
    symptoms = checkpoint(
        _with_link_failure(_sensor_symptoms(readings), candidate_failures)
    )
    link_failures = checkpoint(_filter_confirmed_failures(candidate_failures, symptoms))

    join_keys = ["plant", "opened"]
    link_faults = lookup(symptoms, link_failures, join_keys, "left_semi").unionByName(
        link_failures, allowMissingColumns=True
    )
    link_faults = link_faults.withColumns(
        {"cause": lit("plant_link"), "culprit": col("plant")}
    )
    unmatched = lookup(
        symptoms.where(col("kind") != "delay"), link_failures, join_keys, "left_anti"
    ).drop("opened")
    site_faults = _attribute_site_faults(checkpoint(unmatched), readings)
    return (
        link_faults.unionByName(site_faults, allowMissingColumns=True)
        .groupBy(*_INCIDENT_KEY)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            count_distinct("type", "tag").alias("sensors"),
            null_to_zero(F.sum("bad_points")).alias("bad_points"),
            count_if(col("kind") == "silence").alias("silences"),
            count_if(col("kind") == "delay").alias("delays"),
            null_to_zero(F.sum("failed_polls")).alias("failed_polls"),
        )
        .drop("opened")
    )


def _station() -> Column:
    return coalesce(station_of(), "tag").alias("station")


def _sensor_symptoms(readings: DataFrame) -> DataFrame:
    timeline = points(readings).look_ahead(
        repaired_ts=when(~has_status(BAD), col("ts"))
    )
    is_delayed = col("run_ts") > plus_seconds("ts", MIN_OUTAGE_DURATION)
    anomalies = checkpoint(
        flag_outages(timeline).rows.where(has_status(BAD) | col("is_hole") | is_delayed)
    )
    due_ts = plus_seconds(
        "start_ts", floor(col("usual_gap") / MICROS_PER_SECOND)
    ).alias("due_ts")
    gaps = anomalies.where("is_hole").select(
        *SERIES_KEYS, "start_ts", "end_ts", "gap", "usual_gap", due_ts
    )
    delays = (
        anomalies.where(is_delayed)
        .groupBy(*SERIES_KEYS, col("run_ts").alias("end_ts"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.min("ts").alias("due_ts"),
            lit(0).alias("usual_gap"),
        )
        .withColumn("gap", micros_between("start_ts", "end_ts"))
    )
    bad_intervals = (
        anomalies.where(has_status(BAD))
        .groupBy(*SERIES_KEYS, "repaired_ts")
        .agg(
            F.min("ts").alias("start_ts"),
            coalesce("repaired_ts", F.max("ts")).alias("end_ts"),
            count("*").alias("bad_points"),
        )
        .drop("repaired_ts")
    )
    return union_with_label(
        "kind", bad_spell=bad_intervals, silence=gaps, delay=delays
    ).select("*", _station())


def _link_failures(readings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find candidate link failures as non-overlapping intervals per plant, keyed by start time (``opened``)."""
    failed_slots = (
        outcomes.where(all_not_null("plant"))
        .groupBy("plant", "job_name", "run_ts")
        .agg(bool_or(has_failed()).alias("failed"))
        .groupBy("plant", floor_time("run_ts", POLL_INTERVAL).alias("start_ts"))
        .agg(count_if("failed").alias("failed_polls"), count("*").alias("polls"))
        .where(2 * col("failed_polls") > col("polls"))
        .withColumn("end_ts", plus_seconds("start_ts", POLL_INTERVAL))
    )
    deliveries = checkpoint(readings.select("plant", "run_ts").distinct())
    intervals = checkpoint(
        union_with_label(
            "kind",
            polls=failed_slots,
            hole=find_outages(deliveries, ["plant"], "run_ts"),
        )
    )
    return (
        label_overlaps(intervals, ["plant"], ["kind"], "opened")
        .groupBy("plant", "opened")
        .agg(
            F.max("end_ts").alias("end_ts"), F.sum("failed_polls").alias("failed_polls")
        )
        .withColumn("start_ts", col("opened"))
    )


def _filter_confirmed_failures(
    link_failures: DataFrame, symptoms: DataFrame
) -> DataFrame:
    """Keep link failures that have failed polls or multiple overdue sensors.

    A delivery gap alone is not enough, because plants with low-frequency sensors often have no data to send.
    """
    was_due = col("due_ts").between(
        col("start_ts"), plus_seconds("end_ts", -POLL_INTERVAL)
    )
    return (
        link_failures.join(
            symptoms.where(all_not_null("opened")).select(
                *SERIES_KEYS, "opened", "due_ts"
            ),
            ["plant", "opened"],
            "left",
        )
        .groupBy(*link_failures.columns)
        .agg(count_distinct(when(was_due, struct("type", "tag"))).alias("overdue"))
        .where(all_not_null("failed_polls") | (col("overdue") > 1))
        .drop("overdue")
    )


def _with_link_failure(symptoms: DataFrame, link_failures: DataFrame) -> DataFrame:
    """Add the matching link failure's ``opened`` timestamp to each gap and delay, or null if none matches.

    A plant's failures never overlap and last at least ten minutes, so the per-day arrays stay small
    and a gap's midpoint falls within at most one failure.
    """
    failures_by_day = (
        link_failures.withColumn(
            "day", explode(sequence(day_of("start_ts"), day_of("end_ts")))
        )
        .groupBy("plant", "day")
        .agg(collect_list(struct("start_ts", "end_ts")).alias("failures"))
    )
    midpoint = col("start_ts") + (col("end_ts") - col("start_ts")) / 2

    def matches_symptom(failure: Column) -> Column:
        max_gap = 2 * (
            micros_between(failure.start_ts, failure.end_ts) + col("usual_gap")
        )
        return midpoint.between(failure.start_ts, failure.end_ts) & (
            col("gap") <= max_gap
        )

    joined = lookup(
        symptoms.withColumn("day", day_of(midpoint)),
        failures_by_day,
        ["plant", "day"],
        "left",
    )
    return joined.select(
        *symptoms.columns,
        get(F.filter("failures", matches_symptom), 0).start_ts.alias("opened")
    )


def _attribute_site_faults(symptoms: DataFrame, readings: DataFrame) -> DataFrame:
    cluster_keys = [*_STATION_KEY, "opened"]
    clustered = checkpoint(
        label_overlaps(symptoms, _STATION_KEY, ["type", "tag", "kind"], "opened")
    )
    station_faults = (
        clustered.groupBy(*cluster_keys)
        .agg(
            count_distinct("type", "tag").alias("affected"),
            F.max("end_ts").alias("closed"),
        )
        .where(col("affected") > 1)
        .transform(_with_sensors_in_service, readings)
        .where(2 * col("affected") > col("in_service"))
    )
    return lookup(clustered, station_faults, cluster_keys, "left").withColumns(
        {
            "cause": when(all_not_null("affected"), "station").otherwise("sensor"),
            "culprit": when(all_not_null("affected"), col("station")).otherwise(
                col("tag")
            ),
        }
    )


def _with_sensors_in_service(clusters: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the station's sensors first seen by each cluster's end, excluding those last seen before its start."""
    lifespans = (
        select_series_readings(readings)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("ts").alias("began"), F.max("ts").alias("ended"))
    )
    events = union_with_label(
        "kind",
        began=lifespans.select("plant", _station(), col("began").alias("at")),
        cluster=clusters.withColumn("at", explode(array("opened", "closed"))),
        ended=lifespans.select("plant", _station(), col("ended").alias("at")),
    )
    # Ties sort as began < cluster < ended, making both ends of a sensor's lifespan inclusive.
    return (
        Timeline.of(checkpoint(events), _STATION_KEY, ["at", "kind"])
        .sum_before(
            **{kind: (col("kind") == kind).cast("int") for kind in ("began", "ended")}
        )
        .rows.where(col("kind") == "cluster")
        .groupBy(*_STATION_KEY, "opened", "affected")
        .agg((F.max("began") - F.min("ended")).alias("in_service"))
    )
