"""Reload one day from the landing folder to replace incorrect stored readings."""

from datetime import date

from pyspark.sql.functions import col, lit

from plumeline.functions.clock import day_of
from plumeline.functions.columns import is_true
from plumeline.functions.values import EMISSION_TYPE
from plumeline.operators.polls import PARSED_TIME, assemble_batch, with_parsed_time
from plumeline.plans.daily_report import rebuild_reports
from plumeline.plans.maintenance import as_stored_readings
from plumeline.plans.run_log import RunLog
from plumeline.session import checkpoint
from plumeline.sources.inputs import InputFolder
from plumeline.sources.store import Store

JOB_NAME = "reload"


def reload_day(
    day: date, landing: InputFolder, store: Store, reading_type: str = EMISSION_TYPE
) -> None:
    """Replace a day's readings of one type with the landed rows and rebuild both daily reports.

    The delete and load are one atomic change, so readers never see the day with that type missing. Every
    write is idempotent, so an interrupted job can simply be rerun. Landed rows of this type with an
    unparseable timestamp could belong to any day, so they are all quarantined.
    """
    matches_type = col("type").eqNullSafe(reading_type)
    with RunLog(store, JOB_NAME, day) as log:
        with log.step("read_landed", sub_sections=reading_type, file=landing.root.path):
            master = store.tag_master.read_existing()
            landed = with_parsed_time(landing.read("landed").where(matches_type))
            batch = assemble_batch(
                checkpoint(landed.where(~is_true(day_of(PARSED_TIME) != day)))
            )
            other_types_df = store.readings.read([day]).where(~matches_type)
            reloaded_df = other_types_df.unionByName(as_stored_readings(batch.readings))
        log.run_steps(
            quarantine=lambda: store.rejected_reloads.replace(
                batch.rejected.withColumn("day", lit(day)), [day]
            ),
            replace_readings=lambda: store.readings.replace(reloaded_df, [day]),
        )
        rebuild_reports(log, lambda: (store.readings.read([day]), master), [day])
