"""Table definitions and storage layout."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumeline import schemas
from plumeline.operators.rows import create_empty_df
from plumeline.schemas import LONG, DATE, DOUBLE, STRING, TIMESTAMP_NTZ, extend
from plumeline.session import new_scratch_path
from plumeline.sources.csv_files import LOSSLESS_CSV
from plumeline.sources.files import Location
from plumeline.sources.table import DENSE_PARQUET, PARQUET, FileFormat, Table


class Store:
    """All tables of one deployment, each in a subdirectory of ``root_dir``.

    Files for users and downstream systems (exports, CSV snapshots, the CSV copy of the run log) are written
    under ``outbox``, which may be on another file system. No table is partitioned by raw strings, because
    directory names would not preserve values that are empty or differ only in case.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        outbox: str | None = None,
        export_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.root = root = Location(spark, root_dir)
        self.outbox = Location(spark, outbox) if outbox else root / "outbox"

        self.readings = Table(
            root, "readings", schemas.STORED_READINGS, ["day"], DENSE_PARQUET
        )
        self.waste = Table(root, "waste", schemas.STORED_WASTE, ["month_end"])
        self.tag_master = Table(root, "tag_master", schemas.TAG_MASTER)
        self.configuration = Table(root, "configuration", schemas.CONFIGURATION)
        self.plants = Table(root, "plants", schemas.PLANTS)
        self.deliveries = Table(root, "deliveries", schemas.DELIVERIES, ["run_day"])
        self.applied_settings = Table(
            root, "applied_settings", schemas.columns(file=STRING)
        )
        self.replaced_spellings = Table(
            root, "replaced_spellings", schemas.REPLACED_SPELLINGS
        )
        self.waste_revisions = Table(
            root, "waste_revisions", schemas.WASTE_REVISIONS, ["month_end"]
        )

        self.tag_health = Table(root, "tag_health", schemas.TAG_HEALTH, ["day"])
        self.tag_alarm = Table(root, "tag_alarm", schemas.TAG_ALARM, ["day"])
        self.reported_batches = Table(
            root, "reported_batches", schemas.columns(batch_id=LONG)
        )
        self.stale_days = Table(root, "stale_days", schemas.columns(day=DATE))
        self.late_refreshes = Table(
            root,
            "late_refreshes",
            schemas.columns(state=STRING, run_ts=TIMESTAMP_NTZ, batch_id=LONG),
        )

        self.alarm_register = Table(
            root, "alarm_register", extend(schemas.ALARM_REGISTER, week=DATE), ["week"]
        )
        self.alarm_changes = Table(
            root,
            "alarm_changes",
            extend(schemas.ALARM_CHANGES, batch_id=LONG),
            ["batch_id"],
        )
        self.registered_batches = Table(
            root, "registered_batches", schemas.columns(batch_id=LONG)
        )
        threshold_schema = schemas.columns(type=STRING, tag=STRING, threshold=DOUBLE)
        self.registered_thresholds = Table(
            root, "registered_thresholds", threshold_schema
        )

        self.latest_values = Table(root, "latest_values", schemas.LATEST_VALUES)
        self.alarm_events = Table(
            root,
            "alarm_events",
            extend(schemas.ALARM_EVENTS, batch_id=LONG),
            ["batch_id"],
        )
        self.live_alarms = Table(root, "live_alarms", schemas.LIVE_ALARMS)
        event_schema = extend(schemas.LIVE_ALARM_EVENTS, batch_id=LONG)
        self.live_alarm_events = Table(
            root, "live_alarm_events", event_schema, ["batch_id"]
        )
        self.silence_alerts = Table(
            root, "silence_alerts", extend(schemas.SILENCE_ALERTS, week=DATE), ["week"]
        )
        self.plant_windows = Table(
            root, "plant_windows", extend(schemas.PLANT_WINDOWS, week=DATE), ["week"]
        )
        self.feed_volume = Table(
            root, "feed_volume", extend(schemas.FEED_VOLUME, week=DATE), ["week"]
        )

        self.rejected_landed = Table(
            root, "rejected_landed", schemas.REJECTED_LANDED, ["batch_id"]
        )
        self.failed_validation = Table(
            root, "failed_validation", schemas.FAILED_VALIDATION
        )
        self.rejected_reloads = Table(
            root,
            "rejected_reloads",
            extend(schemas.FAILED_VALIDATION, day=DATE),
            ["day"],
        )
        self.rejected_readings = Table(
            root, "rejected_readings", schemas.REJECTED_READINGS, ["week"]
        )
        self.rejected_settings = Table(root, "rejected_settings", schemas.TAG_CONFIG)
        self.rejected_lines = Table(root, "rejected_lines", schemas.REJECTED_LINES)

        log_schema = extend(schemas.RUN_LOG, job=STRING)
        self.run_log = Table(root, "run_log", log_schema, ["day", "job"])
        self.run_log_copy = Table(
            self.outbox, "run_log", log_schema, ["day", "job"], LOSSLESS_CSV
        )
        self.daily_export = Table(
            self.outbox, "daily_export", schemas.EXPORT, ["export_day"], export_format
        )
        batch_schema = extend(schemas.EXPORT, batch_id=LONG)
        self.batch_export = Table(
            self.outbox,
            "batch_export",
            batch_schema,
            ["export_day", "batch_id"],
            export_format,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared directory, to test a job without modifying real tables."""
        return cls(spark, new_scratch_path(spark, "store"))

    def outcomes_of(self, job_name: str) -> Table:
        """Return a job's step history table. Each job has its own so that jobs can finish concurrently."""
        return Table(
            self.root / "step_outcomes", job_name, schemas.STORED_OUTCOMES, ["day"]
        )

    def step_outcomes(self) -> DataFrame:
        """Return the combined step history of all jobs."""
        job_names = [
            name
            for name in (self.root / "step_outcomes").names()
            if not name.startswith("_")
        ]
        history_dfs = (self.outcomes_of(job_name).read() for job_name in job_names)
        return functools.reduce(
            DataFrame.union,
            history_dfs,
            create_empty_df(self.spark, schemas.STORED_OUTCOMES),
        )

    def as_input(self, name: str) -> DataFrame:
        """Read the stored table ``name`` with its input schema, so that any analysis can run on it."""
        tables = {
            "readings": self.readings,
            "waste": self.waste,
            "tag_master": self.tag_master,
            "plants": self.plants,
        }
        if name != "step_outcomes" and name not in tables:
            raise FileNotFoundError(
                f"{self.root.path} is a store, and a store keeps no {name}"
            )
        return (tables[name].read() if name in tables else self.step_outcomes()).select(
            schemas.INPUTS[name].names
        )

    def snapshot(self, name: str, schema: StructType) -> Table:
        """Return the CSV snapshot table for ``name``."""
        return Table(self.outbox, f"{name}_snapshot", schema, file_format=LOSSLESS_CSV)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the derived table ``name`` and return its new contents."""
        table = Table(self.root / "derived", name, df.schema)
        table.overwrite(df)
        return table.read()

    def stream_folder(self, name: str) -> Location:
        """Return the directory that holds the offsets and state of the stream ``name``."""
        return self.root / "streams" / name

    def model_folder(self, name: str) -> Location:
        return self.root / "models" / name
