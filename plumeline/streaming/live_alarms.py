"""Streaming alarms that compare each sensor's latest reading with its current threshold as the tag master changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import is_true, all_not_null
from plumeline.functions.values import alarm_label, finite, in_alarm
from plumeline.operators.master import get_min_thresholds
from plumeline.operators.points import PRECEDENCE, select_series_readings
from plumeline.operators.rows import union_with_label
from plumeline.operators.skew import lookup
from plumeline.operators.timeline import Timeline
from plumeline.schemas import (
    DOUBLE,
    SERIES_KEYS,
    TAG_KEYS,
    TAG_CONFIG,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from plumeline.session import checkpoint, run_concurrently
from plumeline.sources.store import Store
from plumeline.streaming.runner import BatchStateTable, start_stream

# Field order defines precedence: of two readings or two settings, the greater struct takes effect.
_READING_STRUCT = columns(
    ts=TIMESTAMP_NTZ, run_ts=TIMESTAMP_NTZ, status=STRING, value=DOUBLE
)
_SETTING_STRUCT = columns(run_ts=TIMESTAMP_NTZ, threshold=DOUBLE, sub_type=STRING)

_SETTINGS_STATE_SCHEMA = columns(type=STRING, tag=STRING, setting=_SETTING_STRUCT)
_SENSOR_STATE_SCHEMA = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    reading=_READING_STRUCT,
    setting=_SETTING_STRUCT,
)


def start_live_alarms(
    readings: DataFrame, edits: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that updates ``store.live_alarms`` and appends alarm transitions to ``store.live_alarm_events``.

    An edit re-evaluates its tag's sensors in the same run, even if they have no new readings. The stream
    initializes its state from the stored tag master and is then responsible for keeping that table up to date.
    """
    folder = store.stream_folder("live_alarms")
    settings_state = BatchStateTable(folder / "settings", _SETTINGS_STATE_SCHEMA)
    sensor_state = BatchStateTable(folder / "sensors", _SENSOR_STATE_SCHEMA)
    settings_state.seed(
        _as_settings(
            get_min_thresholds(store.tag_master.read_existing()).to(TAG_CONFIG)
        )
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        setting_edits = checkpoint(
            _as_settings(batch_df.where(col("source") == "edit"))
        )
        prev_settings = settings_state.before(batch_id)
        updates = _build_series_updates(
            sensor_state.before(batch_id),
            prev_settings,
            batch_df.where(col("source") == "reading"),
            setting_edits,
        )
        alarm_states = checkpoint(_outcomes(updates))

        def write_events() -> None:
            store.live_alarm_events.overwrite_partitions(
                _events(alarm_states).withColumn("batch_id", lit(batch_id))
            )

        def write_sensors() -> None:
            new_state = sensor_state.save(
                batch_id, _max_per_key(alarm_states.where("is_latest"), SERIES_KEYS)
            )
            latest_readings = new_state.select(
                *SERIES_KEYS, "reading.*", "setting.threshold"
            )
            store.live_alarms.overwrite(
                latest_readings.withColumn("alarm", alarm_label())
            )

        def write_settings() -> None:
            new_state = settings_state.save(
                batch_id,
                _max_per_key(prev_settings.unionByName(setting_edits), TAG_KEYS),
            )
            store.tag_master.upsert(
                new_state.join(setting_edits, list(TAG_KEYS), "left_semi").select(
                    *TAG_KEYS, "setting.*"
                ),
                TAG_KEYS,
            )

        run_concurrently(store.spark, write_events, write_sensors, write_settings)

    stream_df = union_with_label(
        "source",
        reading=select_series_readings(readings),
        edit=edits.where(all_not_null(*TAG_KEYS)),
    )
    return start_stream(stream_df, handle_batch, folder, drain)


def _as_settings(edits: DataFrame) -> DataFrame:
    return edits.select(
        *TAG_KEYS,
        struct("run_ts", finite("threshold").alias("threshold"), "sub_type").alias(
            "setting"
        ),
    )


def _max_per_key(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("reading", "setting") if name in df.columns
    )
    return df.groupBy(*keys).agg(*max_exprs)


def _build_series_updates(
    sensors: DataFrame, settings: DataFrame, readings: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return ``reading`` and ``setting`` updates per series and run, plus prior state rows with a null ``run_ts``."""
    prev_readings = sensors.select(
        *SERIES_KEYS, col("reading").withField("is_new", lit(False)).alias("reading")
    )
    reading_struct = struct("ts", *PRECEDENCE, lit(True).alias("is_new")).alias(
        "reading"
    )
    all_readings = prev_readings.unionByName(
        readings.select(*SERIES_KEYS, "run_ts", reading_struct),
        allowMissingColumns=True,
    )
    all_settings = settings.unionByName(
        edits.withColumn("run_ts", col("setting.run_ts")), allowMissingColumns=True
    )
    series_settings = checkpoint(
        lookup(
            _max_per_key(all_settings, (*TAG_KEYS, "run_ts")),
            all_readings.select(*SERIES_KEYS).distinct(),
            TAG_KEYS,
        )
    )
    return all_readings.unionByName(series_settings, allowMissingColumns=True)


def _outcomes(updates: DataFrame) -> DataFrame:
    """Return the effective ``reading`` and ``setting`` for each run that emits an ``event`` or is a series' latest."""
    timeline = Timeline.of(updates, SERIES_KEYS, ["run_ts"])
    if timeline.piled:
        timeline = Timeline.of(
            checkpoint(_max_per_key(updates, (*SERIES_KEYS, "run_ts"))),
            SERIES_KEYS,
            ["run_ts"],
        )
    is_alarmed = col("alarmed")
    is_latest = col("next_run").isNull()
    # The two prior state rows tie in the sort order, so use only the one that has both a reading and a setting.
    is_complete = all_not_null("run_ts") | all_not_null("reading", "setting")
    has_new_reading = col("reading.is_new") & (col("reading.run_ts") == col("run_ts"))
    is_transition = all_not_null("run_ts") & (is_alarmed != is_true(col("was_alarmed")))
    return (
        timeline.max_before_and_next(
            {"last_reading": "reading", "last_setting": "setting"},
            {"next_run": "run_ts"},
        )
        .where(~is_true(col("run_ts") == col("next_run")))
        .with_columns(
            reading=greatest("reading", "last_reading"),
            setting=greatest("setting", "last_setting"),
        )
        .with_columns(alarmed=in_alarm("reading.value", "setting.threshold"))
        .look_back(was_alarmed=when(is_complete, is_alarmed))
        .rows.where(is_transition | is_latest)
        .select(
            *SERIES_KEYS,
            "run_ts",
            when(is_transition, when(is_alarmed, "raised").otherwise("cleared")).alias(
                "event"
            ),
            when(has_new_reading, "reading").otherwise("threshold").alias("cause"),
            col("reading").dropFields("is_new").alias("reading"),
            "setting",
            is_latest.alias("is_latest"),
        )
    )


def _events(alarm_states: DataFrame) -> DataFrame:
    detail_cols = ("reading.ts", "reading.value", "setting.threshold")
    return alarm_states.where(all_not_null("event")).select(
        *SERIES_KEYS, "run_ts", "event", "cause", *detail_cols
    )
