"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Tag settings apply to all plants; a series is one tag at one plant.
TAG_KEYS = ("type", "tag")
SERIES_KEYS = ("plant", *TAG_KEYS)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


READINGS = columns(
    ts=TIMESTAMP_NTZ,
    plant=STRING,
    type=STRING,
    tag=STRING,
    value=DOUBLE,
    status=STRING,
    run_ts=TIMESTAMP_NTZ,
)
LANDED = columns(
    run_ts=TIMESTAMP_NTZ,
    ts=STRING,
    plant=STRING,
    type=STRING,
    tag=STRING,
    value=DOUBLE,
    status=STRING,
)
WASTE = columns(
    month_end=DATE, plant=STRING, type=STRING, tag=STRING, value=DOUBLE, status=STRING
)
TAG_MASTER = columns(type=STRING, tag=STRING, sub_type=STRING, threshold=DOUBLE)
TAG_CONFIG = columns(
    run_ts=TIMESTAMP_NTZ, type=STRING, tag=STRING, sub_type=STRING, threshold=DOUBLE
)
CONFIG_LINES = columns(line_id=LONG, file_name=STRING, line=STRING)
PLANTS = columns(plant=STRING, plant_abbr=STRING, plant_code=LONG)
STEP_OUTCOMES = columns(
    run_ts=TIMESTAMP_NTZ,
    day=DATE,
    job_name=STRING,
    plant=STRING,
    method_name=STRING,
    sub_sections=STRING,
    file=STRING,
    error=STRING,
    error_loc=STRING,
    processing_ts=TIMESTAMP_NTZ,
)

INPUTS = {
    "readings": READINGS,
    "landed": LANDED,
    "waste": WASTE,
    "tag_master": TAG_MASTER,
    "tag_config": TAG_CONFIG,
    "config_lines": CONFIG_LINES,
    "plants": PLANTS,
    "step_outcomes": STEP_OUTCOMES,
}

# batch_id identifies the ingest batch that wrote a row; it is null for rows from a historical load.
STORED_READINGS = extend(READINGS, u_id=STRING, batch_id=LONG, day=DATE)
STORED_WASTE = extend(WASTE, u_id=STRING, run_ts=TIMESTAMP_NTZ, batch_id=LONG)
STORED_OUTCOMES = extend(STEP_OUTCOMES, row_count=LONG)
DELIVERIES = columns(
    file=STRING,
    run_ts=TIMESTAMP_NTZ,
    plant=STRING,
    day=DATE,
    month_end=DATE,
    row_count=LONG,
    delivery_rows=LONG,
    delivery_checksum=LONG,
    repeated=BOOLEAN,
    batch_id=LONG,
    processing_ts=TIMESTAMP_NTZ,
    run_day=DATE,
)
REPLACED_SPELLINGS = columns(
    table_name=STRING,
    column_name=STRING,
    spelling=STRING,
    replacement=STRING,
    row_count=LONG,
)
FAILED_VALIDATION = extend(LANDED, reason=STRING)
REJECTED_LANDED = extend(FAILED_VALIDATION, batch_id=LONG)
REJECTED_READINGS = extend(READINGS, week=DATE)
CONFIGURATION = extend(TAG_MASTER, file_name=STRING)
REJECTED_LINES = columns(file_name=STRING, bad_line=STRING)
QUALITY_SPLIT = columns(ts=TIMESTAMP_NTZ, tag=STRING, value=DOUBLE, plant=STRING)
TAG_HEALTH = columns(day=DATE, plant=STRING, tag=STRING, status=STRING, minutes=LONG)
TAG_ALARM = columns(day=DATE, plant=STRING, tag=STRING, alarm=STRING, minutes=LONG)
EXPORT = columns(
    export_day=DATE,
    ts=TIMESTAMP_NTZ,
    plant=STRING,
    type=STRING,
    tag=STRING,
    value=DOUBLE,
    status=STRING,
)
WASTE_REVISIONS = columns(
    run_ts=TIMESTAMP_NTZ,
    month_end=DATE,
    plant=STRING,
    tag=STRING,
    change=STRING,
    old_value=DOUBLE,
    new_value=DOUBLE,
)
RUN_LOG = columns(
    day=DATE,
    log_type=STRING,
    job_name=STRING,
    plant=STRING,
    method_name=STRING,
    sub_sections=STRING,
    file=STRING,
    error=STRING,
    error_loc=STRING,
    status=STRING,
    processing_ts=TIMESTAMP_NTZ,
)
LATEST_VALUES = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    ts=TIMESTAMP_NTZ,
    value=DOUBLE,
    status=STRING,
    alarm=STRING,
    last_good_ts=TIMESTAMP_NTZ,
)
ALARM_EVENTS = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    ts=TIMESTAMP_NTZ,
    event=STRING,
    value=DOUBLE,
    threshold=DOUBLE,
    run_ts=TIMESTAMP_NTZ,
)
LIVE_ALARMS = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    ts=TIMESTAMP_NTZ,
    value=DOUBLE,
    status=STRING,
    threshold=DOUBLE,
    alarm=STRING,
)
LIVE_ALARM_EVENTS = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    run_ts=TIMESTAMP_NTZ,
    event=STRING,
    cause=STRING,
    ts=TIMESTAMP_NTZ,
    value=DOUBLE,
    threshold=DOUBLE,
)
ALARM_REGISTER = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    start_ts=TIMESTAMP_NTZ,
    points=LONG,
    peak_value=DOUBLE,
    cleared_ts=TIMESTAMP_NTZ,
)
ALARM_CHANGES = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    start_ts=TIMESTAMP_NTZ,
    change=STRING,
    points=LONG,
    peak_value=DOUBLE,
    cleared_ts=TIMESTAMP_NTZ,
)
SILENCE_ALERTS = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    last_heard_ts=TIMESTAMP_NTZ,
    resumed_ts=TIMESTAMP_NTZ,
)
PLANT_WINDOWS = columns(
    plant=STRING,
    window_start=TIMESTAMP_NTZ,
    sensors=LONG,
    bad_sensors=LONG,
    alarm_sensors=LONG,
)
FEED_VOLUME = columns(
    plant=STRING,
    hour_start=TIMESTAMP_NTZ,
    row_count=LONG,
    good_rows=LONG,
    missed_report=LONG,
    max_delay_seconds=LONG,
)
