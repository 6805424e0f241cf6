"""Count each plant's active, bad and alarming sensors over a one-hour window that slides every ten minutes.

Exact distinct counts require tracking which sensors appear in each window. Instead of six rows per reading,
each sensor gets one bit per window, packed into one bitmap per block of windows. Setting a bit is idempotent,
so duplicates are never double-counted, and bitmaps are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    REPORT_TIME,
    day_of,
    period_number,
    period_start,
    plus_seconds,
    week_start,
)
from plumeline.functions.values import BAD, has_status, in_alarm, is_good
from plumeline.operators.master import with_threshold
from plumeline.operators.points import select_series_readings
from plumeline.operators.rows import collect_scalar
from plumeline.schemas import LONG, SERIES_KEYS, STRING, TIMESTAMP_NTZ, columns
from plumeline.sources.store import Store
from plumeline.streaming.runner import BatchStateTable, start_stream

ALLOWED_DELAY = REPORT_TIME

_WINDOWS_PER_ROW = HOUR // POLL_INTERVAL
_WINDOWS_PER_BLOCK = 48
_COUNT_COLUMNS = ("sensors", "bad_sensors", "alarm_sensors")
_STATE_SCHEMA = columns(
    plant=STRING,
    type=STRING,
    tag=STRING,
    block=LONG,
    run_ts=TIMESTAMP_NTZ,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)


def start_plant_windows(
    readings: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that upserts sensor counts into ``store.plant_windows``, including open windows.

    Rows more than ``ALLOWED_DELAY`` late are dropped, so blocks older than that are evicted from state.
    """
    folder = store.stream_folder("plant_windows")
    state = BatchStateTable(folder, _STATE_SCHEMA)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag_master = store.tag_master.read_existing()
        new_state = state.save(
            batch_id,
            update_presence_bitmaps(state.before(batch_id), batch_df, tag_master),
        )
        counts = count_windows(new_state).withColumn(
            "week", week_start(day_of("window_start"))
        )
        store.plant_windows.upsert(counts, ["plant", "window_start"])

    return start_stream(readings, handle_batch, folder, drain)


def update_presence_bitmaps(
    prev_state: DataFrame, readings: DataFrame, tag_master: DataFrame
) -> DataFrame:
    """Merge readings into each sensor's bitmaps, keeping only the blocks that this batch can still update."""
    on_time_readings = select_series_readings(readings).where(
        col("run_ts") <= plus_seconds("ts", ALLOWED_DELAY)
    )
    first_window = col("first_window")
    last_window = col("first_window") + _WINDOWS_PER_ROW - 1
    window_mask = col("bits")
    batch_bitmaps = (
        with_threshold(on_time_readings, tag_master)
        .withColumn("first_window", _first_window_index("ts"))
        .withColumn(
            "block",
            explode(sequence(_block_index(first_window), _block_index(last_window))),
        )
        .withColumn(
            "bits", _bitmask_before(last_window + 1) - _bitmask_before(first_window)
        )
        .select(
            *SERIES_KEYS,
            "block",
            "run_ts",
            window_mask.alias("sensors"),
            when(has_status(BAD), window_mask).otherwise(0).alias("bad_sensors"),
            when(is_good() & in_alarm(), window_mask)
            .otherwise(0)
            .alias("alarm_sensors"),
        )
    )
    bitmaps = batch_bitmaps.unionByName(prev_state)
    oldest_open_block = collect_scalar(
        prev_state,
        _block_index(
            _first_window_index(plus_seconds(F.max("run_ts"), -ALLOWED_DELAY))
        ),
    )
    if oldest_open_block is not None:
        bitmaps = bitmaps.where(col("block") >= oldest_open_block)
    return bitmaps.groupBy(*SERIES_KEYS, "block").agg(
        F.max("run_ts").alias("run_ts"),
        *(bit_or(name).alias(name) for name in _COUNT_COLUMNS),
    )


def count_windows(bitmaps: DataFrame) -> DataFrame:
    """Count distinct sensors per plant and window by summing their presence bits."""
    window = col("block") * _WINDOWS_PER_BLOCK + col("bit")
    return (
        bitmaps.withColumn(
            "bit", explode(sequence(lit(0), lit(_WINDOWS_PER_BLOCK - 1)))
        )
        .where(bit_get("sensors", "bit") == 1)
        .groupBy("plant", window.alias("window"))
        .agg(*(F.sum(bit_get(name, "bit")).alias(name) for name in _COUNT_COLUMNS))
        .select(
            "plant",
            period_start("window", POLL_INTERVAL).alias("window_start"),
            *_COUNT_COLUMNS,
        )
    )


def _first_window_index(ts: Column | str) -> Column:
    return period_number(ts, POLL_INTERVAL) - _WINDOWS_PER_ROW + 1


def _block_index(window: Column) -> Column:
    return floor(window / _WINDOWS_PER_BLOCK)


def _bitmask_before(window: Column) -> Column:
    """Return a bitmask of the windows in the row's block that precede ``window``."""
    offset = least(
        greatest(window - col("block") * _WINDOWS_PER_BLOCK, lit(0)),
        lit(_WINDOWS_PER_BLOCK),
    )
    return call_function("shiftleft", lit(1).cast("long"), offset.cast("int")) - 1
