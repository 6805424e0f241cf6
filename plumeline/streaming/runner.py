"""Helpers for starting streaming queries, persisting state between micro-batches and replaying historical data."""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.functions.clock import POLL_INTERVAL, time_literal
from plumeline.sources.files import Location
from plumeline.sources.inputs import InputFolder
from plumeline.sources.table import Table


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: Location,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass new rows to ``handle_batch`` every ten minutes or, with ``drain``, process the available data and stop.

    On restart, Spark retries the unfinished micro-batch with the same rows and batch ID.
    """
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{POLL_INTERVAL} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=(folder / "progress").path)


class BatchStateTable:
    """Table-backed streaming state, written by each micro-batch and read by the next.

    Spark's built-in per-key state would send all of a sensor's rows to one task. Stored as a table, state
    goes through the same skew-resistant operators as the input. Writes alternate between two copies, so
    a retried batch reads the same input state.
    """

    def __init__(self, folder: Location, schema: StructType):
        self._copies = [
            Table(folder, f"state_{parity}", schema) for parity in ("even", "odd")
        ]

    def seed(self, df: DataFrame) -> None:
        """Initialize the state for the first batch, unless state already exists."""
        if not self._copies[1].exists():
            self._copies[1].replace(df)

    def before(self, batch_id: int) -> DataFrame:
        return self._copies[(batch_id - 1) % 2].read()

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write this batch's output state and return the stored copy to avoid recomputing it."""
        table = self._copies[batch_id % 2]
        table.overwrite(df)
        return table.read()


def replay(
    history_tables: Mapping[str, DataFrame],
    landing: InputFolder,
    start_query: Callable[[], StreamingQuery],
    num_intervals: int = 2,
) -> None:
    """Replay historical tables, keyed by name, through a stream in ``run_ts`` order without splitting runs.

    The ``run_ts`` range is split into ``num_intervals`` equal intervals. After each is written to ``landing``,
    ``start_query`` restarts the stream from its checkpoint to process the available data and stop.
    """
    run_timestamps = reduce(
        DataFrame.union, (df.select("run_ts") for df in history_tables.values())
    )
    min_ts, max_ts = run_timestamps.agg(F.min("run_ts"), F.max("run_ts")).first()
    if min_ts is None:
        return
    boundaries = [
        time_literal(min_ts + (max_ts - min_ts) * i / num_intervals)
        for i in range(num_intervals)
    ]
    run_ts = col("run_ts")
    predicates = [
        (run_ts >= start) & (run_ts < end) for start, end in pairwise(boundaries)
    ] + [run_ts >= boundaries[-1]]
    for predicate in predicates:
        for name, df in history_tables.items():
            landing.deliver(name, df.where(predicate))
        start_query().awaitTermination()
