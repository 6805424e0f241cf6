"""Streaming ingestion from the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.sources.inputs import InputFolder, with_source_file
from plumeline.sources.store import Store
from plumeline.streaming.runner import start_stream


def start_ingest(
    landing: InputFolder, store: Store, drain: bool = False
) -> StreamingQuery:
    """Start a stream that ingests new deliveries, deduplicating readings that a plant sends more than once.

    The batch ingest job's ledger detects both micro-batches retried by Spark and deliveries that
    are landed again.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_ingest(landing, store, IngestOptions(store_once=True), landed=batch_df)

    return start_stream(
        with_source_file(landing.stream("landed")),
        process_batch,
        store.stream_folder("ingest"),
        drain,
    )
