"""Run log: the step outcomes of the latest run for each day and job."""

import logging
import traceback
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from plumeline.functions.text import safe_folder_name
from plumeline.operators.log_rows import latest_runs, log_rows
from plumeline.schemas import STORED_OUTCOMES
from plumeline.session import run_concurrently, get_shuffle_partitions
from plumeline.sources.store import Store

logger = logging.getLogger(__name__)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def replace_run_log(store: Store, outcomes: DataFrame) -> None:
    """Overwrite the run log and its CSV copy with the latest run in ``outcomes`` for each day and job.

    The log is partitioned by day and job, so different jobs can write their logs concurrently.
    """
    # Write cost depends on the number of output folders, so spread them across all tasks.
    # Including the partition ID keeps a very large log split across tasks.
    num_partitions = get_shuffle_partitions(store.spark)
    _write_log(
        store,
        latest_runs(outcomes).repartition(
            num_partitions, "day", "job_name", spark_partition_id()
        ),
    )


def _write_log(store: Store, outcomes: DataFrame) -> None:
    log_df = log_rows(outcomes).withColumn("job", safe_folder_name("job_name"))
    tables = (store.run_log, store.run_log_copy)
    run_concurrently(
        store.spark, *(partial(table.overwrite_partitions, log_df) for table in tables)
    )


class RunLog:
    """Context manager that records a run's step outcomes and saves them on exit, even after a failure.

    The outcomes overwrite the job's log for ``day`` and are appended to its step history.
    """

    def __init__(
        self, store: Store, job_name: str, day: date, run_ts: datetime | None = None
    ):
        self.store = store
        self._run = {"run_ts": run_ts or utc_now(), "day": day, "job_name": job_name}
        self._outcomes: list[dict] = []
        self._included: DataFrame | None = None

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, kind, exc, tb) -> None:
        try:
            if self._outcomes:
                self._save()
        except Exception:
            if exc is None:
                raise
            logger.exception(
                "the log of the failed run of %s could not be saved",
                self._run["job_name"],
            )

    def file_under(self, run_ts: datetime) -> None:
        """Set the run timestamp and log day, for jobs that derive them from their input."""
        self._run |= {"run_ts": run_ts, "day": run_ts.date()}

    def include(self, outcomes: DataFrame) -> None:
        """Include each day's latest run from additional, already stored outcomes in the log."""
        self._included = latest_runs(outcomes)

    def discard(self) -> None:
        """Discard the recorded outcomes so that a no-op run doesn't overwrite the previous log."""
        self._outcomes.clear()

    @contextmanager
    def step(
        self,
        method_name: str,
        plant: str | None = None,
        sub_sections: str | None = None,
        file: str | None = None,
    ) -> Iterator[None]:
        """Record the outcome of the block. Exceptions are recorded with their traceback and re-raised."""
        outcome = {
            "method_name": method_name,
            "plant": plant,
            "sub_sections": sub_sections,
            "file": file,
        }
        try:
            yield
        except Exception as exc:
            outcome |= {
                "error": f"{type(exc).__name__}: {exc}",
                "error_loc": "".join(traceback.format_tb(exc.__traceback__)),
            }
            raise
        finally:
            self._outcomes.append(outcome | {"processing_ts": utc_now()})

    def run_steps(self, **steps: Callable[[], object]) -> None:
        """Run independent steps concurrently, recording each outcome under its step name."""

        def run_step(name: str) -> None:
            with self.step(name):
                steps[name]()

        run_concurrently(self.store.spark, *(partial(run_step, name) for name in steps))

    def _save(self) -> None:
        table = pa.Table.from_pylist(
            [self._run | step for step in self._outcomes],
            to_arrow_schema(STORED_OUTCOMES),
        )
        run_df = self.store.spark.createDataFrame(table, STORED_OUTCOMES).coalesce(1)
        run_concurrently(
            self.store.spark,
            lambda: _write_log(
                self.store,
                (
                    run_df
                    if self._included is None
                    else run_df.unionByName(self._included)
                ),
            ),
            lambda: self.store.outcomes_of(self._run["job_name"]).append(run_df),
        )
