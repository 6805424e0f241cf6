"""File-based tables with a declared schema and crash-safe write operations.

Plain files have no transactions, so every write is designed to be retried after a failure. A write
derived from the table's own rows can't be recomputed once it has started replacing them. Its output is
therefore written once to a staging directory and then renamed into place. If the renames are
interrupted, readers see the staged rows and the next writer completes the commit. The previous version
is retained under ``_superseded``. A single writer per table is assumed.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from plumeline.functions.columns import is_true
from plumeline.operators.rows import create_empty_df
from plumeline.operators.skew import null_safe_anti_join
from plumeline.session import checkpoint, default_setting
from plumeline.sources.files import Location, ManagedFolder

# Values of a table's partition column, or None for the whole table.
Partitions = Iterable[object] | None

# The value Spark uses in the directory name of a null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task keeps one file open per partition, up to this limit. Beyond it, Spark falls back to sorting the rows.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64

_READY_MARKER = "ready.json"
_COMPLETED = "completed"


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, object] = field(default_factory=dict)
    read_options: dict[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# For large, string-heavy tables. Row groups are kept small because each open file buffers one in memory.
DENSE_PARQUET = FileFormat(
    "parquet", {"compression": "zstd", "parquet.block.size": 32 << 20}
)


class Table:
    """A file-based table stored at ``root / name``.

    Methods that select or rewrite partitions by value require at most one partition column,
    which must hold dates or numbers.
    """

    def __init__(
        self,
        root: Location,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = root.spark
        self.location = root / name
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._staging = root / "_staging" / name
        self._superseded = root / "_superseded" / name
        self._batches = root / "_batches" / name

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written.

        Passing ``partitions`` is cheaper than filtering because it skips file listing for the other partitions.
        """
        partition_values = _format_partition_values(partitions)
        df = self._load(self.location, partition_values)
        for staging_dir in self._unfinished():
            pending_partitions = self._pending(staging_dir)
            unchanged_df = (
                df.limit(0)
                if pending_partitions is None
                else df.where(~self._in_partitions(pending_partitions))
            )
            df = unchanged_df.union(self._load(staging_dir / "rows", partition_values))
        return df

    def exists(self) -> bool:
        return self.location.exists() or bool(self._unfinished())

    def read_existing(self, partitions: Partitions = None) -> DataFrame:
        """Like :meth:`read`, but raise if the table is missing. Use this where treating it as empty is unsafe."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.location.path}")
        return self.read(partitions)

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        return [
            value for (value,) in df.select(self._folder_value()).distinct().collect()
        ]

    def within(self, df: DataFrame, partitions: Partitions) -> DataFrame:
        """Filter ``df`` to the rows in ``partitions``."""
        return (
            df
            if partitions is None
            else df.where(self._in_partitions(_format_partition_values(partitions)))
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Each task writes its own rows directly, so there is no shuffle."""
        self._recover()
        self._write(df, self.location, "append")

    def begin_batch(self, batch_id: int, partitions: Partitions = None) -> None:
        """Prepare an idempotent append by deleting any rows that previous attempts wrote for ``batch_id``.

        Each attempt records the ``partitions`` it will write to, so a retry only needs to scan those.
        """
        attempts_dir = self._batches / f"batch-{batch_id}"
        previous_attempts = [
            json.loads((attempts_dir / name).read_text())
            for name in attempts_dir.names()
            if name.isdecimal()
        ]
        if previous_attempts:
            # Output from a killed write stays invisible until the next commit, so commit an empty append first.
            self.append(create_empty_df(self.spark, self.schema))
            self.delete(
                col("batch_id") == batch_id,
                None if None in previous_attempts else set().union(*previous_attempts),
            )
        (attempts_dir / str(len(previous_attempts))).create(
            json.dumps(_format_partition_values(partitions))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must be recomputable and must not read from this table."""
        self._recover()
        self._overwrite(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. If the job fails, the existing rows are preserved."""
        self._recover()
        self._overwrite(df, "dynamic")

    def replace(
        self, df: DataFrame, partitions: Partitions = None, rebalance: bool = True
    ) -> None:
        """Replace ``partitions``, or the whole table, with ``df``, which may read from this table.

        Partitions that receive no rows are emptied, and rows outside ``partitions`` raise an error. If ``df``
        is already partitioned to match the desired file layout, disable ``rebalance`` to avoid a shuffle.
        """
        partition_values = _format_partition_values(partitions)
        self._commit(self._stage(df, partition_values, rebalance), partition_values)

    def replace_filled(self, df: DataFrame) -> set[str]:
        """Replace the partitions present in ``df`` and return the formatted values of the unchanged partitions."""
        staging_dir = self._stage(df, None, rebalance=True)
        written_partitions = self._partitions_under(staging_dir / "rows")
        self._commit(staging_dir, sorted(written_partitions))
        return self._partitions_under(self.location) - written_partitions

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions present in ``incoming_df`` with ``merge_fn(existing_df, incoming_df)``."""
        affected_partitions = self.partitions_of(incoming_df)
        if affected_partitions != []:
            self.replace(
                merge_fn(self.read(affected_partitions), self._fit(incoming_df)),
                affected_partitions,
            )

    def upsert(self, incoming_df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows whose key already exists and insert the rest. Raise if ``incoming_df`` has duplicate keys.

        The key must determine the partition.
        """
        incoming_df = checkpoint(self._fit(incoming_df))
        if incoming_df.isEmpty():
            return
        duplicate_key = (
            incoming_df.groupBy(*keys).count().where(col("count") > 1).first()
        )
        if duplicate_key:
            raise ValueError(
                f"cannot upsert into {self.location.path}: repeated key {duplicate_key}"
            )
        self.merge(
            incoming_df,
            lambda existing_df, new_df: null_safe_anti_join(
                existing_df, new_df, keys
            ).union(new_df),
        )

    def delete(self, condition: Column, partitions: Partitions = None) -> None:
        """Delete the rows in ``partitions`` where ``condition`` is true, rewriting only the affected partitions."""
        affected_partitions = self.partitions_of(self.read(partitions).where(condition))
        if affected_partitions != []:
            self.replace(
                self.read(affected_partitions).where(~is_true(condition)),
                affected_partitions,
            )

    def _stage(
        self, df: DataFrame, partition_values: list[str] | None, rebalance: bool
    ) -> ManagedFolder:
        """Write ``df`` to a new staging directory.

        Rebalancing writes a small partition as one file while still spreading a large one across many tasks.
        """
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        staging_dir = ManagedFolder(self._staging)
        try:
            self._write(df, staging_dir / "rows", "error")
            if partition_values is not None and not self._partitions_under(
                staging_dir / "rows"
            ) <= set(partition_values):
                raise ValueError(
                    f"rows for {self.location.path} lie outside the partitions {partition_values}"
                )
        except Exception:
            staging_dir.discard(first=_READY_MARKER)
            raise
        return staging_dir

    def _commit(
        self, staging_dir: ManagedFolder, partition_values: list[str] | None
    ) -> None:
        """Write the ready marker and move the staged data into place.

        The marker lists the partitions to empty, or contains null if the staged rows replace the whole table.
        """
        # Defer recovery of any previous commit until now, since the staged rows may have been read from its files.
        self._recover()
        partitions_to_empty = (
            None
            if partition_values is None
            else sorted(
                set(partition_values) - self._partitions_under(staging_dir / "rows")
            )
        )
        (staging_dir / _READY_MARKER).create(json.dumps(partitions_to_empty))
        self._publish(staging_dir)
        staging_dir.discard(first=_READY_MARKER)

    def _recover(self) -> None:
        for staging_dir in self._unfinished():
            self._publish(staging_dir)
            (staging_dir / _COMPLETED).create()

    def _unfinished(self) -> list[Location]:
        """Return the staging directories of interrupted commits (at most one is expected)."""
        staging_dirs = [self._staging / name for name in self._staging.names()]
        return [
            directory
            for directory in staging_dirs
            if (directory / _READY_MARKER).exists()
            and not (directory / _COMPLETED).exists()
        ]

    def _pending(self, staging_dir: Location) -> list[str] | None:
        """Return the partitions that a staged commit has yet to replace, or None for the whole table."""
        partitions_to_empty = json.loads((staging_dir / _READY_MARKER).read_text())
        if partitions_to_empty is None:
            return None if (staging_dir / "rows").exists() else []
        return sorted(
            {*partitions_to_empty, *self._partitions_under(staging_dir / "rows")}
        )

    def _publish(self, staging_dir: Location) -> None:
        pending_partitions = self._pending(staging_dir)
        backup_dir = self._superseded / staging_dir.name

        def replace_with_backup(source: Location, target: Location) -> None:
            if target.exists():
                backup_dir.make_folder()
                target.move_to(backup_dir / target.name)
            if source.exists():
                source.move_to(target)

        if pending_partitions is None:
            replace_with_backup(staging_dir / "rows", self.location)
            return
        self.location.make_folder()
        for partition_dir in map(self._partition_folder, pending_partitions):
            replace_with_backup(
                staging_dir / "rows" / partition_dir, self.location / partition_dir
            )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._write(df, self.location, "overwrite", partitionOverwriteMode=mode)

    def _write(
        self, df: DataFrame, directory: Location, mode: str, **options: str
    ) -> None:
        writer = (
            self._fit(df)
            .write.format(self.file_format.name)
            .options(**self.file_format.write_options)
        )
        with default_setting(
            df.sparkSession, MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)
        ):
            writer.partitionBy(self.partition_by).save(
                directory.path, mode=mode, **options
            )

    def _load(
        self, directory: Location, partition_values: list[str] | None = None
    ) -> DataFrame:
        if partition_values is None:
            paths = [directory.path] if directory.exists() else []
        else:
            selected_partitions = self._partitions_under(directory).intersection(
                partition_values
            )
            paths = [
                (directory / self._partition_folder(value)).path
                for value in selected_partitions
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        return (
            reader.schema(self.schema)
            .load(paths, basePath=directory.path)
            .select(self.schema.names)
        )

    def _fit(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _folder_value(self) -> Column:
        (column,) = self.partition_by
        return coalesce(col(column).cast("string"), lit(_NULL_PARTITION))

    def _in_partitions(self, partition_values: list[str]) -> Column:
        return (
            self._folder_value().isin(partition_values)
            if partition_values
            else lit(False)
        )

    def _partition_folder(self, name: str) -> str:
        (column,) = self.partition_by
        return f"{column}={name}"

    def _partitions_under(self, directory: Location) -> set[str]:
        (column,) = self.partition_by
        return {
            name.removeprefix(f"{column}=")
            for name in directory.names()
            if name.startswith(f"{column}=")
        }


def _format_partition_values(partitions: Partitions) -> list[str] | None:
    """Format partition values as they appear in directory names."""
    return (
        None
        if partitions is None
        else [_NULL_PARTITION if value is None else str(value) for value in partitions]
    )
