"""Batch and streaming readers that load input tables with their declared schemas."""

import re
import uuid
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from plumeline.schemas import INPUTS
from plumeline.sources.files import Location
from plumeline.sources.store import Store


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from an :class:`InputFolder`."""
    return InputFolder(spark, input_dir).read(name)


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, input_dir, name) for name in names]


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a ``file`` column with each row's source file. Works on batch scans and streams."""
    return df.select("*", _normalize_file_uri("_metadata.file_path"))


class InputFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a tree of deliveries.

    The ingest landing directory uses this layout for ``landed`` and ``tag_config``. A store's root
    directory can be read the same way, in which case the stored tables are returned.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.root = Location(spark, input_dir)

    def has(self, name: str) -> bool:
        return self._table(name).exists()

    def read(self, name: str) -> DataFrame:
        if (
            not self.has(name)
            and (store := Store(self.spark, self.root.path)).readings.exists()
        ):
            return store.as_input(name)
        return self.spark.read.schema(INPUTS[name]).parquet(
            self._table(name).path, recursiveFileLookup=True
        )

    def read_new_files(self, name: str, known_files_df: DataFrame) -> DataFrame | None:
        """Read the files not listed in ``known_files_df``, adding a ``file`` column. Return None if there are none."""
        full_df = self.read(name)
        all_files = full_df.inputFiles()
        new_files = [
            file
            for (file,) in self.file_table(all_files)
            .join(known_files_df, "file", "left_anti")
            .collect()
        ]
        if not new_files:
            return None
        reader = self.spark.read.schema(INPUTS[name])
        return with_source_file(
            full_df
            if len(new_files) == len(all_files)
            else reader.parquet(*map(_uri_to_glob_path, new_files))
        )

    def file_table(self, files: list[str]) -> DataFrame:
        """Convert an ``inputFiles`` list to a DataFrame, normalizing URIs to match :func:`with_source_file`."""
        files_df = self.spark.createDataFrame(
            pa.table({"file": pa.array(files, pa.string())})
        )
        return files_df.select(_normalize_file_uri("file")).coalesce(1)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. Each micro-batch includes all new deliveries, so a run is never split."""
        self._table(name).make_folder()
        return self.spark.readStream.schema(INPUTS[name]).parquet(
            self._table(name).path, recursiveFileLookup=True
        )

    def deliver(self, name: str, df: DataFrame) -> None:
        """Atomically append complete runs to a table by writing a staging directory and renaming it into place."""
        delivery_id = uuid.uuid4().hex
        staging_dir = self.root / "_arriving" / delivery_id
        df.select(INPUTS[name].names).write.parquet(staging_dir.path)
        self._table(name).make_folder()
        staging_dir.move_to(self._table(name) / delivery_id)

    def _table(self, name: str) -> Location:
        return self.root / f"{name}.parquet"


def _normalize_file_uri(uri: str) -> Column:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without a host."""
    return replace(uri, lit(":///"), lit(":/")).alias("file")


def _uri_to_glob_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark readers treat paths as unencoded glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
