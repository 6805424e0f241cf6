"""A Python data source for WARC archives, registered as ``warc``.

The reader packs small files together, assigns normal-sized files whole, and splits oversized files into byte
ranges. It parses a record's headers first and evaluates the pushed-down filters on them. If the record is
filtered out or its payload is not selected, the block is skipped: with a seek in an unsplit, uncompressed file,
and otherwise by discarding it without decoding. Paths may be on any file system that pyarrow supports.
"""

import itertools
import operator
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from plumeline.llm.warc_format import (
    RecordScanner,
    encode_record,
    open_records,
    split_http,
)

# Columns that each map to a single WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in HEADER_COLUMNS),
        StructField("content_length", LongType()),
        StructField("other_headers", MapType(StringType(), StringType())),
        StructField("http_head", BinaryType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
    ]
)
FILE_BYTES = 128 << 20

# Twice the archive size recommended by the WARC standard.
SPLIT_BYTES = 2 << 30

_FILTERABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_PROMOTED_HEADERS = {header.lower() for header in HEADER_COLUMNS.values()} | {
    "content-length"
}
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a ``.warc`` or ``.warc.gz`` file, or all those under a directory. An empty directory returns no rows.

    Spark doesn't prune columns for Python sources, so list the required ones in ``columns``. Header
    predicates in ``where`` are pushed down; later filters are not. Spark keeps only one set of pushed
    filters per loaded source, so two queries with different filters would otherwise return the same rows.

    Files larger than ``split_bytes`` are split across tasks. If a split falls inside a payload that is itself
    an archive, the job fails instead of returning incorrect records; increase ``split_bytes`` for such files.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).schema(
        StructType([SCHEMA[name] for name in columns])
    )
    records = reader.load(
        path,
        minPartitions=spark.sparkContext.defaultParallelism,
        splitBytes=split_bytes,
    )
    # Block further pushdown: the optimizer cannot push a filter below the generator that produces its columns.
    return records.where(where).select(inline(array(struct(*columns))))


def write_warc(
    records: DataFrame,
    output_dir: str,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append ``records`` (any subset of the reader's columns) to ``output_dir`` in files of about ``file_bytes``."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format(WarcSource.name()).mode("append").save(
        output_dir, compress=compress, fileBytes=file_bytes
    )


class WarcSource(ds.DataSource):
    """Data source for the ``warc`` format.

    Read options: ``minPartitions``, ``partitionBytes`` and ``splitBytes``.
    Write options: ``compress`` and ``fileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        defaults = {
            "minPartitions": 1,
            "partitionBytes": FILE_BYTES,
            "splitBytes": SPLIT_BYTES,
        }
        return WarcReader(
            self.options["path"],
            schema,
            *(int(self.options.get(*option)) for option in defaults.items()),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", FILE_BYTES)),
        )


@dataclass(frozen=True)
class _ByteRange:
    path: str
    start: int
    size: int


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        min_partitions: int = 1,
        partition_bytes: int = FILE_BYTES,
        split_bytes: int = SPLIT_BYTES,
    ):
        self.system, self.root = _resolve(path)
        self.schema = to_arrow_schema(schema)
        self.min_partitions = min_partitions
        self.partition_bytes = partition_bytes
        self.split_bytes = split_bytes
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack files and byte ranges, largest first, into partitions of roughly equal size."""
        files = self._archives()
        target_bytes = min(
            self.partition_bytes,
            sum(file.size for file in files) // self.min_partitions + 1,
        )
        splits = [split for file in files for split in self._ranges(file, target_bytes)]
        bins, bin_bytes = [[]], 0
        for split in sorted(
            splits, key=lambda split: (-split.size, split.path, split.start)
        ):
            if bins[-1] and bin_bytes + split.size > target_bytes:
                bins.append([])
                bin_bytes = 0
            bins[-1].append(split)
            bin_bytes += split.size
        return [ds.InputPartition(bin_splits) for bin_splits in bins]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._rows(split):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _archives(self) -> list[fs.FileInfo]:
        root = self.system.get_file_info(self.root)
        if root.is_file:
            return [root]
        entries = self.system.get_file_info(fs.FileSelector(self.root, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]

    def _ranges(self, file: fs.FileInfo, size: int) -> list[_ByteRange]:
        starts = range(0, file.size, size) if file.size > self.split_bytes else [0]
        return [
            _ByteRange(file.path, start, end - start)
            for start, end in itertools.pairwise([*starts, file.size])
        ]

    def _rows(self, split: _ByteRange) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with self.system.open_input_file(split.path) as file:
            stream = open_records(
                file, split.start, split.start + split.size, split.path.endswith(".gz")
            )
            scanner = RecordScanner(stream, split.path)
            for headers in scanner:
                row = {
                    column: headers.get(header.lower())
                    for column, header in HEADER_COLUMNS.items()
                }
                row.update(
                    content_length=int(headers["content-length"]), file=split.path
                )
                if all(_evaluate_filter(condition, row) for condition in self.filters):
                    row["other_headers"] = [
                        field
                        for field in headers.items()
                        if field[0] not in _PROMOTED_HEADERS
                    ]
                    if needs_block:
                        row["http_head"], row["payload"] = split_http(
                            headers, scanner.read_block()
                        )
                    yield row


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes staging files that readers ignore, and renames only those from committed task attempts."""

    _DRAFT = ".open"

    def __init__(self, output_dir: str, compress: bool, file_bytes: int):
        self.system, self.folder = _resolve(output_dir)
        self.compress = compress
        self.file_bytes = file_bytes
        self.system.create_dir(self.folder)

    def write(self, batches: Iterator[pa.RecordBatch]) -> _StagedFiles:
        records = (self._encode(row) for batch in batches for row in batch.to_pylist())
        staged_paths, record = [], next(records, None)
        while record is not None:
            staged_paths.append(self._new_draft())
            with self.system.open_output_stream(
                staged_paths[-1], compression=None, buffer_size=1 << 20
            ) as stream:
                bytes_written = 0
                while record is not None and bytes_written <= self.file_bytes:
                    bytes_written += stream.write(record)
                    record = next(records, None)
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        for message in messages:
            for staged_path in message.paths:
                self.system.move(staged_path, staged_path.removesuffix(self._DRAFT))

    def _new_draft(self) -> str:
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
        return posixpath.join(self.folder, name + self._DRAFT)

    def _encode(self, row: dict) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        headers.update(
            field
            for field in row.get("other_headers") or ()
            if field[0].lower() not in _PROMOTED_HEADERS
        )
        return encode_record(
            headers,
            (row.get("http_head") or b"") + (row.get("payload") or b""),
            self.compress,
        )


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.In, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate with SQL three-valued logic: a comparison with a missing header is None, as is its negation."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
