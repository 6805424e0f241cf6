"""Pack documents into training sequences by solving a cutting-stock problem.

Each document is split into full sequences and one remainder. Only the histogram of piece lengths, which has at
most one entry per sequence position, is collected to the driver. :mod:`plumeline.llm.cutting_stock` turns it
into packing patterns, and the n-th piece of each length is assigned to the n-th slot of that length.
"""

import functools
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plumeline.functions.columns import ColumnOrName
from plumeline.llm.buffers import from_byte_buffer
from plumeline.llm.corpus import limit_arrow_batches, null_to_empty
from plumeline.llm.cutting_stock import Pattern, choose_patterns
from plumeline.llm.tokens import BatchEncoder, load_tokenizer_definition
from plumeline.session import checkpoint, get_shuffle_partitions

SEQUENCE_LENGTH = 1024
END_ID = 0
MAX_PADDING = 0.01

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    max_padding: float = MAX_PADDING,
    content: ColumnOrName = "ids",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the tokens into sequences, returning one row per piece.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, a ``sequence_id``
    and an ``offset`` in that sequence. Sequences are numbered from 0 and filled without gaps. ``ids`` holds
    little-endian unsigned 32-bit integers. If they are not needed, pass a smaller column as ``content`` to avoid
    shuffling them.

    Remainders are kept intact unless the padding fraction would exceed ``max_padding``, for example when most
    share a length that packs poorly. Remainders of those lengths are then split once more, at varying positions.

    Null or empty text produces only ``end_id``, and long text produces as many pieces as needed. Every row is
    packed, including duplicates and rows with a null ID. Extra columns are ignored and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(tokenizer_path)
    )
    text = make_valid_utf8(null_to_empty("text")).alias("text")
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("doc_id").alias("seed"), text
    )

    def split_and_solve(awkward: list[int]) -> tuple[DataFrame, Counter[Pattern]]:
        split_batches = functools.partial(
            _tokenize_and_split,
            definition=definition,
            size=sequence_length,
            end_id=end_id,
            awkward=awkward,
        )
        pieces = texts.mapInArrow(
            split_batches,
            "doc_id long, start long, length long, ids binary, doc_tokens long",
        )
        pieces = checkpoint(
            pieces.select("doc_id", "start", "length", content, "doc_tokens")
        )
        return pieces, choose_patterns(
            dict(pieces.groupBy("length").count().collect()), sequence_length
        )

    pieces, patterns = split_and_solve([])
    if lengths_to_split := _poorly_packed_lengths(
        patterns, sequence_length, max_padding
    ):
        pieces, patterns = split_and_solve(lengths_to_split)
    return _assign_to_sequences(pieces, patterns)


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, its count of non-padding ``tokens`` and its piece ``offsets``.

    A sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        ids,
        (_ID_BYTES * padded_length).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    size: int,
    end_id: int,
    awkward: list[int],
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(definition.value)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        remainders = doc_tokens % size
        extra_splits = (offsets[1:] - batch["seed"].to_numpy() % remainders.clip(1))[
            np.isin(remainders, awkward)
        ]
        regular_splits = [
            split
            for start, end in itertools.pairwise(offsets)
            for split in range(start, end, size)
        ]
        boundaries = np.unique(np.concatenate([regular_splits, extra_splits, offsets]))
        doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": boundaries[:-1] - offsets[doc_indices],
                "length": np.diff(boundaries),
                "ids": from_byte_buffer(
                    ids.view(np.uint8), _ID_BYTES * boundaries
                ).cast(pa.binary()),
                "doc_tokens": doc_tokens[doc_indices],
            }
        )
        pa.default_memory_pool().release_unused()


def _poorly_packed_lengths(
    patterns: Counter[Pattern], size: int, max_padding: float
) -> list[int]:
    """Return the lengths in underfilled patterns if total padding exceeds ``max_padding`` by over one sequence."""
    padding = {pattern: size - sum(pattern) for pattern in patterns}
    wasted_sequences = (
        sum(padding[pattern] * uses for pattern, uses in patterns.items()) / size
    )
    if wasted_sequences <= 1 + max_padding * patterns.total():
        return []
    return sorted(
        {
            length
            for pattern in patterns
            if padding[pattern] > max_padding * size
            for length in pattern
        }
    )


def _assign_to_sequences(
    pieces: DataFrame, patterns: Mapping[Pattern, int]
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its rank among pieces of the same length.

    Lengths can be heavily skewed, so pieces are ranked within shards and offset by the counts of earlier shards.
    """
    spark = pieces.sparkSession
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(get_shuffle_partitions(spark)))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_counts = (
        sharded.groupBy("length", "shard").count().withColumn("before", shard_offset)
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy(*pieces.columns)
    )
    return (
        sharded.join(shard_counts, ["length", "shard"])
        .withColumn("rank", col("before") + rank_in_shard - 1)
        .join(broadcast(_build_slot_table(spark, patterns)), "length")
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def _build_slot_table(
    spark: SparkSession, patterns: Mapping[Pattern, int]
) -> DataFrame:
    """Build a lookup table with the range of piece ranks assigned to each length in each pattern.

    There are at most a few patterns per length, so the table size is bounded by the sequence length.
    """
    rows = []
    next_rank = defaultdict(int)
    first_sequence = 0
    for pattern, uses in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, count in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + uses * count - 1,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += uses * count
            offset += length * count
        first_sequence += uses
    columns = [
        "length",
        "first_rank",
        "last_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
        )
    )
