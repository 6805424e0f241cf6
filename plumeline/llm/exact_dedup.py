"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique integer ID
(the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way, halving each
text until one pair remains: its content ID (the ``identity`` column). Hashes are used only for partitioning,
so collisions cannot cause false matches. Only built-in Spark functions are used, and the text is shuffled once.
"""

import functools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    rank,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from plumeline.llm.corpus import (
    deduplicate_by_doc_key,
    keyed_texts,
    let,
    lower_ascii,
    exclude_documents,
)
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.session import checkpoint, get_shuffle_partitions

BLOCK_BYTES = 4096

# A block or pair ID is its rank within its bucket * _BUCKETS + its bucket number.
_BUCKETS = 1 << 30
_NO_BLOCK_ID = 0

_SAMPLED_SHARE = 0.05
_SLICES_PER_PARTITION = 4
_SEED = 7


def exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_key``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set. Each duplicate group keeps
    the document with the largest ID. Null and empty texts form one group, rows with the same ``doc_key`` count
    as one document, extra columns are ignored and empty input returns no rows.
    """
    content_ids = assign_content_ids(docs, fold_case, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.max("doc_key").alias("keeper"), count("*").alias("group_size")
    )
    return lookup(content_ids, groups, ["identity"]).select(
        "doc_key",
        "doc_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("doc_key") == col("keeper")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row for each document that :func:`exact_duplicates` keeps, preserving all columns."""
    return exclude_documents(
        deduplicate_by_doc_key(docs),
        exact_duplicates(docs, fold_case, block_bytes).where(~col("kept")),
    )


def assign_content_ids(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each ``doc_key`` an ``identity``. Within this corpus, texts share one if and only if they are equal."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = keyed_texts(docs)
    sample = _split_into_blocks(
        texts.sample(_SAMPLED_SHARE, _SEED), fold_case, block_bytes
    )
    levels = [
        checkpoint(
            _pair_adjacent_blocks(
                _assign_block_ids(
                    _split_into_blocks(texts, fold_case, block_bytes),
                    _find_skewed_hashes(sample),
                )
            )
        )
    ]
    max_position = levels[0].agg(F.max("last_position")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        levels.append(
            checkpoint(
                _pair_adjacent_blocks(
                    _assign_pair_ids(levels[-1].where(col("last_position") > 0))
                )
            )
        )
    ids_by_level = (
        pairs.where(col("last_position") == 0).select(
            "doc_key",
            struct(lit(level).alias("level"), "left", "right").alias("identity"),
        )
        for level, pairs in enumerate(levels)
    )
    return functools.reduce(DataFrame.union, ids_by_level).coalesce(
        get_shuffle_partitions(docs.sparkSession)
    )


def _split_into_blocks(texts: DataFrame, fold_case: bool, size: int) -> DataFrame:
    """Split each text into blocks of up to ``size`` bytes. An empty text produces one empty block."""
    text = lower_ascii(col("text")) if fold_case else col("text")
    last_position = (greatest(octet_length("text") - 1, lit(0)) / size).cast("int")
    blocks = let(
        text.cast("binary"),
        lambda data: transform(
            sequence(lit(0), last_position),
            lambda i: substring(data, i * size + 1, size),
        ),
    )
    return (
        texts.withColumn("last_position", last_position)
        .select(
            "doc_key", "last_position", posexplode(blocks).alias("position", "block")
        )
        .withColumn("block_hash", xxhash64("block"))
    )


def _find_skewed_hashes(sample: DataFrame) -> DataFrame:
    """Return the block hashes frequent enough to skew a task, each with its number of salt values (``slices``).

    Each exceeds a fixed fraction of the sample, so there are fewer than ``_SLICES_PER_PARTITION`` per partition.
    """
    counts = checkpoint(sample.groupBy("block_hash").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        1.0,
        total / (_SLICES_PER_PARTITION * get_shuffle_partitions(sample.sparkSession)),
    )
    return counts.where(col("count") > threshold).select(
        "block_hash", ceil(col("count") / threshold).alias("slices")
    )


def _assign_block_ids(blocks: DataFrame, crowded: DataFrame) -> DataFrame:
    """Assign block IDs. Skewed blocks (``crowded``) get an ID per salt value, then resolve to the smallest."""
    salt = pmod(xxhash64("doc_key", "position"), col("slices"))
    window = _bucket_window("block")
    is_first_in_slice = col("slices").isNotNull() & (
        row_number().over(window) == rank().over(window)
    )
    block_ids = checkpoint(
        blocks.join(broadcast(crowded), "block_hash", "left")
        .withColumn("bucket", _bucket("block_hash", salt))
        .withColumns(
            {"name": _name(window), "specimen": when(is_first_in_slice, col("block"))}
        )
        .select("doc_key", "last_position", "position", "name", "specimen")
    )
    min_id = F.min("name").over(Window.partitionBy("specimen"))
    id_mapping = block_ids.where(col("specimen").isNotNull()).select(
        "name", min_id.alias("least")
    )
    return block_ids.join(broadcast_if_small(id_mapping), "name", "left").withColumn(
        "name", coalesce("least", "name")
    )


def _assign_pair_ids(pairs: DataFrame) -> DataFrame:
    """Assign an ID to each pair. Only distinct pairs are sorted, so frequent pairs do not cause skew."""
    distinct_pairs = (
        pairs.select("left", "right")
        .distinct()
        .withColumn("bucket", _bucket("left", "right"))
    )
    pair_ids = distinct_pairs.select(
        "left", "right", _name(_bucket_window("left", "right")).alias("name")
    )
    return lookup(pairs, pair_ids, ["left", "right"])


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    is_left = col("position") % 2 == 0
    pair_positions = (
        shiftright(column, 1).alias(column) for column in ("last_position", "position")
    )
    return block_ids.groupBy("doc_key", *pair_positions).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(is_left, _NO_BLOCK_ID).otherwise(col("name"))).alias("right"),
    )


def _bucket(*values: Column | str) -> Column:
    return pmod(xxhash64(*values), lit(_BUCKETS))


def _bucket_window(*values: str) -> WindowSpec:
    return Window.partitionBy("bucket").orderBy(*values)


def _name(window: WindowSpec) -> Column:
    return dense_rank().over(window).cast("long") * _BUCKETS + col("bucket")
