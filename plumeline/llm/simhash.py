"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most ``k`` bits, at least one of ``k // 2 + 1`` segments differs in at most
one bit (Zhang et al., "HmSearch", 2013). Each segment is therefore indexed unchanged, and once per bit
with that bit as a wildcard. An equi-join on these signatures generates candidates that include every close
pair, and the candidates are then verified against the full fingerprints.

Three optimisations keep large groups cheap. Fingerprints are deduplicated before the search. Fingerprints
that share a segment are grouped into blocks, so a skewed signature is spread across tasks as block pairs.
Each block pair emits only a spanning forest rather than all of its edges.

A segment has only about two million values, so beyond roughly a billion fingerprints, unrelated ones fill
entire blocks. Signatures are then *narrowed*: the remaining bits are split into ``k + 1`` parts, one of which
must match exactly, and each part in turn is added to the signature. This finds the same edges from far
fewer candidates.
"""

import functools
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from plumeline.functions.columns import ColumnOrName
from plumeline.llm.corpus import (
    deduplicate_by_doc_key,
    keyed_texts,
    apply_text_udf,
    exclude_documents,
)
from plumeline.operators.components import connected_components
from plumeline.operators.skew import lookup
from plumeline.session import checkpoint, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512

_BITS = 64
_HASH_SEED = 42
_SIGNATURE_KEY = ("variant", "wildcard", "mask")
_NO_WILDCARD = -1

# Text is hashed in 256 KiB chunks, each extended to the end of its last word.
_STRETCH = re.compile(rb".{1,262144}\S*", re.DOTALL)

# Block pairs needing at most this many comparisons are checked in the join, so most never reach a Python worker.
_MAX_JOIN_COMPARISONS = 256


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is treated as
    a single shingle. A null text or one with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        functools.partial(_fingerprint, shingle_words=shingle_words), "long", text
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Each connected
    component is identified by its smallest id, and that document is kept. Null and empty texts are matched like
    any other. Duplicate rows get identical results, extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint(
        keyed_texts(docs).select(
            "doc_key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clustered_docs = lookup(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    clustered_docs = checkpoint(clustered_docs)
    canonical_docs = clustered_docs.groupBy("root").agg(F.min("doc_key").alias("first"))
    return lookup(clustered_docs, canonical_docs, ["root"]).select(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("doc_key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns. Duplicate rows are kept only once."""
    return exclude_documents(
        deduplicate_by_doc_key(docs),
        near_duplicates(docs, shingle_words, max_distance).where(~col("kept")),
    )


def spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    narrowed: bool | None = None,
) -> DataFrame:
    """Return ``fingerprint`` pairs that yield the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    segments = np.array_split(range(_BITS), max_distance // 2 + 1)
    if narrowed is None:
        narrowed = fingerprints.count() > block_size << len(segments[-1])
    masks = _segment_masks(segments, parts=max_distance + 1 if narrowed else 0)
    blocks = checkpoint(
        _group_into_blocks(
            fingerprints.select("fingerprint").distinct().select("*", inline(masks)),
            block_size,
        )
    )
    left_signatures = _signatures(blocks, wildcard_value=0).toDF(
        *_SIGNATURE_KEY, "our_block", "ours"
    )
    right_signatures = _signatures(blocks, wildcard_value=1).toDF(
        *_SIGNATURE_KEY, "their_block", "theirs"
    )

    def has_near_match(left: Column) -> Column:
        return exists(
            "theirs", lambda right: bit_count(left.bitwiseXOR(right)) <= max_distance
        )

    return (
        left_signatures.join(right_signatures, list(_SIGNATURE_KEY))
        .where(
            (col("wildcard") != _NO_WILDCARD) | (col("our_block") <= col("their_block"))
        )
        .where(
            (F.size("ours") * F.size("theirs") > _MAX_JOIN_COMPARISONS)
            | exists("ours", has_near_match)
        )
        .select("ours", "theirs")
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "ours", "theirs"
        )
        .mapInArrow(
            functools.partial(_verify_candidates, max_distance=max_distance),
            "node long, other long",
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.uint32)
    shingle_count = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return int(np.packbits(bit_counts > shingle_count // 2).view(np.int64)[0])


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk at a time, as the words and their hash bits use far more memory than the text."""
    carryover, has_shingle = [], False
    for chunk in _STRETCH.finditer(text):
        words = carryover + chunk[0].lower().split()
        yield map(b" ".join, zip(*(words[i:] for i in range(size))))
        carryover = words[max(0, len(words) - size + 1) :]
        has_shingle = has_shingle or len(words) >= size
    if carryover and not has_shingle:
        yield [b" ".join(carryover)]


def _segment_masks(segments: list[np.ndarray], parts: int) -> Column:
    """Build each segment's ``low`` bit, ``high`` bit and ``mask``.

    If ``parts`` is nonzero, the remaining bits are split into that many parts and the segment gets one mask per part.
    """
    masks = []
    for segment in segments:
        for part in (
            np.array_split(np.setdiff1d(range(_BITS), segment), parts)
            if parts
            else [[]]
        ):
            mask = np.uint64(sum(1 << int(bit) for bit in [*segment, *part])).view(
                np.int64
            )
            fields = {"low": int(segment[0]), "high": int(segment[-1]), "mask": mask}
            masks.append(
                struct(*(lit(value).alias(name) for name, value in fields.items()))
            )
    return array(*masks)


def _group_into_blocks(fingerprint_masks: DataFrame, block_size: int) -> DataFrame:
    """Group fingerprints by mask and masked ``value`` into blocks of up to roughly ``block_size``."""
    masked = fingerprint_masks.withColumn(
        "value", col("fingerprint").bitwiseAND(col("mask"))
    )
    block_counts = masked.groupBy("mask", "value").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        lookup(masked, block_counts.where(col("blocks") > 1), ["mask", "value"], "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("fingerprint"), col("blocks")))
        .groupBy("low", "high", "mask", "value", "blocks", "block")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )


def _signatures(blocks: DataFrame, wildcard_value: int) -> DataFrame:
    """Build one side of the join: the variants whose wildcard bit equals ``wildcard_value``, plus the exact segments.

    Segments that differ in one bit therefore match once, and equal segments match once rather than once per wildcard.
    """
    variants = (
        blocks.withColumn("wildcard", explode(sequence("low", "high")))
        .where(bit_get("value", "wildcard") == wildcard_value)
        .select(
            expr("value & ~shiftleft(1L, wildcard)"),
            "wildcard",
            "mask",
            "block",
            "members",
        )
    )
    shared_segments = blocks.where((col("blocks") > 1) | (F.size("members") > 1))
    return variants.union(
        shared_segments.select("value", lit(_NO_WILDCARD), "mask", "block", "members")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for left_block, right_block in zip(*batch.columns):
            left = left_block.values.to_numpy()
            right = right_block.values.to_numpy()
            i, j = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            forests.append(
                _spanning_forest(np.concatenate([left, right]), i, j + len(left))
            )
        if forests:
            nodes, endpoints = np.unique(np.hstack(forests), return_inverse=True)
            yield pa.record_batch(
                list(_spanning_forest(nodes, *endpoints.reshape(2, -1))),
                names=["node", "other"],
            )


def _spanning_forest(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce the edges between ``nodes[src]`` and ``nodes[dst]`` to node-to-root edges, returned as a two-row array."""
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    edges = np.stack([nodes, nodes[root]])
    return edges[:, edges[0] != edges[1]]
