"""Detect benchmark passages in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document contains the window only
if it contains every shingle, so under any ordering the prefix filter needs only the first one
(Chaudhuri, Ganti and Kaushik, 2006). Shingles are ordered by corpus frequency, and each window's rarest
shingle is its join key. Candidates are checked against the document bounds and then verified word by word,
so hash collisions cannot affect the result.

The corpus is scanned twice and never shuffled. Tasks hold only a fixed-size bitmap, which filters out nearly
all non-matching shingles before the join. A larger benchmark only raises its false positive rate.
"""

import functools
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from plumeline.llm.corpus import keyed_texts, apply_text_udf, exclude_documents
from plumeline.operators.skew import lookup
from plumeline.session import checkpoint

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
CONTAMINATED_PERCENT = 5

_PREFILTER_BITS = 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. Returns, for each input row:

    - ``doc_key``, ``doc_id`` and ``n_words``.
    - ``hits``: the ``start`` (0-based) and ``length``, in words, of every matching window.
    - ``n_hit``: the number of words covered by those windows.
    - ``item_ids``: the sorted IDs of the matching items.
    - ``contaminated``: true if the hits cover at least one word and at least ``min_percent`` percent of all words.

    Null and empty texts have no words, so they never match. Items with the same ID, including null, count as
    one item. Duplicate documents get the same result. Extra columns are ignored, an empty benchmark matches
    nothing and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = keyed_texts(docs)
    prefixes = checkpoint(
        _select_prefix_tokens(
            checkpoint(_benchmark_windows(benchmark, window_words)), texts
        )
    )
    probe = functools.partial(
        _find_candidate_shingles, sieve=_Sieve.of(prefixes), reach=window_words - 1
    )
    probe_schema = "n_words long, probes array<struct<token: long, position: int, lead: int, context: string>>"
    candidates = checkpoint(
        texts.withColumn("seen", apply_text_udf(probe, probe_schema)).select(
            "doc_key", "seen.*"
        )
    )

    matches = (
        _find_window_matches(candidates, prefixes)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set(struct("start", "length"))).alias("hits"),
            sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
        )
    )
    return (
        candidates.join(matches, "doc_key", "left")
        .select("doc_key", "doc_key.doc_id", "n_words", "hits", "item_ids")
        .withColumns({name: coalesce(name, array()) for name in ("hits", "item_ids")})
        .withColumn("n_hit", _count_covered_words(col("hits")))
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`score_contamination`, preserving all columns and any clean duplicates."""
    return exclude_documents(
        docs,
        score_contamination(docs, benchmark, window_words, min_percent).where(
            "contaminated"
        ),
    )


@dataclass(frozen=True)
class _Sieve:
    """Bitmap prefilter for shingles, with the shingle sizes in use. Has few false positives and no false negatives."""

    bitmap: Broadcast
    sizes: tuple[int, ...]

    @staticmethod
    def of(shingles: DataFrame) -> "_Sieve":
        """Build the prefilter, collecting at most one row per 64 bitmap bits regardless of the input size."""
        bitmap_rows = (
            shingles.withColumn(
                "bit", shiftrightunsigned("token", 64 - _PREFILTER_BITS).cast("int")
            )
            .groupBy(shiftright("bit", 6).alias("index"))
            .agg(
                expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"),
                collect_set("size").alias("sizes"),
            )
            .toArrow()
        )
        bitmap = np.zeros(1 << (_PREFILTER_BITS - 6), np.int64)
        bitmap[bitmap_rows["index"].to_numpy()] = bitmap_rows["bits"].to_numpy()
        sizes = bitmap_rows["sizes"].combine_chunks().flatten().unique().to_pylist()
        return _Sieve(
            shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64)),
            tuple(sizes),
        )

    def sift(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return the token and position of each shingle of ``words`` that passes the prefilter."""
        hashes, candidates = _word_hashes(words), []
        for size in self.sizes:
            tokens = _hash_shingles(hashes, size)
            bit_indices = tokens.view(np.uint64) >> (64 - _PREFILTER_BITS)
            positions = np.flatnonzero(
                self.bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            candidates += zip(tokens[positions].tolist(), positions.tolist())
        return candidates


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item window, with its text, its ``length`` and its shingles' ``size`` and ``tokens``."""

    def extract_windows(text: bytes) -> list[tuple]:
        words = _words(text)
        if not words:
            return []
        length = min(window_words, len(words))
        size = min(SHINGLE_WORDS, length)
        tokens = _hash_shingles(_word_hashes(words), size).tolist()
        starts = range(len(words) - length + 1)
        return [
            (
                _join_words(words[i : i + length]),
                length,
                size,
                tokens[i : i + length - size + 1],
            )
            for i in starts
        ]

    windows = apply_text_udf(
        extract_windows,
        "array<struct<window: string, length: int, size: int, tokens: array<long>>>",
    )
    return benchmark.select("item_id", inline(windows))


def _select_prefix_tokens(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each window with the ``token`` and ``offset`` of its least frequent shingle in ``texts``."""
    shingles = windows.select("*", posexplode("tokens").alias("offset", "token")).drop(
        "tokens"
    )
    sieve = _Sieve.of(shingles)
    candidate_tokens = apply_text_udf(
        lambda text: [token for token, _ in sieve.sift(_words(text))], "array<long>"
    )
    token_counts = (
        texts.select(explode(candidate_tokens).alias("token")).groupBy("token").count()
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "token", "offset")
    return (
        lookup(shingles, token_counts, ["token"], "left")
        .groupBy("item_id", "window", "length", "size")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "window", "length", "size", "rarest.token", "rarest.offset")
    )


def _find_candidate_shingles(
    text: bytes, sieve: _Sieve, reach: int
) -> tuple[int, list[tuple]]:
    """Return the word count and the candidate shingles, each with up to ``reach`` words either side of its start."""
    words = _words(text)
    return len(words), [
        (
            token,
            position,
            min(position, reach),
            _join_words(words[max(0, position - reach) : position + reach + 1]),
        )
        for token, position in sieve.sift(words)
    ]


def _find_window_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    probes = candidates.select("doc_key", "n_words", inline("probes"))
    in_bounds = (col("start") >= 0) & (col("start") + col("length") <= col("n_words"))
    aligned_words = F.slice(
        split("context", " "), col("lead") - col("offset") + 1, col("length")
    )
    return (
        lookup(probes, prefixes, ["token"])
        .withColumn("start", col("position") - col("offset"))
        .where(when(in_bounds, array_join(aligned_words, " ")) == col("window"))
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by ``hits``, counting overlaps once. ``hits`` must be sorted by start position."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = greatest(acc["end"], hit["start"] + hit["length"])
        newly_covered = end - greatest(acc["end"], hit["start"])
        return struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    return aggregate(
        hits, struct(lit(0).alias("words"), lit(0).alias("end")), merge_hit
    )["words"].cast("long")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join words with spaces. Latin-1 maps every byte to a character, so invalid UTF-8 also compares exactly."""
    return b" ".join(words).decode("latin-1")


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each shingle of ``size`` consecutive words."""
    tokens = hashes[: max(0, len(hashes) - size + 1)]
    for i in range(1, size):
        tokens = tokens * _HASH_MULTIPLIER + hashes[i : i + len(tokens)]
    return tokens.view(np.int64)
