"""Remove duplicate multi-line passages using content-defined chunking.

A rolling hash is computed over a text's line hashes, and the text is split at each local minimum. A boundary
depends only on nearby lines, so a passage is chunked the same way wherever it appears. Boundaries are never
adjacent, so every chunk has at least two lines. Chunks are first counted by hash, and only those with a
duplicate hash are fetched and compared byte for byte.

Lines at the edge of a passage share a chunk with the surrounding text, and a passage of a few long lines may
contain no complete chunk. To cover these cases, each line also starts a *paragraph*: the shortest run of lines
that exceeds a word count threshold. Paragraphs not fully removed as chunks are deduplicated in the same way.

The text is shuffled once, and that shuffle is reused for both fetching and removing lines.
"""

import bisect
import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumeline.functions.columns import null_to_zero
from plumeline.llm.corpus import keyed_texts, let, apply_text_udf
from plumeline.operators.skew import lookup
from plumeline.session import checkpoint

WINDOW_LINES = 2
PARAGRAPH_WORDS = 50


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    min_copies: int = 2,
    paragraph_words: int = PARAGRAPH_WORDS,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the cleaned ``text``, ``n_lines`` and ``removed_lines``.

    If a chunk of two or more non-blank lines occurs at least ``min_copies`` times, within or across documents,
    only its first occurrence in the document with the smallest ID is kept. Any run of whole lines with more than
    ``paragraph_words`` words is also reduced to fewer than ``min_copies`` occurrences. Lines are delimited by
    line feeds, and retained lines are unchanged.

    Null text is returned as an empty string with zero lines, and long text is not truncated. Duplicate rows count
    as one document, so they do not trigger removal. Extra columns are ignored and empty input returns no rows.
    """
    removals = _lines_to_remove(
        repeated_chunks(docs, window_lines, min_copies, paragraph_words)
    )

    def join_kept_lines(lines: Column) -> Column:
        return array_join(
            transform(
                _kept_line_numbers(F.size(lines)),
                lambda line_number: element_at(lines, line_number),
            ),
            "\n",
        )

    is_unchanged = col("removed").isNull()
    return _join_line_numbers(keyed_texts(docs), removals, "left").select(
        "doc_key.doc_id",
        when(is_unchanged, col("text"))
        .otherwise(let(_split_lines(), join_kept_lines))
        .alias("text"),
        when(col("text") == "", 0)
        .otherwise(F.size(_split_lines()))
        .cast("long")
        .alias("n_lines"),
        when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("long")
        .alias("removed_lines"),
    )


def repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    min_copies: int = 2,
    paragraph_words: int = PARAGRAPH_WORDS,
) -> DataFrame:
    """Return the chunks and paragraphs to remove as ``doc_key``, ``first_line`` (1-based) and ``lines``.

    The returned line ranges may overlap.
    """
    if window_lines < 1 or paragraph_words < 1 or min_copies < 2:
        raise ValueError(
            "window_lines and paragraph_words must be at least 1, and min_copies at least 2"
        )

    def segment_lines(lines: Column) -> Column:
        return struct(
            F.size(lines).alias("n_lines"),
            _chunks(lines, window_lines).alias("chunks"),
            _paragraphs(lines, col("sizes")).alias("paragraphs"),
        )

    texts = keyed_texts(docs)
    with_sizes = texts.withColumn(
        "sizes",
        apply_text_udf(
            lambda text: _paragraph_sizes(text, paragraph_words), "array<int>"
        ),
    )
    segments = checkpoint(
        with_sizes.select(
            "doc_key", inline(transform(array(_split_lines()), segment_lines))
        )
    )
    duplicate_chunks = _find_duplicate_chunks(
        segments.select("doc_key", inline("chunks")), texts, min_copies
    )
    paragraphs = _join_line_numbers(
        segments, _lines_to_remove(duplicate_chunks), "left"
    ).select("doc_key", inline(_remaining_paragraphs()))
    return duplicate_chunks.union(_find_duplicate_chunks(paragraphs, texts, min_copies))


def _find_duplicate_chunks(
    chunks: DataFrame, texts: DataFrame, min_copies: int
) -> DataFrame:
    """Return all but the first occurrence of each chunk whose content occurs at least ``min_copies`` times."""
    frequent_hashes = chunks.groupBy("hash").count().where(col("count") >= min_copies)
    candidates = _with_content(
        lookup(chunks, frequent_hashes, ["hash"], "left_semi"), texts
    )

    location = struct("doc_key", "first_line")
    originals = candidates.groupBy("content").agg(
        F.min(location).alias("original"), count("*").alias("copies")
    )
    return (
        lookup(candidates, originals.where(col("copies") >= min_copies), ["content"])
        .where(location != col("original"))
        .select("doc_key", "first_line", "lines")
    )


def _lines_to_remove(chunks: DataFrame) -> DataFrame:
    """Collect the line numbers covered by ``chunks`` into a ``removed`` array per ``doc_key``."""
    line_numbers = sequence("first_line", col("first_line") + col("lines") - 1)
    return chunks.groupBy("doc_key").agg(
        array_distinct(flatten(collect_list(line_numbers))).alias("removed")
    )


def _kept_line_numbers(n_lines: Column) -> Column:
    return array_except(sequence(lit(1), n_lines), "removed")


def _split_lines() -> Column:
    return split("text", "\n")


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _chunk_struct(chunk: Column, first_line: Column) -> Column:
    return struct(
        first_line.alias("first_line"),
        F.size(chunk).alias("lines"),
        _chunk_hash(chunk).alias("hash"),
    )


def _paragraph_sizes(text: bytes, words: int) -> list[int]:
    """Return, for each starting line, the minimum number of lines needed to exceed ``words`` words.

    The size is 0 if the line is blank or too few words remain.
    """
    word_offsets = [
        0,
        *itertools.accumulate(map(len, map(bytes.split, text.split(b"\n")))),
    ]
    return [
        (
            bisect.bisect_right(word_offsets, start + words) - i
            if start < end and start + words < word_offsets[-1]
            else 0
        )
        for i, (start, end) in enumerate(itertools.pairwise(word_offsets))
    ]


def _paragraphs(lines: Column, sizes: Column) -> Column:
    """Return the paragraph starting at each line, using the same schema as chunks."""
    return array_compact(
        transform(
            sizes,
            lambda size, i: when(
                size > 0, _chunk_struct(F.slice(lines, i + 1, size), i + 1)
            ),
        )
    )


def _remaining_paragraphs() -> Column:
    """Filter out ``paragraphs`` that are fully ``removed``. Paragraphs overlap, so fetching them all is expensive."""

    def backfill_kept_lines(kept_lines: Column) -> Column:
        """Map each line to the first retained line at or after it."""
        return flatten(
            transform(
                kept_lines,
                lambda line, i: array_repeat(
                    line, line - null_to_zero(get(kept_lines, i - 1))
                ),
            )
        )

    def filter_paragraphs(next_kept: Column) -> Column:
        return F.filter(
            "paragraphs",
            lambda span: get(next_kept, span.first_line - 1)
            < span.first_line + span.lines,
        )

    remaining = let(
        let(_kept_line_numbers(col("n_lines")), backfill_kept_lines), filter_paragraphs
    )
    return when(col("removed").isNull(), col("paragraphs")).otherwise(remaining)


def _chunks(lines: Column, window_lines: int) -> Column:
    """Return the ``first_line``, number of ``lines`` and ``hash`` of each chunk with two or more non-blank lines."""

    def build_chunk(start: Column, next_start: Column) -> Column:
        chunk = F.slice(lines, start, coalesce(next_start, F.size(lines) + 1) - start)
        has_enough_lines = (
            F.size(F.filter(chunk, lambda line: btrim(line, lit(" \t\r")) != "")) > 1
        )
        return when(has_enough_lines, _chunk_struct(chunk, start))

    rolling = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window_lines),
    )
    return let(
        let(rolling, _chunk_start_lines),
        lambda starts: array_compact(
            transform(starts, lambda start, i: build_chunk(start, get(starts, i + 1)))
        ),
    )


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash) of the window ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window(_: Column, i: Column) -> Column:
        terms = (
            rotate_left(coalesce(get(hashes, i - lag), lit(0)), lag)
            for lag in range(window_lines)
        )
        return functools.reduce(lambda a, b: a.bitwiseXOR(b), terms)

    return transform(hashes, hash_window)


def _chunk_start_lines(rolling: Column) -> Column:
    """Return line 1 and each local minimum of the rolling hash with at least two lines before it and one after."""

    def is_chunk_start(line_number: Column) -> Column:
        prev_hash, curr_hash, next_hash = (
            get(rolling, line_number + offset) for offset in (-2, -1, 0)
        )
        return (line_number == 1) | (
            (line_number > 2) & (curr_hash < prev_hash) & (curr_hash <= next_hash)
        )

    return F.filter(sequence(lit(1), F.size(rolling)), is_chunk_start)


def _with_content(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each chunk's ``content``, splitting each text only once regardless of how many chunks are requested."""
    spans_by_doc = chunks.groupBy("doc_key").agg(
        collect_set(struct("first_line", "lines")).alias("wanted")
    )

    def extract_content(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda span: span.withField(
                "content", array_join(F.slice(lines, span.first_line, span.lines), "\n")
            ),
        )

    return _join_line_numbers(texts, spans_by_doc, "inner").select(
        "doc_key", inline(let(_split_lines(), extract_content))
    )


def _join_line_numbers(
    documents: DataFrame, line_numbers: DataFrame, how: str
) -> DataFrame:
    """Run a shuffle hash join with ``line_numbers`` as the build side, so documents are streamed without a sort."""
    return documents.join(line_numbers.hint("shuffle_hash"), "doc_key", how)
