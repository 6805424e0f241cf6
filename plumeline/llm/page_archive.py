"""Store web pages in WARC archives, deduplicating large payloads.

Nulls, duplicate rows and empty tables all round-trip: a null ``html`` becomes an empty payload, a null
``url`` or ``page_id`` omits its header, and duplicate rows are written as identical records.
Pages are never truncated, and other columns are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from plumeline.llm.corpus import null_to_empty
from plumeline.llm.warc_source import read_warc, write_warc
from plumeline.operators.skew import broadcast_if_small, lookup

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 1000

# Every record requires a capture timestamp. This placeholder is used when the caller doesn't provide one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_PAGE_ID_HEADER = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is
    written as the response record and the rest as revisit records. Grouping uses only digests, so pages
    are not shuffled as long as few payloads are duplicated.
    """
    hashed_pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    ).withColumns({"sha256": sha2("payload", 256), "size": length("payload")})
    hashed_pages = hashed_pages.withColumn(
        "record_id", _record_id("page_id", "url", "sha256")
    )
    originals = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            F.max(struct("page_id", "record_id"))["record_id"].alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = col("original") != col("record_id")
    other_headers = {
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    records = lookup(
        hashed_pages, broadcast_if_small(originals), ["sha256"], "left"
    ).select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "record_id",
        lit(captured_at).alias("date"),
        col("url").cast("string").alias("target_uri"),
        concat(lit("sha256:"), "sha256").alias("payload_digest"),
        when(is_revisit, col("original")).alias("refers_to"),
        lit("application/http;msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(other_headers)), array(*other_headers.values())).alias(
            "other_headers"
        ),
        format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, folder, compress)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``page_id``, ``url``, ``record_id`` and ``payload`` of each response record."""
    return _read_records(spark, folder, RESPONSE, "record_id", "payload")


def with_revisits(responses: DataFrame, folder: str) -> DataFrame:
    """Return all pages in ``folder`` with their ``record_type`` and, for revisits, the original ``page_id`` as ``refers_to``.

    ``responses`` comes from :func:`read_responses`. Revisits inherit all other columns from their response,
    so columns derived from a payload can be computed beforehand, once for all pages that share it.
    """
    spark = responses.sparkSession
    revisits = _read_records(spark, folder, REVISIT, "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    originals = (
        responses.drop("url")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["record_id"])
    )
    revisit_pages = lookup(revisits, originals, ["record_id"], "left").withColumn(
        "record_type", lit(REVISIT)
    )
    response_pages = responses.withColumn("record_type", lit(RESPONSE))
    return response_pages.unionByName(revisit_pages, allowMissingColumns=True).drop(
        "record_id"
    )


def _read_records(
    spark: SparkSession, folder: str, record_type: str, *columns: str
) -> DataFrame:
    required_columns = ["record_type", "target_uri", "other_headers", *columns]
    return read_warc(
        spark, folder, required_columns, where=col("record_type") == record_type
    ).select(
        col("other_headers")[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        *columns,
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
