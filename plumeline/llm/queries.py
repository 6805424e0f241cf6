"""Queries that wrap the text operators as ``(spark, data_dir)`` functions, with production settings and compact output.

``data_dir`` contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each as ``<name>.parquet``. Where
an operator returns texts, spans or ids, its query returns their digests, which is enough to audit a run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    format_string,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from plumeline.llm import (
    decontamination,
    exact_dedup,
    line_chunks,
    packing,
    page_archive,
    pii,
    quality,
    simhash,
)
from plumeline.llm.corpus import keyed_texts, lower_ascii, read_table
from plumeline.llm.toxicity import fit_toxicity, score_toxicity
from plumeline.llm.training import binary_labels
from plumeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    host_word_rules,
    classify_urls,
    site_rules,
)
from plumeline.session import checkpoint, new_scratch_path

# Site-level allow and block rules, which take precedence over the general blocklist.
SITE_VERDICTS = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_FOLDS = 5


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and the SHA-256 of its lowercased text."""
    docs = read_table(spark, data_dir, "documents")
    digests = keyed_texts(docs).select(
        "doc_key", sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    )
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_key").drop("doc_key")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, read them back, and return their record and payload metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    page_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    responses = page_archive.read_responses(spark, archive_dir).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    pages = page_archive.with_revisits(
        checkpoint(responses.drop("payload")), archive_dir
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clustered_docs = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered_docs.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, using its source as the host and its language as the path."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, classifier).drop("doc_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that already occur earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the texts or labels of the ``held_out`` fold (20%).

    Non-toxic labels are used only to estimate the class prior, the toxic fraction of the corpus.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(True))
    docs = read_table(spark, data_dir, "documents")
    labels = binary_labels(
        read_table(spark, data_dir, "labels").where(~is_held_out), "toxic"
    )
    is_toxic = col("label") == 1
    prior = labels.agg((count_if(is_toxic) + 1) / (count("*") + 2)).first()[0]
    model = fit_toxicity(docs.where(~is_held_out), labels.where(is_toxic), prior)
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs`` with a checksum in place of their token ids, to avoid shuffling the ids."""
    return packing.pack_documents(docs, content=crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site ``rule``, otherwise block on a ``host_word``, otherwise allow."""
    classified_pages = classify_urls(
        read_table(spark, data_dir, "pages"),
        site_rules(SITE_VERDICTS) + host_word_rules(),
    )
    rule = col("rule")
    is_site_rule = col("rule").isin(*SITE_VERDICTS)
    return classified_pages.withColumns(
        {"rule": when(is_site_rule, rule), "host_word": when(~is_site_rule, rule)}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and benchmark-overlapping word counts, and the count and digest of matched items."""
    scores = decontamination.score_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return scores.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of the entity spans, and all spans as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_PATTERNS
        ),
        sha2(format_spans(*pii.ENTITY_PATTERNS), 256).alias("base_sha256"),
        format_spans(*pii.KINDS).alias("spans"),
    )
