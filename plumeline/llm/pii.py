"""Redact personally identifiable information (PII) and the terms that disclose it.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone
numbers. A name that often co-occurs with an address can identify it even after masking, so each term's
disclosure risk is estimated from the corpus, following Sánchez and Batet's C-sanitized model (2016):

    disclosure(term, entity) = PMI(term, entity) / IC(entity)

This is the fraction of the entity's information content that the term reveals: 0 if the two are
independent, 1 if the term never occurs without the entity. Terms above a threshold are generalised, and
those above a higher one are removed, wherever they occur. Only built-in Spark functions are used.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    desc,
    encode,
    explode,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plumeline.llm.corpus import keyed_texts, let
from plumeline.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small, lookup
from plumeline.session import checkpoint

# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching linear and
# prevent stack overflows on very long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERALISED, REMOVED = "generalised", "removed"
KINDS = (*ENTITY_PATTERNS, GENERALISED, REMOVED)

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_ENTITY_KEY = ("kind", "value")
_COMMON_TERMS = 200_000
_SAMPLED_SHARE = 0.01


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine when a term discloses an entity.

    A term and an entity co-occur in any document that contains both, at any distance. A single co-occurrence, even
    with exact duplicates, is not evidence of an association, so they must co-occur in ``min_contexts`` distinct
    texts. Fewer texts suffice if the term is within ``context_words`` words of the entity in ``min_contexts``
    distinct wordings. ``generalise_from`` and ``remove_from`` are thresholds on the disclosure score.
    """

    context_words: int = 8
    min_contexts: int = 3
    generalise_from: float = 0.95
    remove_from: float = 0.99


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact PII, returning ``doc_id``, ``spans`` and the sanitised ``text`` for each input row.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` from ``KINDS`` and a
    ``replacement``. Entities are replaced with a tag such as ``[email]``, generalised terms with a tag such as
    ``[email-related]``, and removed terms with an empty string. Entities of different kinds may overlap; a term
    inside an entity gets no span of its own.

    A null text returns an empty string and no spans. Duplicate rows get identical results, and each one counts
    towards the statistics. Extra columns are ignored, and empty input returns no rows.
    """
    texts = keyed_texts(docs)
    entities = checkpoint(_extract_entities(texts, policy.context_words))
    spans = _find_spans(
        texts, entities, checkpoint(_revealing_terms(texts, entities, policy))
    )
    edit = struct(
        "start", "covered", struct("start", "end", "kind", "replacement").alias("span")
    )
    edits = spans.groupBy("doc_key").agg(sort_array(collect_list(edit)).alias("edits"))
    return texts.join(edits, "doc_key", "left").select(
        "doc_key.doc_id",
        coalesce("edits.span", array()).alias("spans"),
        when(col("edits").isNull(), col("text"))
        .otherwise(_apply_edits(col("text"), col("edits")))
        .alias("text"),
    )


def revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the terms that :func:`sanitise` redacts, for review: ``term``, ``disclosure``, ``kind`` and ``replacement``."""
    texts = keyed_texts(docs)
    entities = checkpoint(_extract_entities(texts, policy.context_words))
    terms = checkpoint(_revealing_terms(texts, entities, policy))
    term_spans = _find_spans(texts, entities, terms).where(
        col("kind").isin(GENERALISED, REMOVED)
    )
    return terms.join(
        term_spans.select(col("value").alias("term")).distinct(), "term", "left_semi"
    )


def _find_spans(texts: DataFrame, entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the spans of all entities and of ``terms`` outside them. ``covered`` is the maximum end of earlier spans."""
    term_spans = _term_spans(texts, terms)
    spans = (
        entities.withColumn("replacement", format_string("[%s]", "kind"))
        .select(term_spans.columns)
        .union(term_spans)
    )

    is_entity = col("kind").isin(*ENTITY_PATTERNS)
    window = Window.partitionBy("doc_key").orderBy(
        "start", ~is_entity, desc("end"), "kind"
    )
    max_previous_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    return spans.withColumn("covered", max_previous_end).where(
        is_entity | (col("end") > col("covered"))
    )


def _extract_entities(texts: DataFrame, context_words: int) -> DataFrame:
    """Extract the valid matches of all entity patterns, each with its ``context`` terms and ``wording`` hash."""
    text = col("text")
    has_digit = text.rlike("[0-9]")
    prefilters = {
        "email": text.contains("@"),
        "ip": has_digit,
        "card": has_digit,
        "phone": text.contains("+"),
    }
    match_arrays = [
        coalesce(
            when(prefilters[kind], _find_matches(lit(pattern), kind, context_words)),
            array(),
        )
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    matches = texts.where(text.rlike("[0-9@]")).select(
        "doc_key", inline(concat(*match_arrays))
    )
    return _with_match_offsets(matches).where(
        _is_valid_entity(col("kind"), col("value"))
    )


def _find_matches(pattern: Column, kind: str, context_words: int) -> Column:
    """Return each match of ``pattern`` in ``text``, with its ``index`` and the length of the preceding ``gap``.

    ``context`` extends past adjacent matches. ``wording`` stops at them, so that a list of entities doesn't
    count as many distinct wordings.
    """

    def get_context_terms(before: Column, after: Column) -> Column:
        return concat(
            *(
                F.slice(side, 1, context_words)
                for side in (reverse(_extract_terms(before)), _extract_terms(after))
            )
        )

    def build_matches(gaps: Column, values: Column) -> Column:
        def slice_text(first_gap: Column, last_gap: Column) -> Column:
            """Reconstruct the text from gap index ``first_gap`` to ``last_gap``, inclusive."""
            rest = transform(
                sequence(first_gap + 1, last_gap),
                lambda j: array(get(values, j - 1), get(gaps, j)),
            )
            return concat_ws("", get(gaps, first_gap), flatten(rest))

        def build_match_struct(value: Column, i: Column) -> Column:
            fields = {
                "kind": lit(kind),
                "index": i,
                "value": value,
                "gap": length(gaps[i]),
            }
            if context_words:
                is_valid = _is_valid_entity(lit(kind), value)
                surrounding_texts = slice_text(i - context_words, i), slice_text(
                    i + 1, i + 1 + context_words
                )
                fields["context"] = when(
                    is_valid, get_context_terms(*surrounding_texts)
                )
                fields["wording"] = when(
                    is_valid, xxhash64(get_context_terms(gaps[i], gaps[i + 1]))
                )
            return struct(*(column.alias(name) for name, column in fields.items()))

        return transform(values, build_match_struct)

    matches = regexp_extract_all("text", pattern, 0)
    return let(
        split("text", pattern),
        lambda gaps: let(matches, lambda values: build_matches(gaps, values)),
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Convert gap lengths to ``start`` and ``end`` offsets. ``copies`` is the number of input rows for the document."""
    running_window = Window.partitionBy("doc_key", "kind").orderBy("index")
    return (
        matches.repartition("doc_key")
        .groupBy(*matches.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(running_window).cast("int")
        )
        .withColumn("start", col("end") - length("value"))
    )


def _is_valid_entity(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octets_in_range = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            when(length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, i: Column) -> Column:
        product = (F.ascii(character) - ord("0")) * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _extract_terms(text: Column) -> Column:
    """Tokenise into runs of letters and digits. Case is preserved to distinguish names from ordinary words."""
    return regexp_extract_all(text, lit(f"[{_TERM_CHARACTERS}]+"), 0)


def _document_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_key", explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )


def _document_entities(entities: DataFrame, min_contexts: int) -> DataFrame:
    """Return one row per (document, entity) for entities with at least ``min_contexts`` distinct texts or wordings.

    ``with_entity`` counts the input rows that contain the entity, and ``alike`` counts those with the same text.
    """
    doc_entities = entities.select(
        "doc_key", "doc_key.text_hash", "copies", *_ENTITY_KEY
    ).distinct()
    text_counts = doc_entities.groupBy(*_ENTITY_KEY, "text_hash").agg(
        F.sum("copies").alias("alike")
    )
    entity_counts = text_counts.groupBy(*_ENTITY_KEY).agg(
        F.sum("alike").alias("with_entity"), count("*").alias("texts")
    )
    wording_counts = entities.groupBy(*_ENTITY_KEY).agg(
        count_distinct("wording").alias("wordings")
    )
    supported = entity_counts.join(wording_counts, list(_ENTITY_KEY)).where(
        greatest("texts", "wordings") >= min_contexts
    )
    doc_entities = lookup(
        lookup(doc_entities, supported, _ENTITY_KEY),
        text_counts,
        [*_ENTITY_KEY, "text_hash"],
    )
    return doc_entities.select("doc_key", *_ENTITY_KEY, "with_entity", "alike")


def _co_occurrences(
    texts: DataFrame, entities: DataFrame, total_rows: int, policy: DisclosurePolicy
) -> DataFrame:
    """Count the rows ``with_entity``, ``with_term`` and ``with_both``, out of ``total_rows``, per (entity, term) pair.

    A pair is pruned only if it lacks support, or if the term is too frequent to reach the threshold even when it
    occurs in all of the entity's documents. The most frequent terms are checked against this bound before the shuffle.
    """
    doc_entities = broadcast_if_small(_document_entities(entities, policy.min_contexts))
    term_counts = checkpoint(
        _document_terms(texts).groupBy("term").agg(count("*").alias("with_term"))
    )
    total_mentions = term_counts.agg(F.sum("with_term")).first()[0] or 0
    frequent_terms = term_counts.where(
        col("with_term") * _COMMON_TERMS > total_mentions
    )
    max_doc_frequency = ceil(
        col("with_entity")
        * F.pow(total_rows / col("with_entity"), 1.0 - policy.generalise_from)
    )
    # Rows with the same text sum to 1. Unlike a distinct count, this allows partial aggregation before the shuffle.
    distinct_text_count = F.round(F.sum(1 / col("alike")))
    doc_pairs = (
        _document_terms(
            texts.join(doc_entities.select("doc_key"), "doc_key", "left_semi")
        )
        .join(broadcast(frequent_terms), "term", "left")
        .join(doc_entities, "doc_key")
        .where(col("with_term").isNull() | (col("with_term") <= max_doc_frequency))
        .groupBy(*_ENTITY_KEY, "with_entity", "term")
        .agg(count("*").alias("with_both"), distinct_text_count.alias("texts"))
    )
    context_pairs = (
        entities.select(*_ENTITY_KEY, "wording", explode("context").alias("term"))
        .groupBy(*_ENTITY_KEY, "term")
        .agg(count_distinct("wording").alias("wordings"))
        .where(col("wordings") >= policy.min_contexts)
    )
    pairs = lookup(doc_pairs, context_pairs, [*_ENTITY_KEY, "term"], "left")
    return lookup(
        pairs.where(greatest("texts", "wordings") >= policy.min_contexts),
        term_counts,
        ["term"],
    )


def _revealing_terms(
    texts: DataFrame, entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    total_rows = texts.count()
    counts = _co_occurrences(texts, entities, total_rows, policy)
    information_content = log2(lit(total_rows) / col("with_entity"))
    pmi = information_content + log2(col("with_both") / col("with_term"))
    is_removed = col("worst.disclosure") >= policy.remove_from
    return (
        counts.withColumn("disclosure", try_divide(pmi, information_content))
        .where(col("disclosure") >= policy.generalise_from)
        .groupBy("term")
        .agg(F.max(struct("disclosure", "kind")).alias("worst"))
        .select(
            "term",
            "worst.disclosure",
            when(is_removed, REMOVED).otherwise(GENERALISED).alias("kind"),
            when(is_removed, "")
            .otherwise(format_string("[%s-related]", "worst.kind"))
            .alias("replacement"),
        )
    )


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the spans of ``terms``. Each affected text is searched with a regex of only the terms it contains."""
    mentions = _document_terms(texts)
    if terms.count() <= MAX_BROADCAST_ROWS:
        terms = broadcast(terms)
    else:
        mentions = mentions.join(
            broadcast(_frequent_other_terms(texts, terms)), "term", "left_anti"
        )
    doc_terms = checkpoint(
        lookup(mentions, terms, ["term"], "left_semi")
        .groupBy("doc_key")
        .agg(array_join(collect_set("term"), "|").alias("choices"))
    )
    pattern = format_string(
        f"(?<![{_TERM_CHARACTERS}])(?:%s)(?![{_TERM_CHARACTERS}])", "choices"
    )
    affected = texts.join(
        broadcast_if_small(doc_terms.select("doc_key")), "doc_key", "left_semi"
    ).join(doc_terms, "doc_key")
    matches = _with_match_offsets(
        affected.select(
            "doc_key", inline(_find_matches(pattern, "term", context_words=0))
        )
    )
    spans = matches.select(
        "doc_key", "start", "end", "value", col("value").alias("term")
    )
    return lookup(spans, terms, ["term"]).select(
        "doc_key", "start", "end", "value", "kind", "replacement"
    )


def _frequent_other_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a bounded list of frequent terms that are not in ``terms``.

    These account for most mentions, which can then be filtered out before the shuffle.
    """
    counts = (
        _document_terms(texts.sample(_SAMPLED_SHARE, seed=7)).groupBy("term").count()
    )
    return (
        counts.join(terms, "term", "left_anti")
        .orderBy(desc("count"), "term")
        .limit(_COMMON_TERMS)
        .select("term")
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text``. UTF-32 is fixed-width, so slicing by code point doesn't rescan the text."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(bom, substring(utf32_bytes, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def render_edit(edit: Column) -> Column:
            return concat(
                slice_text(edit["covered"], edit["start"]), edit["span"]["replacement"]
            )

        fragments = transform(
            F.filter(edits, lambda edit: edit["span"]["end"] > edit["covered"]),
            render_edit,
        )
        return concat(
            array_join(fragments, ""),
            slice_text(array_max(edits["span"]["end"]), length(text)),
        )

    bom = lit(codecs.BOM_UTF32_BE)
    return let(encode(make_valid_utf8(text), "UTF-32"), rebuild_text)
