import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from plumeline.llm import queries
from plumeline.llm.corpus import read_table
from plumeline.llm.quality import drop_low_quality, fit_classifier, score_quality
from plumeline.llm.training import binary_labels, sample_texts
from tests.llm.support import make_corpus, generate_text, with_clashing_columns
from tests.support import data_folder, make_df, collect_sorted


class StubTextClassifier:
    """Text classifier stub that parses each text as its numeric evidence score."""

    base_log_odds = 0.0

    def evidence(self):
        return col("text").cast("double")


def make_site_documents(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string, source string, lang string")
    )


def make_labels(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, quality int"))


def generate_unambiguous_documents(rates, size, seed=1):
    rng = random.Random(seed)
    return [
        (-1, "20" if rng.random() < rate else "-20", *site)
        for site, rate in rates.items()
        for _ in range(size)
    ]


def test_held_out_accuracy(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_classifier(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = collect_sorted(
        scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    for quality in (0, 1):
        assert (
            np.mean([kept == quality for label, kept in held_out if label == quality])
            >= 0.95
        )


def test_ambiguous_text_uses_site_prior_and_sparse_site_uses_corpus_prior(spark):
    rates = {
        ("good", "a"): 0.97,
        ("good", "b"): 0.95,
        ("good", "forum"): 0.2,
        ("bad", "a"): 0.03,
        ("bad", "b"): 0.05,
    }
    rates |= {("fine", "a"): 0.9, ("fine", "b"): 0.95}
    probe_sites = [
        ("good", "a"),
        ("good", "forum"),
        ("good", "new"),
        ("bad", "new"),
        ("new", "new"),
    ]
    rows = (
        generate_unambiguous_documents(rates, 200)
        + [(i, "0", *site) for i, site in enumerate(probe_sites)]
        + [(5, "20", "bad", "a")]
    )
    scores = [
        score
        for _, score in collect_sorted(
            score_quality(make_site_documents(spark, rows), StubTextClassifier()),
            "doc_id",
            "score",
        )
    ]
    known_site, forum, in_good_host, in_bad_host, unknown_site, unambiguous = scores[
        -6:
    ]
    assert known_site > 0.9 and forum < 0.3 and unambiguous > 0.99
    assert in_bad_host < 0.5 < unknown_site < in_good_host
    assert unknown_site == pytest.approx(np.mean(list(rates.values())), abs=0.03)


def test_shrinkage_matches_true_prior(spark):
    rng = random.Random(2)
    rates = {
        (f"host{n}", path): rate
        for n in range(600)
        for rate in [rng.betavariate(6, 4)]
        for path in "ab"
    }
    probe_rows = [(-1, "20", "probe", "a")] * 10 + [(0, "0", "probe", "a")]
    scored_df = score_quality(
        make_site_documents(
            spark, generate_unambiguous_documents(rates, 15) + probe_rows
        ),
        StubTextClassifier(),
    )
    assert scored_df.where("doc_id = 0").first().host_rate == pytest.approx(
        (10 + 6) / (10 + 10), abs=0.02
    )


def test_handles_edge_case_rows(spark):
    # Even IDs get synthetic low-quality text.
    texts = {
        i: (
            generate_text(i, 20 + 9 * i)
            if i % 2
            else generate_text(i, 20 + 9 * i).replace(" ", "### ")
        )
        for i in range(40)
    }
    labels = [(i, i % 2) for i in texts] + [
        (None, 1),
        (1, None),
        (3, 0),
        (5, 1),
        (999, 0),
    ]
    edge_cases = [
        (50, None),
        (51, " \n"),
        (52, generate_text(1, 50_000)),
        (53, texts[1]),
        (53, texts[1]),
        (None, texts[2]),
    ]
    docs = make_site_documents(
        spark,
        [(*row, None, None) for row in [*texts.items(), *edge_cases, (None, texts[7])]],
    )
    filtered_df = drop_low_quality(
        docs, fit_classifier(docs, make_labels(spark, labels))
    )
    assert filtered_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")] == [
        None,
        *range(1, 40, 2),
        52,
        53,
        53,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "Some text.", "a", "b")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = make_site_documents(spark, rows)
    assert drop_low_quality(
        docs, fit_classifier(docs, make_labels(spark, []))
    ).count() == len(rows)


def test_training_sample_is_bounded_and_excludes_conflicting_labels(spark):
    labels = binary_labels(
        make_labels(spark, [(i, 1) for i in range(100)] + [(0, 0)]), "quality"
    )
    docs = make_corpus(spark, [(i % 20, "text") for i in range(60)])
    assert (
        sample_texts(docs, labels, 7).count(),
        sample_texts(docs, labels, 99).count(),
    ) == (7, 19)


def test_query_returns_probability_for_every_document(spark):
    data_dir = data_folder("sf0.001")
    scores = collect_sorted(
        queries.quality_scores(spark, data_dir), "doc_id", "score", "kept"
    )
    assert [row[:1] for row in scores] == collect_sorted(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert all(0 <= score <= 1 and kept == (score >= 0.5) for _, score, kept in scores)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_keeps_valid_documents_despite_blank_texts_or_single_class_labels(
    spark, labels
):
    rows = [
        (1, "One.", "a", "x"),
        (2, "Two.", "a", "x"),
        (3, None, "a", "x"),
        (4, " ", "a", "y"),
        (5, "", "b", "x"),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string, lang string")
    classifier = fit_classifier(
        docs, make_df(spark, labels, "doc_id long, quality int")
    )
    scores = collect_sorted(
        score_quality(docs, classifier), "doc_id", "path_rate", "kept"
    )
    assert scores == [
        (doc_id, pytest.approx(0.5), doc_id <= 2) for doc_id in range(1, 6)
    ]
