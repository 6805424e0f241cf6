import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from plumeline.llm import queries
from plumeline.llm.corpus import read_table
from plumeline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import make_corpus, generate_text
from tests.support import data_folder, make_df, collect_sorted

# Synthetic placeholders for insults.
INSULTS = ["zugnuk", "krazzak", "vogmuz", "fumpxy", "qwoggy"]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where 10% of documents are toxic and only half of those are labelled."""
    rng = random.Random(1)
    rows = [
        (
            i,
            generate_text(i, 60)
            + " "
            + " ".join(rng.sample(INSULTS, 2 * (i % 10 == 0))),
        )
        for i in range(1500)
    ]
    positives_df = make_df(
        spark, [(i,) for i in [*range(0, 1500, 20), 0, None, 9999]], "doc_id long"
    )
    return fit_toxicity(
        make_corpus(spark, [*rows, rows[0], (None, "x"), (2000, None)]),
        positives_df,
        prior=0.1,
    )


def test_detects_insults_despite_unlabelled_positives_in_training(spark, model):
    rows = [
        (
            i,
            generate_text(5000 + i, 60)
            + f" {INSULTS[i % 5]} {INSULTS[i % 5 - 1]}" * (i % 2),
        )
        for i in range(100)
    ]
    predictions = collect_sorted(
        score_toxicity(make_corpus(spark, rows), model), "doc_id", "predicted"
    )
    assert predictions == [(i, i % 2) for i in range(100)]


def test_learns_all_significant_terms_in_large_vocabulary(spark):
    # 1,200 synthetic insults, each too short to have a stem.
    insults = [f"{number:03x}" for number in range(1200)]
    toxic_rows = [(i, " ".join(insults[i % 600 :: 600])) for i in range(3600)]
    clean_rows = [(3600 + i, "good day") for i in range(14_400)]
    positives_df = make_df(
        spark, [(doc_id,) for doc_id, _ in toxic_rows], "doc_id long"
    )
    model = fit_toxicity(
        make_corpus(spark, toxic_rows + clean_rows), positives_df, prior=0.2
    )
    predictions = collect_sorted(
        score_toxicity(make_corpus(spark, toxic_rows[:600] + clean_rows[:1]), model),
        "doc_id",
        "predicted",
    )
    assert sum(predicted for _, predicted in predictions) == 600
    assert predictions[-1] == (3600, 0)
    assert model.weights.keys() == set(insults)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000)
    insult = "ZUGNUK, Krazzak!"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {insult}"),
        (5, insult),
        (5, insult),
        (None, insult),
    ]
    predictions = collect_sorted(score_toxicity(make_corpus(spark, rows), model))
    assert [predicted for *_, predicted in predictions] == [1, 0, 0, 0, 1, 1, 1]
    assert all(0 <= score <= 1 for _, score, _ in predictions)


@pytest.mark.parametrize("rows", [[], [(1, "zugnuk")]])
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs = make_corpus(spark, rows)
    model = fit_toxicity(docs, make_df(spark, [], "doc_id long"), prior=0.1)
    assert collect_sorted(score_toxicity(docs, model)) == [(1, 0.0, 0)] * len(rows)


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(queries.toxicity_scores(spark, data_dir))
